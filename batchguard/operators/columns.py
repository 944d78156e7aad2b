"""Telling data columns apart by type, which decides how they are profiled and damaged."""

from collections.abc import Collection, Sequence
from enum import StrEnum

from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class ColumnRole(StrEnum):
    """What a data column holds."""

    NUMERIC = "numeric"
    TEXT = "text"
    OTHER = "other"


def infer_role(data_type: DataType) -> ColumnRole:
    """The role of a column of this type."""
    if isinstance(data_type, NumericType):
        return ColumnRole.NUMERIC
    return ColumnRole.TEXT if isinstance(data_type, StringType) else ColumnRole.OTHER


def columns_with_role(
    schema: StructType, columns: Sequence[str], role: ColumnRole
) -> list[str]:
    """Those of the columns that have this role."""
    return [name for name in columns if infer_role(schema[name].dataType) is role]


def data_columns(schema: StructType, ids: Collection[str]) -> list[str]:
    """The columns worth profiling: all but ids and timestamps, which differ in every batch."""
    return [
        field.name
        for field in schema
        if field.name not in ids
        and not isinstance(field.dataType, TimestampType | TimestampNTZType)
    ]
