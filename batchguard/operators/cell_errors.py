"""Column expressions that inject each kind of error into the selected cells of a row."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegralType,
    ShortType,
    StructType,
)

from batchguard.functions.cells import (
    finite_or_null,
    finite_or_null_sql,
    quote_identifier,
)
from batchguard.functions.draws import uniform_choice, standard_normal
from batchguard.functions.typos import inject_typo
from batchguard.operators.columns import ColumnRole, infer_role, columns_with_role
from batchguard.settings import CorruptionSettings, ErrorKind

# Sentinel values that stand in for missing text and missing numbers.
PLACEHOLDERS = {ColumnRole.TEXT: "NONE", ColumnRole.NUMERIC: 99999}

# Multiples of the batch standard deviation used to scale noise; one is sampled per cell.
NOISE_FACTORS = (2, 3, 4, 5)

# Error kinds that apply only to columns with a specific role.
TARGET_ROLES = {
    ErrorKind.NOISE: ColumnRole.NUMERIC,
    ErrorKind.NUMERIC_SWAP: ColumnRole.NUMERIC,
    ErrorKind.TEXT_SWAP: ColumnRole.TEXT,
    ErrorKind.TYPOS: ColumnRole.TEXT,
}


def supports_placeholder(data_type: DataType) -> bool:
    """Return whether a column of this type can hold its placeholder value."""
    if isinstance(data_type, DecimalType):
        return (
            10 ** (data_type.precision - data_type.scale)
            > PLACEHOLDERS[ColumnRole.NUMERIC]
        )
    return infer_role(data_type) in PLACEHOLDERS and not isinstance(
        data_type, ByteType | ShortType
    )


class CellErrors:
    """Corruption expressions for rows with ``error_kind``, ``chosen_columns`` and ``moments``.

    Attributes:
        moments: Per-batch mean and standard deviation of each numeric column, used for noise.
    """

    def __init__(
        self, schema: StructType, columns: Sequence[str], settings: CorruptionSettings
    ) -> None:
        self._schema = schema
        self._columns = columns
        self._kinds = sorted(set(settings.kinds))
        self._row = (settings.seed, F.col("row_id"))
        self._numeric = columns_with_role(schema, columns, ColumnRole.NUMERIC)
        self.moments = {
            f"_{statistic}_{index}": F.expr(
                f"{statistic}(double({finite_or_null_sql(quote_identifier(name))}))"
            )
            for index, name in enumerate(
                self._numeric if ErrorKind.NOISE in settings.kinds else []
            )
            for statistic in ("avg", "stddev")
        }

    def new_values(self, names: Sequence[str]) -> Column:
        """Return an array of the named columns' values after corruption; all must share a type."""
        data_type = self._schema[names[0]].dataType
        role = infer_role(data_type)

        def corrupt_cell(name: Column, old_value: Column) -> Column:
            value = F.when(~F.array_contains("chosen_columns", name), old_value)
            for kind in self._kinds:
                if TARGET_ROLES.get(kind, role) is role:
                    corrupted = self._damaged(kind, data_type, name, old_value)
                    value = value.when(F.col("error_kind") == kind.value, corrupted)
            return value.otherwise(old_value)

        return F.zip_with(
            F.lit(list(names)), F.array(*map(quote_identifier, names)), corrupt_cell
        )

    def _damaged(
        self, kind: ErrorKind, data_type: DataType, name: Column, old_value: Column
    ) -> Column:
        """Return the corrupted value, or ``old_value`` if noise is undefined or the cast fails."""
        role = infer_role(data_type)
        match kind:
            case ErrorKind.NULLS:
                return F.lit(None).cast(data_type)
            case ErrorKind.PLACEHOLDERS:
                return F.lit(PLACEHOLDERS[role]).cast(data_type)
            case ErrorKind.NOISE:
                noise = self._noise(name)
                rounded = (
                    F.rint(noise) if isinstance(data_type, IntegralType) else noise
                )
                return F.coalesce(rounded.try_cast(data_type), old_value)
            case ErrorKind.NUMERIC_SWAP | ErrorKind.TEXT_SWAP:
                candidates = columns_with_role(self._schema, self._columns, role)
                swap_name = F.get(F.array_remove("chosen_columns", name), 0)
                swap_value = _lookup_column(
                    swap_name, candidates, map(quote_identifier, candidates)
                )
                new_value = F.coalesce(swap_value.try_cast(data_type), old_value)
                return F.when(swap_value.isNotNull(), new_value)
            case ErrorKind.TYPOS:
                return inject_typo(old_value, *self._row)

    def _noise(self, name: Column) -> Column:
        mean = _lookup_column(name, self._numeric, list(self.moments)[0::2])
        stddev = _lookup_column(name, self._numeric, list(self.moments)[1::2])
        factor = uniform_choice(NOISE_FACTORS, *self._row, name, "factor")
        return finite_or_null(
            mean + stddev * factor * standard_normal(*self._row, name)
        )


def _lookup_column(
    name: Column, names: Sequence[str], columns: Iterable[str]
) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(names)), F.array(*columns)), name
    )
