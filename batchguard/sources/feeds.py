"""Definitions of the three feeds and normalization of their raw rows for validation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from batchguard.functions.cells import (
    finite_or_null,
    parse_day_first_timestamp,
    parse_number,
    parse_timestamp,
)
from batchguard.operators.batch_sizes import dispatch_by_batch_size
from batchguard.operators.batching import assign_batches, batch_for_profiling
from batchguard.operators.profiling import feature_names, profile_batches
from batchguard.settings import ErrorKind
from batchguard.sources.tables import MEASURES, SIGNALS, read_in_small_splits

NUMERIC_ERRORS = (
    ErrorKind.NULLS,
    ErrorKind.PLACEHOLDERS,
    ErrorKind.NOISE,
    ErrorKind.NUMERIC_SWAP,
)


@dataclass(frozen=True)
class Feed:
    """A data source to validate.

    Attributes:
        name: Dataset name used in results and reports.
        table: Parquet table that holds the feed's existing data.
        csv_cells: Field names of the feed's CSV files, in order.
        columns: Data columns, which are profiled and eligible for error injection.
        text_columns: Data columns that hold text; the rest are numeric.
        event_time: Function that returns the event time column for a raw DataFrame.
        error_kinds: Error kinds applicable to the data columns.
    """

    name: str
    table: str
    csv_cells: tuple[str, ...]
    columns: tuple[str, ...]
    event_time: Callable[[DataFrame], Column]
    text_columns: tuple[str, ...] = ()
    error_kinds: tuple[ErrorKind, ...] = NUMERIC_ERRORS

    @property
    def numeric_columns(self) -> list[str]:
        """The names of the numeric data columns."""
        return [name for name in self.columns if name not in self.text_columns]

    @property
    def schema(self) -> StructType:
        """The schema of the data columns after normalization."""
        return StructType(
            [
                StructField(
                    name, StringType() if name in self.text_columns else DoubleType()
                )
                for name in self.columns
            ]
        )

    @property
    def features(self) -> list[str]:
        """The feature names of the feed's profiles, in vector order."""
        return feature_names(self.schema, self.columns)

    def shape(self, raw_df: DataFrame, *id_columns: str) -> DataFrame:
        """Normalize typed rows or CSV fields to ``id_columns``, data columns and ``event_time``.

        Text is unchanged. Malformed, NaN or infinite numbers and unparseable timestamps become
        null; no rows are dropped.
        """

        def normalize_column(name: str) -> Column:
            if name in self.text_columns:
                return F.col(name)
            return (
                parse_number if _is_string_column(raw_df, name) else finite_or_null
            )(F.col(name)).alias(name)

        return raw_df.select(
            *id_columns,
            *map(normalize_column, self.columns),
            self.event_time(raw_df).alias("event_time"),
        )

    def shape_deliveries(self, deliveries_df: DataFrame) -> DataFrame:
        """Deduplicate and normalize delivery rows, keeping ``row_id`` and ``delivery_id``."""
        return self.shape(
            deduplicate_deliveries(deliveries_df), "row_id", "delivery_id"
        )

    def per_delivery(
        self, deliveries_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a transform keyed by ``delivery_id`` to the normalized, deduplicated rows.

        Deduplication runs after the deliveries are sized and shuffled, so it runs only once.
        """
        normalized_df = self.shape(deliveries_df, "row_id", "delivery_id")
        return dispatch_by_batch_size(
            normalized_df,
            ["delivery_id"],
            lambda df, _: transform(deduplicate_deliveries(df)),
        )

    def profile_deliveries(
        self, deliveries_df: DataFrame, exact_distinct: bool = True
    ) -> DataFrame:
        """Profile each delivery after deduplicating on ``row_id``."""

        def compute_profiles(df: DataFrame) -> DataFrame:
            return profile_batches(df, self.columns, ["delivery_id"], exact_distinct)

        return self.per_delivery(deliveries_df, compute_profiles)

    def shape_for_profiling(
        self, raw_df: DataFrame, batch_size: int = 100
    ) -> DataFrame:
        """Assign rows to batches with ``batch_for_profiling`` and normalize them."""
        batched_df = batch_for_profiling(raw_df, batch_size)
        return self.shape(
            batched_df, "row_id", *batched_df.drop(*raw_df.columns).columns
        )

    def load(self, spark: SparkSession, data_dir: str, *id_columns: str) -> DataFrame:
        """Read and normalize the feed's table, keeping ``row_id`` and any extra ``id_columns``."""
        return self.shape(
            read_in_small_splits(spark, data_dir, self.table), "row_id", *id_columns
        )

    def load_batches(
        self,
        spark: SparkSession,
        data_dir: str,
        batch_size: int = 100,
        max_batches: int | None = None,
        with_position: bool = True,
    ) -> DataFrame:
        """Read and normalize the feed's table, assigning rows to batches in arrival order."""
        raw_df = read_in_small_splits(spark, data_dir, self.table)
        batched_df = assign_batches(
            raw_df,
            batch_size=batch_size,
            max_batches=max_batches,
            with_position=with_position,
        )
        return self.shape(
            batched_df, "row_id", *batched_df.drop(*raw_df.columns).columns
        )

    def load_for_profiling(
        self,
        spark: SparkSession,
        data_dir: str,
        batch_size: int = 100,
        max_batches: int | None = None,
    ) -> DataFrame:
        """Load batches like ``load_batches``, but so that profiling the full table shuffles once."""
        if max_batches is not None:
            return self.load_batches(spark, data_dir, batch_size, max_batches)
        raw_df = read_in_small_splits(spark, data_dir, self.table)
        return self.shape_for_profiling(raw_df, batch_size)


def deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate on ``row_id`` and ``delivery_id``. Resent rows have identical IDs and values."""
    # Spark also applies the window limit before the shuffle, and on string columns this is faster
    # than ``dropDuplicates``.
    row_number = F.row_number().over(
        Window.partitionBy("row_id", "delivery_id").orderBy("row_id")
    )
    return (
        deliveries_df.withColumn("_copy", row_number)
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def _timestamp_extractor(name: str) -> Callable[[DataFrame], Column]:
    return lambda df: (
        parse_timestamp(df[name]) if _is_string_column(df, name) else df[name]
    )


RETAIL = Feed(
    name="retail",
    table="invoice_lines",
    csv_cells=(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
    ),
    columns=(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "unit_price",
        "country",
    ),
    event_time=_timestamp_extractor("invoice_date"),
    text_columns=("stock_code", "description", "country"),
    error_kinds=tuple(ErrorKind),
)

HOUSEHOLD = Feed(
    name="household",
    table="power_readings",
    csv_cells=("date_text", "time_text", *MEASURES),
    columns=MEASURES,
    event_time=lambda df: parse_day_first_timestamp(df["date_text"], df["time_text"]),
)

COMPRESSOR = Feed(
    name="compressor",
    table="compressor_readings",
    csv_cells=("sample_index", "reading_time", *SIGNALS),
    columns=SIGNALS,
    event_time=_timestamp_extractor("reading_time"),
)

FEEDS = {feed.name: feed for feed in (RETAIL, HOUSEHOLD, COMPRESSOR)}

# Maps public dataset names to the feeds that share their schema.
ALIASES = {"onlineretail": "retail", "metropt3": "compressor"}


def get_feed(dataset: str) -> Feed:
    """Look up a feed by dataset name or alias."""
    feed = FEEDS.get(ALIASES.get(dataset, dataset))
    if feed is None:
        raise ValueError(f"unknown dataset {dataset!r}; choose from {', '.join(FEEDS)}")
    return feed
