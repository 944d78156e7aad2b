"""Build a labelled test set from a table by corrupting some of its batches.

Corruption has three steps: select batches and error kinds (``plan_damage``), sample rows and cells
(``sample_cells``), and replace their values (``corrupt_batches``). Rows need a unique ``row_id``.
Random draws are keyed by batch or row, never by cell values, so the result is deterministic under
any partitioning. Row count, column names and types are preserved.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchguard.functions.arithmetic import ceil_fraction_of
from batchguard.functions.cells import quoted_col, quote_identifier
from batchguard.functions.draws import (
    keyed_hash,
    uniform_choice,
    uniform,
    uniform_index,
)
from batchguard.operators.cell_errors import (
    TARGET_ROLES,
    CellErrors,
    supports_placeholder,
)
from batchguard.operators.columns import columns_with_role
from batchguard.operators.shuffling import rank_randomly
from batchguard.settings import CorruptionSettings, ErrorKind

# Error kinds that sample a fixed number of eligible columns. Others sample any number, of any role.
FIXED_COLUMN_COUNTS = {
    ErrorKind.NUMERIC_SWAP: 2,
    ErrorKind.TEXT_SWAP: 2,
    ErrorKind.TYPOS: 1,
}


def validate_corruption(
    schema: StructType, columns: Sequence[str], settings: CorruptionSettings
) -> None:
    """Raise ``ValueError`` if a configured error kind cannot be applied to these columns."""
    if not columns:
        raise ValueError("there are no data columns to damage")
    for kind, role in TARGET_ROLES.items():
        n_required = FIXED_COLUMN_COUNTS.get(kind, 1)
        if (
            kind in settings.kinds
            and len(columns_with_role(schema, columns, role)) < n_required
        ):
            raise ValueError(
                f"error kind {kind} ({kind.label}) needs {n_required} {role} column(s)"
            )
    unsupported = [
        name for name in columns if not supports_placeholder(schema[name].dataType)
    ]
    if unsupported and ErrorKind.PLACEHOLDERS in settings.kinds:
        raise ValueError(f"no placeholder fits the type of {', '.join(unsupported)}")


def should_corrupt(settings: CorruptionSettings, key: str = "batch_id") -> Column:
    """Return a predicate that is true for batches selected for corruption."""
    return uniform(settings.seed, quoted_col(key), "damaged") < settings.probability


def plan_damage(
    batches_df: DataFrame, settings: CorruptionSettings, key: str = "batch_id"
) -> DataFrame:
    """Add ``ground_truth``, ``error_kind`` and ``n_corrupt`` from ``key`` and ``n_rows``."""
    batch_seed = (settings.seed, quoted_col(key))
    is_corrupted = should_corrupt(settings, key)
    kind = uniform_choice([int(kind) for kind in settings.kinds], *batch_seed, "kind")
    max_rows = ceil_fraction_of(F.col("n_rows"), settings.max_row_share)
    n_corrupt = uniform_index(max_rows, *batch_seed, "rows") + 1
    return batches_df.withColumns(
        {
            "ground_truth": is_corrupted.cast("int"),
            "error_kind": F.when(is_corrupted, kind),
            "n_corrupt": F.when(is_corrupted, n_corrupt).otherwise(0),
        }
    )


def sample_cells(
    df: DataFrame,
    columns: Sequence[str],
    settings: CorruptionSettings,
    key: str = "batch_id",
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the batch's corruption plan and each row's ``chosen_columns``, sorted alphabetically.

    The array is non-empty for exactly ``n_corrupt`` rows per batch. ``aggregates`` are extra
    batch-level aggregates to add.
    """
    validate_corruption(df.schema, columns, settings)
    ranked_df = rank_randomly(
        df, key, uniform(settings.seed, F.col("row_id"), "row"), aggregates or {}
    )
    sampled_columns = F.sort_array(_sample_columns(df.schema, columns, settings))
    chosen_columns = F.when(
        F.col("draw_rank") <= F.col("n_corrupt"), sampled_columns
    ).otherwise(F.array())
    return (
        plan_damage(ranked_df, settings, key)
        .withColumn("chosen_columns", chosen_columns)
        .drop("draw_rank")
    )


def corrupt_batches(
    df: DataFrame,
    columns: Sequence[str],
    settings: CorruptionSettings,
    key: str = "batch_id",
    keep_originals: bool = False,
) -> DataFrame:
    """Corrupt the sampled cells and add ``ground_truth``, ``error_kind`` and ``chosen_columns``.

    A batch keeps its label even if no value changes. With ``keep_originals``, each corrupted batch
    is returned alongside its original, and ``is_original`` distinguishes the two.
    """
    errors = CellErrors(df.schema, columns, settings)
    sampled_df = sample_cells(df, columns, settings, key, errors.moments)
    label_columns = ["ground_truth", "error_kind", "chosen_columns"]
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[df.schema[name].dataType].append(name)

    # Compute replacement values only for sampled rows, as one array per data type.
    is_sampled = F.size("chosen_columns") > 0
    replacement_arrays, column_updates = {}, {}
    for type_index, same_type_columns in enumerate(columns_by_type.values()):
        array_column = f"_new_{type_index}"
        replacement_arrays[array_column] = F.when(
            is_sampled, errors.new_values(same_type_columns)
        )
        for index, name in enumerate(same_type_columns):
            column_updates[name] = F.when(
                is_sampled, F.get(array_column, index)
            ).otherwise(quoted_col(name))
    prepared_df = sampled_df.withColumns(replacement_arrays)
    if keep_originals:
        prepared_df = _with_original_rows(prepared_df)
        label_columns.append("is_original")
    return prepared_df.withColumns(column_updates).select(
        *map(quote_identifier, df.columns), *label_columns
    )


def inject_errors(
    df: DataFrame,
    columns: Sequence[str],
    kind: int | str,
    key: str = "batch_id",
    seed: int = 1,
) -> DataFrame:
    """Corrupt every batch with a single error kind and add ``chosen_columns``."""
    corrupted_df = corrupt_batches(
        df, columns, CorruptionSettings([kind], probability=1.0, seed=seed), key
    )
    return corrupted_df.drop("ground_truth", "error_kind")


def _sample_columns(
    schema: StructType, columns: Sequence[str], settings: CorruptionSettings
) -> Column:
    """Sample without replacement from the columns eligible for the row's error kind."""
    row_seed = (settings.seed, F.col("row_id"))
    candidates = F.lit(list(columns))
    sample_size = uniform_index(len(columns), *row_seed, "columns").cast("int") + 1
    for kind in sorted(FIXED_COLUMN_COUNTS.keys() & settings.kinds):
        eligible = columns_with_role(schema, columns, TARGET_ROLES[kind])
        has_kind = F.col("error_kind") == kind.value
        candidates = F.when(has_kind, F.lit(eligible)).otherwise(candidates)
        sample_size = F.when(has_kind, FIXED_COLUMN_COUNTS[kind]).otherwise(sample_size)

    def with_sort_key(name: Column) -> Column:
        return F.struct(keyed_hash(*row_seed, name, "lot"), name.alias("name"))

    return F.slice(
        F.sort_array(F.transform(candidates, with_sort_key))["name"], 1, sample_size
    )


def _with_original_rows(sampled_df: DataFrame) -> DataFrame:
    original_flags = F.when(F.col("ground_truth") == 1, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    chosen_columns = F.when(F.col("is_original"), F.array()).otherwise(
        F.col("chosen_columns")
    )
    exploded_df = sampled_df.withColumn("is_original", F.explode(original_flags))
    return exploded_df.withColumn("chosen_columns", chosen_columns)
