"""Walk-forward validation: score each batch with a forest refitted on the preceding batches.

The input has one row per batch, with its ``position`` in the sequence (zero-based, contiguous) and
its profile in the ``features`` vector. Steps are independent: consecutive batches are grouped into
blocks, each block receives the profiles its history windows need, and blocks run in parallel.

Histories too large for a single task use distributed training. Both paths draw the same samples
and splits, so they produce the same predictions.
"""

import math
import time
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from batchguard.functions.features import feature_vector
from batchguard.functions.refits import RefitResult, refit_and_score
from batchguard.functions.trees import to_feature_matrix
from batchguard.operators.detector import is_outlier
from batchguard.operators.forest_growth import grow_forest
from batchguard.operators.forest_scoring import ForestScorer
from batchguard.operators.joins import join_group_stats
from batchguard.operators.thresholds import fit_thresholds
from batchguard.runtime import materialize, task_slots
from batchguard.settings import ScoringVariants, ForestSettings, HistoryWindow

# Maximum history length for fitting forests within a single task.
MAX_HISTORY = 50_000
MAX_STEPS_PER_BLOCK = 8_192

# Maximum number of steps fitted together, provided their combined history fits in MAX_HISTORY.
STEPS_PER_RUN = 48

# Steps with longer histories use distributed training, in waves of this many total history rows.
HISTORY_ROWS_PER_WAVE = 20_000_000

OTHER_OUTCOMES = ("other_scores", "other_thresholds")

_OUTCOMES = pa.schema(
    {
        name: pa.list_(pa.float64()) if name in OTHER_OUTCOMES else pa.float64()
        for name in RefitResult._fields
    }
)


def validate_walk_forward(
    vectors: DataFrame,
    history: HistoryWindow = HistoryWindow(),
    settings: ForestSettings = ForestSettings(),
    start: int = 0,
    alternatives: ScoringVariants | None = None,
) -> DataFrame:
    """Return the batches from position ``start`` onward with their validation results.

    Adds ``n_history``, ``outlier_score``, ``threshold``, ``prediction`` and the measured
    ``train_time``, ``test_time`` and ``total_time``; all but ``n_history`` are null during warm-up.
    With ``alternatives``, the same forests also produce ``other_scores`` and ``other_thresholds``.
    The input is read twice and may contain three optional columns:

    * ``tested_features``: scored instead of ``features``, which is still used for training.
    * ``admitted``: if false, the batch is excluded from every history window.
    * ``profile_time``: split evenly between train and test time, since both use the profile.
    """
    variants = alternatives or ScoringVariants()
    max_position = vectors.agg(F.max("position")).first()[0] or 0
    lookback = (
        max_position if history.limit is None else min(history.limit, max_position)
    )
    last_block_step = max_position if lookback <= MAX_HISTORY else MAX_HISTORY
    block_results = _validate_in_blocks(
        vectors, range(start, last_block_step + 1), history, settings, variants
    )
    distributed_steps = range(max(start, last_block_step + 1), max_position + 1)
    distributed_results = _validate_long_histories(
        vectors, distributed_steps, history, settings, variants
    )
    results = reduce(DataFrame.unionByName, distributed_results, block_results)
    if alternatives is None:
        results = results.drop(*OTHER_OUTCOMES)
    half_profile_time = (
        F.col("profile_time") / 2 if "profile_time" in vectors.columns else 0.0
    )
    train_time = F.col("train_time") + half_profile_time
    test_time = F.col("test_time") + half_profile_time
    return results.withColumns(
        {
            "train_time": train_time,
            "test_time": test_time,
            "total_time": train_time + test_time,
            "prediction": is_outlier().cast("int"),
        }
    )


def validate_with_accepted_history(
    vectors: DataFrame,
    history: HistoryWindow = HistoryWindow(limit=None),
    settings: ForestSettings = ForestSettings(),
    start: int = 0,
) -> DataFrame:
    """Run ``validate_walk_forward``, excluding flagged batches from later history windows.

    Each result depends on the earlier ones, so this uses fixed-point iteration: all batches are
    validated in parallel with an estimate of ``admitted``, and the predictions become the next
    estimate. Results are final up to and including the first mismatch, and the rest usually
    converge within a few iterations.
    """
    initial_admitted = (
        F.col("admitted") if "admitted" in vectors.columns else F.lit(None)
    )
    estimate = vectors.withColumn("admitted", F.coalesce(initial_admitted, F.lit(True)))
    position = F.col("position")
    is_accepted = ~F.col("prediction").eqNullSafe(1)
    input_columns = estimate.columns
    first_pending = start
    while True:
        is_pending = position >= first_pending
        validated = validate_walk_forward(
            estimate.select(input_columns), history, settings, first_pending
        )
        finalized = estimate.where(~is_pending).coalesce(
            task_slots(vectors.sparkSession)
        )
        results = materialize(
            finalized.unionByName(validated, allowMissingColumns=True)
        )
        mismatches = results.where(is_pending & (F.col("admitted") != is_accepted))
        (first_mismatch,) = mismatches.agg(F.min(position)).first()
        estimate = results.withColumn(
            "admitted", F.when(is_pending, is_accepted).otherwise(F.col("admitted"))
        )
        if first_mismatch is None:
            return estimate.where(position >= start)
        first_pending = first_mismatch + 1


def validate_latest_batches(
    profiles: DataFrame,
    features: Sequence[str],
    group: str,
    warm_up: int = HistoryWindow.warm_up,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Validate each group's latest batch with a model fitted on all of that group's prior batches.

    ``batch_id`` must start at 0 in each group. The input is read multiple times.
    """
    latest_ids = profiles.groupBy(group).agg(F.max("batch_id").alias("_newest"))
    position = F.col("position")
    has_long_history = F.col("_newest") > MAX_HISTORY
    vectors = join_group_stats(profiles, latest_ids, [group], "_newest").select(
        group,
        "_newest",
        F.col("batch_id").alias("position"),
        feature_vector(features).alias("features"),
    )
    history = HistoryWindow(warm_up, limit=None)

    def validate_group(batches: pa.Table) -> pa.Table:
        return _validate_from_position(batches, len(batches) - 1, history, settings)

    small_groups = vectors.where(~has_long_history)
    large_groups = vectors.where(has_long_history)
    results = small_groups.groupBy(group).applyInArrow(
        validate_group, _verdict_schema(small_groups)
    )
    if not large_groups.isEmpty():
        is_history = position < F.col("_newest")
        training = large_groups.where(is_history)
        tested = large_groups.where(~is_history)
        results = results.unionByName(
            _validate_distributed(training, tested, group, history, settings)
        )
    return results.select(
        group,
        position.alias("batch_id"),
        F.col("n_history").cast("long"),
        "outlier_score",
        "threshold",
        is_outlier().cast("int").alias("prediction"),
    )


def _validate_in_blocks(
    vectors: DataFrame,
    steps: range,
    history: HistoryWindow,
    settings: ForestSettings,
    variants: ScoringVariants,
) -> DataFrame:
    """Validate steps whose history windows fit in a single task."""
    lookback = history.limit or steps.stop
    n_steps = max(1, len(steps))
    block_size = _block_size(n_steps, task_slots(vectors.sparkSession))
    n_blocks = math.ceil(n_steps / block_size)

    # Replicate each batch to its own block and to later blocks whose history windows include it.
    step = F.col("position") - steps.start
    first_block = F.floor(F.greatest(step, F.lit(0)) / block_size)
    last_block = F.least(F.floor((step + lookback) / block_size), F.lit(n_blocks - 1))

    def validate_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        start_position = steps.start + key[0].as_py() * block_size
        return _validate_from_position(
            block.drop_columns("_block"), start_position, history, settings, variants
        )

    return (
        vectors.where(F.col("position").between(steps.start - lookback, steps.stop - 1))
        .withColumn(
            "_block", F.explode(F.sequence(first_block, last_block).cast("array<int>"))
        )
        .repartitionById(n_blocks, "_block")
        .groupBy("_block")
        .applyInArrow(validate_block, _verdict_schema(vectors))
    )


def _validate_long_histories(
    vectors: DataFrame,
    steps: range,
    history: HistoryWindow,
    settings: ForestSettings,
    variants: ScoringVariants,
) -> Iterator[DataFrame]:
    """Yield validation results for steps with long histories, one wave of steps at a time."""
    position = F.col("position")
    lookback = history.limit or steps.stop
    admitted = vectors.where("admitted") if "admitted" in vectors.columns else vectors
    wave_size = max(1, HISTORY_ROWS_PER_WAVE // lookback)
    for first_step in steps[::wave_size]:
        last_step = min(first_step + wave_size, steps.stop) - 1
        step_bounds = F.greatest(position + 1, F.lit(first_step)), F.least(
            position + lookback, F.lit(last_step)
        )
        training = admitted.where(
            position.between(first_step - lookback, last_step - 1)
        )
        training = training.select(
            "position", "features", F.explode(F.sequence(*step_bounds)).alias("_step")
        )
        tested = vectors.where(position.between(first_step, last_step)).withColumn(
            "_step", position
        )
        yield _validate_distributed(
            training, tested, "_step", history, settings, variants
        ).drop("_step")


def _validate_distributed(
    training: DataFrame,
    tested: DataFrame,
    model_key: str,
    history: HistoryWindow,
    settings: ForestSettings,
    variants: ScoringVariants = ScoringVariants(),
) -> DataFrame:
    """Fit a forest per ``model_key`` on its training batches and validate its single test batch.

    The forests share the whole cluster, so timings are the elapsed time averaged over the models.
    """
    train_start = time.perf_counter()
    training = training.withColumn("_slot", _sampling_slots(F.col("position"), history))
    nodes = materialize(
        grow_forest(training, "position", settings, [model_key], slot_column="_slot")
    )
    scorer = ForestScorer(nodes, [model_key])
    train_scores = materialize(
        scorer.score(training).select(model_key, "outlier_score")
    )
    contaminations = [settings.contamination, *variants.contaminations]
    thresholds_agg = _collect_in_key_order(
        "threshold", "contamination", contaminations
    ).alias("_thresholds")
    thresholds = materialize(
        fit_thresholds(train_scores, contaminations, [model_key])
        .groupBy(model_key)
        .agg(thresholds_agg)
    )
    train_end = time.perf_counter()
    vector_columns = [_test_features_column(tested.columns), *variants.vectors]
    test_vectors = tested.select(
        model_key, F.posexplode(F.array(*vector_columns)).alias("_version", "features")
    )
    scores_agg = _collect_in_key_order(
        "outlier_score", "_version", range(len(vector_columns))
    ).alias("_scores")
    test_scores = materialize(
        scorer.score(test_vectors).groupBy(model_key).agg(scores_agg)
    )
    n_models = max(1, test_scores.count())
    result = RefitResult(
        F.get("_scores", 0),
        F.get("_thresholds", 0),
        train_time=(train_end - train_start) / n_models,
        test_time=(time.perf_counter() - train_end) / n_models,
        other_scores=F.slice("_scores", 2, len(variants.vectors)),
        other_thresholds=F.slice("_thresholds", 2, len(variants.contaminations)),
    )
    n_history = F.zeroifnull("count").cast("int")
    has_min_history = n_history >= history.warm_up
    return (
        tested.join(test_scores, model_key)
        .join(train_scores.groupBy(model_key).count(), model_key, "left")
        .join(thresholds, model_key, "left")
        .select(
            *tested.columns,
            n_history.alias("n_history"),
            *(
                F.when(has_min_history, value).alias(name)
                for name, value in result._asdict().items()
            ),
        )
    )


def _collect_in_key_order(value: str, key: str, keys: Sequence[float]) -> Column:
    """Aggregate ``value`` into an array with one element per key, in the order of ``keys``."""
    return F.array(
        *(F.max(F.when(F.col(key) == key_value, F.col(value))) for key_value in keys)
    )


def _sampling_slots(positions, history: HistoryWindow):
    """Return the slots that determine which trees sample each batch.

    In a sliding window, a new batch reuses the slot of the batch it evicts.
    """
    return positions if history.limit is None else positions % history.limit


def _test_features_column(columns: Sequence[str]) -> str:
    return "tested_features" if "tested_features" in columns else "features"


def _block_size(n_steps: int, slots: int) -> int:
    """Return the steps per block that balance the load across cores in the fewest task waves."""
    n_waves = math.ceil(n_steps / (slots * MAX_STEPS_PER_BLOCK))
    return math.ceil(n_steps / (slots * n_waves))


def _verdict_schema(vectors: DataFrame) -> StructType:
    result_fields = from_arrow_schema(_OUTCOMES)
    return StructType(
        [*vectors.schema, StructField("n_history", IntegerType()), *result_fields]
    )


def _validate_from_position(
    batches: pa.Table,
    start_position: int,
    history: HistoryWindow,
    settings: ForestSettings,
    variants: ScoringVariants = ScoringVariants(),
) -> pa.Table:
    """Validate batches from ``start_position`` onward, using earlier ones only for training."""
    batches = batches.sort_by("position")
    training = (
        batches.filter(batches["admitted"])
        if "admitted" in batches.schema.names
        else batches
    )
    tested = batches.filter(batches["position"].to_numpy() >= start_position)
    vector_columns = [
        tested[name]
        for name in (_test_features_column(tested.schema.names), *variants.vectors)
    ]

    positions = training["position"].to_numpy()
    steps = tested["position"].to_numpy()
    window_starts = positions.searchsorted(steps - (history.limit or steps))
    window_ends = positions.searchsorted(steps)
    has_min_history = window_ends - window_starts >= history.warm_up
    run_length = max(
        1,
        min(STEPS_PER_RUN, MAX_HISTORY // (window_ends - window_starts).max(initial=1)),
    )
    refit_results = []
    for run in map(list, batched(np.flatnonzero(has_min_history), run_length)):
        low, high = window_starts[run[0]], window_ends[run[-1]]
        refit_results += refit_and_score(
            points=to_feature_matrix(training["features"][low:high]),
            ids=positions[low:high],
            slots=_sampling_slots(positions[low:high], history),
            histories=[
                slice(window_starts[step] - low, window_ends[step] - low)
                for step in run
            ],
            tested=np.stack(
                [to_feature_matrix(column.take(run)) for column in vector_columns],
                axis=1,
            ),
            settings=settings,
            other_contaminations=variants.contaminations,
        )
    results = tested.append_column(
        "n_history", pa.array(window_ends - window_starts, pa.int32())
    )
    result_indices = pa.array(has_min_history.cumsum() - 1, mask=~has_min_history)
    for field, values in zip(
        _OUTCOMES, pa.array(refit_results, pa.struct(_OUTCOMES)).flatten()
    ):
        results = results.append_column(field, values.take(result_indices))
    return results
