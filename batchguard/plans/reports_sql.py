"""DuckDB SQL equivalents of the exact report queries."""

from batchguard.plans.shared_sql import format_columns, finite_or_null
from batchguard.settings import BATCH_SIZES


def _results_query(prefix: str = "") -> str:
    file_pattern = rf"^{prefix}results_([^_]+)_([1-9][0-9]{{0,8}})\.csv$"
    return f"""
SELECT regexp_extract(file_name, '{file_pattern}', 1) AS dataset,
       TRY_CAST(regexp_extract(file_name, '{file_pattern}', 2) AS INT) AS batch_size,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS step,
       ground_truth, predictions, train_time, test_time, total_time, batch_time
FROM run_logs WHERE regexp_full_match(file_name, '{file_pattern}')"""


def _rounded_ratio(numerator: str, denominator: str) -> str:
    # Divide exact integers only once so floating-point error cannot create a false rounding tie.
    return f"round_even(100 * ({numerator}) / nullif({denominator}, 0), 0) / 100"


RESULTS = _results_query()

OUTCOME_COUNTS = """
    count(*) FILTER (ground_truth = 0 AND predictions = 0) AS tn,
    count(*) FILTER (ground_truth = 0 AND predictions = 1) AS fp,
    count(*) FILTER (ground_truth = 1 AND predictions = 0) AS fn,
    count(*) FILTER (ground_truth = 1 AND predictions = 1) AS tp"""

UNROUNDED_ROC = "(tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc"

_LATENCIES = ", ".join(
    f"{aggregate}({finite_or_null(phase)}) AS {aggregate[:3]}_{phase}"
    for aggregate in ("avg", "stddev_samp", "min", "max")
    for phase in ("train_time", "test_time")
)

RUN_SUMMARIES = f"""
SELECT dataset, batch_size,
       {_rounded_ratio("tp * (tn + fp) + tn * (tp + fn)", "2 * (tn + fp) * (tp + fn)")} AS roc,
       {format_columns(_rounded_ratio("{0}", "tn + fp + fn + tp") + " AS {0}", ["tn", "fp", "fn", "tp"])},
       COLUMNS('_time$')
FROM (SELECT dataset, batch_size, {OUTCOME_COUNTS}, {_LATENCIES} FROM ({RESULTS}) GROUP BY ALL)"""

WRITE_RESULTS = f"""
WITH reruns AS ({_results_query("rerun/")})
FROM reruns UNION ALL FROM ({RESULTS}) ANTI JOIN reruns USING (dataset, batch_size)"""

QUALITY_REPORT = f"""
SELECT dataset, batch_size,
       row_number() OVER (PARTITION BY dataset ORDER BY batch_size)::INT AS report_line,
       roc, tn, fp, fn, tp
FROM ({RUN_SUMMARIES})"""

CONFUSION_COUNTS = " UNION ALL ".join(
    f"""
SELECT dataset, batch_size, {actual} AS actual, {predicted} AS predicted,
       count(*) FILTER (ground_truth = {actual} AND predictions = {predicted}) AS n_steps
FROM ({RESULTS}) GROUP BY dataset, batch_size"""
    for actual in (0, 1)
    for predicted in (0, 1)
)

LATENCY_VS_SPAN = f"""
SELECT dataset, batch_size, step, {finite_or_null("total_time")} AS total_time, batch_time,
       {finite_or_null("total_time")} <= batch_time AS keeps_up
FROM ({RESULTS})"""

BEST_BATCH_SIZE = f"""
SELECT dataset, count(*) OVER (PARTITION BY dataset) AS n_runs, batch_size, roc, keep_up_share
FROM ({RUN_SUMMARIES})
JOIN (SELECT dataset, batch_size, avg(keeps_up::INT) AS keep_up_share
      FROM ({LATENCY_VS_SPAN}) GROUP BY ALL) USING (dataset, batch_size)
WHERE roc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY roc DESC, batch_size) = 1"""

LEARNING_CURVE = f"""
SELECT batch_size, step // 10 * 10 AS first_step, count(DISTINCT dataset) AS n_runs,
       {OUTCOME_COUNTS}, {UNROUNDED_ROC}
FROM ({RESULTS}) WHERE ground_truth IN (0, 1) AND predictions IN (0, 1)
GROUP BY batch_size, first_step"""

LATENCY_SERIES = " UNION ALL ".join(f"""
SELECT dataset, batch_size, step, '{phase}' AS phase, {finite_or_null(f"{phase}_time")} AS duration
FROM ({RESULTS})""" for phase in ("train", "test"))

LATENCY_BY_BATCH_SIZE = f"""
SELECT dataset, step,
       {format_columns("max(total_time) FILTER (batch_size = {0}) AS total_time_{0}", BATCH_SIZES)}
FROM ({LATENCY_VS_SPAN}) WHERE batch_size IN {BATCH_SIZES} GROUP BY ALL"""

LATENCY_GROWTH = f"""
SELECT dataset, batch_size, count(taken) AS n_points,
       CASE WHEN n_points > 1 THEN regr_slope(taken, step) END AS slope,
       CASE WHEN n_points > 1 THEN regr_intercept(taken, step) END AS intercept
FROM (SELECT *, {finite_or_null("train_time")} AS taken FROM ({RESULTS})) GROUP BY dataset, batch_size"""
