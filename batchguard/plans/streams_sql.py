"""DuckDB SQL for the expected final output of the deterministic streaming jobs."""

from batchguard.plans.profiles_sql import PROFILE_DELIVERIES
from batchguard.plans.reports_sql import OUTCOME_COUNTS, RESULTS, UNROUNDED_ROC
from batchguard.plans.shared_sql import (
    CELL_STATISTICS,
    COMPRESSOR_ROWS,
    with_batch_ids,
    finite_or_null,
    unpivot_query,
)
from batchguard.sources.feeds import COMPRESSOR

STREAM_BATCHES = f"""
SELECT unit_id, batch_id, count(*) AS n_rows, count(*) = 100 AS is_full,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       (epoch_us(arg_max_null(event_time, row_id)) - epoch_us(arg_min_null(event_time, row_id)))
           // 1000000 AS batch_time
FROM ({with_batch_ids(COMPRESSOR_ROWS, window="PARTITION BY unit_id ORDER BY row_id")})
GROUP BY unit_id, batch_id"""

STREAM_DELIVERY_PROFILES = PROFILE_DELIVERIES

STREAM_HOURLY_PROFILES = f"""
SELECT unit_id, date_trunc('hour', event_time) AS hour_start, column_name, count(*) AS n_rows,
       count(cell) / count(*) AS completeness, {CELL_STATISTICS}
{unpivot_query(COMPRESSOR_ROWS, COMPRESSOR.columns)}
WHERE event_time IS NOT NULL GROUP BY ALL"""

STREAM_RUN_QUALITY = f"""
SELECT dataset, batch_size, count(*) AS n_steps, {OUTCOME_COUNTS}, {UNROUNDED_ROC},
       max({finite_or_null("total_time")}) AS max_total_time
FROM ({RESULTS}) GROUP BY dataset, batch_size"""
