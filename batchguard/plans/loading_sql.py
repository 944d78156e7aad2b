"""DuckDB SQL reference implementations of the loading and batching queries."""

from batchguard.plans.shared_sql import (
    COMPRESSOR_ROWS,
    HOUSEHOLD_ROWS,
    RETAIL_ROWS,
    with_batch_ids,
    csv_cells,
    parse_double,
    unpivot_query,
)
from batchguard.sources.feeds import FEEDS

_FEED_ROWS = {
    "retail": RETAIL_ROWS,
    "household": HOUSEHOLD_ROWS,
    "compressor": COMPRESSOR_ROWS,
}
_INVOICE_BATCHES = with_batch_ids("FROM invoice_lines")

LOAD_RETAIL = RETAIL_ROWS

LOAD_HOUSEHOLD = HOUSEHOLD_ROWS

LOAD_COMPRESSOR = COMPRESSOR_ROWS

MALFORMED_CELLS = " UNION ALL ".join(f"""
SELECT dataset, file_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_absent,
       count(*) FILTER (is_bad) AS n_malformed, min(line_no) FILTER (is_bad) AS first_bad_line
FROM (SELECT *, cell IS NOT NULL AND {parse_double("cell")} IS NULL AS is_bad
      {unpivot_query(csv_cells(feed), feed.numeric_columns)})
GROUP BY ALL""" for feed in FEEDS.values())

LOAD_BATCHES = " UNION ALL ".join(
    f"""
SELECT '{dataset}' AS dataset, batch_id, count(*) AS n_rows, min(row_id) AS first_row_id,
       max(row_id) AS last_row_id, min(event_time) AS min_time, max(event_time) AS max_time
FROM ({with_batch_ids(rows, 1000)}) GROUP BY batch_id"""
    for dataset, rows in _FEED_ROWS.items()
)

ASSIGN_BATCHES = with_batch_ids("SELECT row_id FROM invoice_lines")

FIRST_BATCHES = f"""
SELECT row_id, batch_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       country
FROM ({_INVOICE_BATCHES}) WHERE batch_id < 200"""

ASSIGN_BATCHES_BY_TIME = with_batch_ids(
    "SELECT row_id, reading_time FROM compressor_readings",
    size=1000,
    window="ORDER BY reading_time NULLS LAST, row_id",
)

ASSIGN_BATCHES_PER_PRODUCT = with_batch_ids(
    "SELECT row_id, stock_code FROM invoice_lines",
    window="PARTITION BY stock_code ORDER BY row_id",
)

BATCH_SPAN = f"""
SELECT batch_id, count(*) AS n_rows,
       arg_min_null(invoice_date, row_id) AS first_time,
       arg_max_null(invoice_date, row_id) AS last_time,
       (epoch_us(last_time) - epoch_us(first_time)) // 1000000 AS batch_time
FROM ({_INVOICE_BATCHES}) GROUP BY batch_id"""

LATE_ROWS_PER_BATCH = f"""
SELECT batch_id, count(*) AS n_rows, newest_before, count(*) FILTER (delay > 0) AS n_late,
       max(delay // 1000000) FILTER (delay > 0) AS max_late_seconds,
       count(*) - count(invoice_date) AS n_untimed
FROM (SELECT *, max(invoice_date) OVER earlier_batches AS newest_before,
             epoch_us(newest_before) - epoch_us(invoice_date) AS delay
      FROM ({_INVOICE_BATCHES})
      WINDOW earlier_batches AS (
          ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY batch_id, newest_before"""
