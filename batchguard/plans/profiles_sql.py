"""DuckDB SQL equivalents of the exact profile queries."""

from batchguard.plans.shared_sql import (
    CELL_STATISTICS,
    COMPRESSOR_ROWS,
    DELIVERED_ROWS,
    HOUSEHOLD_ROWS,
    RETAIL_ROWS,
    with_batch_ids,
    finite_or_null,
    profile_query,
    text_scores,
    unpivot_query,
)
from batchguard.settings import BATCH_SIZES
from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD, RETAIL

# Maps (table, key column) to the columns to profile, grouped by role.
_ANY_TABLES = {
    ("orders", "o_orderkey"): {
        "numeric": ["o_custkey", "o_totalprice"],
        "text": ["o_orderstatus", "o_orderpriority"],
    },
    ("part", "p_partkey"): {
        "numeric": ["p_size", "p_retailprice"],
        "text": ["p_name", "p_brand", "p_type"],
    },
    ("embeddings", "vec_id"): {"numeric": ["label"], "other": ["embedding"]},
}


def _with_event_day(source_sql: str) -> str:
    return f"SELECT *, event_time::DATE AS event_day FROM ({source_sql}) WHERE event_time IS NOT NULL"


def _column_profile(table: str, key: str, role: str, column: str) -> str:
    numeric_expr = (
        finite_or_null(f"{column}::DOUBLE") if role == "numeric" else "NULL::DOUBLE"
    )
    text_expr = column if role == "text" else "NULL::VARCHAR"
    count_column = "cell" if role == "numeric" else column
    distinct_ratio_expr = (
        "NULL" if role == "other" else f"count(DISTINCT {count_column}) / count(*)"
    )
    return f"""
SELECT '{table}' AS table_name, batch_id, '{column}' AS column_name, '{role}' AS column_role,
       count(*) AS n_rows, count({count_column}) / count(*) AS completeness,
       {distinct_ratio_expr} AS distinct_ratio, {CELL_STATISTICS}, max(pcidx) AS pcidx
FROM ({with_batch_ids(f"SELECT *, {numeric_expr} AS cell FROM {table}", 1000, f"ORDER BY {key}")})
LEFT JOIN ({text_scores(f"SELECT {text_expr} FROM {table}")}) ON txt = {text_expr}
GROUP BY batch_id"""


PROFILE_RETAIL = profile_query(with_batch_ids(RETAIL_ROWS), "batch_id", RETAIL)

PROFILE_HOUSEHOLD = profile_query(with_batch_ids(HOUSEHOLD_ROWS), "batch_id", HOUSEHOLD)

PROFILE_COMPRESSOR = profile_query(
    with_batch_ids(COMPRESSOR_ROWS), "batch_id", COMPRESSOR
)

PROFILE_DELIVERIES = profile_query(DELIVERED_ROWS, "delivery_id", RETAIL)

PROFILE_DAYS = profile_query(_with_event_day(RETAIL_ROWS), "event_day", RETAIL)

PROFILE_PRODUCTS = profile_query(RETAIL_ROWS, "stock_code", RETAIL)

PROFILE_ALL_SIZES = " UNION ALL ".join(f"""
SELECT {size} AS batch_size, batch_id, column_name, count(*) AS n_rows,
       count(cell) / count(*) AS completeness, count(DISTINCT cell) / count(*) AS distinct_ratio,
       {CELL_STATISTICS}
{unpivot_query(with_batch_ids(HOUSEHOLD_ROWS, size), HOUSEHOLD.columns)}
GROUP BY batch_id, column_name""" for size in BATCH_SIZES)

PROFILE_ANY_TABLE = " UNION ALL ".join(
    _column_profile(table, key, role, column)
    for (table, key), columns_by_role in _ANY_TABLES.items()
    for role, columns in columns_by_role.items()
    for column in columns
)

UPDATE_HISTORY = profile_query(
    with_batch_ids(HOUSEHOLD_ROWS),
    "batch_id",
    HOUSEHOLD,
    also="""CASE WHEN max(row_position) < (SELECT count(*) // 2 FROM power_readings) THEN 1 ELSE 2
        END AS written_in_load,""",
)

RESTATE_DAILY_PROFILES = profile_query(
    _with_event_day(f"{RETAIL_ROWS} UNION ALL BY NAME {DELIVERED_ROWS}"),
    "event_day",
    RETAIL,
    also="""CASE count(delivery_id) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated'
        END AS merge_action,""",
)
