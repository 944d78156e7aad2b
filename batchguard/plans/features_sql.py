"""DuckDB SQL reference implementations of the feature and scaling queries."""

from batchguard.plans.profiles_sql import (
    PROFILE_COMPRESSOR,
    PROFILE_DELIVERIES,
    PROFILE_HOUSEHOLD,
    PROFILE_RETAIL,
)
from batchguard.plans.shared_sql import format_columns, unpivot_query
from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD, RETAIL, Feed

_SCALED_VALUE_SQL = "CASE WHEN hi - lo <= 1e-9 THEN 0.5 ELSE (raw_value - lo) / (hi - lo) END AS scaled_value"


def _feature_values(profiles_sql: str, feed: Feed) -> str:
    unpivot_sql = unpivot_query(profiles_sql, feed.features, "feature")
    return f"SELECT *, coalesce(cell, 0) AS raw_value {unpivot_sql}"


def _with_history_bounds(profiles_sql: str, feed: Feed, reach: str = "199") -> str:
    return f"""
SELECT *, min(raw_value) OVER history AS lo, max(raw_value) OVER history AS hi
FROM ({_feature_values(profiles_sql, feed)})
WINDOW history AS (
    PARTITION BY feature ORDER BY batch_id ROWS BETWEEN {reach} PRECEDING AND 1 PRECEDING)
QUALIFY batch_id >= 11"""


ASSEMBLE_FEATURES = f"""
SELECT batch_id, [{format_columns("coalesce({0}, 0)", RETAIL.features)}] AS features,
       list_sum([{format_columns("({0} IS NULL)::INT", RETAIL.features)}])::INT AS n_filled
FROM ({PROFILE_RETAIL})"""

FIT_MINMAX = f"""
SELECT feature, min(raw_value) AS lo, max(raw_value) AS hi, hi - lo <= 1e-9 AS is_constant,
       count(*) AS n_history
FROM ({_feature_values(PROFILE_RETAIL, RETAIL)}) GROUP BY feature"""

APPLY_MINMAX = f"""
SELECT delivery_id, feature, raw_value, {_SCALED_VALUE_SQL}
FROM ({_feature_values(PROFILE_DELIVERIES, RETAIL)}) LEFT JOIN ({FIT_MINMAX}) USING (feature)"""

WALK_FORWARD_SCALING = f"""
SELECT batch_id, feature, lo, hi, {_SCALED_VALUE_SQL}
FROM ({_with_history_bounds(PROFILE_HOUSEHOLD, HOUSEHOLD, reach="UNBOUNDED")})"""

CHANGED_CONSTANT_FEATURES = f"""
SELECT batch_id, feature, lo AS history_value, raw_value AS new_value
FROM ({_with_history_bounds(PROFILE_COMPRESSOR, COMPRESSOR)})
WHERE hi - lo <= 1e-9 AND abs(raw_value - lo) > 1e-6"""

OUT_OF_RANGE_FEATURES = f"""
SELECT batch_id,
       row_number() OVER (PARTITION BY batch_id ORDER BY round(excess, 6) DESC, feature)::INT
           AS place,
       feature, raw_value, lo, hi, excess
FROM (SELECT *, greatest(raw_value - hi, lo - raw_value) / (hi - lo) AS excess
      FROM ({_with_history_bounds(PROFILE_HOUSEHOLD, HOUSEHOLD)}) WHERE hi - lo > 1e-9)
WHERE excess > 1e-6
QUALIFY place <= 3"""
