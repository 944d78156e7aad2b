"""DuckDB SQL fragments shared by multiple queries."""

from collections.abc import Sequence

from batchguard.sources.feeds import COMPRESSOR, HOUSEHOLD, Feed


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_double(expr: str) -> str:
    """Build an expression that parses a decimal string as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = finite_or_null(f"TRY_CAST(trim({expr}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {cast_expr} END"


def format_columns(template: str, columns: Sequence[str]) -> str:
    """Substitute each column for ``{0}`` in the template and join the results with commas."""
    return ", ".join(template.format(column) for column in columns)


DAY_FIRST_TIME = """CASE
    WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
     AND regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN try_strptime(date_text || ' ' || time_text, '%d/%m/%Y %H:%M:%S') END"""

RETAIL_COLUMNS = f"""{parse_double("invoice_no")} AS invoice_no, stock_code, description,
    {finite_or_null("quantity")} AS quantity, {finite_or_null("unit_price")} AS unit_price, country,
    invoice_date AS event_time"""

RETAIL_ROWS = f"SELECT row_id, {RETAIL_COLUMNS} FROM invoice_lines"

DELIVERED_ROWS = (
    f"SELECT DISTINCT row_id, delivery_id, {RETAIL_COLUMNS} FROM incoming_lines"
)

HOUSEHOLD_ROWS = f"""
SELECT row_id, {format_columns(finite_or_null("{0}") + " AS {0}", HOUSEHOLD.columns)}, {DAY_FIRST_TIME} AS event_time
FROM power_readings"""

COMPRESSOR_ROWS = f"""
SELECT row_id, unit_id, {format_columns(finite_or_null("{0}") + " AS {0}", COMPRESSOR.columns)},
       reading_time AS event_time
FROM compressor_readings"""


def with_batch_ids(
    source_sql: str, size: int = 100, window: str = "ORDER BY row_id"
) -> str:
    """Build a query that adds ``row_position`` and ``batch_id`` to the source rows."""
    return f"""
SELECT *, row_position // {size} AS batch_id
FROM (SELECT *, row_number() OVER ({window}) - 1 AS row_position FROM ({source_sql}))"""


def trigram_counts(source_sql: str) -> str:
    """Build a query for the count ``n`` of each trigram ``x, y, z`` in ``txt``, per ``id``."""
    return f"""
SELECT id, x, y, z, count(*) AS n
FROM (SELECT id, x, lead(x) OVER along AS y, lead(x, 2) OVER along AS z
      FROM (SELECT id, unnest(letters) AS x, generate_subscripts(letters, 1) AS place
            FROM (SELECT id, string_split(txt, '') AS letters FROM ({source_sql})))
      WINDOW along AS (PARTITION BY id ORDER BY place))
WHERE z IS NOT NULL GROUP BY ALL"""


def trigram_indexes(counts_table: str) -> str:
    """Build a query for each trigram's peculiarity index ``i`` from trigram counts per ``id``."""
    return f"""
WITH bigrams AS (
    SELECT id, pair, sum(n) AS n
    FROM (SELECT id, unnest([x || y, y || z]) AS pair, n FROM {counts_table}) GROUP BY ALL)
SELECT t.id, x, y, z, (ln(head.n) + ln(tail.n)) / 2 - ln(t.n) AS i
FROM {counts_table} t
JOIN bigrams head ON head.id = t.id AND head.pair = x || y
JOIN bigrams tail ON tail.id = t.id AND tail.pair = y || z"""


def text_scores(source_sql: str) -> str:
    """Build a query for the ``n_trigrams`` and ``pcidx`` of each distinct string ``txt``.

    ``source_sql`` must select a single column.
    """
    return f"""
WITH texts AS MATERIALIZED (
    SELECT txt, row_number() OVER () AS id
    FROM (SELECT DISTINCT txt FROM ({source_sql}) given(txt) WHERE txt IS NOT NULL)),
counts AS MATERIALIZED ({trigram_counts("FROM texts")}),
scores AS (
    SELECT id, count(*) AS k, sqrt(sum(i * i) / (count(*) + 0.000001)) AS score
    FROM ({trigram_indexes("counts")}) GROUP BY id)
SELECT txt, coalesce(k, 0) AS n_trigrams, coalesce(score, 0) AS pcidx
FROM texts LEFT JOIN scores USING (id)"""


def profile_query(source_sql: str, key: str, feed: Feed, also: str = "") -> str:
    """Build a query that groups by ``key`` and profiles the feed's other data columns.

    ``also`` holds extra select expressions and must end with a comma if provided.
    """
    features, joins = [], []
    for name in (name for name in feed.columns if name != key):
        features.append(f"count({name}) / count(*) AS {name}_completeness")
        features.append(
            f"count(DISTINCT {name}) / count(*) AS {name}_approx_distinct_count"
        )
        if name in feed.text_columns:
            features.append(f"max(of_{name}.pcidx) AS {name}_pcidx")
            scores_sql = text_scores(f"SELECT {name} FROM profiled_rows")
            joins.append(
                f"LEFT JOIN ({scores_sql}) of_{name} ON of_{name}.txt = {name}"
            )
        else:
            features.append(f"max({name}) AS {name}_max, avg({name}) AS {name}_mean")
            features.append(
                f"min({name}) AS {name}_min, stddev_samp({name}) AS {name}_stddev"
            )
    return f"""
WITH profiled_rows AS MATERIALIZED ({source_sql})
SELECT {key}, {also} count(*) AS n_rows, {", ".join(features)}
FROM profiled_rows {" ".join(joins)} GROUP BY {key}"""


def unpivot_query(
    source_sql: str, columns: Sequence[str], variable_column: str = "column_name"
) -> str:
    """Build a query that unpivots ``columns`` into one row each, with the value in ``cell``."""
    return f"FROM ({source_sql}) UNPIVOT INCLUDE NULLS (cell FOR {variable_column} IN ({', '.join(columns)}))"


CELL_STATISTICS = """max(cell) AS max_value, avg(cell) AS mean_value, min(cell) AS min_value,
    stddev_samp(cell) AS stddev_value"""


def csv_cells(feed: Feed) -> str:
    """Build a query for a feed's unquoted CSV fields, skipping header and blank lines."""
    field_exprs = (
        f"nullif(cells[{index}], '') AS {name}"
        for index, name in enumerate(feed.csv_cells, 1)
    )
    return f"""
SELECT dataset, file_name, line_no, {", ".join(field_exprs)}
FROM (SELECT *, [CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END
                 FOR c IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
          AS cells
      FROM csv_lines
      WHERE dataset = '{feed.name}' AND line_no <> 1 AND trim(line_text, ' ') <> '')"""
