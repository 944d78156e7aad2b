"""DuckDB SQL reference implementations of the peculiarity queries."""

from batchguard.plans.shared_sql import (
    DELIVERED_ROWS,
    RETAIL_ROWS,
    with_batch_ids,
    text_scores,
    trigram_counts,
    trigram_indexes,
    unpivot_query,
)
from batchguard.sources.feeds import RETAIL

VALUE_PECULIARITY = f"""
SELECT row_id, pcidx
FROM invoice_lines
LEFT JOIN ({text_scores("SELECT description FROM invoice_lines")}) ON txt = description"""

LONG_TEXT_PECULIARITY = f"""
SELECT doc_id, n_trigrams, pcidx
FROM documents LEFT JOIN ({text_scores("SELECT text FROM documents")}) ON txt = text"""

BATCH_PECULIARITY = f"""
WITH cells AS ({unpivot_query(with_batch_ids(RETAIL_ROWS, 1000), RETAIL.text_columns)})
SELECT batch_id, column_name, count(cell) AS n_values, max(score) AS pcidx,
       min(row_id) FILTER (score >= highest - 1e-9) AS worst_row_id
FROM (SELECT cells.*, pcidx AS score,
             max(pcidx) OVER (PARTITION BY batch_id, column_name) AS highest
      FROM cells LEFT JOIN ({text_scores("SELECT cell FROM cells")}) ON txt = cell)
GROUP BY ALL"""

POOLED_PECULIARITY = f"""
WITH lines AS MATERIALIZED ({with_batch_ids("SELECT row_id, description FROM invoice_lines", 1000)}),
own AS MATERIALIZED (
    SELECT row_id, batch_id AS id, x, y, z, n
    FROM ({trigram_counts("SELECT row_id AS id, description AS txt FROM lines")}) counted
    JOIN lines ON row_id = counted.id),
pooled AS MATERIALIZED (SELECT id, x, y, z, sum(n) AS n FROM own GROUP BY ALL),
scores AS (
    SELECT row_id, sqrt(sum(i * i) / (count(*) + 0.000001)) AS score
    FROM own JOIN ({trigram_indexes("pooled")}) USING (id, x, y, z) GROUP BY row_id)
SELECT row_id, batch_id, CASE WHEN description IS NOT NULL THEN coalesce(score, 0) END AS pcidx
FROM lines LEFT JOIN scores USING (row_id)"""

MOST_PECULIAR_VALUES = f"""
WITH cells AS ({unpivot_query(DELIVERED_ROWS, RETAIL.text_columns)})
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY round(pcidx, 6) DESC, txt)::INT
           AS place,
       txt AS text_value, pcidx, count(*) AS n_rows, count(DISTINCT delivery_id) AS n_deliveries
FROM cells JOIN ({text_scores("SELECT cell FROM cells")}) ON txt = cell
GROUP BY column_name, txt, pcidx
QUALIFY place <= 50"""
