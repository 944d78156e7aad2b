"""DuckDB reference SQL that provides expected results for testing selected corpus queries."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

CONTAMINATED_DOCUMENTS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(list_transform(
        generate_series(1, len(words) - width + 1),
        lambda i: concat_ws(
            ' ', words[i], if(width > 1, words[i + 1], NULL), if(width > 2, words[i + 2], NULL),
            if(width > 3, words[i + 3], NULL), if(width > 4, words[i + 4], NULL)
        )
    )) AS shingle
    FROM split, widths
    WHERE len(words) >= width AND (NOT is_item OR width = least(len(words), 5))
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
    first(item_id ORDER BY containment DESC, item_id) AS item_id,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""
