"""Tests comparing block-based exact deduplication with a group-by on the full text."""

import hashlib
from random import Random

from pyspark.sql import functions as F

from batchguard.llm import exact_dedup, queries
from batchguard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from batchguard.llm.queries_sql import EXACT_DUPLICATES
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
)

MORE_ROWS = [
    (20, LONG_TEXT),
    (21, LONG_TEXT + " "),
    (22, random_text(11, 60)),
    (23, "One"),
]


def test_query_matches_sql(spark, odd_dir):
    assert_same_rows(
        queries.exact_dedup(spark, odd_dir), run_sql(EXACT_DUPLICATES, odd_dir)
    )


def test_dedup_is_exact_with_hash_collisions_and_skewed_buckets(spark, monkeypatch):
    original_hash = F.hash
    monkeypatch.setattr(F, "hash", lambda *columns: original_hash(*columns) % 2)
    monkeypatch.setattr(exact_dedup, "HOT_BUCKET_ROWS", 5)
    monkeypatch.setattr(exact_dedup, "MAX_HOT_BUCKETS", 1)
    rng = Random(1)
    rows = [
        (doc_id, "".join(rng.choices("aaé\0", k=rng.randint(0, 6))))
        for doc_id in range(600)
    ]
    actual = collect_by_id(
        find_exact_duplicates(make_documents(spark, rows), block_bytes=2), rows
    )
    for doc_id, text in rows:
        matching_ids = [other_id for other_id, other_text in rows if other_text == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected = [
            doc_id,
            max(matching_ids),
            len(matching_ids),
            doc_id == max(matching_ids),
            digest,
        ]
        assert list(actual[doc_id].values()) == expected


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark, MORE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs, block_bytes=2**16)
    assert deduplicated_df.columns == docs.columns
    expected_dropped = {(1, None), (7, LONG_TEXT), (10, random_text(11, 60))}
    actual = deduplicated_df.select("doc_id", "text").collect()
    assert len(actual) == len(set(actual))
    assert set(actual) == {*EDGE_CASE_ROWS, *MORE_ROWS} - expected_dropped


def test_counts_duplicate_rows_and_prefers_non_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    actual = (
        find_exact_duplicates(make_documents(spark, rows)).drop("text_sha256").collect()
    )
    expected = [
        (1, 1, 3, True),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]
    assert sorted(map(tuple, actual), key=str) == expected


def test_empty_table_has_no_duplicates(spark):
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
