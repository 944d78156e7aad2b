"""Tests comparing the containment search with a brute-force check of all document-item pairs."""

from random import Random

import pyarrow.parquet as pq
import pytest

from batchguard.llm import queries
from batchguard.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from batchguard.llm.queries_sql import CONTAMINATED_DOCUMENTS
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.tables import copy_tables


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_query_matches_sql(spark, tiny_dir):
    expected = run_sql(CONTAMINATED_DOCUMENTS, tiny_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.decontamination(spark, tiny_dir), expected)


@pytest.mark.parametrize(("threshold", "broadcast_bytes"), [(0.8, 2**20), (0.5, 0)])
def test_finds_all_partial_matches_across_item_lengths(
    spark, monkeypatch, threshold, broadcast_bytes
):
    monkeypatch.setattr(
        "batchguard.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    rng = Random(1)
    items = [
        (n, f"which of the following is true {random_text(n, 3 * n)}")
        for n in range(40)
    ]
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        rows.append(
            (
                doc_id,
                f"{random_text(1000 + doc_id, rng.choice([0, 500]))} {' '.join(words)}",
            )
        )
    doc_shingles = {doc_id: shingles(text) for doc_id, text in rows}
    containments = [
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles[doc_id]) / len(item_shingles),
        )
        for item_id, item_shingles in (
            (item_id, shingles(text)) for item_id, text in items
        )
        for doc_id in doc_shingles
    ]
    matches_df = find_contamination(
        make_documents(spark, rows), make_documents(spark, items, "item_id"), threshold
    )
    assert sorted(matches_df.collect()) == sorted(
        row for row in containments if row[2] >= threshold
    )


def test_finds_items_shorter_than_shingle_size(spark, tiny_dir, tmp_path):
    texts = {n: " ".join(f"w{n}{i}" for i in range(n)) for n in range(1, 7)}
    templates = [
        "{}",
        f"{{}}. {random_text(1, 30)}",
        f"{random_text(2, 30)} {{}}",
        f"a ({{}}) {random_text(3, 30)}",
    ]
    contaminated_rows = [
        (10 * n + k, t.format(texts[n].upper()))
        for n in texts
        for k, t in enumerate(templates)
    ]
    clean_rows = [
        (1, "w10s"),
        (2, "w21 w20"),
        (3, "w30 w31 and w32 again"),
        (4, "w40 w41 w42"),
    ]
    docs = make_documents(spark, contaminated_rows + clean_rows)
    items = make_documents(spark, texts.items(), "item_id")
    assert sorted(find_contamination(docs, items).collect()) == [
        (n, n // 10, 1) for n, _ in contaminated_rows
    ]
    assert sorted(drop_contaminated(docs, items).collect()) == clean_rows
    data_dir = copy_tables(tiny_dir, tmp_path, "FROM {0} LIMIT 0")
    pq.write_table(docs.toArrow(), f"{data_dir}/documents.parquet")
    pq.write_table(items.toArrow(), f"{data_dir}/benchmark.parquet")
    expected = run_sql(CONTAMINATED_DOCUMENTS, data_dir)
    assert_same_rows(queries.decontamination(spark, data_dir), expected)


def test_flagging_handles_edge_case_documents_and_items(spark):
    suffix = ", ".join(LONG_TEXT.upper().split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "One."),
        (6, suffix),
        (5, suffix),
        (5, suffix),
    ]
    items += [(None, random_text(9, 20))]
    flags_df = flag_contaminated(
        make_edge_case_documents(spark), make_documents(spark, items, "item_id")
    )
    actual = {
        doc_id: tuple(row.values())[1:]
        for doc_id, row in collect_by_id(flags_df, EDGE_CASE_ROWS).items()
    }
    assert "one" in LONG_TEXT.split()
    expected_contaminated = {
        5: (True, 1, 4, 1),
        7: (True, 3, 4, 1),
        9: (True, 1, None, 1),
    }
    assert actual == dict.fromkeys(actual, (False, 0, None, 0)) | expected_contaminated


def test_empty_tables_have_no_contamination(spark):
    rows, empty_rows = [(1, random_text(1, 9))], []
    assert (
        flag_contaminated(
            make_documents(spark, empty_rows), make_documents(spark, rows, "item_id")
        ).count()
        == 0
    )
    flags_df = flag_contaminated(
        make_documents(spark, rows), make_documents(spark, empty_rows, "item_id")
    )
    assert flags_df.collect() == [(1, False, 0, None, 0)]
