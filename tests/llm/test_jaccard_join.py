"""Tests comparing the Chosen Path similarity join with a brute-force all-pairs join."""

from random import Random

import numpy as np
import pytest

from batchguard.llm import queries
from batchguard.llm.chosen_path import plan_search
from batchguard.llm.components import connected_components
from batchguard.llm.jaccard_join import find_near_duplicates
from batchguard.llm.shingle_sets import JoinSettings
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    random_words,
    read_document_rows,
)


def brute_force_matches(rows):
    words = {doc_id: text.lower().split() for doc_id, text in rows}
    shingle_sets = {
        n: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
        for n, w in words.items()
    }
    adjacency = {
        n: [
            m
            for m, b in shingle_sets.items()
            if m != n and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ]
        for n, a in shingle_sets.items()
    }
    expected = {}
    for doc_id in shingle_sets:
        component, stack = {doc_id}, [doc_id]
        while stack:
            unvisited = set(adjacency[stack.pop()]) - component
            component |= unvisited
            stack += unvisited
        root_id = min(component)
        expected[doc_id] = [
            doc_id,
            root_id,
            len(component),
            len(adjacency[doc_id]),
            doc_id == root_id,
        ]
    return expected


def assert_matches_brute_force(result_df, rows):
    actual = {
        doc_id: list(row.values())
        for doc_id, row in collect_by_id(result_df, rows).items()
    }
    assert actual == brute_force_matches(rows)


def make_skewed_corpus():
    """Build a large cluster and a chain of near duplicates, exact duplicates, and boilerplate."""
    rng = Random(1)
    base_words = random_words(rng, 120)
    chain_words = random_words(rng, 300)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    for _ in range(150):
        words = list(base_words)
        for index in rng.sample(range(120), rng.choice([0, 1, 1, 1, 2, 3, 6])):
            words[index] = random_words(rng, 1)[0]
        texts.append(" ".join(words))
    texts += [
        f"{random_text(5, 50)} {random_text(100 + n, rng.randint(1, 90))}"
        for n in range(150)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_query_matches_brute_force(spark, tiny_dir):
    assert_matches_brute_force(
        queries.jaccard_join(spark, tiny_dir), read_document_rows(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(), JoinSettings(max_depth=3, bucket_sets=12, block_sets=25)],
)
def test_finds_all_matches_regardless_of_task_size_limits(spark, settings):
    rows = make_skewed_corpus()
    assert_matches_brute_force(
        find_near_duplicates(make_documents(spark, rows), settings), rows
    )


def test_meets_recall_target_at_threshold_without_false_positives(spark):
    rows = []
    for pair_id in range(600):
        words = random_text(pair_id, 54).split()
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 44 - pair_id % 2])),
        ]
    actual = collect_by_id(find_near_duplicates(make_documents(spark, rows)), rows)
    match_counts = np.array([actual[2 * pair_id]["n_links"] for pair_id in range(600)])
    assert match_counts[::2].mean() >= JoinSettings().recall
    assert not match_counts[1::2].any()


def test_run_count_increases_with_recall_and_depth():
    configs = (JoinSettings(max_depth=1), JoinSettings(), JoinSettings(recall=0.999))
    run_counts = [plan_search(settings).n_runs for settings in configs]
    assert run_counts == sorted(set(run_counts))


def test_clustering_handles_edge_case_rows(spark):
    rows = [(20, LONG_TEXT + " more"), (21, "ONE"), (22, random_text(12, 60))]
    rows += [(23, LONG_TEXT[:400_000] + random_text(1, 30_000))]
    actual = collect_by_id(
        find_near_duplicates(make_edge_case_documents(spark, rows)),
        EDGE_CASE_ROWS + rows,
    )
    matched = {
        doc_id: (row["class_id"], row["kept"])
        for doc_id, row in actual.items()
        if row["n_links"]
    }
    assert matched == {
        5: (5, True),
        21: (5, False),
        7: (7, True),
        20: (7, False),
        9: (9, True),
        22: (22, True),
        None: (22, False),
    }
    assert all(
        row["kept"] and row["class_id"] == doc_id
        for doc_id, row in actual.items()
        if doc_id not in matched
    )


def test_empty_table_has_no_near_duplicates(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_handles_long_chain_with_shuffled_ids(spark):
    chain = Random(1).sample(range(10, 70), 60)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 1), (3, 2), (5, 5)]
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(roots) == [
        (1, 1),
        (2, 1),
        (3, 1),
        *((node, 10) for node in range(10, 70)),
    ]
