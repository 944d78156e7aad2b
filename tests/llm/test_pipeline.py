"""End-to-end tests for the corpus pipeline, with one injected test case per stage."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from batchguard.runtime import materialize_as_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_edge_case_documents,
    random_text,
)


def test_each_stage_drops_only_expected_rows(spark, small_dir):
    benchmark_text = pq.read_table(f"{small_dir}/benchmark.parquet")["text"][0].as_py()
    # The toxic text is synthetic, built from words that appear in the labelled documents.
    toxic = (20, f"{random_text(20, 40)} idiot {random_text(21, 10)} worthless scum")
    near_duplicate = (24, random_text(23, 200) + " end")
    contaminated = (25, f"{random_text(25, 500)} {benchmark_text}")
    injected_rows = [
        toxic,
        (21, random_text(22, 90)),
        (22, random_text(22, 90)),
        (23, random_text(23, 200)),
        near_duplicate,
        contaminated,
    ]
    dropped_by_stage = {
        "toxicity": [toxic],
        "exact_dedup": [(1, None), (9, random_text(9, 60)), (21, random_text(22, 90))],
        "jaccard_join": [near_duplicate],
        "decontamination": [contaminated],
        "bpe": [],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == list(dropped_by_stage)
    docs_df = make_edge_case_documents(spark, injected_rows)
    expected_rows = EDGE_CASE_ROWS + injected_rows
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize_as_table(stage(spark, docs_df, small_dir))
        for row in dropped_by_stage[name]:
            expected_rows.remove(row)
        actual = collect_by_id(docs_df, expected_rows)
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in actual.values())
    assert actual[2]["n_tokens"] == 0 and actual[7]["n_tokens"] > 100_000


@pytest.fixture
def no_documents(tiny_dir, tmp_path):
    schema = pq.read_schema(f"{tiny_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist([], schema), tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{tiny_dir}/{name}.parquet", tmp_path)
    return str(tmp_path)


def test_empty_corpus_returns_empty_result(spark, no_documents):
    result_df = corpus_pipeline.run(spark, no_documents)
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert result_df.collect() == []
