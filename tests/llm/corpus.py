"""Small test corpora. All texts are synthetic."""

import string
from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "doc_key",
    "row",
    "kept",
    "score",
    "label",
    "name",
    "hash",
    "spans",
    "a.b",
)


def random_words(
    rng: Random, n: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n)]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(Random(seed), n_words))


LONG_TEXT = random_text(0, 100_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "?! ... \x00"),
    (5, "one"),
    (6, "Ünï😀code é ΟΔΟΣ İ 漢字"),
    (7, LONG_TEXT),
    (8, "a" * 50_000),
    (9, random_text(9, 60)),
    (9, random_text(9, 60)),
    (10, random_text(10, 60)),
    (10, random_text(11, 60)),
    (None, random_text(12, 60)),
    (-(2**63), random_text(13, 60)),
]


def make_documents(spark: SparkSession, rows, id_column: str = "doc_id") -> DataFrame:
    rows = list(rows)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts}))


def make_edge_case_documents(spark: SparkSession, extra_rows=()) -> DataFrame:
    """Build null, empty, very long and duplicate rows, plus columns to test name collisions."""
    extra_columns = (
        F.lit(None).cast("string").alias(name) for name in CLASHING_COLUMNS
    )
    return make_documents(spark, [*EDGE_CASE_ROWS, *extra_rows]).select(
        "*", *extra_columns
    )


def collect_by_id(result_df: DataFrame, input_rows) -> dict[int | None, dict]:
    """Collect rows keyed by ``doc_id``, asserting that there is one output row per input row."""
    records = result_df.toArrow().to_pylist()
    assert Counter(row["doc_id"] for row in records) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    return {row["doc_id"]: row for row in records}


def read_document_rows(spark: SparkSession, data_dir: str) -> list[tuple[int, str]]:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]
