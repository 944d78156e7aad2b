"""Tests for the language, quality and toxicity models: held-out accuracy, scoring, edge cases."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from batchguard.llm import language_id, queries
from batchguard.llm.documents import sample_labelled_documents
from batchguard.llm.kneser_ney import DISCOUNT, fit_class_models
from batchguard.llm.language_id import (
    fit_language_model,
    identify_languages,
    ngram_buckets,
)
from batchguard.llm.quality import fit_quality_rules, score_quality
from batchguard.llm.rule_ensemble import fit_rule_ensemble
from batchguard.llm.text_statistics import STATISTICS, text_statistics
from batchguard.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from batchguard.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    random_words,
)


def test_language_id_is_accurate_on_held_out_documents(spark, small_dir):
    labels_df = read_table(spark, small_dir, "documents").select("doc_id", "lang")
    rows = queries.language_id(spark, small_dir).join(labels_df, "doc_id").collect()
    assert len(rows) == labels_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_language_scores_match_naive_bayes_posterior(spark):
    examples = [
        ("x", "abab ab"),
        ("x", "Ba"),
        ("y", "abc, cb"),
        (None, "aaa"),
        ("z", None),
    ]
    model = fit_language_model(
        spark.createDataFrame(examples, "lang string, text string"), 1.0
    )

    def get_buckets(text):
        return next(ngram_buckets(pa.array([text]))).values.tolist()

    joint_probs = {}
    for language, prior in (("x", 2 / 3), ("y", 1 / 3)):
        counts = Counter(
            b for lang, text in examples if lang == language for b in get_buckets(text)
        )
        total = counts.total() + 2**language_id.BUCKET_BITS
        joint_probs[language] = prior * math.prod(
            (counts[b] + 1) / total for b in get_buckets("cb")
        )
    rows = [(20, "cb"), (21, "123")]
    actual = collect_by_id(
        identify_languages(make_edge_case_documents(spark, rows), model),
        EDGE_CASE_ROWS + rows,
    )
    assert actual[20]["lang_pred"] == "y"
    assert actual[20]["score"] == pytest.approx(
        joint_probs["y"] / sum(joint_probs.values()), rel=1e-4
    )
    assert {doc_id for doc_id, row in actual.items() if row["lang_pred"] == "und"} == {
        1,
        2,
        3,
        4,
        21,
    }
    assert all(0 <= row["score"] <= 1 for row in actual.values())


def test_language_id_uses_full_text_and_breaks_ties_alphabetically(spark):
    examples = [("y", "aaa"), ("x", "bbb")]
    model = fit_language_model(
        spark.createDataFrame(examples, "lang string, text string")
    )
    rows = [(1, "bbb " * 50_000 + "aaa " * 50_001), (2, "ccc")]
    actual = collect_by_id(identify_languages(make_documents(spark, rows), model), rows)
    assert (actual[1]["lang_pred"], actual[2]["lang_pred"], actual[2]["score"]) == (
        "y",
        "x",
        0.5,
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold", "accuracy"),
    [(queries.quality, "quality", 0.7, 0.97), (queries.toxicity, "toxic", 0.3, 0.93)],
)
def test_classifiers_predict_held_out_labels(
    spark, small_dir, query, label, threshold, accuracy
):
    labels_df = read_table(spark, small_dir, "labels")
    rows = query(spark, small_dir).join(labels_df, "doc_id", "left").collect()
    assert len(rows) == read_table(spark, small_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row[label] is not None]
    assert np.mean([row.predicted == row[label] for row in held_out_rows]) > accuracy


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    label_rows = [(5, 0), (5, 1), (9, 0), (1, 1), (2, None), (3, 7), (99, 1), (None, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    sample_df = sample_labelled_documents(
        make_edge_case_documents(spark), labels_df, "toxic", 10, seed=1
    )
    assert sorted(sample_df.collect()) == [
        (1, 1, ""),
        (5, 1, "one"),
        (9, 0, random_text(9, 60)),
    ]
    assert (
        sample_labelled_documents(
            make_edge_case_documents(spark), labels_df, "toxic", 2, seed=1
        ).count()
        == 2
    )


def test_text_statistics_match_hand_computed_values(spark):
    rows = [(1, "Ab Ab cdef 1#.\nx y\nx y"), (2, None), (3, " \n ")]
    stats_df = make_documents(spark, rows).select(
        "doc_id", text_statistics("text").alias("all")
    )
    actual = collect_by_id(stats_df, rows)
    expected = [
        8,
        15 / 8,
        7 / 8,
        8 / 3,
        12 / 15,
        2 / 15,
        1 / 15,
        1 / 15,
        1 / 8,
        5 / 8,
        2 / 8,
        1 / 8,
    ]
    assert actual[1]["all"] == pytest.approx(
        dict(zip(STATISTICS, [*expected, 0, 1 / 3]))
    )
    assert set(actual[2]["all"].values()) == set(actual[3]["all"].values()) == {0}


def test_rule_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(600) for name in "abcdef"}
    labels = ((features["a"] > 0.5) & (features["b"] <= 0.4)).astype(int)
    model = fit_rule_ensemble(features, labels, penalty=0.005, seed=1)
    assert len(model.rules) < 10
    assert {(c.feature, c.above) for c in model.rules[0].conditions} == {
        ("a", True),
        ("b", False),
    }
    log_odds = model.intercept + sum(
        rule.weight * rule.holds(features) for rule in model.rules
    )
    scores_df = spark.createDataFrame(pa.table(features)).select(
        model.probability(F.struct("*"))
    )
    assert scores_df.toArrow()[0].to_numpy() == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )
    assert np.mean((log_odds > 0) == labels) > 0.99


def test_quality_scoring_handles_edge_case_rows(spark, tiny_dir):
    model = fit_quality_rules(
        *(read_table(spark, tiny_dir, t) for t in ("documents", "labels"))
    )
    actual = collect_by_id(
        score_quality(make_edge_case_documents(spark), model), EDGE_CASE_ROWS
    )
    assert all(0 <= row["score"] <= 1 for row in actual.values())
    assert actual[1]["score"] == actual[2]["score"] == actual[3]["score"]


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    rng = Random(1)
    corpora = [
        Counter(tuple(rng.choices(range(4), k=3)) for _ in range(n)) for n in (40, 6)
    ]

    def count_continuations(ngrams):
        return Counter(ngram[1:] for ngram in ngrams)

    def compute_probability(trigram, class_counts):
        pooled_counts = count_continuations(corpora[0] + corpora[1])
        prob = 1 / 5
        levels = (
            count_continuations(pooled_counts),
            pooled_counts,
            count_continuations(class_counts),
            class_counts,
        )
        for counts, n in zip(levels, (1, 2, 2, 3)):
            ngram = trigram[-n:]
            context_counts = [
                count
                for observed, count in counts.items()
                if observed[:-1] == ngram[:-1]
            ]
            if context_counts:
                backoff_mass = DISCOUNT * len(context_counts) * prob
                prob = (max(counts[ngram] - DISCOUNT, 0) + backoff_mass) / sum(
                    context_counts
                )
        return prob

    packed = [
        sorted((25 * a + 5 * b + c, n) for (a, b, c), n in class_counts.items())
        for class_counts in corpora
    ]
    for model, class_counts in zip(
        fit_class_models([np.transpose(table) for table in packed], 5), corpora
    ):
        actual = np.exp(model.log_probabilities(np.arange(125)))
        assert actual == pytest.approx(
            [compute_probability(t, class_counts) for t in np.ndindex(5, 5, 5)]
        )
        assert actual.reshape(25, 5).sum(axis=1) == pytest.approx(1)


def test_toxicity_learns_words_and_phrases_without_overfitting_to_duplicates(spark):
    # Synthetic insults: a single word, and a bigram whose words are non-toxic on their own.
    rng = Random(2)
    vocabulary = random_words(rng, 300)

    def make_text(*phrases):
        return " ".join(
            f"{phrase} {' '.join(rng.choices(vocabulary, k=20))}" for phrase in phrases
        )

    toxic_texts = [
        make_text("x", insult, "x") for insult in ["Grobnak!", "soggy turnip"] * 30
    ]
    toxic_texts += [f"grobnak {random_text(3, 60)}"] * 50
    texts = toxic_texts + [make_text("x", "soggy", "turnip") for _ in range(200)]
    labels_df = spark.range(len(texts)).selectExpr(
        "id doc_id", f"int(id < {len(toxic_texts)}) toxic"
    )
    model = fit_toxicity_model(make_documents(spark, enumerate(texts)), labels_df)
    rows = [
        (20, make_text("x", "GROBNAK", "x")),
        (21, make_text("x", "x", "soggy turnip")),
    ]
    rows += [(22, make_text("turnip", "soggy")), (23, random_text(3, 60))]
    docs = make_edge_case_documents(spark, rows)
    actual = collect_by_id(score_toxicity(docs, model), EDGE_CASE_ROWS + rows)
    assert {doc_id for doc_id, row in actual.items() if row["score"] >= 0.3} == {20, 21}
    assert all(
        (actual[doc_id]["score"], actual[doc_id]["log_ratio"]) == (0, None)
        for doc_id in (1, 2, 3, 4)
    )
    filtered_df = drop_toxic(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    collect_by_id(filtered_df, EDGE_CASE_ROWS + rows[2:])


def test_toxicity_detects_unseen_word_forms_by_stem(spark):
    # Synthetic insults: each word form occurs in only one training example.
    rng = Random(3)
    vocabulary = random_words(rng, 300)

    def make_text(word):
        return " ".join([*rng.choices(vocabulary, k=30), word])

    texts = [make_text(f"grobn{suffix}") for suffix in random_words(rng, 30)]
    texts += [make_text(rng.choice(["grob", "grobe", "grown"])) for _ in range(60)]
    texts += [make_text("") for _ in range(140)]
    labels_df = spark.range(len(texts)).selectExpr("id doc_id", "int(id < 30) toxic")
    model = fit_toxicity_model(make_documents(spark, enumerate(texts)), labels_df)
    rows = list(
        enumerate(map(make_text, ["Grobnästig", "grobn", "grob n", "grobes", "agrobn"]))
    )
    actual = collect_by_id(score_toxicity(make_documents(spark, rows), model), rows)
    assert {doc_id for doc_id, row in actual.items() if row["score"] >= 0.3} == {0, 1}


def test_toxicity_learns_rare_stem_from_distinct_forms_but_not_repetition(spark):
    # Synthetic insults: a common one, and a rare one with several word forms.
    rng = Random(4)
    vocabulary = random_words(rng, 300)

    def make_text(words):
        return " ".join(
            f"{word} {' '.join(rng.choices(vocabulary, k=20))}" for word in words
        )

    texts = [make_text(["grobnak"] * 3) for _ in range(26)]
    texts += [
        make_text(f"zwulk{suffix}" for suffix in random_words(rng, 4)) for _ in range(2)
    ]
    texts += [make_text(["grobnak", "turnip"] * 10) for _ in range(2)]
    texts += [make_text([""] * 3) for _ in range(270)]
    labels_df = spark.range(len(texts)).selectExpr("id doc_id", "int(id < 30) toxic")
    model = fit_toxicity_model(make_documents(spark, enumerate(texts)), labels_df)
    rows = [
        (doc_id, make_text([word] * 3))
        for doc_id, word in enumerate(["grobnak", "zwulkig", "turnip"])
    ]
    actual = collect_by_id(score_toxicity(make_documents(spark, rows), model), rows)
    assert {doc_id for doc_id, row in actual.items() if row["score"] >= 0.3} == {0, 1}


def test_models_fit_on_empty_data_return_neutral_scores(spark):
    empty_df = make_documents(spark, []).withColumn("lang", F.lit("x"))
    labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    single_doc_df = make_documents(spark, [(1, "some words")])
    for score_fn, model, neutral_score in (
        (identify_languages, fit_language_model(empty_df), 0),
        (score_quality, fit_quality_rules(empty_df, labels_df), 0.5),
        (score_toxicity, fit_toxicity_model(empty_df, labels_df), 0.25),
    ):
        assert score_fn(single_doc_df, model).first().score == pytest.approx(
            neutral_score
        )
        assert score_fn(empty_df, model).collect() == []
