"""Tests for PII detection with regex patterns and the span model. All values are synthetic."""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from batchguard.llm import queries
from batchguard.llm.pii import detect_pii, fit_pii_model, predict_spans
from batchguard.llm.pii_examples import generate_passages
from batchguard.llm.pii_patterns import PII_KINDS, find_pattern_spans
from batchguard.llm.semi_markov import Example, Segment, SegmentModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    read_document_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SEGMENTS = [
    Segment(a, b, (f"{a}-{b}",)) for a, b in [(0, 1), (0, 2), (1, 3), (2, 4), (3, 4)]
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(make_documents(spark, []))


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn_sum = sum(
            int("0246813579"[d]) if i % 2 else d for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def all_segmentations(model):
    """Score every combination of non-overlapping labelled entities from ``SEGMENTS``."""
    scores = {}
    for labels in product(range(3), repeat=len(SEGMENTS)):
        entities = sorted(
            (*s[:2], label) for s, label in zip(SEGMENTS, labels) if label
        )
        covered = [token for start, end, _ in entities for token in range(start, end)]
        if len(covered) == len(set(covered)):
            path = sorted(
                entities + [(t, t + 1, 0) for t in range(4) if t not in covered]
            )
            states = [0, *(label for *_, label in path), 0]
            emission_score = sum(
                model.weights[row, label] for row, label in enumerate(labels) if label
            )
            scores[tuple(entities)] = (
                emission_score + model.transitions[states[:-1], states[1:]].sum()
            )
    return scores


def random_model(seed):
    rng = np.random.default_rng(seed)
    feature_index = {segment.features[0]: row for row, segment in enumerate(SEGMENTS)}
    return SegmentModel(feature_index, rng.normal(size=(5, 3)), rng.normal(size=(3, 3)))


def test_linear_scan_matches_reference_patterns():
    rng = Random(1)
    parts = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        ".",
        "+",
        " ",
        "-",
        "(",
        "é",
        "0",
        "25",
        "256",
        "4111",
    ]
    parts += ["1.2.3", "4111111111111111", "+49"]
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(20_000)]
    expected = [reference_spans(text) for text in texts]
    assert [find_pattern_spans(text) for text in texts] == expected
    assert {span[0] for spans in expected for span in spans} == set(PII_KINDS)


@pytest.mark.parametrize("seed", range(10))
def test_decoding_returns_highest_scoring_segmentation(seed):
    scores = all_segmentations(random_model(seed))
    assert tuple(random_model(seed).best_entities(SEGMENTS)) == max(
        scores, key=scores.get
    )


def test_gradient_matches_finite_differences():
    model = random_model(1)
    true_entities = ((0, 2, 1), (3, 4, 2))

    def log_likelihood():
        scores = all_segmentations(model)
        return scores[true_entities] - np.logaddexp.reduce(list(scores.values()))

    gradients = model.gradient(
        Example(SEGMENTS, {(a, b): label for a, b, label in true_entities})
    )
    for parameters, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(parameters.shape):
            baseline = log_likelihood()
            parameters[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (log_likelihood() - baseline) / 1e-6, abs=1e-4
            )


def test_model_is_accurate_on_held_out_passages(model):
    passages = generate_passages([], 500, seed=2)
    assert (
        np.mean([list(predict_spans(text, model)) == spans for text, spans in passages])
        > 0.98
    )


def test_model_detects_alternate_formats_and_ignores_non_pii_numbers(spark, model):
    text = (
        "😀 Write to jo@example.com or ann.lee [at] example [dot] org by 2024-03-01, or ring "
        "(202) 555-0143 about the 1,250,000 units. Host 2001:db8::7334 billed 3782 822463 10005 "
        "under version 10.4.1 at 12:30:45."
    )
    (spans,) = (
        detect_pii(make_documents(spark, [(1, text)]), model).select("spans").first()
    )
    assert [
        (span.kind, text[span.start : span.end], span.learned) for span in spans
    ] == [
        ("email", "jo@example.com", False),
        ("email", "ann.lee [at] example [dot] org", True),
        ("ip", "2001:db8::7334", True),
        ("card", "3782 822463 10005", True),
        ("phone", "(202) 555-0143", True),
    ]


def test_edge_case_rows_and_long_runs_are_fully_scanned(spark, model):
    rows = [
        (20, "x" * 500_000 + " " + "7" * 500_000 + " a@b.co"),
        (21, "1 " * 5000 + "@" * 5000),
    ]
    actual = collect_by_id(
        detect_pii(make_edge_case_documents(spark, rows), model), EDGE_CASE_ROWS + rows
    )
    expected_span = {
        "kind": "email",
        "start": 1_000_002,
        "end": 1_000_008,
        "learned": False,
    }
    assert {
        doc_id: row["spans"] for doc_id, row in actual.items() if row["spans"] != []
    } == {20: [expected_span]}
    assert detect_pii(make_documents(spark, []), model).collect() == []


def test_query_counts_and_hashes_pattern_matches(spark, small_dir):
    rows = read_document_rows(spark, small_dir)
    actual = collect_by_id(queries.personal_data(spark, small_dir), rows)
    for doc_id, text in rows:
        spans, row = reference_spans(text), actual[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in serialized_spans
        ] == serialized_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PII_KINDS
        )
