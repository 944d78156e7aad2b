"""Detect PII using regexes for standard formats and a semi-Markov span model for other formats."""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.llm.pii_examples import Passage, generate_passages
from batchguard.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from batchguard.llm.pii_segments import (
    ANCHOR_PATTERN,
    MAX_ENTITY_CHARS,
    candidate_segments,
    candidate_regions,
)
from batchguard.llm.semi_markov import Example, SegmentModel, fit_segment_model
from batchguard.llm.text_arrays import map_texts

CONTEXT_CHARS = 24


def fit_pii_model(
    docs: DataFrame, max_matches: int = 300, n_generated: int = 1500, seed: int = 1
) -> SegmentModel:
    """Train the span model with weak supervision, without manual annotations.

    Uses up to ``max_matches`` regex matches, sampled deterministically from all of ``docs``, plus
    ``n_generated`` synthetic examples. A corpus with no matches still produces a usable model.
    """
    extracted = map_texts("text", _matches_in_context, "matches array<array<string>>")
    sampled_matches = (
        docs.select(F.explode(extracted["matches"]).alias("match"))
        .orderBy(F.xxhash64(F.lit(seed), "match"))
        .limit(max_matches)
    )
    matches = sorted({tuple(row.match) for row in sampled_matches.collect()})
    passages = [
        (before + value + after, [Span(kind, len(before), len(before + value))])
        for kind, before, value, after in matches
    ]
    contexts = [(before, after) for _, before, _, after in matches]
    return fit_on_passages(
        passages + generate_passages(contexts, n_generated, seed), seed
    )


def fit_on_passages(passages: Iterable[Passage], seed: int = 1) -> SegmentModel:
    """Train the span model on annotated texts, skipping regions with non-candidate spans."""
    examples = []
    for text, spans in passages:
        for tokens in filter(None, candidate_regions(text)):
            segments = list(candidate_segments(text, tokens))
            char_to_token_span = {
                (tokens[s.start][0], tokens[s.end - 1][1]): s[:2] for s in segments
            }
            entities = {
                char_to_token_span.get((span.start, span.end)): PII_KINDS.index(
                    span.kind
                )
                + 1
                for span in spans
                if span.start < tokens[-1][1] and span.end > tokens[0][0]
            }
            if segments and None not in entities:
                examples.append(Example(segments, entities))
    return fit_segment_model(examples, len(PII_KINDS) + 1, seed=seed)


def detect_pii(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` per row, in ``PII_KINDS`` order and then by position.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and is ``learned``
    if it comes from the model. All regex matches are kept, and predicted spans are added only if
    they overlap no regex match. Null or empty texts have no spans. No shuffle is required.
    """

    def detect_batch(texts: pa.Array) -> dict:
        return {
            "spans": [
                _detect_spans(text, model) if text else []
                for text in _prefilter_texts(texts)
            ]
        }

    schema = "spans array<struct<kind: string, start: int, end: int, learned: boolean>>"
    return docs.select(
        "doc_id", map_texts("text", detect_batch, schema)["spans"].alias("spans")
    )


def predict_spans(text: str, model: SegmentModel) -> Iterator[Span]:
    """Yield the entity spans in the model's highest-scoring segmentation of ``text``."""
    for tokens in candidate_regions(text):
        for start, end, label in model.best_entities(candidate_segments(text, tokens)):
            yield Span(PII_KINDS[label - 1], tokens[start][0], tokens[end - 1][1])


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Replace texts that cannot contain PII (no ``ANCHOR_PATTERN`` match) with empty strings."""
    return pc.if_else(
        pc.match_substring_regex(texts, ANCHOR_PATTERN), texts, ""
    ).to_pylist()


def _detect_spans(text: str, model: SegmentModel) -> list[tuple[str, int, int, bool]]:
    pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span.start)
    starts = [span.start for span in pattern_spans]
    running_max_end = list(
        accumulate((span.end for span in pattern_spans), max, initial=0)
    )
    spans = [(*span, False) for span in pattern_spans] + [
        (*span, True)
        for span in predict_spans(text, model)
        if running_max_end[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _matches_in_context(texts: pa.Array) -> dict:
    """Extract regex matches with their context, truncated to exclude other possible entities."""

    def extract_matches(text: str) -> Iterator[list[str]]:
        for kind, start, end in find_pattern_spans(text):
            if end - start <= MAX_ENTITY_CHARS:
                before = re.split(
                    ANCHOR_PATTERN, text[max(0, start - CONTEXT_CHARS) : start]
                )[-1]
                after = re.split(ANCHOR_PATTERN, text[end : end + CONTEXT_CHARS])[0]
                yield [kind, before, text[start:end], after]

    return {
        "matches": [
            list(extract_matches(text)) if text else []
            for text in _prefilter_texts(texts)
        ]
    }
