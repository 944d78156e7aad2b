"""Tests for content-defined chunking and substring deduplication of injected passages."""

import re
import string
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise
from random import Random

import pyarrow as pa
import pytest

from batchguard.llm import queries
from batchguard.llm.substring_dedup import chunk_bounds, remove_repeated_passages
from batchguard.llm.text_arrays import utf8_bytes
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    read_document_rows,
)


def split_into_chunks(*texts):
    text_bytes = utf8_bytes(pa.array(texts))
    return [
        text_bytes.values[a:b].tobytes().decode()
        for a, b in pairwise(chunk_bounds(text_bytes, 16))
    ]


def fifty_word_spans(text):
    words = list(re.finditer(r"\S+", text))
    return [(first.start(), last.end()) for first, last in zip(words, words[49:])]


def window_starts(text):
    """Map each window (a passage compared as a whole) to its start offsets in ``text``."""
    boundaries = [0, *accumulate(map(len, split_into_chunks(text)))]
    spans = {
        (start, start + 140)
        for a, b in pairwise(boundaries)
        for start in range(a, b - 139)
    }
    for start, end in fifty_word_spans(text):
        inner_boundaries = [
            offset for offset in boundaries if start + 32 < offset < end - 16
        ]
        if not inner_boundaries or inner_boundaries[-1] - inner_boundaries[0] < 140:
            spans.add((start, end))
    starts_by_window = defaultdict(list)
    for start, end in sorted(spans):
        starts_by_window[text[start:end]].append(start)
    return starts_by_window


def find_self_repeats(text, starts, width):
    end = starts[0] + width
    tail_start = re.compile(r"(?<=\s)\S|(?<=\S)\s|\Z").search(text, end).start()
    for start in starts:
        if start <= end:
            end = start + width
        else:
            yield start, start + width
    if end - tail_start >= width:
        yield tail_start, end


def test_chunking_is_lossless_and_batch_independent():
    texts = [
        random_text(1, 200),
        "",
        "short",
        "".join(Random(1).choices("é漢😀字a ", k=2000)),
    ]
    texts += [random_text(2, 30)[:n] for n in range(100)]
    assert all("".join(split_into_chunks(text)) == text for text in texts)
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]


def test_insertion_changes_only_nearby_chunks():
    text = random_text(1, 2000)
    original_chunks = set(split_into_chunks(text))
    assert len(original_chunks) > 250
    for offset in range(0, len(text), 500):
        assert (
            len(
                original_chunks
                - set(split_into_chunks(f"{text[:offset]}new{text[offset:]}"))
            )
            <= 4
        )


def test_query_matches_sequential_reference(spark, tiny_dir):
    rows = sorted(read_document_rows(spark, tiny_dir))
    actual = collect_by_id(queries.substring_dedup(spark, tiny_dir), rows)
    doc_freq = Counter(
        chunk for _, text in rows for chunk in set(split_into_chunks(text))
    )
    seen = Counter()
    doc_ids_by_window = defaultdict(list)
    for doc_id, text in rows:
        for window in window_starts(text):
            doc_ids_by_window[window].append(doc_id)

    def check_and_mark_seen(chunk):
        seen[chunk] += 1
        return seen[chunk] > 1

    def find_duplicate_runs(text, is_duplicate, window_spans):
        runs = (
            (matched, len("".join(run)))
            for matched, run in groupby(split_into_chunks(text), is_duplicate)
        )
        mask = [
            flag
            for matched, n in runs
            for flag in ("x" if matched and n >= 140 else ".") * n
        ]
        for start, end in window_spans:
            mask[start:end] = "x" * (end - start)
        return [
            text[run.start() : run.end()] for run in re.finditer("x+", "".join(mask))
        ]

    for doc_id, text in rows:
        shared_spans, duplicate_spans = [], []
        for window, starts in window_starts(text).items():
            spans = [(start, start + len(window)) for start in starts]
            is_first_doc = doc_ids_by_window[window][0] == doc_id
            shared_spans += spans if len(doc_ids_by_window[window]) > 1 else []
            duplicate_spans += (
                find_self_repeats(text, starts, len(window)) if is_first_doc else spans
            )
        row, runs = actual[doc_id], find_duplicate_runs(
            text, check_and_mark_seen, duplicate_spans
        )
        assert row["n_shared_chars"] == len(
            "".join(find_duplicate_runs(text, lambda c: doc_freq[c] > 1, shared_spans))
        )
        assert row["n_removed_chars"] == len(text) - len(row["text"])
        for span, run in reversed(list(zip(row["removed_spans"], runs, strict=True))):
            removed = text[span["start"] : span["end"]]
            assert removed in run and len(removed) >= len(run) - 48
            text = text[: span["start"]] + text[span["end"] :]
        assert row["text"] == text


def test_keeps_first_occurrence_of_passage_and_all_short_lines(spark):
    passages = [random_text(n, 55) for n in range(100)]
    short_line = random_text(999, 12)
    rows = [
        (
            n,
            f"{random_text(1000 + n, n % 37)} {passages[n % 100]} {random_text(2000 + n, 30)}\n{short_line}",
        )
        for n in range(300)
    ]
    actual = collect_by_id(remove_repeated_passages(make_documents(spark, rows)), rows)
    for doc_id, text in rows[:100]:
        assert actual[doc_id]["text"] == text and actual[doc_id]["n_shared_chars"] > 0
    for doc_id, text in rows[100:]:
        (span,) = actual[doc_id]["removed_spans"]
        assert f" {text[span['start'] : span['end']]}" in f" {passages[doc_id % 100]} "
        assert actual[doc_id]["text"].endswith(short_line)


def test_detects_every_fifty_word_duplicate_across_documents(spark, small_dir):
    rows = sorted(read_document_rows(spark, small_dir))
    actual = collect_by_id(queries.substring_dedup(spark, small_dir), rows)
    first_doc_ids = {}
    missed = []
    for doc_id, text in rows:
        spans = actual[doc_id]["removed_spans"]
        for start, end in fifty_word_spans(text):
            if first_doc_ids.setdefault(text[start:end], doc_id) < doc_id:
                missed.append(
                    not any(s["start"] < end and start < s["end"] for s in spans)
                )
    assert missed and sum(missed) == 0


def test_deduplicates_short_period_text_in_any_context(spark):
    # Synthetic repetitive spam.
    patterns = [
        "the ",
        "x ",
        "buy it now\n",
        "é 漢 ",
        "abcd",
        "哈嘿呵",
        "0123456789abcde ",
    ]
    rows = [
        (
            n,
            f"{random_text(n, 20 + n)} {patterns[n % 7] * (150 - n)} {random_text(100 + n, 20)}",
        )
        for n in range(28)
    ]
    actual = collect_by_id(remove_repeated_passages(make_documents(spark, rows)), rows)
    for doc_id, _ in rows:
        text = actual[doc_id]["text"]
        pattern = patterns[doc_id % 7]
        assert text.startswith(random_text(doc_id, 20 + doc_id))
        assert text.endswith(random_text(100 + doc_id, 20))
        assert (pattern * 8 in text) == (doc_id < 7)
        assert actual[doc_id]["n_shared_chars"] >= 110 * len(pattern)


def test_truncates_long_run_of_repeated_word(spark):
    rows = [(1, "the " * 50_000), (2, "no " * 60)]
    actual = collect_by_id(remove_repeated_passages(make_documents(spark, rows)), rows)
    assert [actual[doc_id]["text"] for doc_id in (1, 2)] == ["the " * 35, "no " * 60]
    assert actual[1]["n_shared_chars"] == actual[2]["n_shared_chars"] == 0


@pytest.mark.parametrize(
    ("alphabet", "lengths"),
    [
        (string.ascii_lowercase, (2, 4)),
        (string.digits, (1, 3)),
        ("abcdefghé漢😀", (1, 1)),
    ],
)
def test_deduplicates_passages_of_short_words(spark, alphabet, lengths):
    rng, rows = Random(1), []
    for n in range(0, 300, 3):
        words = [
            "".join(rng.choices(alphabet, k=rng.randint(*lengths))) for _ in range(102)
        ]
        cross_doc_text, within_doc_text = " ".join(words[:51]), " ".join(words[51:])
        rows += [
            (m, f"{random_text(m, 20)} {cross_doc_text} {random_text(1000 + m, 20)}")
            for m in (n, n + 1)
        ]
        rows.append(
            (n + 2, f"{within_doc_text} {random_text(n + 2, 20)} | {within_doc_text}")
        )
    actual = collect_by_id(remove_repeated_passages(make_documents(spark, rows)), rows)
    assert [len(actual[doc_id]["removed_spans"]) for doc_id, _ in rows] == [
        0,
        1,
        1,
    ] * 100
    for doc_id, _ in rows[1::3]:
        assert actual[doc_id]["text"].startswith(random_text(doc_id, 20))
        assert actual[doc_id]["text"].endswith(random_text(1000 + doc_id, 20))
    for doc_id, text in rows[2::3]:
        assert actual[doc_id]["removed_spans"][0]["start"] > text.index("|")


def test_handles_edge_case_rows(spark):
    repeated_text = f"{random_text(20, 80)} 😀 {random_text(20, 80)}"
    rows = [(20, LONG_TEXT), (21, repeated_text), (22, random_text(12, 60))]
    actual = collect_by_id(
        remove_repeated_passages(make_edge_case_documents(spark, rows)),
        EDGE_CASE_ROWS + rows,
    )
    text_by_id = dict(EDGE_CASE_ROWS + rows)
    assert {
        doc_id
        for doc_id, row in actual.items()
        if row["text"] != (text_by_id[doc_id] or "")
    } == {20, 21, None}
    assert actual[20]["text"] == actual[None]["text"] == ""
    assert actual[21]["text"].startswith(f"{random_text(20, 80)} 😀")
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
