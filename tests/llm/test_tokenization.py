"""Tests for BPE against the tokenizers library and token counts against exhaustive search."""

import hashlib
from functools import cache
from itertools import batched
from random import Random

import pyarrow as pa
import pytest
import regex
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from batchguard.llm import bpe, queries
from batchguard.llm.bpe import (
    TextEncoder,
    decode_documents,
    encode_documents,
    load_bpe_tokenizer,
)
from batchguard.llm.token_counts import UNKNOWN_PENALTY, count_tokens
from batchguard.llm.word_trie import WordTrie
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_words,
    read_document_rows,
)

TRICKY_PARTS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'",
    "!",
    "ß",
    "Σ",
    "é",
    "aa",
    "12",
]
TRICKY_PARTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</w>", "The"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_bpe_tokenizer(queries.tokenizer_path(queries.BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.tokenizer_path(queries.BPE_FILE))


def encode_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_trie_visits_each_shared_prefix_once():
    visited = []

    def visit(word, depth, path):
        visited.append(word[:depth])
        return path[-1] + word[depth - 1]

    trie = WordTrie(["tea", "to", "ten", "te", "tea", "a"])
    assert all(word == path[-1] for word, path in trie.propagate("", visit))
    assert visited == ["a", "t", "te", "tea", "ten", "to"]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(TRICKY_PARTS) | st.text(max_size=4)).map("".join))
)
def test_encoding_matches_library_for_arbitrary_text(tokenizer, library, texts):
    encoded = TextEncoder(tokenizer).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [encode_token_ids(library, text) for text in texts]


def test_merges_match_library_for_vocabulary_and_character_runs(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 300_000)
    texts = [token.removesuffix("</w>") for token in library.get_vocab()]
    texts += [first + second for first, second in zip(texts[:5000], texts[1:])]
    texts += [word * n for n in (1, 3) for word in random_words(Random(1), 3000, "aho")]
    texts += [char * n for char in "a.-!o" for n in range(1, 70)]
    encoder = TextEncoder(tokenizer)
    for batch in batched(texts, 7000):
        assert encoder.encode(pa.array(batch)).to_pylist() == [
            encode_token_ids(library, t) for t in batch
        ]


def test_encodes_and_decodes_edge_case_rows_without_truncation(
    spark, tokenizer, library
):
    encoded_df = encode_documents(make_edge_case_documents(spark), tokenizer)
    encoded = collect_by_id(encoded_df, EDGE_CASE_ROWS)
    decoded = collect_by_id(decode_documents(encoded_df, tokenizer), EDGE_CASE_ROWS)
    for doc_id, text in dict(EDGE_CASE_ROWS).items():
        token_ids = encode_token_ids(library, text)
        assert encoded[doc_id]["token_ids"] == token_ids
        assert decoded[doc_id]["decoded"] == library.decode(
            token_ids, skip_special_tokens=False
        )
    assert encode_documents(make_documents(spark, []), tokenizer).collect() == []


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [(1, None), (2, [0, None, -1, 10**6, 49407])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert decode_documents(encoded_df, tokenizer).collect() == [
        (1, ""),
        (2, "! <|endoftext|>"),
    ]


def test_rejects_tokenizer_without_end_of_word_suffix():
    with pytest.raises(ValueError, match="word ends"):
        load_bpe_tokenizer(queries.tokenizer_path("byte_bpe_50k.json"))


def test_round_trip_query_hashes_match_library_output(spark, tiny_dir, library):
    rows = read_document_rows(spark, tiny_dir)
    actual = collect_by_id(queries.bpe_round_trip(spark, tiny_dir), rows)
    for doc_id, text in rows:
        token_ids = encode_token_ids(library, text)
        hash_inputs = " ".join(map(str, token_ids)), library.decode(
            token_ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        assert list(actual[doc_id].values()) == [doc_id, len(token_ids), *digests]


def test_token_counts_match_highest_scoring_segmentation(spark):
    rng = Random(3)
    pieces = {piece[:3]: -rng.randint(1, 4) for piece in random_words(rng, 30, "abé")}
    pieces |= {"a": -2, "b": -1, " ": -1, "  ": -1, " a": -3, " ab": -2}
    unknown_score = min(pieces.values()) - UNKNOWN_PENALTY

    @cache
    def score_segmentations(word):
        prefixes = {
            word[:n]: (pieces[word[:n]], 1) for n in (1, 2, 3) if word[:n] in pieces
        }
        prefixes.setdefault(word[0], (unknown_score, len(word[0].encode())))
        return {
            (score + suffix_score, neg_suffix_count - n_tokens)
            for prefix, (score, n_tokens) in prefixes.items()
            for suffix_score, neg_suffix_count in (
                score_segmentations(word[len(prefix) :]) if prefix != word else [(0, 0)]
            )
        }

    rows = [(n, "".join(rng.choices("aabbé😀  ", k=n))) for n in range(1, 80)]
    scores = {piece.replace(" ", "▁"): score for piece, score in pieces.items()}
    actual = collect_by_id(count_tokens(make_documents(spark, rows), scores), rows)
    for doc_id, text in rows:
        words = regex.findall(" +[^ ]*", " " + text)
        score, neg_token_count = map(
            sum, zip(*(max(score_segmentations(word)) for word in words))
        )
        assert list(actual[doc_id].values()) == [
            doc_id,
            -neg_token_count,
            len(words),
            score,
        ]


def test_counts_tokens_in_edge_case_rows_without_truncation(spark):
    actual = collect_by_id(
        count_tokens(make_edge_case_documents(spark), {"▁": -1.0}), EDGE_CASE_ROWS
    )
    for doc_id, text in dict(EDGE_CASE_ROWS).items():
        assert actual[doc_id]["n_tokens"] == (len(text.encode()) + 1 if text else 0)
    assert count_tokens(make_documents(spark, []), {}).collect() == []


def test_token_counts_are_close_to_sentencepiece(spark, tiny_dir):
    rows = read_document_rows(spark, tiny_dir)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        queries.tokenizer_path(queries.PIECES_FILE)
    )
    actual = collect_by_id(queries.token_counts(spark, tiny_dir), rows)
    expected_total = sum(len(reference_tokenizer.encode(text)) for _, text in rows)
    assert sum(row["n_tokens"] for row in actual.values()) == pytest.approx(
        expected_total, rel=0.05
    )
