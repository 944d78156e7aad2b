"""Count tokens under a unigram model, scoring each shared prefix of the pre-tokens only once."""

import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from batchguard.llm.text_arrays import Ragged, map_texts, utf8_bytes
from batchguard.llm.word_trie import SuffixIndex, WordTrie

# Bytes of text per trie. Larger values deduplicate more words but use more memory.
TRIE_TEXT_BYTES = 2**24
# SentencePiece's whitespace marker, and its unknown-piece penalty relative to the rarest piece.
SPACE_SIGN = "▁"
UNKNOWN_PENALTY = 10.0
# Scores are summed as integer multiples of this unit so that ties compare exactly.
SCORE_UNIT = 2.0**-20


def load_piece_scores(path: str) -> dict[str, float]:
    """Load the log-probability of each non-reserved piece from a SentencePiece model file.

    Unigram models store log-probabilities. BPE models only store ranks, which are converted using
    Zipf's law, so the resulting token counts only approximate those of the BPE model.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    is_reserved = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in is_reserved)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == scores.round()).all():
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Count the tokens in each document's most likely segmentation, without a shuffle.

    Returns ``doc_id``, ``n_tokens``, ``n_pre_tokens`` and ``log_probability``.

    As in SentencePiece, each text gets a leading space, a pre-token is a run of spaces plus the
    following word, and unknown characters fall back to one token per byte. Ties go to the
    segmentation with the fewest tokens. Null or empty texts produce zeros.
    """
    scores = {
        piece.replace(SPACE_SIGN, " "): round(score / SCORE_UNIT)
        for piece, score in piece_scores.items()
    }

    def count_batch(texts: pa.Array) -> dict:
        words, word_ids = _pre_tokenize(texts)
        best_by_word = _best_paths(words, scores)
        best = np.array([best_by_word[word] for word in words], np.int64).reshape(-1, 2)
        score, n_tokens = (
            word_ids.reduce(np.add, column[word_ids.values]) for column in best.T
        )
        return {
            "n_tokens": n_tokens,
            "n_pre_tokens": word_ids.lengths,
            "log_probability": score * SCORE_UNIT,
        }

    schema_ddl = "n_tokens long, n_pre_tokens long, log_probability double"
    counts = map_texts("text", count_batch, schema_ddl, TRIE_TEXT_BYTES)
    return docs.select("doc_id", counts.alias("counted")).select("doc_id", "counted.*")


def _pre_tokenize(texts: pa.Array) -> tuple[list[str], Ragged]:
    """Return the distinct pre-tokens and each text dictionary-encoded as indices into them."""
    normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_SIGN, " ")
    prefix = pc.if_else(pc.equal(normalized, ""), "", " ")
    content = utf8_bytes(pc.binary_join_element_wise(prefix, normalized, ""))
    spaces = Ragged(content.values == ord(" "), content.offsets)
    starts = np.flatnonzero(spaces.values & spaces.run_starts())
    bounds = np.append(starts, len(content.values)).astype(np.int32)
    pre_tokens = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(bounds), pa.py_buffer(content.values)
    ).dictionary_encode()
    indices = Ragged(
        pre_tokens.indices.to_numpy(), np.searchsorted(starts, content.offsets)
    )
    return pre_tokens.dictionary.to_numpy(zero_copy_only=False).tolist(), indices


def _best_paths(
    words: Iterable[str], scores: dict[str, int]
) -> dict[str, tuple[int, int]]:
    """Return the score and token count of each word's Viterbi segmentation."""
    unknown_score = min(scores.values(), default=0) - round(
        UNKNOWN_PENALTY / SCORE_UNIT
    )
    suffix_index = SuffixIndex(scores)

    def viterbi_step(word: str, end: int, path: list) -> tuple[int, int, int]:
        prefix_score, n_tokens, lookback = path[-1]
        lookback, pieces = suffix_index[word[end - 1 - lookback : end]]
        best_score, best_n_tokens = -math.inf, 0
        if word[end - 1] not in scores:
            best_score = prefix_score + unknown_score
            best_n_tokens = n_tokens + len(word[end - 1].encode())
        for length, score in pieces:
            prefix_score, n_tokens, _ = path[end - length]
            score += prefix_score
            if score > best_score or (score == best_score and n_tokens < best_n_tokens):
                best_score, best_n_tokens = score, n_tokens + 1
        return best_score, best_n_tokens, lookback

    return {
        word: path[-1][:2]
        for word, path in WordTrie(words).propagate((0, 0, 0), viterbi_step)
    }
