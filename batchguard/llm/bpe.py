"""Encode and decode text using a byte-level BPE vocabulary with end-of-word suffixes."""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from batchguard.llm.bpe_merges import MergeRules, WordEncoder, build_merge_rules
from batchguard.llm.text_arrays import map_texts, lengths_to_offsets

# Bytes of text per trie. Larger chunks deduplicate more words but need more memory.
TRIE_TEXT_BYTES = 2**20
# A task clears its word cache once the cached words and token ids exceed this size.
REMEMBERED_BYTES = 2**25

# Vocabulary files store these bytes unchanged and map the rest to characters starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN_BYTES = dict(enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 0x100))
# Fast path: these letters, followed by punctuation that cannot start a contraction, need no
# Unicode tables.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_MARKS = '!"#$%&()*+,-./:;?'


@dataclass(frozen=True)
class BpeTokenizer:
    """The vocabulary, merge rules, normalizer and pre-tokenizer from a tokenizer file."""

    tokens: pa.Array
    special_tokens: dict[str, int]
    rules: MergeRules
    normalizer: normalizers.Normalizer
    pre_tokenizer: pre_tokenizers.PreTokenizer

    def words_of(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into words, leaving special tokens unchanged."""
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        pattern = "|".join(re.escape(token) for token in longest_first if token in text)
        words = []
        for index, part in enumerate(
            re.split(f"({pattern})", text) if pattern else [text]
        ):
            if index % 2:
                words.append(part)
            else:
                splits = self.pre_tokenizer.pre_tokenize_str(
                    self.normalizer.normalize_str(part)
                )
                words += [_token_to_bytes(word).decode() for word, _ in splits]
        return words


class TextEncoder:
    """Per-task text encoder that caches token ids by word, so only cache misses enter a trie."""

    def __init__(self, tokenizer: BpeTokenizer):
        self._tokenizer = tokenizer
        self._word_encoder = self._known_words = self._known_ids = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return _encode_parts(texts.cast(pa.string()), self._encode_runs)

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        """Normalize runs of non-whitespace characters, split them into words and encode them."""
        letters = pc.utf8_rtrim(runs, _PLAIN_MARKS)
        punct = pc.utf8_ltrim(runs, _PLAIN_LETTERS)
        needs_fallback = pc.not_equal(
            pc.binary_join_element_wise(letters, punct, ""), runs
        )
        fallback = [
            " ".join(self._tokenizer.words_of(run))
            for run in runs.filter(needs_fallback).to_pylist()
        ]
        fast_path = pc.binary_join_element_wise(pc.utf8_lower(letters), punct, " ")
        normalized = pc.replace_with_mask(
            fast_path, needs_fallback, pa.array(fallback, pa.string())
        )
        return _encode_parts(normalized, self._encode_words)

    def _encode_words(self, distinct_words: pa.Array) -> pa.ListArray:
        is_first_call = self._word_encoder is None
        if (
            is_first_call
            or self._known_words.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES
        ):
            special = self._tokenizer.special_tokens
            self._word_encoder = WordEncoder(self._tokenizer.rules)
            self._known_words = pa.array(list(special), pa.binary())
            self._known_ids = pa.array(
                [[i] for i in special.values()], pa.list_(pa.int32())
            )
        words = distinct_words.cast(pa.binary())
        uncached = words.filter(pc.invert(pc.is_in(words, self._known_words)))
        new_words, offsets, ids = self._word_encoder.encode(
            uncached.to_numpy(zero_copy_only=False)
        )
        new_ids = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        self._known_words = pa.concat_arrays(
            [self._known_words, pa.array(new_words, pa.binary())]
        )
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(pc.index_in(words, self._known_words))


def load_bpe_tokenizer(path: str) -> BpeTokenizer:
    """Load an uncased byte-level BPE with end-of-word suffixes from a ``tokenizers`` file.

    The file is only needed on the driver. Raises ``ValueError`` for other tokenizer types.
    """
    content = Path(path).read_text(encoding="utf-8")
    config = json.loads(content)
    hf_tokenizer = Tokenizer.from_str(content)
    model = config["model"]
    suffix = model.get("end_of_word_suffix")
    if (
        not (suffix and hf_tokenizer.normalizer and hf_tokenizer.pre_tokenizer)
        or hf_tokenizer.decoder
    ):
        raise ValueError(
            f"{path} is not a BPE tokenizer with word ends and without a decoder"
        )
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocab = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special
    }
    token_specs = {
        token_id: (_token_to_bytes(token.removesuffix(suffix)), token.endswith(suffix))
        for token, token_id in vocab.items()
    }
    merges = [
        (vocab[left], vocab[right], vocab[left + right])
        for left, right in model["merges"]
    ]
    tokens = pa.array(
        map(hf_tokenizer.id_to_token, range(hf_tokenizer.get_vocab_size())), pa.string()
    )
    tokenizer = BpeTokenizer(
        tokens,
        special,
        build_merge_rules(token_specs, merges),
        hf_tokenizer.normalizer,
        hf_tokenizer.pre_tokenizer,
    )
    splits_as_expected = tokenizer.words_of("One\t Two?!") == ["one", "two", "?!"]
    if not splits_as_expected or not all(
        re.fullmatch(r"<\W?\w+\W?>", token) for token in special
    ):
        raise ValueError(
            f"{path} does not split text into lower-case words and punctuation"
        )
    return tokenizer


def encode_documents(
    docs: DataFrame, tokenizer: BpeTokenizer, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, plus the ``decoded`` text if ``decode`` is set.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null,
    empty or blank text produces no ids. Text is never truncated, and no shuffle is required.
    """
    encoder = TextEncoder(tokenizer)

    def encode_batch(texts: pa.Array) -> dict:
        ids = encoder.encode(texts)
        return {
            "token_ids": ids,
            "decoded": _decode_token_ids(ids, tokenizer.tokens) if decode else None,
        }

    schema = "token_ids array<int>" + (", decoded string" if decode else "")
    encoded = map_texts("text", encode_batch, schema, TRIE_TEXT_BYTES)
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_documents(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` into space-separated tokens, returning ``doc_id`` and ``decoded``.

    Special tokens are kept, null and unknown ids are skipped, and a null array gives empty text.
    """
    tokens = tokenizer.tokens

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode_token_ids(ids, tokens) for ids in batches)

    ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    valid_ids = F.filter(ids, lambda token_id: token_id.between(0, len(tokens) - 1))
    return encoded.select("doc_id", decode(valid_ids).alias("decoded"))


def _encode_parts(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split on whitespace, encode each distinct part once, and concatenate the ids per text."""
    parts = pc.ascii_split_whitespace(texts)
    dict_encoded = parts.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    part_offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    return pa.ListArray.from_arrays(ids.offsets.take(part_offsets), ids.values)


def _decode_token_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy()).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.take(ids.flatten())), " "
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_HIDDEN_BYTES).encode("latin-1")
