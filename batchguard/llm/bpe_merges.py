"""Byte-pair encode batches of words using dynamic programming over a trie.

Any prefix of a BPE token sequence is itself the encoding of the text it covers, so a word's
encoding can be reconstructed from the last token of each of its prefixes. That is the unique token
which ends at that position and would not merge with the preceding token. Common prefixes are
computed only once.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from batchguard.llm.word_trie import SuffixIndex, WordTrie

_WORD_START = -1
_SINGLE_BYTE = (-1, None, None)


@dataclass(frozen=True)
class MergeRules:
    """BPE merge rules, with bytes-to-id lookups for word-internal and word-final tokens.

    ``ranks`` maps each token pair to its merge priority. ``origins`` maps each multi-byte token to
    the rank and the left and right tokens of the merge that produces it.
    """

    inner_tokens: dict[bytes, int]
    final_tokens: dict[bytes, int]
    ranks: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]

    def stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked before ``until`` crosses the boundary between two tokens.

        Undoes the tokens' merges in reverse order and checks each pair adjacent to the boundary.
        """
        while self.ranks.get((left, right), math.inf) >= until:
            left_rank, _, left_tail = self.origins.get(left, _SINGLE_BYTE)
            right_rank, right_head, _ = self.origins.get(right, _SINGLE_BYTE)
            if left_rank > right_rank:
                left, until = left_tail, left_rank
            elif right_head is not None:
                # When the same merge applies at two positions, the leftmost takes priority.
                right, until = right_head, right_rank + 1
            else:
                return True
        return False


class WordEncoder:
    """BPE word encoder that caches suffix lookups and token-pair compatibility checks."""

    def __init__(self, rules: MergeRules):
        self._stay_apart = rules.stay_apart
        self._endings = SuffixIndex(rules.inner_tokens, rules.final_tokens)
        self._n_ids = 1 + max(
            *rules.inner_tokens.values(), *rules.final_tokens.values()
        )
        self._verdicts: dict[int, bool] = {}

    def encode(
        self, words: Iterable[bytes]
    ) -> tuple[list[bytes], list[int], list[int]]:
        """Return the sorted distinct words, their token offsets, and the flattened token ids."""
        suffix_index = self._endings
        pair_cache = self._verdicts
        n_ids = self._n_ids

        def find_last_token(word: bytes, end: int, path: list) -> tuple[int, int, int]:
            match_length, inner, final = suffix_index[word[end - 1 - path[-1][2] : end]]
            for length, token in final if end == len(word) else inner:
                prev_token = path[end - length][0]
                is_compatible = pair_cache.get(pair_key := prev_token * n_ids + token)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        prev_token, token
                    )
                if is_compatible:
                    return token, end - length, match_length
            raise ValueError(
                f"the vocabulary has no token for the byte {word[end - 1]}"
            )

        trie = WordTrie(words, marked_ends=True)
        offsets = [0]
        ids = []
        for word, path in trie.propagate((_WORD_START, 0, 0), find_last_token):
            reversed_ids, start = [], len(word)
            while start:
                token, start, _ = path[start]
                reversed_ids.append(token)
            ids += reversed_ids[::-1]
            offsets.append(len(ids))
        return trie.words, offsets, ids


def build_merge_rules(
    token_specs: dict[int, tuple[bytes, bool]], merges: list[tuple[int, int, int]]
) -> MergeRules:
    """Build rules from each token's bytes and end-of-word flag, and ``(left, right, merged)`` ids.

    Unreachable tokens, whose own bytes do not merge into them, are excluded.
    """
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    rules = MergeRules({}, {}, ranks, {})
    reachable = {
        token
        for token, (token_bytes, _) in token_specs.items()
        if len(token_bytes) == 1
    }
    seen = set(reachable)
    for rank, (left, right, merged) in enumerate(merges):
        if left not in seen or right not in seen or merged in seen:
            raise ValueError(
                "each token must come from one merge, after those of its halves"
            )
        seen.add(merged)
        if (
            left in reachable
            and right in reachable
            and rules.stay_apart(left, right, until=rank)
        ):
            rules.origins[merged] = rank, left, right
            reachable.add(merged)
    for token in reachable:
        token_bytes, ends_word = token_specs[token]
        (rules.final_tokens if ends_word else rules.inner_tokens)[token_bytes] = token
    return rules
