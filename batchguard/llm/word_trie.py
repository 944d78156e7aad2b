"""A word trie for dynamic programming where each state depends only on the current prefix."""

from collections.abc import Callable, Iterable, Iterator, Mapping


class WordTrie[Word: (str, bytes)]:
    """An implicit trie with nodes in depth-first order.

    Words are inserted in sorted order, so each one branches off the previous word's path and only
    the length of their common prefix needs to be stored. With ``marked_ends``, the last symbol of a
    word is treated as a distinct end-of-word symbol and is never shared with a longer word.
    """

    def __init__(self, words: Iterable[Word], marked_ends: bool = False):
        self.words = sorted(set(words))
        self._forks = []
        previous = ()
        for word in self.words:
            depth = 0
            for previous_symbol, symbol in zip(previous, word):
                if previous_symbol != symbol:
                    break
                depth += 1
            self._forks.append(depth)
            previous = word[:-1] if marked_ends else word

    def propagate[State](
        self, initial_state: State, step: Callable[[Word, int, list[State]], State]
    ) -> Iterator[tuple[Word, list[State]]]:
        """Traverse depth first, yielding each word with the states from root to terminal node.

        ``step(word, depth, path)`` computes the state of ``word[:depth]`` from those of its shorter
        prefixes. It runs once per node, however many words share it. The yielded path list is
        reused and mutated between iterations.
        """
        path = [initial_state]
        for word, common_prefix_len in zip(self.words, self._forks):
            del path[common_prefix_len + 1 :]
            for depth in range(common_prefix_len + 1, len(word) + 1):
                path.append(step(word, depth, path))
            yield word, path


class SuffixIndex[Word: (str, bytes)](dict):
    """Cached lookup of the vocabulary entries that match a suffix of the key.

    A lookup returns the ``lookback``, followed by each vocabulary's ``(length, value)`` matches,
    longest first. The lookback is the length of the longest suffix that is a proper prefix of an
    entry, so the next key needs only those symbols plus the next one. Few distinct keys occur, and
    each result is computed once.
    """

    def __init__(self, *vocabularies: Mapping[Word, int]):
        self._vocabularies = vocabularies
        entries = (entry for vocabulary in vocabularies for entry in vocabulary)
        self._beginnings = {
            entry[:n] for entry in entries for n in range(1, len(entry))
        }

    def __missing__(self, key: Word) -> tuple:
        suffixes = [key[start:] for start in range(len(key))]
        lookback = next(
            (len(suffix) for suffix in suffixes if suffix in self._beginnings), 0
        )
        matches = (
            tuple(
                (len(suffix), vocabulary[suffix])
                for suffix in suffixes
                if suffix in vocabulary
            )
            for vocabulary in self._vocabularies
        )
        self[key] = result = lookback, *matches
        return result
