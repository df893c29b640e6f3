"""A full-text index over a vocabulary that finds words with one error.

The words stand in one text, each between two delimiters.  Its suffixes, sorted,
have those with a common start next to each other, and the characters before
the suffixes are enough to find the ranks of all suffixes that start with one
character more.  As the words are stored backwards, that extends a match to the
right: a search begins with the delimiter before a word and takes its characters
in order.  The mirrored search uses an index of the reversed words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Found = tuple[np.ndarray, np.ndarray, np.ndarray]


class WordIndex:
    """Searches distinct words, given as Latin-1 bytes without a zero byte.

    A state is a query's number with the first and last + 1 rank of the suffixes
    that match so far."""

    def __init__(self, words: list[bytes]):
        order = sorted(range(len(words)), key=lambda at: words[at][::-1])
        self._order = np.array(order, dtype=np.int64)
        text = np.frombuffer(b"\0" + b"".join(words[at][::-1] + b"\0" for at in order), dtype=np.uint8)
        size = len(text)
        # Delimiters are ranked like the words behind them; the last has none.
        rank = text.astype(np.int64) + len(words)
        delimiters = np.flatnonzero(text == 0)
        rank[delimiters] = np.arange(1, len(words) + 2)
        rank[-1] = 0
        done, width = False, 1
        while not done:
            ahead = np.zeros(size, dtype=np.int64)
            ahead[:-width] = rank[width:] + 1
            keys = rank * (max(size, 256 + len(words)) + 2) + ahead
            suffixes = np.argsort(keys, kind="stable")
            ordered = keys[suffixes]
            new = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
            rank = np.empty(size, dtype=np.int64)
            rank[suffixes] = new
            done, width = new[-1] == size - 1, min(2 * width, size - 1)
        before = text[suffixes - 1].astype(np.int64)
        self._size, self._before = size, before
        self._symbols = np.unique(text[text > 0]).astype(np.int64)
        self._keys = np.sort(before * (size + 1) + np.arange(size))
        self._all = len(words) + 1

    def _extend(self, state: Found, symbol: np.ndarray) -> Found:
        """The states that also match one more character."""
        query, low, high = state
        base = symbol * (self._size + 1)
        low, high = np.searchsorted(self._keys, base + low), np.searchsorted(self._keys, base + high)
        alive = low < high
        return query[alive], low[alive], high[alive]

    def _branch(self, state: Found, unlike: np.ndarray) -> Found:
        """The states after any character but the one in ``unlike``."""
        query, low, high = state
        few = high - low <= len(self._symbols)
        at = np.flatnonzero(few)
        size = (high - low)[at]
        owner = np.repeat(at, size)
        symbol = self._before[np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + low[owner]]
        owner, symbol = np.divmod(np.unique(owner * 256 + symbol), 256)
        many = np.flatnonzero(~few)
        owner = np.concatenate((owner, np.repeat(many, len(self._symbols))))
        symbol = np.concatenate((symbol, np.tile(self._symbols, len(many))))
        wanted = (symbol > 0) & (symbol != unlike[owner])
        owner, symbol = owner[wanted], symbol[wanted]
        return self._extend((query[owner], low[owner], high[owner]), symbol)

    def _one_error(self, letters: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        count, length = letters.shape
        none = np.zeros(count, dtype=np.int64)
        right: Found = (np.arange(count), none, none + self._all)
        for at in range(exact):
            right = self._extend(right, letters[right[0], at])
        wrong: Found = (none[:0], none[:0], none[:0])
        for at in range(exact, length + 1):
            expected = letters[right[0], at] if at < length else np.zeros(len(right[0]), dtype=np.int64)
            other = self._branch(right, expected)
            # One character more than the query has ...
            wrong = _joined(wrong, other)
            if at == length:
                break
            wrong = self._extend(wrong, letters[wrong[0], at])
            # ... another one, or one less; of equal neighbours the last is left out.
            last = expected != (letters[right[0], at + 1] if at + 1 < length else 0)
            wrong = _joined(wrong, other, tuple(part[last] for part in right))
            right = self._extend(right, expected)
        query, found, _ = self._extend(wrong, np.zeros(len(wrong[0]), dtype=np.int64))
        # Rank 0 is the last delimiter, which no word follows.
        return query[found > 0], self._order[found[found > 0] - 1]

    def near(self, queries: list[bytes], exact: list[int], batch: int = 20_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of queries and of the words that differ from them by exactly
        one inserted, deleted or replaced character, behind the first
        ``exact[i]`` characters of query i."""
        groups: dict[tuple[int, int], list[int]] = {}
        for at, query in enumerate(queries):
            groups.setdefault((len(query), exact[at]), []).append(at)
        for (length, same), members in groups.items():
            for start in range(0, len(members), batch):
                part = members[start:start + batch]
                letters = np.frombuffer(b"".join(queries[at] for at in part), dtype=np.uint8).reshape(len(part), length)
                query, found = self._one_error(letters.astype(np.int64), same)
                yield np.array(part)[query], found


def _joined(*states: Found) -> Found:
    return tuple(np.concatenate(parts) for parts in zip(*states))
