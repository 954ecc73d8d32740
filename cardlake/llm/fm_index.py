"""An FM-index over a sorted list of words, searched for many patterns at once.

The text is |word|word|...|.  A pattern's places are an interval of ranks among the
text's sorted suffixes, and the pattern grows to the left, one symbol at a time.  An
index of the words written backwards grows it to the right instead.
"""

from __future__ import annotations

import numpy as np

DELIMITER = 0


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class FmIndex:
    """``letters`` holds sorted words side by side as numbers from 1, and ``sizes`` how many each word has."""

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        text = np.zeros(len(letters) + len(sizes) + 1, np.int64)
        text[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = letters
        self.words, self._size, self._base = len(sizes), len(text) + 1, int(text.max(initial=0)) + 2
        suffixes = sorted_suffixes(text)
        before = text[suffixes - 1]
        # Nothing stands before the whole text.  So one delimiter fewer stands before a
        # suffix than begins one, and all patterns that begin with a letter come one rank later.
        before[0] = self._base - 1
        order = np.argsort(before, kind="stable")
        self._before, self._order = before, before[order] * self._size + order
        self._grown = np.empty(len(text), np.int64)
        self._grown[order] = np.arange(len(text)) + (before[order] != DELIMITER)

    def ends(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """``count`` intervals of the pattern that is only a delimiter."""
        return np.zeros(count, np.int64), np.full(count, self.words + 1)

    def grow(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with ``symbol`` put before them; empty ones where there is no such place.

        A pattern that a delimiter begins and ends is a word, and its interval begins with the word's number.
        """
        return tuple(np.searchsorted(self._order, symbol * self._size + bound) + (symbol != DELIMITER) for bound in (low, high))

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All letters that stand before each pattern: its number, the letter and the grown interval.

        Intervals must be equal or apart, as those of patterns of one length are.
        """
        first, node = np.unique(low, return_inverse=True)
        last = np.zeros(len(first), np.int64)
        last[node] = high
        place = runs(first, last - first)
        letter = np.repeat(np.arange(len(first)), last - first) * self._base + self._before[place]
        letter, at, count = np.unique(letter, return_index=True, return_counts=True)
        owner, letter = np.divmod(letter, self._base)
        real = letter != DELIMITER
        owner, letter, start, count = owner[real], letter[real], self._grown[place[at[real]]], count[real]
        begins = np.searchsorted(owner, np.arange(len(first) + 1))
        each = np.diff(begins)[node]
        way = runs(begins[node], each)
        return np.repeat(np.arange(len(low)), each), letter[way], start[way], start[way] + count[way]


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Places of the text's suffixes in sorted order, by ranks of parts that double in length each time.

    Delimiters count as different, in their order, so no comparison goes beyond a word.
    """
    rank, size = np.unique(text, return_inverse=True)[1] + len(text), 1
    delimiters = text == DELIMITER
    rank[delimiters] = np.arange(np.count_nonzero(delimiters))
    while True:
        key = rank * (2 * len(text) + 2)
        key[:-size] += rank[size:] + 1
        order = np.argsort(key, kind="stable")
        steps = np.append(0, np.cumsum(np.diff(key[order]) > 0))
        rank[order] = steps
        size *= 2
        if steps[-1] == len(text) - 1:
            return order
