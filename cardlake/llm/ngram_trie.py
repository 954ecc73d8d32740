"""A two-level n-gram trie in Elias-Fano form.

Level one holds the contexts, level two the words that follow them, each with a
quantised smoothed log probability.  All sequences are monotone and stored as
packed low bits and unary high bits in one flat buffer, which can be mapped into
memory from a file.
"""

from __future__ import annotations

import numpy as np

#: Steps of a stored probability for each power of ten.
LOG_STEPS = 4000
UNSEEN = 0


def quantise(probability: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(probability) * LOG_STEPS) + 1, 1, 65535).astype(np.uint16)


def probability(code: np.ndarray) -> np.ndarray:
    """What ``quantise`` stored; 0 for UNSEEN."""
    return np.where(code == UNSEEN, 0.0, 10.0 ** (-(code.astype(float) - 1) / LOG_STEPS))


class EliasFano:
    """A non-decreasing sequence of integers, read from ``buffer`` at ``offset``."""

    def __init__(self, buffer, offset: int = 0):
        self.size, self._bits, low_bytes, high_bytes = (int(x) for x in np.frombuffer(buffer, "<u8", 4, offset))
        at = offset + 32
        # Eight bytes from every byte position, to read a value that starts anywhere.
        self._low = np.ndarray(max(low_bytes - 7, 0), "<u8", buffer, at, (1,))
        high = np.unpackbits(np.frombuffer(buffer, np.uint8, high_bytes, at + low_bytes), bitorder="little")
        self._gaps = np.flatnonzero(high == 0)
        self._ones = None
        self._high = high
        self.end = at + low_bytes + high_bytes

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = values.astype(np.uint64)
        top = int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(len(values), 1)).bit_length() - 1)
        packed = np.zeros(len(values) * bits, np.uint8)
        for bit in range(bits):
            packed[bit::bits] = (values >> np.uint64(bit)).astype(np.uint8) & 1
        low = np.packbits(packed, bitorder="little").tobytes() + bytes(8)
        high = np.zeros((top >> bits) + len(values) + 1, np.uint8)
        high[(values >> np.uint64(bits)).astype(np.int64) + np.arange(len(values))] = 1
        unary = np.packbits(high, bitorder="little").tobytes()
        return np.array([len(values), bits, len(low), len(unary)], "<u8").tobytes() + low + unary

    def _low_part(self, at: np.ndarray) -> np.ndarray:
        place = at * self._bits
        return self._low[place >> 3] >> (place & 7).astype(np.uint64) & np.uint64((1 << self._bits) - 1)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        if self._ones is None:
            self._ones = np.flatnonzero(self._high)
        return (self._ones[at] - at << self._bits) + self._low_part(at).astype(np.int64)

    def find(self, values: np.ndarray, first: np.ndarray | int = 0, last: np.ndarray | None = None) -> np.ndarray:
        """Place of each value between ``first`` and ``last``, or -1: the successor search inside one high part."""
        if not self.size:
            return np.full(len(values), -1)
        part = np.minimum((values >> self._bits).astype(np.int64), len(self._gaps) - 1)
        low = np.maximum(np.where(part > 0, self._gaps[part - 1] - part + 1, 0), first)
        high = self._gaps[part] - part if last is None else np.minimum(self._gaps[part] - part, last)
        end, wanted = np.minimum(high, self.size), (values & (1 << self._bits) - 1).astype(np.uint64)
        high = end.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = low[open_] + high[open_] >> 1
            less = self._low_part(middle) < wanted[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        inside = low < end
        same = self._low_part(np.where(inside, low, 0)) == wanted
        return np.where(inside & same & (values >> self._bits == part), low, -1)


class Trie:
    """Contexts and their successors over a vocabulary of ``words`` ids."""

    def __init__(self, buffer):
        self._words = int(np.frombuffer(buffer, "<u8", 1)[0])
        self._contexts = EliasFano(buffer, 8)
        self._pointers = EliasFano(buffer, self._contexts.end)
        self._successors = EliasFano(buffer, self._pointers.end)
        self._codes = np.frombuffer(buffer, "<u2", self._successors.size, self._successors.end)

    @staticmethod
    def encode(context: np.ndarray, word: np.ndarray, probabilities: np.ndarray, words: int) -> bytes:
        """From different (context, word) pairs in ascending order."""
        own, first = np.unique(context, return_index=True)
        number = np.repeat(np.arange(len(own)), np.diff(np.append(first, len(context))))
        return b"".join([
            np.array([words], "<u8").tobytes(), EliasFano.encode(own), EliasFano.encode(np.append(first, len(context))),
            EliasFano.encode(number * words + word), quantise(probabilities).astype("<u2").tobytes()])

    def codes(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The stored probability of each word after its context, or UNSEEN."""
        out = np.zeros(len(context), np.uint16)
        number = self._contexts.find(context)
        known = np.flatnonzero(number >= 0)
        number = number[known]
        if len(known):
            place = self._successors.find(number * self._words + word[known], self._pointers[number], self._pointers[number + 1])
            out[known[place >= 0]] = self._codes[place[place >= 0]]
        return out
