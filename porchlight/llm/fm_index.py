"""An FM-index over passages of small positive integers.

The index holds the symbol before each suffix in sorted order of the suffixes,
as a wavelet matrix. Backward search extends a phrase one symbol to the left by
two ranks, for all phrases at once. Places are found by walking left to the next
suffix whose position is kept.
"""

from __future__ import annotations

import numpy as np

# Every so many symbols, and at each start of a passage, a suffix keeps its position.
SAMPLE_STEP = 8

U64 = np.uint64


class Bits:
    """Packed bits with counts of the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(U64)
        self.counts = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(U64) & U64(1)).astype(bool)

    def before(self, at: np.ndarray) -> np.ndarray:
        low = (U64(1) << (at & 63).astype(U64)) - U64(1)
        return self.counts[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in sorted order; each 0 ends a passage and differs from every other 0.

    Sorts by the first symbol, then by twice as many symbols each turn, and
    only those suffixes that still tie.
    """
    n, ends = len(text), text == 0
    first = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + ends.sum())
    rank, tied, key, known = np.zeros(n, np.int64), np.arange(n), first, 0
    while len(tied):
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        at = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.diff(rank[tied], prepend=-1) != 0, at, 0))
        new = np.diff(key, prepend=-1) != 0
        rank[tied] += np.maximum.accumulate(np.where(new, at, 0)) - group
        tied = tied[~(new & np.append(new[1:], True))]
        known = max(2 * known, 1)
        key = rank[tied] * n + rank[tied + known] if len(tied) else key
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class FMIndex:
    """Finds phrases in ``text``: passages of symbols from 1 to ``largest``, each followed by a 0."""

    def __init__(self, text: np.ndarray, largest: int):
        order = suffix_order(text)
        self.size = len(text)
        values = text[order - 1]
        self.levels = []
        for shift in reversed(range(int(largest).bit_length())):
            ones = (values >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), len(ones) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])
        # Values now lie together, each from its own start; suffixes are sorted by their first symbol.
        counts = np.bincount(text, minlength=largest + 1)
        starts = np.zeros(largest + 1, np.int64)
        seen, at = np.unique(values, return_index=True)
        starts[seen] = at
        self.shift = np.cumsum(counts) - counts - starts
        kept = (order % SAMPLE_STEP == 0) | (text[order - 1] == 0)
        self.kept, self.places = Bits(kept), order[kept]

    def extend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows among the suffixes that start with ``symbols``, from the rows of what follows."""
        for shift, ones, zeros in self.levels:
            before = ones.before(rows)
            rows = np.where(symbols >> shift & 1, zeros + before, rows - before)
        return rows + self.shift[symbols]

    def before(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that are one symbol longer."""
        symbols = np.zeros(len(rows), np.int64)
        for shift, ones, zeros in self.levels:
            one, before = ones[rows], ones.before(rows)
            symbols |= one.astype(np.int64) << shift
            rows = np.where(one, zeros + before, rows - before)
        return rows + self.shift[symbols]

    def find(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, place) of every occurrence of ``words[start : start + length]``."""
        phrase = np.flatnonzero(lengths > 0)
        low, high = np.zeros(len(phrase), np.int64), np.full(len(phrase), self.size, np.int64)
        done = []
        for step in range(1, int(lengths.max(initial=0)) + 1):
            symbols = words[starts[phrase] + lengths[phrase] - step]
            low, high = self.extend(symbols, low), self.extend(symbols, high)
            ended = (lengths[phrase] == step) & (low < high)
            done.append((phrase[ended], low[ended], high[ended]))
            going = (lengths[phrase] > step) & (low < high)
            phrase, low, high = phrase[going], low[going], high[going]
        if not done:
            return phrase, low
        phrase, low, high = (np.concatenate(x) for x in zip(*done, strict=True))
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(phrase, sizes), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        places, left, walked = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            kept = self.kept[rows]
            places[left[kept]] = self.places[self.kept.before(rows[kept])] + walked
            left, rows = left[~kept], self.before(rows[~kept])
            walked += 1
        return places
