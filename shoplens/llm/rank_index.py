"""Rank queries over a sequence of small classes, by a wavelet matrix.

A wavelet matrix keeps one bit per item and level. Each level holds one bit of every item's class,
after the items were stably sorted by the bits above it: those with a 0 first. To count a class
before a position, one follows the position down the levels, with one bit count each. That takes
a few bits of memory for each item, and a time that does not depend on the length.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit sequence that counts its ones before any position."""

    def __init__(self, flags: np.ndarray) -> None:
        packed = np.packbits(flags, bitorder="little")
        self.words = np.zeros(len(flags) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones among the first ``at`` bits."""
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << rest) - np.uint64(1)))


class WaveletMatrix:
    """Counts each class of an array before any position."""

    def __init__(self, classes: np.ndarray, n_classes: int) -> None:
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in reversed(range(max(1, (n_classes - 1).bit_length()))):
            ones = (classes >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), len(ones) - int(ones.sum())))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """Items of class ``kind`` among the first ``at``."""
        start = np.zeros_like(at)
        for shift, bits, zeros in self.levels:
            if kind >> shift & 1:
                start, at = zeros + bits.ones(start), zeros + bits.ones(at)
            else:
                start, at = start - bits.ones(start), at - bits.ones(at)
        return at - start
