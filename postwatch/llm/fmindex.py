"""A compressed full-text index over word codes: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np

_ONE, _LOW = np.uint64(1), np.int64(63)


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their next ``depth`` codes (or more), by prefix doubling."""
    rank = text.astype(np.int64)
    order = np.argsort(rank, kind="stable")
    width = 1
    while width < depth:
        key = rank * (int(rank.max()) + 2)
        key[: len(rank) - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty_like(key)
        rank[order] = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
        width *= 2
    return order


class FMIndex:
    """Finds all places of many word sequences at once, going backward one word at a time.

    ``text`` holds codes from 0 up and ends with a 0; no sequence that is searched may hold one. Suffixes are sorted by ``depth`` codes, the longest sequence that may be
    searched. The text itself is not kept: only one bit per code and level, with block counts.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.order = sorted_suffixes(text, depth)
        codes = text[self.order - 1].astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels = max(1, int(text.max()).bit_length())
        self.bits, self.counts, self.zeros = [], [], []
        for shift in range(self.levels - 1, -1, -1):
            one = (codes >> shift & 1).astype(bool)
            packed = np.zeros(-(-(len(codes) + 1) // 64) * 8, np.uint8)
            some = np.packbits(one, bitorder="little")
            packed[: len(some)] = some
            blocks = packed.view(np.uint64)
            self.bits.append(blocks)
            self.counts.append(np.concatenate(([0], np.cumsum(np.bitwise_count(blocks), dtype=np.int64))))
            self.zeros.append(int(len(codes) - one.sum()))
            codes = np.concatenate((codes[~one], codes[one]))
        symbols = np.arange(len(self.starts) - 1)
        self.base = self._walk(np.zeros(len(symbols), np.int64), symbols)

    def _walk(self, at: np.ndarray, codes: np.ndarray) -> np.ndarray:
        for level in range(self.levels):
            block = at >> 6
            below = (_ONE << (at & _LOW).astype(np.uint64)) - _ONE
            ones = self.counts[level][block] + np.bitwise_count(self.bits[level][block] & below)
            at = np.where(codes >> (self.levels - 1 - level) & 1, self.zeros[level] + ones, at - ones)
        return at

    def whole(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with each code."""
        return self.starts[codes], self.starts[codes + 1]

    def extend(self, low: np.ndarray, high: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges after putting one code before each sequence found so far."""
        both = self._walk(np.concatenate((low, high)), np.concatenate((codes, codes)))
        shift = self.starts[codes] - self.base[codes]
        return both[: len(low)] + shift, both[len(low) :] + shift
