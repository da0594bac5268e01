"""Fast hashing of words and word runs, for use inside Arrow batches.

A word is a maximal run of bytes outside ``0x20`` and ``0x09-0x0D``. All functions work on
whole texts and treat null as an empty text. Hashes are 64-bit, identical in every process,
and equal for equal words; different words collide with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# Texts are hashed in groups of about this many bytes, which bounds the working memory.
GROUP_BYTES = 250_000
# Sums of powers modulo 2**64 can be equal for different words of a thousand bytes and more, whatever the base.
LONG_WORD = 256
# Rows taken from an Arrow batch at a time.
BATCH_ROWS = 256

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(29))
    x = x * _U(0xA0761D6478BD642F)
    return x ^ (x >> _U(32))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = mix(np.arange(1, 257, dtype=_U))
_VALUE_LOWER = _VALUE.copy()
_VALUE_LOWER[65:91] = _VALUE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text comes."""

    up = down = np.ones(1, _U)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


def _joined(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each ended by a line break, and the offsets at which they begin."""
    parts = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n" * bool(parts), np.uint8)
    return data, np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)))


def _sums(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give the hash of bytes a..b as ``(sums[b] - sums[a]) * down[a]``."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return sums, down


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of white-space-terminated ``data`` begin and end."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate(([0], edge))
    return edge[0::2], edge[1::2]


def word_hashes(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the offsets at which each text's words begin.

    ``offsets`` has one entry more than ``texts``. ``lower`` treats A-Z as a-z.
    """
    data, begins = _joined(texts)
    start, end = word_spans(data)
    sums, down = _sums(data, _VALUE_LOWER if lower else _VALUE)
    hashes = mix((sums[end] - sums[start]) * down[start])
    for i in np.flatnonzero(end - start > LONG_WORD):
        word = data[start[i] : end[i]].tobytes()
        hashes[i] = int.from_bytes(blake2b(word.lower() if lower else word, digest_size=8).digest(), "little")
    return hashes, np.searchsorted(start, begins)


def character_grams(texts: Sequence[str | None], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-byte runs of each text that hold no white space inside, and each text's offsets.

    A run may begin or end with the white space beside a word. Only the upper half of a hash is well mixed.
    """
    data, begins = _joined(texts)
    sums, down = _sums(data, _VALUE)
    inside = np.ones(max(0, len(data) - n + 1), bool)
    space = _SPACE[data]
    for j in range(1, n - 1):
        inside &= ~space[j : j + len(inside)]
    # A run that began at the end of one text would reach into the next.
    ends = begins[1:] - 1
    inside[ends[ends < len(inside)]] = False
    at = np.flatnonzero(inside)
    return (sums[at + n] - sums[at]) * down[at] * _U(_STEP), np.searchsorted(at, begins)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each ``k`` consecutive words; empty if there are fewer."""
    n = len(words) - k + 1
    if n <= 0:
        return words[:0]
    out = words[:n].copy()
    for j in range(1, k):
        out *= _U(_STEP)
        out += words[j : j + n]
    return mix(out)


def shingle_sets(texts: Sequence[str | None], k: int, lower: bool = True) -> list[np.ndarray]:
    """The sorted distinct ``k``-word shingles of each text.

    A text with fewer than ``k`` words has its whole word sequence as the only shingle; a text
    without words has none.
    """
    words, at = word_hashes(texts, lower)
    runs = run_hashes(words, k)
    out = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= k:
            out.append(np.unique(runs[a : b - k + 1]))
        elif b > a:
            out.append(run_hashes(words[a:b], int(b - a)) ^ _U(b - a))
        else:
            out.append(words[:0])
    return out


def groups(texts: Sequence[str | None], limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Cut ``texts`` into consecutive ranges of about ``limit`` characters; long texts stand alone."""
    begin = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if size and size + n > limit:
            yield begin, i
            begin, size = i, 0
        size += n + 1
    if size:
        yield begin, len(texts)


def small(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of a few rows, so that only these are unpacked at a time."""
    for batch in batches:
        for a in range(0, batch.num_rows, rows):
            yield batch.slice(a, rows)
