"""Compress vectors to short codes: every part of a vector becomes the number of its nearest codebook entry.

Components are scaled to whole numbers, so codebooks, codes and errors are exact and equal on every run.
The vectors of a chunk lie in flat blocks, one set for each part, sorted along a Hilbert curve: neighbours
in a block are close, so its box is small. In each round the distances of a box to the codebook's entries
leave a shortlist for the block. With one entry left, the block's stored sum stands for its vectors;
otherwise a small integer kernel compares them with the shortlist alone.

Chunks are made once, where the vectors are read, and stay in place: a round sends back only the sums of
each entry.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from postwatch.config import materialize

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
CHUNK_ROWS = 4096
BLOCK_ROWS = 32
# Scaled components are held to this range, far beyond any real embedding.
MOST = 2**62
LONG_MAX = 2**63 - 1


def hilbert_order(points: np.ndarray, bits: int = 4) -> np.ndarray:
    """The order of whole-number ``points`` (rows, dimensions) along a Hilbert curve through ``2**bits`` cells a side.

    The curve uses as many dimensions as fit a 64-bit key.
    """
    points = points[:, : 63 // bits].astype(np.float64)
    low = points.min(0)
    cell = (points - low) * ((2**bits - 1) / np.maximum(points.max(0) - low, 1))
    return np.argsort(hilbert_keys(cell.astype(np.int64), bits), kind="stable")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (rows, dimensions) on the Hilbert curve, by untwisting its axes bit by bit."""
    axes = list(cells.T.copy())
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = axis >> bit & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> bit & 1
    return key


def _smallest_type(values: np.ndarray) -> np.ndarray:
    most = int(np.abs(values).max(initial=0))
    return values.astype(np.int16 if most < 2**15 else np.int32 if most < 2**31 else np.int64)


@dataclass
class Blocks:
    """One part of a chunk's vectors in Hilbert order, cut into blocks of equal length.

    The last block is filled up by repeating its last vector; ``total`` leaves the repeats out.
    """

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    most: int

    @staticmethod
    def of(points: np.ndarray) -> Blocks:
        order = hilbert_order(points)
        points, most = points[order], int(np.abs(points).max())
        first = np.arange(0, len(points), BLOCK_ROWS)
        total = np.add.reduceat(points.astype(object) if most > 2**50 else points, first, 0)
        filled = np.concatenate((points, np.repeat(points[-1:], -len(points) % BLOCK_ROWS, 0)))
        filled = _smallest_type(filled).reshape(len(first), BLOCK_ROWS, -1)
        return Blocks(order.astype(np.uint16), filled, filled.min(1), filled.max(1), total, most)

    def kind(self, book: np.ndarray) -> type:
        """64-bit numbers where squared distances surely fit, else Python's whole numbers."""
        most = max(self.most, int(np.abs(book).max()))
        return np.int64 if book.shape[1] * (2 * most) ** 2 < 2**54 else object

    def nearest(self, book: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks and the entries that may be nearest to their vectors, a group for each length of the shortlist."""
        kind = self.kind(book)
        book, low, high = (x.astype(kind) for x in (book, self.low[:, None], self.high[:, None]))
        gap = np.maximum(np.maximum(low - book, book - high), 0)
        reach = np.maximum(abs(low - book), abs(high - book))
        near, far = (gap * gap).sum(2), (reach * reach).sum(2)
        listed = near <= far.min(1)[:, None]
        length = listed.sum(1)
        for n in np.unique(length):
            blocks = np.flatnonzero(length == n)
            yield blocks, np.nonzero(listed[blocks])[1].reshape(-1, n)

    def assigned(self, book: np.ndarray, blocks: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector in ``blocks``, the first of equally near ones, and its squared distance."""
        kind = self.kind(book)
        entries, points = book[listed].astype(kind), self.points[blocks].astype(kind)
        distance = (entries * entries).sum(2)[:, None] - 2 * np.matmul(points, entries.transpose(0, 2, 1))
        best = distance.argmin(2)
        own = np.take_along_axis(distance, best[:, :, None], 2)[:, :, 0] + (points * points).sum(2)
        return np.take_along_axis(listed, best, 1), own


def _chunks(rows: DataFrame, width: int, parts: int) -> DataFrame:
    """Pack the vectors of each partition into chunks: ids, labels, blocks (one ``Blocks`` for each part)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(a, CHUNK_ROWS)
                sizes = pa.compute.list_value_length(part.column("vector")).to_numpy(zero_copy_only=False)
                scaled = np.zeros((part.num_rows, width), np.int64)
                held = np.clip(part.column("vector").flatten().to_numpy() * SCALE, -MOST, MOST)
                scaled[np.arange(width) < sizes[:, None]] = np.floor(held)
                blocks = [Blocks.of(piece) for piece in np.split(scaled, parts, 1)]
                one = np.array([0, part.num_rows], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(one, part.column("id")), pa.ListArray.from_arrays(one, part.column("label")),
                     pa.array([pickle.dumps(blocks)], pa.binary())], ["ids", "labels", "blocks"])

    kind = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.mapInArrow(run, f"ids array<{kind['id']}>, labels array<{kind['label']}>, blocks binary")


def _next_books(chunks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moves to the floored mean of the vector parts that are nearest to it; unused ones stay."""
    entries, width = books[0].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((len(books), entries), np.int64)
        total = np.zeros((len(books), entries, width), object)
        for batch in batches:
            for packed in batch.column("blocks"):
                for part, blocks in enumerate(pickle.loads(packed.as_py())):
                    last = len(blocks.order)
                    for which, listed in blocks.nearest(books[part]):
                        sizes = np.minimum(last - which * BLOCK_ROWS, BLOCK_ROWS)
                        if listed.shape[1] == 1:
                            entry, added, weight = listed[:, 0], blocks.total[which], sizes
                        else:
                            real = np.arange(BLOCK_ROWS) < sizes[:, None]
                            entry = blocks.assigned(books[part], which, listed)[0][real]
                            added, weight = blocks.points[which][real], np.ones(len(entry), np.int64)
                        order = np.argsort(entry, kind="stable")
                        found, first = np.unique(entry[order], return_index=True)
                        wide = np.int64 if np.abs(added).max() < 2**40 else object
                        total[part, found] += np.add.reduceat(added[order].astype(wide), first, 0)
                        count[part, found] += np.add.reduceat(weight[order], first)
        part, entry = np.nonzero(count)
        sums = [[Decimal(int(v)) for v in total[p, e]] for p, e in zip(part, entry)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]),
             pa.array(sums, pa.list_(pa.decimal128(38, 0)))], ["part", "entry", "n", "sums"])

    found = chunks.select("blocks").mapInArrow(run, "part int, entry int, n long, sums array<decimal(38,0)>")
    sums = [F.sum(F.col("sums")[i]) for i in range(width)]
    books = [book.copy() for book in books]
    for part, entry, n, *total in found.groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
        books[part][entry] = [int(v) // n for v in total]
    return books


def _coded(chunks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, packed in zip(*(batch.column(c) for c in ("ids", "labels", "blocks"))):
                codes = np.zeros((len(ids), len(books)), np.uint8)
                error = np.zeros(len(ids), np.int64)
                for part, blocks in enumerate(pickle.loads(packed.as_py())):
                    entry = np.zeros(blocks.points.shape[:2], np.int64)
                    distance = np.zeros(blocks.points.shape[:2], blocks.kind(books[part]))
                    for which, listed in blocks.nearest(books[part]):
                        entry[which], distance[which] = blocks.assigned(books[part], which, listed)
                    codes[blocks.order, part] = entry.ravel()[: len(ids)]
                    own = np.zeros(len(ids), distance.dtype)
                    own[blocks.order] = distance.ravel()[: len(ids)]
                    error = error + own
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array([min(int(e), LONG_MAX) for e in error], pa.int64())], ["id", "label", "code", "error"])

    kind = {f.name: f.dataType.elementType.simpleString() for f in chunks.schema.fields if f.name != "blocks"}
    return chunks.mapInArrow(run, f"id {kind['ids']}, label {kind['labels']}, code binary, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id",
             vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part (entries, components), in units of 1/4096.

    The codes have one row per usable vector: id, label, code (a byte for each part), error (the squared
    distance to what the code stands for, in units of 1/4096 squared). Rows whose vector is null or has null
    or non-finite components are left out. Codebooks start as the vectors with the smallest ids, null ids
    last, then by their components; with fewer vectors than ``entries`` there are fewer entries. Vectors that
    are shorter than others, or don't divide into ``parts``, count as filled up with zeros. Components beyond
    2**50 count as 2**50, errors beyond a 64-bit number as its largest. Repeated rows count each, an
    empty table gives no codes and empty codebooks, and other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    rows = rows.where(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts
    first = np.zeros((0, width), np.int64)
    for row in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect():
        start = np.zeros(width, np.int64)
        start[: len(row.vector)] = np.floor(np.clip(np.array(row.vector, np.float64) * SCALE, -MOST, MOST))
        first = np.concatenate((first, start[None]))
    books = np.split(first, parts, 1)
    chunks = materialize(_chunks(rows, width, parts))
    for _ in range(rounds if len(first) else 0):
        books = _next_books(chunks, books)
    return _coded(chunks, books), books


def restore(codes: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """The vectors that codes stand for: id, vector."""
    book = F.array(*(F.array(*(F.array(*(F.lit(int(v) / SCALE) for v in entry)) for entry in part)) for part in books))
    place = F.sequence(F.lit(0), F.lit(len(books) - 1))
    entry = lambda p: F.conv(F.hex(F.substring("code", p + 1, F.lit(1))), 16, 10).cast("int")
    return codes.select("id", F.flatten(F.transform(place, lambda p: F.get(F.get(book, p), entry(p)))).alias("vector"))
