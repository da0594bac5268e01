"""Fixed-size tables gathered from all partitions: their size never depends on the input."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

FILTER_BITS = 26
# Tables that a task merges, about: they may all be in its memory at once, packed.
MERGED = 16


def pack(table: np.ndarray) -> bytes:
    return zlib.compress(np.ascontiguousarray(table), 1)


def gather(df: DataFrame, dtype: str, size: int, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Merge the packed tables in the only column of ``df`` in a few steps on the executors; one comes back.

    The steps are DataFrame operations like those around them: functions on RDDs would run in Python worker
    processes of their own, which stay in memory beside the others.
    """
    def unpack(table: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(table), dtype)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (unpack(table.as_buffer()) for batch in batches for table in batch.column(0))
        if (first := next(tables, None)) is not None:
            yield pa.RecordBatch.from_pydict({"packed": pa.array([pack(reduce(merge, tables, first))], pa.binary())})

    tables = df.toDF("packed")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        parts = math.ceil(parts / MERGED)
        tables = tables.repartition(parts).mapInArrow(merged, "packed binary")
        if parts == 1:
            break
    found = tables.collect()
    return unpack(found[0]["packed"]) if found else np.zeros(size, dtype)


def _slots(ids: np.ndarray) -> np.ndarray:
    mixed = ids.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit table that is set for every id in the only column of ``ids``, and for few others.

    It takes 8 MB for any input. With very many ids it lets more rows pass, never fewer.
    """
    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        for frame in frames:
            at = _slots(frame.iloc[:, 0].to_numpy())
            np.bitwise_or.at(bits, at >> 3, (128 >> (at & 7)).astype(np.uint8))
        yield pd.DataFrame({"bits": [pack(bits)]})

    return gather(ids.mapInPandas(mark, "bits binary"), "uint8", 1 << (FILTER_BITS - 3), np.bitwise_or)


def in_filter(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = _slots(ids)
    return (table[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
