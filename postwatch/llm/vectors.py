"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random sign flips and fast Hadamard transforms; its hash is the axis that it then
lies closest to. Each table joins the hashes of several rotations into one key, and a vector enters the
buckets of its two closest axes of each rotation (multiprobe). Vectors that share a bucket are compared
by cosine in double precision.

Links are counted where a pair meets first, and a bucket reports one link per member and local group, so
the output is linear even where thousands of vectors are all alike. Buckets are compared tile by tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from postwatch.config import materialize
from postwatch.llm.components import components

MIN_COSINE = 0.98
# Chance that two vectors at the lowest cosine share one of their two closest axes in one rotation.
SHARED_AXIS = 0.92
# Pairs that no table may bring together, at that cosine.
MISSED = 1e-4
TILE = 1024
SEED = 11


def tables_for(rows: int, dimensions: int) -> tuple[int, int]:
    """Rotations per key and number of tables, for ``rows`` vectors that may be compared.

    Keys grow with the logarithm of the input, so that unrelated vectors seldom share a bucket, and tables
    are added to hold the recall.
    """
    axes = 2 * (1 << max(0, math.ceil(math.log2(dimensions))))
    # Two unrelated vectors share one of their two closest axes about 4 times in ``axes``.
    width = max(1, round(math.log(max(2, rows)) / math.log(max(2, axes / 4))))
    return width, math.ceil(math.log(MISSED) / math.log(1 - SHARED_AXIS**width))


def closest_axes(vectors: np.ndarray, rotations: int, seed: int = SEED) -> np.ndarray:
    """The two closest axes of every vector in each rotation: int16 of shape (rows, rotations, 2), sorted."""
    rows, d = vectors.shape
    size = 1 << max(0, math.ceil(math.log2(d)))
    out = np.zeros((rows, rotations, 2), np.int16)
    for r in range(rotations):
        signs = np.random.default_rng([seed, r]).choice([-1.0, 1.0], (3, size))
        x = np.zeros((rows, size))
        x[:, :d] = vectors
        for flip in signs:
            x = x * flip
            half = 1
            while half < size:
                pair = x.reshape(rows, -1, 2, half)
                x = np.stack((pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]), 2).reshape(rows, size)
                half *= 2
        both = np.concatenate((x, -x), 1)
        out[:, r] = np.sort(np.argpartition(-both, 1, axis=1)[:, :2], axis=1)
    return out


def _hashed(classes: DataFrame, width: int, tables: int) -> DataFrame:
    """Add ``axes`` (int16 of tables x width x 2, as bytes) and scale the vectors to length 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for d in np.unique(sizes):
                same = batch.filter(pa.array(sizes == d))
                for a in range(0, same.num_rows, 2048):
                    part = same.slice(a, 2048)
                    x = part.column("vector").flatten().to_numpy().reshape(-1, d)
                    x = x / np.abs(x).max(1, keepdims=True)
                    x /= np.sqrt((x * x).sum(1, keepdims=True))
                    axes = closest_axes(x, width * tables).reshape(len(x), -1)
                    yield pa.RecordBatch.from_arrays(
                        [*part.select(["id", "label", "copies"]).columns, pa.array([v.tobytes() for v in x]),
                         pa.array([v.tobytes() for v in axes])], ["id", "label", "copies", "unit", "axes"])

    return classes.mapInArrow(run, "id long, label long, copies long, unit binary, axes binary")


def _entries(hashed: DataFrame, width: int, tables: int) -> DataFrame:
    """One row for each bucket of each vector: label, bucket, id, place (table and choice of axes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            axes = np.frombuffer(b"".join(batch.column("axes").to_pylist()), np.int16).reshape(-1, tables, width, 2).astype(np.int64)
            size = np.array([len(v) for v in batch.column("unit").to_pylist()], np.int64)
            for place in range(tables << width):
                table, choice = place >> width, place & (1 << width) - 1
                bucket = size * tables + table
                for r in range(width):
                    bucket = bucket * 6364136223846793005 + axes[:, table, r, choice >> r & 1] + 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), pa.array(bucket), batch.column("id"), pa.array(np.full(len(size), place, np.int32))],
                    ["label", "bucket", "id", "place"])

    return hashed.select("label", "id", "unit", "axes").mapInArrow(run, "label long, bucket long, id long, place int")


def _first_meeting(axes: np.ndarray, place: np.ndarray, i: np.ndarray, j: np.ndarray, width: int) -> np.ndarray:
    """Whether the pairs (i, j) of one bucket share no earlier bucket."""
    table = int(place[0]) >> width
    first = np.ones(len(i), bool)
    for t in range(table):
        shared = (axes[i, t, :, :, None] == axes[j, t, :, None, :]).any((2, 3)).all(1)
        first &= ~shared
    for r in range(width):
        here = place >> r & 1
        rows = np.arange(len(axes))
        axis, other = axes[rows, table, r, here], axes[rows, table, r, 1 - here]
        first &= ~((other[i] == other[j]) & (other[i] < axis[i]))
    return first


def _compare(tile: pa.Table, width: int, tables: int, min_cosine: float) -> pa.RecordBatch | None:
    """Links within one tile pair of a bucket: for each linked vector its new links and a link to its local group."""
    unit = np.stack([np.frombuffer(v.as_buffer()) for v in tile.column("unit")])
    ids, copies = tile.column("id").to_numpy(), tile.column("copies").to_numpy()
    part, low, high = (tile.column(c).to_numpy() for c in ("tile", "low", "high"))
    linked = unit @ unit.T >= min_cosine
    np.fill_diagonal(linked, True)
    if linked.sum() == len(ids):
        return None
    i, j = np.nonzero(np.triu(linked, 1))
    axes = np.stack([np.frombuffer(v.as_buffer(), np.int16) for v in tile.column("axes")]).reshape(-1, tables, width, 2)
    new = _first_meeting(axes, tile.column("place").to_numpy(), i, j, width)
    # A pair within one tile also appears beside other tiles; it counts where the tile stands alone.
    new &= (part[i] != part[j]) | (low[i] == high[i])
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, i[new], copies[j[new]])
    np.add.at(links, j[new], copies[i[new]])
    group = ids
    while True:
        least = np.where(linked, group, np.iinfo(np.int64).max).min(1)
        if (least == group).all():
            break
        group = least
    some = linked.sum(1) > 1
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(group[some])], ["id", "links", "other"])


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut sorted batches into one table for each combination of keys, also where a group spans batches."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        values = [table.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([v[1:] != v[:-1] for v in values])) + 1
        edges = [0, *cuts.tolist()]
        for a, b in zip(edges, edges[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(edges[-1])
    if rest is not None and rest.num_rows:
        yield rest


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per input row: vec_id, n_links (other rows linked directly), component_id (the smallest id
    reachable by links), kept (whether that is its own). Rows with a null label, or a vector that is null,
    empty, zero or has null or non-finite components, link with nothing. Vectors of different lengths are
    never alike. Equal vectors are compared once and counted each. Ids and labels are whole numbers. A pair is
    missed with a probability of about 1 in 10,000 at the lowest cosine, and less above it. Other columns are
    ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"))
    # A missing component makes the whole test null, which counts as false.
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("usable", usable)
    # Unusable rows get a key of their own kind, spread by id.
    key = F.when(F.col("usable"), F.xxhash64("label", "vector")).otherwise(F.xxhash64("vec_id"))
    rows = rows.select("*", key.alias("key"), F.when(F.col("usable"), F.xxhash64("vector", "label")).alias("check"))
    classes = rows.where("usable").groupBy("key", "check").agg(
        F.min("vec_id").alias("id"), F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes)
    compared, length = classes.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("d")).agg(F.max("n"), F.max("d")).first()
    width, tables = tables_for(compared or 1, length or 1)

    hashed = materialize(_hashed(classes.select("id", "label", "copies", "vector"), width, tables))
    entries = _entries(hashed, width, tables)
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    shared = entries.groupBy("label", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("label", "bucket", tiles.alias("tiles"))
    placed = entries.join(shared, ["label", "bucket"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    placed = placed.withColumn("beside", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    placed = placed.select("bucket", "id", "place", "tile", F.least("tile", "beside").alias("low"), F.greatest("tile", "beside").alias("high"))
    keys = ["label", "bucket", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _whole_groups(batches, keys):
            if tile.num_rows > 1 and (found := _compare(tile, width, tables, min_cosine)) is not None:
                yield found

    found = placed.join(hashed, "id").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id long, links long, other long")
    found = materialize(found)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select("id", "other"))
    known = classes.select("key", "check", "id", "copies").join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    known = known.select("key", "check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "key", "check").join(known, ["key", "check"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
