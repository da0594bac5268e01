"""Sharding by extendible hashing: only shards over the byte limit split on another hash bit."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

HASH_BITS = 60
# Hash prefixes are summed this many bits below the expected depth of the directory.
SPARE_BITS = 5


def _prefix(hashed: str, bits: int):
    return F.shiftright(F.col(hashed), HASH_BITS - bits)


def _row_hash(id_col: str, text_col: str):
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - HASH_BITS)


def _leaves(cells: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """Give each ``cell`` (a prefix of ``high`` bits) the shallowest depth in low..high whose bucket fits.

    Cells that fit at no depth are left out.
    """
    deep = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
    deep = deep.withColumn("prefix", F.expr(f"shiftright(cell, {high} - depth)"))
    fits = deep.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).where(F.col("bytes") <= limit)
    found = deep.select("cell", "depth", "prefix").join(fits, ["depth", "prefix"])
    return found.groupBy("cell").agg(F.min(F.struct("depth", "prefix", "bytes", "n")).alias("leaf"))


def assign_shards(docs: DataFrame, limit_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every row: doc_id, n_bytes, shard (hash-prefix bits), depth, shard_bytes, shard_docs, fits, row_hash.

    Rows hash by id and text, so neither a repeated id nor a repeated text keeps rows together. Buckets
    split bit by bit until their texts take at most ``limit_bytes``. ``fits`` is false only for a row that
    alone exceeds the limit (with any identical rows): it has a shard of its own. Null texts take no bytes;
    an empty input gives no rows. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        _row_hash(id_col, text_col).alias("hashed"),
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(0, math.ceil(math.log2(max(1.0, total / limit_bytes)))) + SPARE_BITS)
    rows = rows.withColumn("cell", _prefix("hashed", depth))
    cells = rows.groupBy("cell").agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
    placed = rows.join(_leaves(cells, 0, depth, limit_bytes), "cell", "left")

    # What no prefix of that length can hold (a few large rows) splits on the rest of the hash.
    rest = placed.where("leaf is null").drop("leaf", "cell")
    single = rest.groupBy(F.col("hashed").alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
    own = F.struct(F.lit(HASH_BITS).alias("depth"), F.col("cell").alias("prefix"), "bytes", "n")
    deeper = single.join(_leaves(single, depth + 1, HASH_BITS, limit_bytes), "cell", "left").select(
        F.col("cell").alias("hashed"), F.coalesce("leaf", own).alias("leaf"))
    both = placed.where("leaf is not null").select("doc_id", "n_bytes", "hashed", "leaf").unionByName(
        rest.join(deeper, "hashed").select("doc_id", "n_bytes", "hashed", "leaf"))
    bits = F.lpad(F.bin("leaf.prefix"), F.col("leaf.depth"), F.lit("0"))
    return both.select(
        "doc_id", "n_bytes", F.when(F.col("leaf.depth") == 0, "").otherwise(bits).alias("shard"),
        F.col("leaf.depth").alias("depth"), F.col("leaf.bytes").alias("shard_bytes"),
        F.col("leaf.n").alias("shard_docs"), (F.col("leaf.bytes") <= limit_bytes).alias("fits"),
        F.col("hashed").alias("row_hash"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as Parquet with one folder, ``_shard=...``, for each shard of ``assign_shards``.

    Rows find their shard by the hash of id and text, so rows without an id and repeated rows are all written.
    If ``docs`` has a column of that name, the folders' name begins with one more underscore.
    """
    name = "_shard"
    while name in docs.columns:
        name = "_" + name
    placed = shards.select(F.col("row_hash").alias("placed_hash"), F.col("shard").alias("placed_shard")).distinct()
    found = docs.join(placed, _row_hash(id_col, text_col) == placed["placed_hash"]).select(docs["*"], placed["placed_shard"].alias(name))
    found.repartition(name).write.partitionBy(name).parquet(path)
