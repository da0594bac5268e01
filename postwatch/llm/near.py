"""Near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Texts with equal shingle sets are one node. A node's shingles are ordered rare first, and similar nodes
must share some of their first ones. How many depends on each node: where the first shingles are
frequent, its prefix is lengthened, and correspondingly more shared shingles are asked for before a pair
is verified.

Large groups of near copies would still give a pair for every two members. So each member is first
compared with a few leading nodes per shared shingle, which links most of a group: with the least of them,
and then with those that it is not connected to yet. Then only pairs between
nodes that are not linked that way are generated. Parity sketches of each set give a lower bound of the
difference of two sets and drop hopeless pairs inside that join. No pair that may be similar is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from postwatch.config import materialize
from postwatch.llm.components import components
from postwatch.llm.tables import gather, id_filter, in_filter, pack
from postwatch.llm.words import groups, mix, shingle_sets, small

SHINGLE_WORDS = 5
PERCENT = 80
# Shingles are counted in two tables: a coarse one for very frequent ones, and a fine one, with about one slot
# for each shingle up to its largest size, that tells shared shingles from unique ones.
COARSE_BITS = 20
FINE_BITS = 23
FINE_MOST = 255
SKETCH_WORDS = 8  # of 64 bits each
# Independent sketches of a set. Two elements in one cell hide each other, but rarely in every sketch.
SKETCHES = 2
# Pairs are first compared by one in so many shingles: below half alike, they mostly differ too much there already.
FIRST_PART = 5
MAX_MATCHES = 16
# Cost of a pair that shares a shingle, in units of reading one more entry of its list. It is low since sketches
# rule out most pairs, while every further shared shingle repeats the pair.
VERIFY_COST = 1.0
# A shingle's leading nodes are the least under each of these bit flips: its least, its greatest and others between.
LEADS = [0, -1, *(int(x) for x in mix(np.arange(1, 15, dtype=np.uint64)).view(np.int64))]

_U = np.uint64


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit identity of a set of hashes."""
    return int(mix(np.array([mix(shingles).sum(dtype=_U) + _U(len(shingles))], _U)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the set's elements in hashed cells: each element two sets don't share flips one bit a sketch."""
    size = 64 * SKETCH_WORDS
    mixed = shingles * _U(0xA0761D6478BD642F)
    cells = [((mixed >> _U(55 - 9 * i)) % _U(size)).astype(np.int64) + i * size for i in range(SKETCHES)]
    odd = np.bincount(np.concatenate(cells), minlength=SKETCHES * size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _slots(shingles: np.ndarray, slots: int) -> np.ndarray:
    return (shingles >> _U(65 - slots.bit_length())).astype(np.int64)


def _sum_up_to_most(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    added = FINE_MOST - a
    np.minimum(added, b, out=added)
    return np.add(added, a, out=added)


def frequencies(shingles: np.ndarray, coarse: np.ndarray, fine: np.ndarray) -> np.ndarray:
    """About how many texts hold each shingle."""
    found = fine[_slots(shingles, len(fine))].astype(np.float32)
    return np.where(found < FINE_MOST, found, np.maximum(coarse[_slots(shingles, len(coarse))], found))


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[tuple[int, np.ndarray]]:
    texts = batch.column("text").to_pylist()
    for a, b in groups(texts):
        yield from enumerate(shingle_sets(texts[a:b], k), a)


def _profile(docs: DataFrame, k: int, fine_slots: int) -> DataFrame:
    """Per text its set size, key and sketch; per partition one row with its shingle frequencies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("node", pa.int64()),
                            ("sketch", pa.list_(pa.int64())), ("coarse", pa.binary()), ("fine", pa.binary())])
        coarse, fine = np.zeros(1 << COARSE_BITS, np.uint32), np.zeros(fine_slots, np.uint8)
        for batch in small(batches):
            rows = []
            for i, s in _sets(batch, k):
                coarse[_slots(s, len(coarse))] += 1
                at = _slots(s, fine_slots)
                fine[at] += fine[at] < FINE_MOST
                rows.append((len(s), _set_key(s), _sketch(s)))
            n, key, sketch = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(key, pa.int64()),
                       pa.array(sketch, pa.list_(pa.int64())), *[pa.nulls(len(rows), pa.binary())] * 2]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
        yield pa.RecordBatch.from_pylist([{"coarse": pack(coarse), "fine": pack(fine)}], schema=schema)

    return docs.mapInArrow(run, "doc_id long, n long, node long, sketch array<long>, coarse binary, fine binary")


def prefix(shingles: np.ndarray, often: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set, and how many of its shingles a similar set's prefix must share.

    ``often``, about how many texts hold each shingle, orders them and estimates costs; any values give right
    results. With m matches asked for, at most (entries read) / m pairs can pass, so m balances a longer
    prefix against fewer pairs.
    """
    n = len(shingles)
    order = np.lexsort((shingles, often))
    overlap = -(-percent * n // 100)  # any similar set shares at least this many
    most = min(MAX_MATCHES, overlap)
    read = np.cumsum(often[order], dtype=np.float64)[n - overlap : n - overlap + most]
    matches = int(np.argmin(read * (1 + VERIFY_COST / np.arange(1, most + 1)))) + 1
    return shingles[order[: n - overlap + matches]], matches


def _postings(docs: DataFrame, k: int, percent: int, frequency) -> DataFrame:
    """The prefix of every node: token, node, matches. Each task gives a node once, however many copies it reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequency.value
        seen = set()
        for batch in small(batches):
            tokens, nodes, needs, at = [np.zeros(0, _U)], [], [], []
            for _, s in _sets(batch, k):
                if len(s) and (node := _set_key(s)) not in seen:
                    seen.add(node)
                    found, matches = prefix(s, frequencies(s, *often), percent)
                    tokens.append(found)
                    nodes.append(node)
                    needs.append(matches)
                    at.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), at)),
                 pa.array(np.repeat(np.array(needs, np.int32), at))], ["token", "node", "matches"])

    return docs.mapInArrow(run, "token long, node long, matches int")


def _may_link(percent: int, sketches: int) -> Column:
    """Whether nodes a and b can reach the similarity, by their set sizes and first ``sketches`` sketches."""
    sizes = F.col("a.n") + F.col("b.n")
    close = 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")
    for first in range(0, sketches * SKETCH_WORDS, SKETCH_WORDS):
        differ = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i]))
                      for i in range(first, first + SKETCH_WORDS)), F.lit(0))
        # |A ^ B| <= (1 - t) / (1 + t) * (|A| + |B|) wherever the similarity is at least t.
        close &= (100 + percent) * differ <= (100 - percent) * sizes
    return close


def _verified(docs: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) of representative ids whose whole sets reach the similarity.

    Most other pairs already differ too much in a part of their sets, so whole sets are sent for the rest only.
    """
    return _compared(docs, _compared(docs, materialize(pairs), k, percent, FIRST_PART), k, percent, 1).select("a", "b")


def _compared(docs: DataFrame, pairs: DataFrame, k: int, percent: int, part: int) -> DataFrame:
    """The pairs whose sets, or the same one in ``part`` of all shingles, differ no more than similar sets may."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(ids))
    last = _U((2**64 - 1) // part)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            keep = in_filter(wanted.value, batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False))
            found = batch.filter(pa.array(keep))
            whole = [s for _, s in _sets(found, k)]
            yield pa.RecordBatch.from_arrays(
                [found.column("doc_id"), pa.array([_set_key(s) for s in whole], pa.int64()), pa.array(map(len, whole), pa.int64()),
                 pa.array([s[: np.searchsorted(s, last, "right")].tobytes() for s in whole], pa.binary())],
                ["id", "node", "n", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            good = []
            for x, y, sizes in zip(batch.column("x"), batch.column("y"), batch.column("sizes").to_pylist()):
                x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
                differ = len(x) + len(y) - 2 * len(np.intersect1d(x, y, assume_unique=True))
                # The similarity is (sizes - differ) / (sizes + differ), with the difference of the whole sets.
                good.append((100 + percent) * differ <= (100 - percent) * sizes)
            yield batch.select(["a", "b", "node_a", "node_b"]).filter(pa.array(good, pa.bool_()))

    found = docs.mapInArrow(sets, "id long, node long, n long, shingles binary")
    x = found.select(F.col("id").alias("a"), F.col("node").alias("node_a"), F.col("n").alias("n_a"), F.col("shingles").alias("x"))
    y = found.select(F.col("id").alias("b"), F.col("node").alias("node_b"), F.col("n").alias("n_b"), F.col("shingles").alias("y"))
    both = pairs.join(x, ["a", "node_a"]).join(y, ["b", "node_b"])
    both = both.select("a", "b", "node_a", "node_b", "x", "y", (F.col("n_a") + F.col("n_b")).alias("sizes"))
    good = materialize(both.mapInArrow(compare, "a long, b long, node_a long, node_b long").distinct())
    wanted.unpersist()
    return good


def _unconnected(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs whose ends are in different components, each once."""
    for end in ("a", "b"):
        pairs = pairs.join(found.toDF(end, f"label_{end}"), end, "left")
    pairs = pairs.where(F.coalesce("label_a", "a") != F.coalesce("label_b", "b"))
    ends = F.struct("a", "node_a"), F.struct(F.col("b").alias("a"), F.col("node_b").alias("node_a"))
    pairs = pairs.select(F.least(*ends).alias("low"), F.greatest(*ends).alias("high")).distinct()
    return pairs.select(F.col("low.a").alias("a"), F.col("high.a").alias("b"), F.col("low.node_a").alias("node_a"), F.col("high.node_a").alias("node_b"))


def _lists(entries: DataFrame) -> DataFrame:
    """The nodes of each shingle that several components share, with ``main``, the component most of them are in.

    Shingles that stand in the very same nodes are one list, and ``tokens`` counts them: else two similar texts
    would meet once for each shingle they share.
    """
    one = F.count(F.lit(1))
    main = entries.groupBy("token", "label").agg(one.alias("count"), F.bit_xor(F.xxhash64("node")).alias("list"))
    main = main.groupBy("token").agg(F.max_by("label", F.struct("count", "label")).alias("main"), one.alias("labels"),
                                     F.bit_xor("list").alias("list")).where("labels > 1")
    return entries.join(main.select("token", "main", "list"), "token").groupBy("list", "main", "node").agg(
        F.first("id").alias("id"), F.first("label").alias("label"), F.first("matches").alias("matches"), one.alias("tokens"))


def _end(name: str) -> Column:
    return F.col(f"{name}.id").alias(name)


def _numbered(docs: DataFrame, number: Column) -> tuple[DataFrame, int]:
    """Add ``_number``: the id, or for each row without one a number above all ids. Also returns the largest id."""
    docs = docs.withColumn("_number", number.cast("long"))
    top, missing = docs.agg(F.max("_number"), F.count_if(F.col("_number").isNull())).first()
    top = -1 if top is None else top
    if not missing:
        return docs, top
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The lower 33 bits of the increasing id count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) * parts + F.spark_partition_id()
    unnamed = docs.where("_number is null").repartition(parts).withColumn("_number", F.lit(top + 1).cast("long") + place)
    return docs.where("_number is not null").unionByName(materialize(unnamed)), top


def near_duplicates(docs: DataFrame, k: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group texts whose ``k``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id reachable by links).
    Words are compared with A-Z as a-z. A text with fewer than ``k`` words is one shingle; null, empty and
    blank texts have none and link with nothing. Repeated rows repeat their result. Ids are whole numbers;
    a null id is never a component's id unless its group has no other. Other columns are ignored.
    """
    docs, top = _numbered(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), F.col("doc_id"))
    found = _grouped(docs.select(F.col("_number").alias("doc_id"), "text"), k, percent)
    named = lambda c: F.when(F.col(c) <= top, F.col(c)).alias(c)
    return found.select(named("doc_id"), "n_shingles", named("component_id"))


def drop_near_duplicates(docs: DataFrame, k: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Keep of each group of near copies the document with the smallest id, or any one if none has an id."""
    # The document's columns stay in one struct, so that none clashes with the number.
    document = F.col("document")
    docs, _ = _numbered(docs.select(F.struct("*").alias("document")), document[id_col])
    groups = _grouped(docs.select(F.col("_number").alias("doc_id"), document[text_col].alias("text")), k, percent)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_number"))
    return docs.join(first, "_number", "left_semi").select("document.*")


def _grouped(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The groups of ``near_duplicates`` for documents (doc_id, text) that all have an id."""
    spark = docs.sparkSession
    # A word has about five letters, and a text about as many shingles as words.
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    fine_slots = 1 << min(FINE_BITS, max(COARSE_BITS, (letters // 5).bit_length()))
    profile = materialize(_profile(docs, k, fine_slots))
    tables = profile.where("coarse is not null")
    coarse = gather(tables.select("coarse"), "uint32", 1 << COARSE_BITS, np.add)
    fine = gather(tables.select("fine"), "uint8", fine_slots, _sum_up_to_most)
    # Only what stands out from the even load of hashing says that a shingle is frequent.
    frequency = spark.sparkContext.broadcast((np.maximum(coarse.astype(np.float32) - coarse.mean(), 0) + 1, fine))

    rows = profile.where("coarse is null").select("doc_id", "n", "node", "sketch")
    nodes = rows.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    nodes = materialize(nodes)

    # One shuffle by token both finds the tokens of several nodes and drops repeated rows.
    same = W.partitionBy("token")
    shared = _postings(docs, k, percent, frequency).withColumn("several", F.min("node").over(same) < F.max("node").over(same))
    shared = materialize(shared.where("several").groupBy("token", "node").agg(F.first("matches").alias("matches")))
    frequency.unpersist()

    # Each node against the leading nodes of each of its shared shingles.
    brief = nodes.withColumn("sketch", F.slice("sketch", 1, SKETCH_WORDS))
    a, b = brief.alias("a"), brief.alias("b")
    leads = [F.min(F.col("node").bitwiseXOR(F.lit(flip))).bitwiseXOR(F.lit(flip)) for flip in LEADS]
    leads = shared.groupBy("token").agg(F.array_distinct(F.array(*leads)).alias("leads"))
    stars = shared.join(leads, "token").select(F.col("node").alias("member"), F.explode("leads").alias("lead")).where("member != lead").distinct()
    stars = stars.join(a, F.col("member") == F.col("a.node")).join(b, F.col("lead") == F.col("b.node")).where(_may_link(percent, 1))
    stars = materialize(stars.select(_end("a"), _end("b"), F.col("a.node").alias("node_a"), F.col("b.node").alias("node_b")))
    # The least lead is mostly the same for a whole group, so it connects most members with one comparison each.
    least = stars.groupBy("a", "node_a").agg(F.min(F.struct("node_b", "b")).alias("lead"))
    links = _verified(docs, least.select("a", "lead.b", "node_a", "lead.node_b"), k, percent)
    links = links.union(_verified(docs, _unconnected(stars, components(links)), k, percent))

    # Nodes that are already connected need no comparison with each other.
    label = components(links).toDF("member", "label")
    known = nodes.join(label, nodes["id"] == label["member"], "left").select("node", "id", F.coalesce("label", "id").alias("label"))
    entries = _lists(shared.select("token", "node", "matches").join(known, "node"))
    entries = materialize(entries.join(nodes.select("node", "n", "sketch"), "node"))
    a, b = entries.where("label != main").alias("a"), entries.alias("b")
    meet = (F.col("a.list") == F.col("b.list")) & (F.col("a.main") == F.col("b.main"))
    once = (F.col("b.label") == F.col("b.main")) | (F.col("a.id") < F.col("b.id"))
    cross = a.join(b, meet & (F.col("a.label") != F.col("b.label")) & once & _may_link(percent, SKETCHES))
    low, high = F.struct(F.col("a.id"), F.col("a.node")), F.struct(F.col("b.id"), F.col("b.node"))
    cross = cross.select(F.least(low, high).alias("low"), F.greatest(low, high).alias("high"),
                         F.least("a.matches", "b.matches").alias("needed"), F.least("a.tokens", "b.tokens").alias("tokens"))
    cross = cross.groupBy("low", "high").agg(F.sum("tokens").alias("found"), F.first("needed").alias("needed")).where("found >= needed")
    cross = cross.select(F.col("low.id").alias("a"), F.col("high.id").alias("b"), F.col("low.node").alias("node_a"), F.col("high.node").alias("node_b"))
    links = label.union(_verified(docs, cross, k, percent))

    found = components(links)
    placed = nodes.join(found, nodes["id"] == found["node"], "left").select(nodes["node"], F.coalesce("component", "id").alias("component_id"))
    # Texts without words stay alone; a hashed key keeps them from meeting in one task.
    rows = rows.withColumn("node", F.when(F.col("n") > 0, F.col("node")).otherwise(F.xxhash64("doc_id")))
    return rows.join(placed, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
