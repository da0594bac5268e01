"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled and queued, up to ``max_passes`` times over. A document's virtual
finish time is the tokens its source has queued up to and including it, divided by the source's target.
The targets add up to the budget, so the mix is what finishes by time 1, in order of finish time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from postwatch.config import materialize

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
SEED = 20240304
# Rows that one task orders at a time; a source with more is cut into that many hash ranges.
RANGE_ROWS = 20_000
# Gaps that a long document leaves at the end of a source's share are filled with shorter ones.
FILL_ROUNDS = 3


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``rank`` and ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share the sum of all sizes. No
    target exceeds ``max_passes`` times its source; what is over goes to the others by weight. The table
    holds a row per source, not per document, so ordering it as a whole is cheap.
    """
    everything = W.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = (
        sources.withColumn("rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size").cast("double") * max_passes)
    )
    before = everything.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(W.unboundedPreceding, -1)
    capped, used = F.coalesce(F.sum("cap").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # With the k tightest sources at their caps the others share the rest; the true level is the highest of these.
    share = (F.sum("source_size").over(everything) - capped) / (F.sum("weight").over(everything) - used)
    return (
        ranked.withColumn("share", share).withColumn("level", F.max("share").over(everything))
        .select("source", "source_size", "rank", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _range(bits: int) -> Column:
    return F.shiftrightunsigned("shuffled", 64 - bits)


def _queued(rows: DataFrame, bits: int) -> DataFrame:
    """Add ``upto``: the running sum of ``size`` in shuffled order within each source.

    Sums of hash ranges come first, so that no task orders a whole source.
    """
    rows = rows.withColumn("range", _range(bits))
    totals = rows.groupBy("rank", "range").agg(F.sum("size").alias("all"))
    before = W.partitionBy("rank").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    totals = totals.select("rank", "range", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("start"))
    inside = W.partitionBy("rank", "range").orderBy("shuffled", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    return rows.withColumn("within", F.sum("size").over(inside)).join(totals, ["rank", "range"]).withColumn(
        "upto", F.col("start") + F.col("within")).drop("range", "within", "start")


def mix_plan(docs: DataFrame, weights=WEIGHTS, max_passes: int = MAX_PASSES, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each row: doc_id, source, size, source_size, target, copies, taken, finish.

    ``copies`` is 0 to ``max_passes`` and ``taken`` is ``copies * size`` in words; documents are taken whole.
    ``finish`` is the virtual finish time of the first copy. Rows without words cost nothing and are taken
    as their place in the queue says. A null source is a source of its own. The shuffle depends on the ids
    and a fixed seed only, so reruns agree. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"))
    rows = materialize(rows)
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_passes)
    bits = max(1, math.ceil(math.log2(rows.count() / RANGE_ROWS + 1)))
    same = rows["source"].eqNullSafe(sources["source"])
    queue = rows.join(sources, same).drop(sources["source"]).withColumn("shuffled", F.xxhash64("doc_id", F.lit(SEED)))
    queue = _queued(queue, bits)
    passes = F.floor((F.col("target") - F.col("upto")) / F.greatest("source_size", F.lit(1))) + 1
    plan = queue.withColumn("copies", F.greatest(F.lit(0), F.least(F.lit(max_passes), passes)).cast("long"))
    plan = plan.withColumn("finish", F.try_divide("upto", "target")).drop("upto")
    for _ in range(FILL_ROUNDS):
        plan = materialize(plan)
        gaps = plan.groupBy("rank").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
        # A source's gap goes to each of its hash ranges, so that rows meet it without their whole source.
        gaps = gaps.withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(2**bits - 1)).cast("array<bigint>")))
        open_rows = plan.where((F.col("copies") < max_passes) & (F.col("size") > 0)).withColumn("range", _range(bits))
        open_rows = open_rows.join(gaps, ["rank", "range"]).where("size <= gap")
        # Least used documents go first, in their shuffled order.
        extra = _queued(open_rows, bits).where("upto <= gap").select("rank", "doc_id", F.lit(1).alias("more")).distinct()
        plan = plan.join(extra, ["rank", "doc_id"], "left").withColumn(
            "copies", F.col("copies") + F.coalesce("more", F.lit(0))).drop("more")
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies",
                       (F.col("size") * F.col("copies")).alias("taken"), "finish")


def mix(docs: DataFrame, weights=WEIGHTS, max_passes: int = MAX_PASSES, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """The mixed documents themselves, with all columns, repeated as planned and sorted by finish time.

    Rows that repeat an id are taken as often as the first of them.
    """
    plan = mix_plan(docs, weights, max_passes, id_col, text_col, source_col).where("copies > 0")
    later = F.try_divide("source_size", "target")
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda i: F.coalesce(F.col("finish") + i * later, F.lit(0.0)))
    plan = plan.groupBy("doc_id").agg(F.min(times).alias("times"))
    # The document's columns stay in one struct, so that none clashes with those of the plan.
    rows = docs.select(F.struct("*").alias("document"))
    taken = rows.join(plan, F.col("document")[id_col].eqNullSafe(F.col("doc_id")))
    return taken.select("document", F.explode("times").alias("time")).orderBy("time").select("document.*")
