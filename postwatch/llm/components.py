"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postwatch.config import materialize


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step: neighbours move to the smallest node that each node sees."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    parent = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(parent, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return small.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has two columns of node ids; repeated links, both directions and self-links are fine. Nodes
    without a link to another are absent. Every round is checkpointed, and the number of rounds grows with
    the logarithm of the longest chain; a node with very many links costs one row per link.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    state = None
    while True:
        links = materialize(links)
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            break
        state, links = now, _round(links)
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.select("node", "node"))
