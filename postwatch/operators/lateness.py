"""How many posts a stream would lose under different watermark delays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwatch.config import BATCH_SECONDS
from postwatch.functions import text as X

# From none to two days.
DELAYS = (0, 60, 600, 3600, 21_600, 86_400, 172_800)


def watermark_loss(posts: DataFrame, delays: Iterable[int] = DELAYS, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per delay in seconds, the posts that arrive behind the watermark, and all posts: delay_seconds, late_posts, posts.

    Posts arrive in batches of ``seconds``. The watermark of a batch is the latest created_at of the batches before
    it, less the delay; a post exactly at the watermark is not late. Posts without a time are counted but never late.

    One pass over the posts serves all delays. The latest time so far is found within each day of arrivals and
    then over the days, so no task reads more than one day's batches.
    """
    delays = list(delays)
    timed = posts.select(X.floor_to_seconds("received_at", seconds).alias("batch"), F.unix_micros("created_at").alias("at"))
    latest = timed.where("batch is not null").groupBy("batch").agg(F.max("at").alias("latest"))
    latest = latest.withColumn("day", F.floor(F.unix_seconds("batch") / 86_400))
    days = latest.groupBy("day").agg(F.max("latest").alias("of_day"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    # One row per day.
    days = days.select("day", F.max("of_day").over(earlier(Window.orderBy("day"))).alias("days_before"))
    same_day = F.max("latest").over(earlier(Window.partitionBy("day").orderBy("batch")))
    # greatest() passes over nulls; it is null for the very first batch, which has no watermark.
    limits = latest.withColumn("same_day", same_day).join(days, "day").select("batch", F.greatest("same_day", "days_before").alias("seen"))
    behind = F.col("seen") - F.col("at")
    totals = timed.join(limits, "batch", "left").agg(
        F.count(F.lit(1)).alias("posts"), *(F.count_if(behind > d * 1_000_000).alias(f"late_{i}") for i, d in enumerate(delays)))
    rows = F.array(*(F.struct(F.lit(d).cast("int").alias("delay_seconds"), F.col(f"late_{i}").alias("late_posts"))
                     for i, d in enumerate(delays)))
    return totals.select("posts", F.inline(rows)).select("delay_seconds", "late_posts", "posts")
