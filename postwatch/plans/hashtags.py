"""Hashtag jobs: sliding counts, ranks, the trending-hashtags job and its outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwatch.config import HASHTAG_TABLE, TOP_K, WATCH_LIST_A, materialize, scratch_database, work_path
from postwatch.operators import hashtags as H
from postwatch.plans import core
from postwatch.plans.common import posts
from postwatch.sources import sinks

TRENDING_SCHEMA = T.StructType([
    T.StructField("popular_hashtag_name", T.StringType()),
    T.StructField("counts", T.LongType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
])

# The requested range of window ends for the zero-filled sliding counts: (start, end], UTC.
ZEROS_RANGE = ("2024-03-05 00:00:00Z", "2024-03-05 00:10:00Z")


def _occurrences(spark: SparkSession, sf_dir: str, time_col: str = "created_at") -> DataFrame:
    return H.hashtag_tokens(posts(spark, sf_dir), keep=["post_id", time_col])


def sliding_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.sliding_counts(_occurrences(spark, sf_dir), "created_at")


def sliding_counts_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.sliding_counts(_occurrences(spark, sf_dir, "received_at"), "received_at")


def sliding_counts_zeros(spark: SparkSession, sf_dir: str) -> DataFrame:
    occ = core.watched_hashtags(posts(spark, sf_dir), WATCH_LIST_A)
    return H.sliding_counts_zeros(occ, *ZEROS_RANGE)


def rank_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.rank_hashtags(sliding_counts(spark, sf_dir))


def top_hashtags(spark: SparkSession, sf_dir: str, k: int = TOP_K) -> DataFrame:
    return H.top_hashtags(sliding_counts(spark, sf_dir), k)


def trending_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return core.trending_hashtag_rows(posts(spark, sf_dir), WATCH_LIST_A)


def trending_hashtags(spark: SparkSession, sf_dir: str, table: str | None = None,
                      show: bool = True) -> DataFrame:
    """Ranked sliding counts of list-A posts, appended by name to the hashtag table (a new
    database's, unless one is named, created if absent); returns the table's contents."""
    table = table or f"{scratch_database(spark, 'trending')}.{HASHTAG_TABLE}"
    rows = materialize(trending_rows(spark, sf_dir))
    sinks.save_append(rows, table)
    if show:
        H.print_top(rows, TOP_K)
    return spark.table(table)


def hashtag_rank_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return core.hashtag_rank_summary(trending_rows(spark, sf_dir))


def hashtag_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hashtags used together in posts about watched coins, ranked per hour."""
    return core.hashtag_pairs(posts(spark, sf_dir))


def hashtag_cardinality_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    occ = core.watched_hashtags(posts(spark, sf_dir), WATCH_LIST_A)
    return H.distinct_hashtags_approx(occ)


def save_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two runs of the trending rows into a table that is absent at the start."""
    db = scratch_database(spark, "save")
    table = f"{db}.{HASHTAG_TABLE}"
    rows = trending_rows(spark, sf_dir)
    sinks.save_append(rows, table)
    sinks.save_append(rows.select("rank", "window_end", "counts", "popular_hashtag_name"), table)
    return spark.table(table)


def export_per_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trending rows written one folder per window end, then read back."""
    path = work_path(spark, "per-window")
    sinks.export_per_window(trending_rows(spark, sf_dir), path)
    return sinks.read_per_window(spark, path, TRENDING_SCHEMA)
