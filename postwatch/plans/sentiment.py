"""Sentiment jobs and their steps, each over the whole ``tweets`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.config import SENTIMENT_TABLE, WATCH_LIST_A, materialize, scratch_database
from postwatch.functions import sentiment as S
from postwatch.operators import filters
from postwatch.operators.keywords import keyword_counts as count_keywords
from postwatch.operators.sentiment import classified_sentences, exploded_sentences, with_post_scores, with_sentiment
from postwatch.plans import core
from postwatch.plans.common import lexicon_classifier, posts
from postwatch.sources import sinks
from postwatch.sources.tables import post_columns, read_table


def append_rows(rows: DataFrame, table: str) -> None:
    """Create the sentiment table if absent and append ``rows`` to it by position."""
    sinks.create_sentiment_table(rows.sparkSession, table)
    sinks.insert_append(rows, table)


def sentiment_table(spark: SparkSession, table: str | None, prefix: str) -> str:
    """The given table, or the sentiment table of a new database for this run."""
    return table or f"{scratch_database(spark, prefix)}.{SENTIMENT_TABLE}"


def keyword_sentiment(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Label each English post naming exactly one list-A coin; append the rows to the
    sentiment table (a new database's, unless one is named) and return its contents."""
    table = sentiment_table(spark, table, "sentiment")
    append_rows(core.keyword_sentiment_rows(posts(spark, sf_dir), lexicon_classifier(spark, sf_dir)), table)
    return spark.table(table)


def keyword_sentiment_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """keyword_sentiment's rows without the table write."""
    return core.keyword_sentiment_rows(posts(spark, sf_dir), lexicon_classifier(spark, sf_dir))


def geotagged_keyword_sentiment(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """keyword_sentiment over geotagged posts only."""
    table = sentiment_table(spark, table, "geotagged")
    geotagged = filters.geotagged_filter(posts(spark, sf_dir))
    append_rows(core.keyword_sentiment_rows(geotagged, lexicon_classifier(spark, sf_dir)), table)
    return spark.table(table)


def sentiment_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return core.sentiment_rows(posts(spark, sf_dir), lexicon_classifier(spark, sf_dir))


def sentiment_rows_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    return core.sentiment_rows_wide(posts(spark, sf_dir), lexicon_classifier(spark, sf_dir))


def text_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    p = posts(spark, sf_dir).select("text")
    return with_sentiment(p, lexicon_classifier(spark, sf_dir)).select("text", "sentiment")


def detect_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    p = posts(spark, sf_dir).select("post_id", "text")
    return with_sentiment(p, lexicon_classifier(spark, sf_dir)).select("post_id", "sentiment")


def split_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    return exploded_sentences(posts(spark, sf_dir), keep=["post_id"]).select("post_id", "pos", "sentence", "length")


def sentence_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (exploded_sentences(posts(spark, sf_dir), keep=["post_id"])
            .select("post_id", "pos", S.sentence_tokens("sentence").alias("tokens")))


def classify_lexicon(spark: SparkSession, sf_dir: str) -> DataFrame:
    return classified_sentences(posts(spark, sf_dir), lexicon_classifier(spark, sf_dir), keep=["post_id"])


def post_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    scored = with_post_scores(posts(spark, sf_dir).select("post_id", "text"), lexicon_classifier(spark, sf_dir))
    return scored.select("post_id", "sentences", "weighted", "average", "main", "sentiment")


def weighted_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return post_scores(spark, sf_dir).select("post_id", "weighted")


def average_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return post_scores(spark, sf_dir).select("post_id", "average")


def main_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return post_scores(spark, sf_dir).select("post_id", "main")


def sentiment_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    return post_scores(spark, sf_dir).select("post_id", "weighted", "sentiment")


def coin_sentiment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = core.keyword_sentiment_timed(posts(spark, sf_dir), lexicon_classifier(spark, sf_dir))
    return core.coin_sentiment_counts(rows)


def coin_sentiment_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = core.keyword_sentiment_timed(posts(spark, sf_dir), lexicon_classifier(spark, sf_dir))
    return core.coin_sentiment_counts(rows, by_hour=True)


def coin_sentiment_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each coin's mean score per hour beside the day before, to see sentiment turn."""
    return core.coin_sentiment_shift(posts(spark, sf_dir), lexicon_classifier(spark, sf_dir))


def coin_sentiment_by_author(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each account moves the sentiment counts of each coin."""
    tweets = read_table(spark, sf_dir, "tweets").select(*post_columns(), "user.user_id")
    return core.coin_sentiment_by_author(tweets, lexicon_classifier(spark, sf_dir))


def retweet_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retweets scored by the whole text of the post they pass on."""
    return core.retweet_sentiment(read_table(spark, sf_dir, "tweets"), lexicon_classifier(spark, sf_dir))


def keyword_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return count_keywords(posts(spark, sf_dir), WATCH_LIST_A)


def insert_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append keyword_sentiment's rows twice, by position, to an existing empty table."""
    db = scratch_database(spark, "append")
    table = f"{db}.{SENTIMENT_TABLE}"
    sinks.create_sentiment_table(spark, table)
    rows = materialize(keyword_sentiment_rows(spark, sf_dir))
    # Column names differ from the table's on purpose: the append matches by position.
    renamed = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    sinks.insert_append(renamed, table)
    sinks.insert_append(renamed, table)
    return spark.table(table)


def insert_overwrite(spark: SparkSession, sf_dir: str, cutoff: str = "2024-03-05 00:00:00") -> DataFrame:
    """Two runs: rows received before ``cutoff`` (UTC), then the rest; each run replaces the table."""
    db = scratch_database(spark, "overwrite")
    table = f"{db}.{SENTIMENT_TABLE}"
    sinks.create_sentiment_table(spark, table)
    classifier = lexicon_classifier(spark, sf_dir)
    all_posts = posts(spark, sf_dir)
    before = F.unix_micros("received_at") < F.unix_micros(F.to_timestamp(F.lit(cutoff + "Z")))
    for part in (all_posts.where(before), all_posts.where(~F.coalesce(before, F.lit(False)))):
        sinks.insert_overwrite(core.keyword_sentiment_rows(part, classifier), table)
    return spark.table(table)
