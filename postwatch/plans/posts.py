"""Post reading, filters and per-post text columns, each over the whole ``tweets`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwatch.config import WATCH_LIST_A
from postwatch.functions import text as X
from postwatch.operators import attention, filters, hashtags, lateness, retweets
from postwatch.operators.keywords import watch_list_matches, with_key_words
from postwatch.plans.common import posts
from postwatch.sources.tables import read_table, watch_words


def read_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return posts(spark, sf_dir)


def track_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filters.track_filter(posts(spark, sf_dir), WATCH_LIST_A)


def language_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filters.language_filter(posts(spark, sf_dir))


def latest_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filters.latest_posts(posts(spark, sf_dir))


def retweet_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each retweeted post spread, through any chain of retweets."""
    return retweets.retweet_spread(read_table(spark, sf_dir, "tweets"))


def author_influence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each account's weight in the retweet network."""
    return retweets.author_influence(read_table(spark, sf_dir, "tweets"))


def coin_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When a watched coin is posted about far more than in the day before."""
    return attention.coin_bursts(read_table(spark, sf_dir, "tweets"))


def copied_promotions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wordings about watched coins that several accounts publish within a short time."""
    return attention.copied_promotions(read_table(spark, sf_dir, "tweets"))


def coin_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Terms that mark each coin's posts, as candidates for the watch list."""
    return attention.coin_terms(read_table(spark, sf_dir, "tweets"))


def watermark_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posts that a stream would drop as too late, per watermark delay."""
    return lateness.watermark_loss(posts(spark, sf_dir))


def geotagged_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filters.geotagged_filter(posts(spark, sf_dir))


def nonempty_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filters.nonempty_filter(read_table(spark, sf_dir, "tweet_lines"))


def single_keyword_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    keyed = with_key_words(posts(spark, sf_dir).select("post_id", "text"), WATCH_LIST_A)
    return filters.single_keyword_filter(keyed).select("post_id", "key_words", "text")


def has_keyword_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    keyed = with_key_words(posts(spark, sf_dir).select("post_id", "text"), WATCH_LIST_A)
    return filters.has_keyword_filter(keyed).select("post_id", "key_words", "text")


def post_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return posts(spark, sf_dir).select("text")


def watch_list_match_large(spark: SparkSession, sf_dir: str) -> DataFrame:
    return watch_list_matches(posts(spark, sf_dir), watch_words(spark, sf_dir, "C"))


def normalize_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    return posts(spark, sf_dir).select("post_id", X.normalize_tokens("text").alias("tokens"))


def match_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    return posts(spark, sf_dir).select("post_id", X.match_keywords("text", WATCH_LIST_A).alias("keywords"))


def keyword_string(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_key_words(posts(spark, sf_dir).select("post_id", "text"), WATCH_LIST_A).select("post_id", "key_words")


def iso_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    return posts(spark, sf_dir).select("post_id", X.iso_timestamp("created_at").alias("created_iso"))


def geo_string(spark: SparkSession, sf_dir: str) -> DataFrame:
    return posts(spark, sf_dir).select("post_id", X.geo_string("geo").alias("geo_loc"))


def entity_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return posts(spark, sf_dir).select("post_id", X.entity_hashtags("hashtag_entities").alias("hashtags"))


def explode_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hashtags.explode_words(posts(spark, sf_dir))


def hashtag_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hashtags.hashtag_tokens(posts(spark, sf_dir))


def hashtag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hashtags.hashtag_counts(hashtags.hashtag_tokens(posts(spark, sf_dir)))


def word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hashtags.word_counts(hashtags.explode_words(posts(spark, sf_dir)))


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hashtags.preview(posts(spark, sf_dir))


def batch_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hashtags.batch_counts(posts(spark, sf_dir).select("received_at"))
