"""The three jobs as DataFrame -> DataFrame functions, shared by batch and streaming runs.

* keyword sentiment: label each English post that names exactly one watched coin;
* trending hashtags: ranked hashtag counts over sliding windows of watched-coin posts;
* enriched export: a flat seven-field record with sentiment for watched-word posts.

Cheap filters run before scoring, so only kept posts are split and classified.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwatch.config import LANGUAGE, SLIDE_SECONDS, WATCH_LIST_A, WATCH_LIST_B, WINDOW_SECONDS, materialize
from postwatch.functions import text as X
from postwatch.operators import filters, hashtags
from postwatch.operators.keywords import with_key_words
from postwatch.operators.ranking import add_rank
from postwatch.operators.retweets import latest_tweets, retweet_origins
from postwatch.operators.sentiment import with_post_scores, with_sentiment


def sentiment_columns(df: DataFrame) -> DataFrame:
    """The sentiment table's five columns, in order."""
    return df.select("key_words", "sentiment", F.col("screen_name").alias("user_name"),
                     "location", F.col("text").alias("tweet"))


def single_coin_posts(posts: DataFrame, words: Iterable[str] = WATCH_LIST_A, language: str = LANGUAGE) -> DataFrame:
    """Posts in ``language`` that mention and name exactly one watched word, with ``key_words``."""
    words = list(words)
    kept = filters.language_filter(filters.track_filter(posts, words), language)
    return filters.has_keyword_filter(filters.single_keyword_filter(with_key_words(kept, words)))


def keyword_sentiment_rows(posts: DataFrame, classifier, words: Iterable[str] = WATCH_LIST_A,
                           language: str = LANGUAGE) -> DataFrame:
    """One labelled row per post in ``language`` that mentions and names exactly one watched word."""
    return sentiment_columns(with_sentiment(single_coin_posts(posts, words, language), classifier))


def sentiment_rows(posts: DataFrame, classifier, words: Iterable[str] = WATCH_LIST_A) -> DataFrame:
    """The sentiment table's five columns for every post, before any filter."""
    return sentiment_columns(with_sentiment(with_key_words(posts, list(words)), classifier))


def sentiment_rows_wide(posts: DataFrame, classifier, words: Iterable[str] = WATCH_LIST_A) -> DataFrame:
    """The five sentiment columns plus retweets, coordinates and hashtags."""
    scored = with_sentiment(with_key_words(posts, list(words)), classifier)
    return scored.select(
        "key_words", "sentiment", F.col("screen_name").alias("user_name"), "location",
        F.col("text").alias("tweet"), "retweet_count",
        X.geo_string("geo").alias("geo_loc"),
        X.entity_hashtags("hashtag_entities").alias("hashtags"),
        F.col("geo.latitude").alias("latitude"), F.col("geo.longitude").alias("longitude"))


def enriched_records(posts: DataFrame, classifier) -> DataFrame:
    """The seven-field enriched record with sentiment, for every post given."""
    return with_sentiment(posts, classifier).select(
        F.col("screen_name").alias("user"),
        X.iso_timestamp("created_at").alias("created_at"),
        X.geo_string("geo").alias("location"),
        "text",
        X.entity_hashtags("hashtag_entities").alias("hashtags"),
        F.col("retweet_count").alias("retweet"),
        "sentiment")


def enriched_export_rows(posts: DataFrame, classifier, words: Iterable[str] = WATCH_LIST_B) -> DataFrame:
    """Enriched records of the posts that mention a watched word, any language."""
    return enriched_records(filters.track_filter(posts, list(words)), classifier)


def watched_hashtags(posts: DataFrame, words: Iterable[str] = WATCH_LIST_A,
                     time_col: str = "created_at") -> DataFrame:
    """Hashtag occurrences of the posts that mention a watched word."""
    return hashtags.hashtag_tokens(filters.track_filter(posts, list(words)), keep=["post_id", time_col])


def trending_hashtag_rows(posts: DataFrame, words: Iterable[str] = WATCH_LIST_A,
                          window_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Ranked sliding hashtag counts of watched-coin posts:
    popular_hashtag_name, counts, window_end, rank."""
    counts = hashtags.sliding_counts(watched_hashtags(posts, words), "created_at", window_seconds, slide_seconds)
    return (hashtags.rank_hashtags(counts)
            .select(F.col("hashtag").alias("popular_hashtag_name"), "counts", "window_end", "rank"))


def hashtag_rank_summary(trending: DataFrame, k: int = 10) -> DataFrame:
    """How long and how high each hashtag trended across all windows."""
    return trending.groupBy("popular_hashtag_name").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("rank") <= k, True)).alias("top10_windows"),
        F.min("rank").cast("int").alias("best_rank"),
        F.max("counts").alias("max_counts"),
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"))


def coin_sentiment_counts(rows: DataFrame, by_hour: bool = False) -> DataFrame:
    """Labelled single-coin posts per (hour,) coin and label; ``rows`` carry created_at when by hour."""
    keys = ["key_words", "sentiment"]
    if by_hour:
        rows = rows.withColumn("hour_start", X.floor_to_seconds("created_at", 3600))
        keys = ["hour_start", *keys]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("posts"))


def keyword_sentiment_timed(posts: DataFrame, classifier, words: Iterable[str] = WATCH_LIST_A,
                            language: str = LANGUAGE) -> DataFrame:
    """keyword_sentiment's kept rows with key_words, sentiment and created_at."""
    scored = with_sentiment(single_coin_posts(posts, words, language), classifier)
    return scored.select("created_at", "key_words", "sentiment")


def coin_sentiment_by_author(posts: DataFrame, classifier) -> DataFrame:
    """Labelled single-coin posts per author, coin and label, with the author's share of that coin and label.

    ``posts`` carry user_id; posts without one count as one author. The totals have a row per coin and label.
    """
    rows = with_sentiment(single_coin_posts(posts).select("user_id", "key_words", "text"), classifier)
    counts = materialize(rows.groupBy("user_id", "key_words", "sentiment").agg(F.count(F.lit(1)).alias("posts")))
    totals = counts.groupBy("key_words", "sentiment").agg(F.sum("posts").alias("of_all"))
    return counts.join(F.broadcast(totals), ["key_words", "sentiment"]).select(
        "user_id", "key_words", "sentiment", "posts", (F.col("posts") / F.col("of_all")).alias("share"))


def retweet_sentiment(tweets: DataFrame, classifier, words: Iterable[str] = WATCH_LIST_A) -> DataFrame:
    """Coins and sentiment of retweets by the whole text they pass on, beside those of their own shortened text.

    Retweets whose chain leaves the table or runs into a circle are left out. Each origin is scored once,
    however often it was retweeted.
    """
    def scored(df: DataFrame) -> DataFrame:
        return with_sentiment(with_key_words(df, list(words)), classifier)

    posts = materialize(latest_tweets(tweets, "retweeted_id", "text"))
    retweets = materialize(retweet_origins(posts.select("tweet_id", "retweeted_id")).select(F.col("tweet_id").alias("post_id"), "origin_id"))
    origins = posts.join(retweets.select(F.col("origin_id").alias("tweet_id")).distinct(), "tweet_id", "left_semi")
    whole = scored(origins.select(F.col("tweet_id").alias("origin_id"), "text")).withColumnRenamed("text", "full_text")
    own = scored(retweets.join(posts.select(F.col("tweet_id").alias("post_id"), "text"), "post_id")).select(
        "post_id", "origin_id", F.col("key_words").alias("cut_key_words"), F.col("sentiment").alias("cut_sentiment"))
    return own.join(whole, "origin_id").select(
        "post_id", "origin_id", "full_text", "key_words", "sentiment", "cut_key_words", "cut_sentiment")


def coin_sentiment_shift(posts: DataFrame, classifier, hours: int = 24) -> DataFrame:
    """Each coin's mean sentiment score per hour, beside that of all its posts in the ``hours`` before.

    Scores are summed per hour first; the moving range then runs over one row per coin and hour.
    """
    scored = with_post_scores(single_coin_posts(posts).select("created_at", "key_words", "text"), classifier)
    hourly = scored.groupBy(X.floor_to_seconds("created_at", 3600).alias("hour_start"), "key_words").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("weighted").alias("total"))
    before = Window.partitionBy("key_words").orderBy(F.unix_seconds("hour_start")).rangeBetween(-3600 * hours, -1)
    return hourly.select(
        "hour_start", "key_words", "posts", (F.col("total") / F.col("posts")).alias("score"),
        F.coalesce(F.sum("posts").over(before), F.lit(0)).alias("posts_before"),
        (F.sum("total").over(before) / F.sum("posts").over(before)).alias("score_before"))


def hashtag_pairs(posts: DataFrame, words: Iterable[str] = WATCH_LIST_A) -> DataFrame:
    """Per hour, the pairs of hashtags that posts about watched coins use together, ranked by their different posts."""
    watched = filters.track_filter(posts, list(words))
    tags = F.array_sort(F.array_distinct(F.filter(X.space_words("text"), X.is_hashtag)))
    tagged = watched.select("post_id", X.floor_to_seconds("created_at", 3600).alias("hour_start"), tags.alias("tags"))
    # Copies and new deliveries of a post go before their pairs are made.
    tagged = tagged.where(F.size("tags") > 1).distinct()
    firsts = tagged.select("*", F.posexplode("tags").alias("at", "hashtag_a"))
    pairs = firsts.select("post_id", "hour_start", "hashtag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("hashtag_b"))
    counts = pairs.distinct().groupBy("hour_start", "hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("posts"))
    # Most pairs of a busy hour have one post; the first letters of the hashtag cut these into smaller groups.
    counts = counts.withColumn("_letters", F.substring("hashtag_a", 1, 3))
    return add_rank(counts, ["hour_start"], ["-posts", "_letters"], ["hashtag_a", "hashtag_b"]).select(
        "hour_start", "hashtag_a", "hashtag_b", "posts", "rank")
