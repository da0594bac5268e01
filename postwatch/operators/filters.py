"""Row filters over flat posts and landed lines. Each is a narrow step; the language and
coordinate tests are plain column predicates that Catalyst pushes into the Parquet scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.config import LANGUAGE, WATCH_LIST_A
from postwatch.functions import text as X


def track_filter(posts: DataFrame, words: Iterable[str] = WATCH_LIST_A, text_col: str = "text") -> DataFrame:
    """Keep posts whose text mentions a watched word, ignoring case and adjacent punctuation."""
    return posts.where(X.mentions_any(text_col, list(words)))


def language_filter(posts: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Keep posts whose language code equals ``language`` exactly; null never matches."""
    return posts.where(F.col("lang") == F.lit(language))


def nonempty_filter(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop landed records whose whole text is the empty string; blanks are kept."""
    return lines.where(F.length(line_col) > 0)


def geotagged_filter(posts: DataFrame) -> DataFrame:
    """Keep posts that carry coordinates; (0.0, 0.0) counts."""
    return posts.where(F.col("geo").isNotNull())


def single_keyword_filter(df: DataFrame, key_col: str = "key_words") -> DataFrame:
    """Drop rows whose keyword string names two or more coins (holds a comma)."""
    return df.where(~F.col(key_col).contains(","))


def has_keyword_filter(df: DataFrame, key_col: str = "key_words") -> DataFrame:
    """Drop rows whose keyword string is empty."""
    return df.where(F.col(key_col) != "")


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: its latest delivery (latest arrival, then highest retweet count).

    Landed copies and re-deliveries of a post collapse into one row. This is one aggregation
    on the post id, partial before the shuffle; rows with text are aggregated by sorting. A
    post has only a handful of deliveries, so no key is hot.
    """
    others = [c for c in posts.columns if c != "post_id"]
    order = F.struct(F.col("received_at"), F.col("retweet_count"))
    return (posts.groupBy("post_id")
            .agg(F.max_by(F.struct(*others), order).alias("_latest"))
            .select("post_id", *[F.col("_latest").getField(c).alias(c) for c in others]))
