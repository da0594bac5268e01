"""Keyword extraction and watch-list matching."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.config import WATCH_LIST_A
from postwatch.functions import text as X


def with_key_words(posts: DataFrame, words: Iterable[str] = WATCH_LIST_A,
                   text_col: str = "text", name: str = "key_words") -> DataFrame:
    """Add the keyword string: matched upper-case watched words in list order, ', '-joined.

    The column comes out of a one-element ``explode``, so later filters on it (one coin,
    at least one coin) stay above the generator: Catalyst does not push them down and
    re-derive the keywords inside each filter condition.
    """
    key_words = X.keyword_string(X.match_keywords(text_col, list(words)))
    return posts.select("*", F.explode(F.array(key_words)).alias(name))


def keyword_counts(posts: DataFrame, words: Iterable[str] = WATCH_LIST_A) -> DataFrame:
    """Per watched word: posts whose keywords contain it, and posts naming it alone.

    One pass with partial aggregation: each row contributes a small fixed-size vector of
    flags, so there is no shuffle of rows at all, only of one partial row per task.
    """
    words = list(words)
    kw = X.match_keywords("text", words)
    flags = posts.select(kw.alias("kw"))
    upper = [F.upper(F.lit(w)) for w in words]
    aggs = []
    for i, w in enumerate(upper):
        aggs.append(F.sum(F.array_contains("kw", w).cast("long")).alias(f"p{i}"))
        aggs.append(F.sum(((F.size("kw") == 1) & F.array_contains("kw", w)).cast("long")).alias(f"o{i}"))
    totals = flags.agg(*aggs)
    # One output row per distinct upper-cased word, in list order.
    entries = [F.struct(w.alias("word"), F.coalesce(F.col(f"p{i}"), F.lit(0)).alias("posts"),
                        F.coalesce(F.col(f"o{i}"), F.lit(0)).alias("only_posts"))
               for i, w in enumerate(upper)]
    rows = totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    # A word listed twice (after upper-casing) has equal counts; keep one row for it.
    return rows.dropDuplicates(["word"]).select("word", "posts", "only_posts")


def watch_list_matches(posts: DataFrame, words: DataFrame) -> DataFrame:
    """(post_id, received_at, word) for every post and distinct upper-cased word it mentions.

    Each post's distinct mention pieces are exploded and equi-joined to the word list.
    Spark broadcasts the list if its bytes allow it; a larger list is joined with a
    shuffle on the word, which AQE splits if one word is hot.
    """
    vocab = words.select(F.upper("word").alias("word")).where(F.col("word").isNotNull()).distinct()
    pieces = posts.select(
        "post_id", "received_at",
        F.explode(F.array_distinct(X.mention_pieces("text"))).alias("word"))
    return pieces.join(vocab, "word").select("post_id", "received_at", "word")
