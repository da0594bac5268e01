"""Words, hashtag occurrences and sliding-window hashtag counts.

Sliding windows are computed from 10-second panes: occurrences are first counted per
(hashtag, pane), with map-side partial aggregation. A hashtag's window count changes only
where one of its panes enters or leaves the windows, so these changes are shuffled and
added up, and the windows between two changes are written out last, without a shuffle of
their own. A hot hashtag is spread over its panes and then over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwatch.config import SLIDE_SECONDS, TOP_K, WINDOW_SECONDS
from postwatch.functions import text as X

_US = 1_000_000


def explode_words(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per space-separated word: kept columns, pos (0-based), word."""
    keep = keep if keep is not None else ["post_id"]
    return (posts.select(*keep, F.posexplode(X.space_words("text")).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("int")))


def hashtag_tokens(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Words that start with '#', unchanged: kept columns, pos, hashtag."""
    words = explode_words(posts, keep)
    return words.where(X.is_hashtag("word")).withColumnRenamed("word", "hashtag")


def hashtag_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences per distinct hashtag string."""
    return occurrences.groupBy("hashtag").agg(F.count(F.lit(1)).alias("counts"))


def word_counts(words: DataFrame) -> DataFrame:
    """Occurrences per distinct word, the empty word included."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def _check_window(window_seconds: int, slide_seconds: int) -> None:
    if slide_seconds <= 0 or window_seconds <= 0 or window_seconds % slide_seconds:
        raise ValueError("window length must be a positive multiple of the slide")


def pane_counts(occurrences: DataFrame, time_col: str, slide_seconds: int = SLIDE_SECONDS,
                key: str = "hashtag") -> DataFrame:
    """(key, pane_us, n): occurrences per key and epoch-aligned slide-long pane."""
    us = F.unix_micros(F.col(time_col))
    step = slide_seconds * _US
    return (occurrences.where(F.col(time_col).isNotNull())
            .groupBy(F.col(key), (us - F.pmod(us, F.lit(step))).alias("pane_us"))
            .agg(F.count(F.lit(1)).alias("n")))


def windows_from_panes(panes: DataFrame, window_seconds: int = WINDOW_SECONDS,
                       slide_seconds: int = SLIDE_SECONDS, key: str = "hashtag",
                       value: str = "n") -> DataFrame:
    """Sum pane values, all above zero, into every window [end - length, end) that covers the pane."""
    _check_window(window_seconds, slide_seconds)
    step, span = slide_seconds * _US, window_seconds * _US
    # Changes are added up within stretches of 360 windows (an hour of ten-second slides).
    stretch = F.lit(360 * step)
    first, last = F.col("pane_us") + F.lit(step), F.col("pane_us") + F.lit(span)
    stretches = F.sequence(first - F.pmod(first, stretch), last - F.pmod(last, stretch), stretch)
    covered = panes.select(F.col(key), F.col(value), first.alias("enters"), (last + F.lit(step)).alias("leaves"),
                           F.explode(stretches).alias("stretch"))
    changes = covered.select(key, "stretch", F.inline(F.array(
        F.struct(F.greatest("enters", "stretch").alias("end_us"), F.col(value).alias("change")),
        F.struct(F.least("leaves", F.col("stretch") + stretch).alias("end_us"), (-F.col(value)).alias("change")))))
    by_end = Window.partitionBy(key, "stretch").orderBy("end_us")
    counts = changes.select(key, "end_us", F.sum("change").over(by_end).alias("counts"), F.lead("end_us").over(by_end).alias("next_us"))
    ends = F.sequence(F.col("end_us"), F.greatest("end_us", F.col("next_us") - F.lit(step)), F.lit(step))
    return (counts.where((F.col("counts") > 0) & (F.col("next_us") > F.col("end_us")))
            .select(F.explode(ends).alias("window_us"), key, "counts")
            .select(F.timestamp_micros("window_us").alias("window_end"), F.col(key), F.col("counts")))


def sliding_counts(occurrences: DataFrame, time_col: str = "created_at",
                   window_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """(window_end, hashtag, counts) for every window and hashtag it holds."""
    panes = pane_counts(occurrences, time_col, slide_seconds)
    return windows_from_panes(panes, window_seconds, slide_seconds)


def rank_hashtags(counts: DataFrame, partition: str = "window_end", name: str = "hashtag") -> DataFrame:
    """Add rank: 1..n per window by counts descending, ties broken by the name (code-point order)."""
    w = Window.partitionBy(partition).orderBy(F.col("counts").desc(), F.col(name).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def top_hashtags(counts: DataFrame, k: int = TOP_K, partition: str = "window_end",
                 name: str = "hashtag") -> DataFrame:
    """The k best-ranked rows of every window; Spark keeps a partial top-k before the shuffle."""
    return rank_hashtags(counts, partition, name).where(F.col("rank") <= k)


def print_top(trending: DataFrame, k: int = TOP_K) -> None:
    """Print the k best-ranked hashtags of every window, one line a window, earliest first.

    Lines come to the driver one partition at a time, so any number of windows can be shown.
    """
    top = trending.where(F.col("rank") <= k).groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct("rank", "popular_hashtag_name", "counts"))).alias("top"))
    shown = F.transform("top", lambda t: F.concat(t["rank"], F.lit(". "), t["popular_hashtag_name"], F.lit(" ("), t["counts"], F.lit(")")))
    lines = top.orderBy("window_end").select(F.concat_ws("  ", F.col("window_end").cast("string"), shown).alias("line"))
    for row in lines.toLocalIterator():
        print(row["line"])


def sliding_counts_zeros(occurrences: DataFrame, first_end: str, last_end: str,
                         time_col: str = "created_at", window_seconds: int = WINDOW_SECONDS,
                         slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Sliding counts over window ends in (first_end, last_end], in which every hashtag seen
    before a window's end has a row for it, with a count of 0 when the window misses it.

    Each hashtag is paired only with the window ends after its first occurrence (a
    bounded per-hashtag sequence), never with all hashtags at once.
    """
    _check_window(window_seconds, slide_seconds)
    step, span = slide_seconds * _US, window_seconds * _US
    lo = F.unix_micros(F.to_timestamp(F.lit(first_end)))
    hi = F.unix_micros(F.to_timestamp(F.lit(last_end)))
    first_window = lo - F.pmod(lo, F.lit(step)) + F.lit(step)
    last_window = hi - F.pmod(hi, F.lit(step))

    us = F.unix_micros(F.col(time_col))
    timed = occurrences.where(F.col(time_col).isNotNull())
    first_seen = timed.groupBy("hashtag").agg(F.min(us).alias("first_us"))
    start = F.greatest(first_window, F.col("first_us") - F.pmod(F.col("first_us"), F.lit(step)) + F.lit(step))
    grid = (first_seen.where(start <= last_window)
            .select("hashtag", F.explode(F.sequence(start, last_window, F.lit(step))).alias("end_us")))

    in_range = timed.where((us >= first_window - F.lit(span)) & (us < last_window))
    counts = (windows_from_panes(pane_counts(in_range, time_col, slide_seconds), window_seconds, slide_seconds)
              .select(F.unix_micros("window_end").alias("end_us"), "hashtag", "counts"))
    return (grid.join(counts, ["end_us", "hashtag"], "left")
            .select(F.timestamp_micros("end_us").alias("window_end"), "hashtag",
                    F.coalesce(F.col("counts"), F.lit(0)).cast("bigint").alias("counts")))


def distinct_hashtags_approx(occurrences: DataFrame, time_col: str = "created_at",
                             window_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS,
                             lg_config_k: int = 12) -> DataFrame:
    """(window_end, distinct_hashtags): an HLL estimate of distinct hashtags per window.

    One mergeable sketch per pane (partially aggregated on the map side), fanned out to
    the windows covering the pane and unioned there; no window ever gathers raw rows.
    """
    _check_window(window_seconds, slide_seconds)
    step, span = slide_seconds * _US, window_seconds * _US
    us = F.unix_micros(F.col(time_col))
    panes = (occurrences.where(F.col(time_col).isNotNull())
             .groupBy((us - F.pmod(us, F.lit(step))).alias("pane_us"))
             .agg(F.hll_sketch_agg("hashtag", lg_config_k).alias("sketch")))
    ends = F.sequence(F.col("pane_us") + F.lit(step), F.col("pane_us") + F.lit(span), F.lit(step))
    fanned = panes.select("sketch", F.explode(ends).alias("end_us"))
    return (fanned.groupBy("end_us").agg(F.hll_union_agg("sketch").alias("sketch"))
            .select(F.timestamp_micros("end_us").alias("window_end"),
                    F.hll_sketch_estimate("sketch").alias("distinct_hashtags")))


def batch_counts(posts: DataFrame, time_col: str = "received_at", seconds: int = 10) -> DataFrame:
    """(batch_start, posts) per epoch-aligned interval of arrival time, empty ones as 0.

    Only the one-row minimum and maximum come to the driver; the dense list of
    intervals is a distributed range, merged with the counts by one aggregation.
    """
    spark = posts.sparkSession
    step = seconds * _US
    us = F.unix_micros(F.col(time_col))
    counted = (posts.where(F.col(time_col).isNotNull())
               .groupBy((us - F.pmod(us, F.lit(step))).alias("start_us"))
               .agg(F.count(F.lit(1)).alias("posts")))
    bounds = counted.agg(F.min("start_us").alias("lo"), F.max("start_us").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return counted.select(F.timestamp_micros("start_us").alias("batch_start"), "posts")
    n = (bounds["hi"] - bounds["lo"]) // step + 1
    dense = spark.range(0, n).select((F.lit(bounds["lo"]) + F.col("id") * F.lit(step)).alias("start_us"),
                                     F.lit(0).cast("bigint").alias("posts"))
    return (counted.unionByName(dense).groupBy("start_us").agg(F.sum("posts").alias("posts"))
            .select(F.timestamp_micros("start_us").alias("batch_start"), "posts"))


def preview(posts: DataFrame, n: int = 10, time_col: str = "received_at", seconds: int = 10) -> DataFrame:
    """The first n posts of every arrival batch, by arrival time then post id."""
    batch = X.floor_to_seconds(time_col, seconds)
    w = Window.partitionBy("batch_start").orderBy(F.col(time_col), F.col("post_id"))
    return (posts.where(F.col(time_col).isNotNull())
            .select(batch.alias("batch_start"), "post_id", time_col, "text")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("batch_start", "rank", "post_id", F.col(time_col).alias("received_at"), "text"))
