"""What draws attention to watched coins: bursts of posts, copied wordings and the terms that mark a coin.

All functions take raw posts and count each post once, with the values of its latest delivery.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwatch.config import SLIDE_SECONDS, WATCH_LIST_A, WINDOW_SECONDS, materialize
from postwatch.functions import text as X
from postwatch.operators import filters
from postwatch.operators.retweets import latest_tweets

DAY = 86_400


def coin_bursts(tweets: DataFrame, words: Iterable[str] = WATCH_LIST_A, least: int = 10, times_usual: int = 3) -> DataFrame:
    """Spans in which a coin is posted about far more than in the day before: coin, started_at, ended_at, posts, peak_posts.

    A sliding window is high when it holds at least ``least`` posts and ``times_usual`` times its share of the 24
    hours before it; high windows that overlap or touch form one burst. The table's first day has no day before it.

    Posts are counted per coin and slide of the window first. All later steps work on these counts, whose number
    depends on the time covered and not on the posts, and no task holds more than two days of one coin.
    """
    words = list(words)
    posts = filters.track_filter(latest_tweets(tweets, "text", "created_at"), words)
    pane = F.unix_seconds(X.floor_to_seconds("created_at", SLIDE_SECONDS))
    panes = materialize(posts.select(F.explode(X.mentioned_words("text", words)).alias("coin"), pane.alias("pane"))
                        .groupBy("coin", "pane").agg(F.count(F.lit(1)).alias("n")))
    first = tweets.agg(F.unix_micros(F.min("created_at"))).first()[0]

    span = WINDOW_SECONDS - SLIDE_SECONDS
    starts = F.explode(F.sequence(F.col("pane") - span, F.col("pane"), F.lit(SLIDE_SECONDS)))
    windows = (panes.select("coin", starts.alias("at"), "n").groupBy("coin", "at").agg(F.sum("n").alias("posts"))
               .where((F.col("posts") >= least) & (F.col("at") * 1_000_000 >= F.lit(first) + DAY * 1_000_000)))
    # Each window meets the counts of its own day and the day before, so these are dealt to two days.
    day = F.floor(F.col("at") / DAY)
    counts = panes.select("coin", F.col("pane").alias("at"), "n", F.lit(None).cast("long").alias("posts"))
    counts = counts.select("*", F.explode(F.array(day, day + 1)).alias("day"))
    marks = counts.unionByName(windows.select("coin", "at", F.lit(0).cast("long").alias("n"), "posts", day.alias("day")))
    before = F.sum("n").over(Window.partitionBy("coin", "day").orderBy("at").rangeBetween(-DAY, -1))
    high = marks.withColumn("before", F.coalesce(before, F.lit(0))).where(
        F.col("posts").isNotNull() & (F.col("posts") * DAY >= F.col("before") * (times_usual * WINDOW_SECONDS)))

    covered = (high.select("coin", "posts", F.explode(F.sequence(F.col("at"), F.col("at") + span, F.lit(SLIDE_SECONDS))).alias("pane"))
               .groupBy("coin", "pane").agg(F.max("posts").alias("peak")))
    # A gap of one and a half slides joins neighbouring panes and no others.
    joined = covered.join(panes, ["coin", "pane"], "left").withColumn("time", F.timestamp_seconds("pane"))
    bursts = joined.groupBy("coin", F.session_window("time", f"{SLIDE_SECONDS * 3 // 2} seconds")).agg(
        F.min("time").alias("started_at"), F.timestamp_seconds(F.max("pane") + SLIDE_SECONDS).alias("ended_at"),
        F.sum("n").alias("posts"), F.max("peak").alias("peak_posts"))
    return bursts.select("coin", "started_at", "ended_at", "posts", "peak_posts")


def wording(text: str) -> Column:
    """The upper-cased words of a text without links and mentions, joined by spaces; '' when none is left."""
    words = F.filter(F.transform(X.space_words(text), F.upper), lambda w: (w != "") & ~w.rlike("^(HTTPS?://|@)"))
    return F.coalesce(F.array_join(words, " "), F.lit(""))


def copied_promotions(tweets: DataFrame, words: Iterable[str] = WATCH_LIST_A) -> DataFrame:
    """Campaigns of several accounts that publish one wording about watched coins, each post within an hour of the last.

    Posts of one wording and clock hour always belong together, so they are combined before campaigns are formed:
    a wording that everyone copies reaches a task as one row per hour. Wordings are compared by their SHA-256.
    """
    posts = filters.track_filter(latest_tweets(tweets, "text", "created_at", "retweeted_id", "user.user_id"), list(words))
    worded = posts.where("retweeted_id is null").withColumn("wording", wording("text")).where("wording != ''")
    at = F.unix_micros("created_at")
    per_author = materialize(
        worded.select(F.sha2("wording", 256).alias("key"), at.alias("at"), "user_id", "tweet_id")
        .groupBy("key", F.floor(F.col("at") / 3_600_000_000).alias("hour"), "user_id")
        .agg(F.count(F.lit(1)).alias("posts"), F.min(F.struct("at", "tweet_id")).alias("first"), F.max("at").alias("last")))
    hours = per_author.groupBy("key", "hour").agg(
        F.sum("posts").alias("posts"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("user_id").alias("least"), F.max("user_id").alias("most"))
    in_order = Window.partitionBy("key").orderBy("hour")
    begins = F.coalesce(F.col("first.at") - F.lag("last").over(in_order) > 3_600_000_000, F.lit(True))
    hours = hours.withColumn("begins", begins).withColumn("campaign", F.sum(F.col("begins").cast("int")).over(in_order))
    campaigns = hours.groupBy("key", "campaign").agg(
        F.sum("posts").alias("posts"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("hour").alias("from"), F.max("hour").alias("to"), F.min("least").alias("least"), F.max("most").alias("most"))
    campaigns = materialize(campaigns.where("least < most"))
    members = per_author.join(campaigns.select("key", "campaign", "from", "to"), "key").where("hour between from and to")
    authors = (members.select("key", "campaign", "user_id").distinct()
               .groupBy("key", "campaign").agg(F.count("user_id").alias("authors")))
    # The text comes from the table again: only the first posts of campaigns need it.
    texts = posts.select(F.col("tweet_id").alias("first_post_id"), "text")
    return (campaigns.join(authors, ["key", "campaign"]).withColumn("first_post_id", F.col("first.tweet_id"))
            .join(texts, "first_post_id")
            .select("first_post_id", "text", "posts", "authors",
                    F.timestamp_micros("first.at").alias("started_at"), F.timestamp_micros("last").alias("ended_at")))


def coin_terms(tweets: DataFrame, words: Iterable[str] = WATCH_LIST_A, least_score: float = 10.83) -> DataFrame:
    """Terms more frequent in the posts of one coin than in those of the others: coin, term, posts, other_posts, score.

    Only posts that mention a single coin count. The score is the log-likelihood ratio of term and coin; the
    default limit is passed by chance once in a thousand terms.
    """
    words = list(words)
    posts = filters.track_filter(latest_tweets(tweets, "text"), words)
    posts = posts.withColumn("coins", X.mentioned_words("text", words)).where(F.size("coins") == 1)
    # The empty term stands for the post itself: its counts are the posts of each coin.
    terms = F.array_union(F.array(F.lit("")), F.array_except(X.mention_pieces("text"), F.col("coins")))
    counts = materialize(posts.select(F.col("coins")[0].alias("coin"), F.explode(terms).alias("term"))
                         .groupBy("coin", "term").agg(F.count(F.lit(1)).alias("posts")))
    # At most one row per watched word, so one task can add them up and the table can be broadcast.
    coins = counts.where("term = ''").select(
        "coin", F.col("posts").alias("coin_posts"), F.sum("posts").over(Window.partitionBy()).alias("all_posts"))
    with_term = F.sum("posts").over(Window.partitionBy("term"))  # one row per coin
    table = counts.where("term != ''").withColumn("other_posts", with_term - F.col("posts")).join(F.broadcast(coins), "coin")
    here, there = F.col("posts"), F.col("other_posts")
    n, others = F.col("all_posts"), F.col("all_posts") - F.col("coin_posts")

    def cell(count: Column, row: Column, column: Column) -> Column:
        return F.when(count > 0, count * F.log(count * n.cast("double") / (row * column.cast("double")))).otherwise(0.0)

    term, without = here + there, n - here - there
    score = 2 * (cell(here, term, F.col("coin_posts")) + cell(there, term, others)
                 + cell(F.col("coin_posts") - here, without, F.col("coin_posts")) + cell(others - there, without, others))
    scored = table.withColumn("score", score).where((F.col("score") >= least_score) & (here / F.col("coin_posts") > there / others))
    return scored.select("coin", "term", "posts", "other_posts", "score")
