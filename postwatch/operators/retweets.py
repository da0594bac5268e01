"""Retweet chains: where each retweet began, and how far posts spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwatch.config import materialize


def latest_tweets(tweets: DataFrame, *columns: str) -> DataFrame:
    """One row per tweet_id with the values of ``columns`` (``user.user_id`` style names allowed) at its latest arrival."""
    values = F.struct(*(F.col(c).alias(c.rpartition(".")[2]) for c in columns))
    # Comparing the values too makes the choice among rows that arrive together the same on every run.
    latest = tweets.groupBy("tweet_id").agg(F.max(F.struct("received_at", values.alias("values"))).alias("row"))
    return latest.select("tweet_id", "row.values.*")


def chain_ends(links: DataFrame) -> DataFrame:
    """Follow ``parent`` from node to node: node, end (the first id that is no node), steps.

    Every round doubles the length that each pointer covers, so a chain of a thousand links takes ten
    rounds. Once a round completes no chain, all that are left run into a circle; their end is null.
    """
    state = materialize(links.select("node", F.col("parent").alias("end"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("done")))
    left = state.count()
    while left:
        ahead = state.select(F.col("node").alias("next"), F.col("end").alias("further"), F.col("steps").alias("more"), F.col("done").alias("ended"))
        joined = state.where("not done").join(ahead, F.col("end") == F.col("next"), "left")
        moved = joined.select(
            "node", F.coalesce("further", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            (F.col("next").isNull() | F.col("ended")).alias("done"))
        state = materialize(state.where("done").union(moved))
        before, left = left, state.where("not done").count()
        if left == before:
            break
    return state.select("node", F.when(F.col("done"), F.col("end")).alias("end"), "steps")


def retweet_origins(posts: DataFrame) -> DataFrame:
    """Add to every retweet its origin_id and depth, the steps back to it; posts need tweet_id and retweeted_id.

    Retweets whose chain runs into a circle are left out. Only retweets that were themselves retweeted take
    part in the chains; the many others need one look-up.
    """
    retweets = posts.where("retweeted_id is not null")
    passed_on = retweets.select(F.col("retweeted_id").alias("node")).distinct()
    links = passed_on.join(retweets.select(F.col("tweet_id").alias("node"), F.col("retweeted_id").alias("parent")), "node")
    ends = chain_ends(links)
    found = retweets.join(ends, F.col("retweeted_id") == F.col("node"), "left").where("node is null or end is not null")
    return found.select(*retweets.columns, F.coalesce("end", "retweeted_id").alias("origin_id"),
                        (F.coalesce("steps", F.lit(0)) + 1).cast("int").alias("depth"))


def retweet_spread(tweets: DataFrame) -> DataFrame:
    """Per origin its retweets, direct or through others, their authors, the longest way back and the latest one."""
    posts = latest_tweets(tweets, "retweeted_id", "user.user_id", "created_at")
    found = retweet_origins(posts)
    # One row per origin and author first, so that a post retweeted by everyone loads no task.
    authors = found.groupBy("origin_id", "user_id").agg(
        F.count(F.lit(1)).alias("retweets"), F.max("depth").alias("depth"), F.max("created_at").alias("last_retweet_at"))
    return authors.groupBy("origin_id").agg(
        F.sum("retweets").alias("retweets"), F.count("user_id").alias("authors"), F.max("depth").alias("depth"),
        F.max("last_retweet_at").alias("last_retweet_at"))


def retweet_weights(tweets: DataFrame) -> DataFrame:
    """How often each account retweeted posts of another one: source, target, weight."""
    posts = latest_tweets(tweets, "retweeted_id", "user.user_id")
    # Retweets are counted per post and account before they meet the post's author.
    retweets = posts.where("retweeted_id is not null and user_id is not null").groupBy(
        "retweeted_id", F.col("user_id").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    authors = posts.where("user_id is not null").select(F.col("tweet_id").alias("retweeted_id"), F.col("user_id").alias("target"))
    return retweets.join(authors, "retweeted_id").where("source != target").groupBy("source", "target").agg(F.sum("n").alias("weight"))


def author_influence(tweets: DataFrame, damping: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """PageRank over retweets: user_id, retweets, retweeters, score.

    A retweet passes score from the account that retweets to the author. Accounts that retweet nobody pass theirs
    to all alike. Scores sum to 1, and each is within the share ``tolerance`` of the exact one: the rounds end when
    no score moves by more than that share of the least possible score, (1 - damping) / accounts.

    Every round joins the scores to the links and sums them by author with partial sums first; the driver sees
    three numbers of it.
    """
    weights = materialize(retweet_weights(tweets))
    given = weights.groupBy("source").agg(F.sum("weight").alias("given"))
    links = materialize(weights.join(given, "source").select("source", "target", (F.col("weight") / F.col("given")).alias("share")))
    accounts = materialize(
        weights.select(F.explode(F.array(F.struct(F.col("target").alias("user_id"), "weight", F.lit(1).alias("one")),
                                         F.struct(F.col("source").alias("user_id"), F.lit(0).cast("long").alias("weight"), F.lit(0).alias("one")))).alias("a"))
        .groupBy("a.user_id").agg(F.sum("a.weight").alias("retweets"), F.sum("a.one").alias("retweeters")))
    n = accounts.count()
    scores, moved = accounts.select("user_id", F.lit(1 / max(n, 1)).alias("score")), n > 0
    while moved:
        passed = scores.join(links, F.col("user_id") == F.col("source")).select(
            F.col("target").alias("user_id"), F.lit(0.0).alias("before"), (F.col("score") * F.col("share")).alias("received"))
        kept = scores.select("user_id", F.col("score").alias("before"), F.lit(0.0).alias("received"))
        sums = materialize(passed.union(kept).groupBy("user_id").agg(F.sum("before").alias("before"), F.sum("received").alias("received")))
        change = damping * F.col("received") - F.col("before")
        received, least, most = sums.agg(F.sum("received"), F.min(change), F.max(change)).first()
        # What was not passed on belongs to accounts without retweets of their own, and goes to all.
        base = (1 - damping * received) / n
        scores = sums.select("user_id", (F.lit(base) + damping * F.col("received")).alias("score"))
        moved = max(abs(least + base), abs(most + base)) > tolerance * (1 - damping) / n
    return accounts.join(scores, "user_id").select("user_id", "retweets", "retweeters", "score")
