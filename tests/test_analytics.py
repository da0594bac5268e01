"""Retweet chains, sentiment shifts, hashtag pairs and large ranks, against plain Python versions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from postwatch.operators.ranking import add_rank
from postwatch.operators.retweets import chain_ends, retweet_spread
from postwatch.operators.sentiment import LexiconClassifier
from postwatch.plans import core
from postwatch.sources.tables import TWEETS_SCHEMA, to_posts

T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)


def tweet(i, at=0, text="", user=1, parent=None, received=0, lang="en"):
    # Made-up posts for the test.
    return (i, T0 + timedelta(seconds=at), T0 + timedelta(seconds=received), text, lang, (user, "u", None), None, {"hashtags": []}, 0, parent)


def plain_spread(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or r[2] > latest[r[0]][2]:
            latest[r[0]] = r
    out = defaultdict(list)
    for r in latest.values():
        seen, at, depth = {r[0]}, r[9], 1
        if at is None:
            continue
        while at in latest and latest[at][9] is not None and at not in seen:
            seen.add(at)
            at, depth = latest[at][9], depth + 1
        if at not in seen:
            out[at].append((r[5][0], depth, r[1]))
    return {(o, len(v), len({u for u, _, _ in v if u is not None}), max(d for _, d, _ in v), max(t for _, _, t in v).timestamp())
            for o, v in out.items()}


def _spread(spark, rows):
    found = retweet_spread(spark.createDataFrame(rows, TWEETS_SCHEMA).repartition(5)).collect()
    return {(r.origin_id, r.retweets, r.authors, r.depth, r.last_retweet_at.replace(tzinfo=timezone.utc).timestamp()) for r in found}


def test_retweet_chains_and_circles(spark):
    rnd = random.Random(3)
    rows = [tweet(i, at=i, user=i % 7 or None, parent=i - 1 if i > 1 else None) for i in range(1, 1001)]
    rows += [tweet(2000 + i, user=i, parent=2000 + (i + 1) % 5) for i in range(5)]  # a circle
    rows += [tweet(2100, parent=2003), tweet(2101, parent=2100), tweet(2200, parent=2200)]  # into circles
    rows += [tweet(3000 + i, at=i, user=i, parent=77) for i in range(400)]  # one post retweeted by many
    rows += [tweet(4000, parent=999999), tweet(4001, parent=4000)]  # an origin outside the table
    rows += [tweet(5000 + i, at=rnd.randrange(999), user=rnd.randrange(9), parent=rnd.choice([None, 5000 + rnd.randrange(300)])) for i in range(300)]
    rows += [tweet(4001, parent=3, received=50), tweet(4001, parent=3, received=50)]  # delivered again with another parent
    want = plain_spread(rows)
    assert (1, 1) not in {r[:2] for r in want} and max(r[3] for r in want) == 999
    assert _spread(spark, rows) == want
    assert _spread(spark, rows[:1]) == set()


def test_chains_take_few_rounds(spark, monkeypatch):
    from postwatch.operators import retweets
    rounds = []
    monkeypatch.setattr(retweets, "materialize", lambda df: rounds.append(1) or df.checkpoint())
    links = spark.range(1000).select(F.col("id").alias("node"), (F.col("id") + 1).alias("parent"))
    assert chain_ends(links).agg(F.min("end"), F.max("end"), F.max("steps")).first()[:] == (1000, 1000, 1000)
    assert len(rounds) <= 13


def test_rank_equals_sorting_each_group(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice("aab"), rnd.choice([1, 1, 1, 2, 9]), rnd.choice("xyz"), i) for i in range(500)]
    got = add_rank(spark.createDataFrame(rows, "g string, n int, k string, i int"), ["g"], ["-n", "k"], ["i"]).collect()
    for group in "ab":
        ordered = sorted((-n, k, i) for g, n, k, i in rows if g == group)
        assert {r.i: r["rank"] for r in got if r.g == group} == {i: at for at, (_, _, i) in enumerate(ordered, 1)}


def test_hashtag_pairs(spark):
    rnd = random.Random(5)
    tags = ["#a", "#A", "#b,", "#", "#é", "#𝒳", "#ｘ", "plain"]
    rows = []
    for i in range(300):
        text = rnd.choice(["bitcoin ", "ripple, ", "nothing "]) + " ".join(rnd.choices(tags, k=rnd.randrange(6)))
        rows.append(tweet(i % 250, at=rnd.choice([0, 10, 3600, 7300]), text=text))
    rows += rows[:40]
    posts = defaultdict(set)
    for i, at, _, text, *_ in rows:
        if text.startswith("nothing"):
            continue
        found = sorted({w for w in text.split(" ") if w.startswith("#")})
        for x, a in enumerate(found):
            for b in found[x + 1:]:
                posts[at.replace(minute=0, second=0), a, b].add(i)
    want = set()
    for hour in {k[0] for k in posts}:
        ranked = sorted((-len(ids), a, b) for (h, a, b), ids in posts.items() if h == hour)
        want |= {(hour.timestamp(), a, b, -n, rank) for rank, (n, a, b) in enumerate(ranked, 1)}
    got = core.hashtag_pairs(to_posts(spark.createDataFrame(rows, TWEETS_SCHEMA))).collect()
    assert {(r[0].replace(tzinfo=timezone.utc).timestamp(), *r[1:]) for r in got} == want and len(got) == len(want)


def test_sentiment_shift_over_gaps(spark):
    rnd = random.Random(9)
    texts = {"good": 3.0, "bad": 1.0, "so": 2.0}
    rows, score = [], {}
    for i in range(400):
        word, coin = rnd.choice(list(texts)), rnd.choice(["bitcoin", "iota"])
        hour = rnd.choice([0, 1, 2, 24, 25, 26, 50, 51, 90])
        rows.append(tweet(i, at=hour * 3600 + rnd.randrange(3600), text=f"{coin} {word}"))
        score[i] = (coin.upper(), hour, texts[word])
    classifier = LexiconClassifier({"good": 1, "bad": -1})
    got = core.coin_sentiment_shift(to_posts(spark.createDataFrame(rows, TWEETS_SCHEMA)), classifier).collect()
    assert len(got) == len({s[:2] for s in score.values()})
    for r in got:
        hour = round((r.hour_start.replace(tzinfo=timezone.utc) - T0).total_seconds() / 3600)
        now = [s for c, h, s in score.values() if (c, h) == (r.key_words, hour)]
        before = [s for c, h, s in score.values() if c == r.key_words and hour - 24 <= h < hour]
        assert (r.posts, r.posts_before) == (len(now), len(before)) and r.score == pytest.approx(sum(now) / len(now))
        assert r.score_before == (pytest.approx(sum(before) / len(before)) if before else None)
