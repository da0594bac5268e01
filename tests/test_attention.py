"""Bursts, copied wordings, coin terms, influence, lateness and retweets' whole texts, against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import timezone

import pytest

from postwatch.operators import attention
from postwatch.operators.lateness import watermark_loss
from postwatch.operators.retweets import author_influence
from postwatch.operators.sentiment import LexiconClassifier
from postwatch.plans import core
from postwatch.sources.tables import TWEETS_SCHEMA, post_columns, to_posts
from tests.test_analytics import T0, tweet

COINS = ["BITCOIN", "ETHEREUM", "RIPPLE", "IOTA", "LITECOIN", "CRYPTOCOIN"]


def frame(spark, rows):
    return spark.createDataFrame(rows, TWEETS_SCHEMA).repartition(5)


def seconds(t):
    return (t.replace(tzinfo=timezone.utc) - T0).total_seconds()


def latest(rows):
    found = {}
    for r in rows:
        if r[0] not in found or r[2] > found[r[0]][2]:
            found[r[0]] = r
    return list(found.values())


def pieces(text):
    return [w for w in re.split(r"\W+", (text or "").upper()) if w]


def test_bursts(spark):
    rnd = random.Random(4)
    day = 86_400
    # Made-up posts: a thin stream over four days, and crowds of different size, two of them five minutes apart.
    times = [rnd.randrange(4 * day) for _ in range(500)]
    for start, n in [(3000, 60), (day - 100, 40), (2 * day, 9), (2 * day + 7200, 40), (2 * day + 7800, 40), (2 * day + 8600, 40), (3 * day - 50, 80)]:
        times += [start + rnd.randrange(100) for _ in range(n)]
    rows = [tweet(i, at=t, text=rnd.choice(["#bitcoin up", "bitcoin, iota", "nothing", None])) for i, t in enumerate(times)]
    rows += rows[:200]
    first = min(seconds(r[1]) for r in rows)
    want = set()
    for coin in COINS:
        at = sorted(seconds(r[1]) for r in latest(rows) if coin in pieces(r[3]))
        count = lambda a, b: sum(a <= t < b for t in at)
        high = []
        for start in sorted({int(t) // 10 * 10 - back for t in at for back in range(0, 300, 10)}):
            n = count(start, start + 300)
            if n >= 10 and 96 * n >= count(start - day, start) and start >= first + day:
                high.append((start, n))
        spans = []
        for start, n in high:
            if spans and start <= spans[-1][1]:
                spans[-1][1:] = [start + 300, max(n, spans[-1][2])]
            else:
                spans.append([start, start + 300, n])
        want |= {(coin, a, b, count(a, b), peak) for a, b, peak in spans}
    got = attention.coin_bursts(frame(spark, rows)).collect()
    assert {(r.coin, seconds(r.started_at), seconds(r.ended_at), r.posts, r.peak_posts) for r in got} == want
    assert len(got) == len(want) >= 3
    assert attention.coin_bursts(frame(spark, rows).where("false")).count() == 0


def test_copied_promotions(spark):
    rnd = random.Random(6)
    texts = ["Buy bitcoin now", "BUY  bitcoin NOW http://a.b/1", "@ann buy bitcoin now @bob", "buy bitcoin now!", "buy iota", "hello all", None, "@bitcoin"]
    rows = [tweet(i, at=rnd.randrange(60) * 600, text=rnd.choice(texts), user=rnd.choice([None, 1, 2, 3]),
                  parent=rnd.choice([None, None, None, 5])) for i in range(150)]
    # Exactly an hour apart, then a second more.
    rows += [tweet(1000 + i, at=t, text="sell ripple", user=i) for i, t in enumerate([90_000, 93_600, 97_201, 100_801])]
    rows += [tweet(1100, at=5, text="iota alone", user=1), tweet(1101, at=6, text="iota alone", user=1), tweet(1102, at=7, text="iota alone", user=None)]
    rows += rows[:50]
    groups = defaultdict(list)
    for r in latest(rows):
        words = [w for w in (r[3] or "").upper().split(" ") if w and not w.startswith(("HTTP://", "HTTPS://", "@"))]
        if r[9] is None and words and set(pieces(r[3])) & set(COINS):
            groups[" ".join(words)].append((seconds(r[1]), r[0], r[5][0], r[3]))
    want = set()
    for posts in groups.values():
        posts.sort(key=lambda p: p[:2])
        runs = [[posts[0]]]
        for p in posts[1:]:
            runs.append([p]) if p[0] - runs[-1][-1][0] > 3600 else runs[-1].append(p)
        for run in runs:
            users = {u for _, _, u, _ in run if u is not None}
            if len(users) > 1:
                want.add((run[0][1], run[0][3], len(run), len(users), run[0][0], run[-1][0]))
    got = attention.copied_promotions(frame(spark, rows)).collect()
    assert {(*r[:4], seconds(r.started_at), seconds(r.ended_at)) for r in got} == want
    assert len(got) == len(want) and {1000, 1002} <= {w[0] for w in want} and 1100 not in {w[0] for w in want}


def test_coin_terms(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        coin = rnd.choice(["bitcoin", "#Bitcoin", "iota", "ripple", "iota ripple", "none"])
        mark = {"iota": "miota", "ripple": "xrp"}.get(coin, "btc") if rnd.random() < 0.3 else "up"
        rows.append(tweet(i, text=f"{coin}: {mark} {mark}, {rnd.choice(['so', 'it', 'is', ''])}"))
    rows += rows[:90]
    posts = [(found[0], set(words) - set(found)) for r in latest(rows)
             for words in [pieces(r[3])] for found in [sorted(set(words) & set(COINS))] if len(found) == 1]
    totals, counts = Counter(c for c, _ in posts), Counter((c, t) for c, ts in posts for t in ts)
    n, want = len(posts), {}
    for (coin, term), here in counts.items():
        there = sum(v for (c, t), v in counts.items() if t == term and c != coin)
        cells = [[here, there], [totals[coin] - here, n - totals[coin] - there]]
        score = 2 * sum(c * math.log(c * n / (sum(row) * (cells[0][j] + cells[1][j]))) for row in cells for j, c in enumerate(row) if c)
        if score >= 10.83 and here / totals[coin] > there / (n - totals[coin]):
            want[coin, term] = (here, there, pytest.approx(score))
    got = attention.coin_terms(frame(spark, rows)).collect()
    assert {(r.coin, r.term): tuple(r[2:]) for r in got} == want and len(want) >= 3
    one_coin = [tweet(i, text="bitcoin btc") for i in range(50)]
    assert attention.coin_terms(frame(spark, one_coin)).count() == 0


def exact_influence(weights):
    import numpy as np
    names = sorted({u for pair in weights for u in pair})
    n, at = len(names), {u: i for i, u in enumerate(names)}
    passing = np.zeros((n, n))
    for (a, b), w in weights.items():
        passing[at[b], at[a]] = w
    given = passing.sum(axis=0)
    passing = np.where(given > 0, passing / np.where(given > 0, given, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * passing, np.full(n, 0.15 / n))
    return {u: scores[at[u]] for u in names}


@pytest.mark.parametrize("shape", ["random", "star", "pair"])
def test_influence_against_the_exact_solution(spark, shape):
    rnd = random.Random(2)
    if shape == "random":
        rows = [tweet(i, user=rnd.choice([None, *range(25)]), parent=rnd.choice([None, rnd.randrange(450)])) for i in range(400)]
    elif shape == "star":  # everyone retweets account 0, which retweets account 1
        rows = [tweet(0, user=0), tweet(1, user=1), tweet(2, user=0, parent=1)] + [tweet(i, user=i, parent=0) for i in range(3, 80)]
    else:  # two accounts retweet only each other
        rows = [tweet(0, user=0, parent=1), tweet(1, user=1, parent=0), tweet(2, user=2, parent=0)]
    rows += rows[:40]
    posts = {r[0]: r for r in latest(rows)}
    weights = Counter()
    for r in posts.values():
        if r[9] in posts:
            a, b = r[5][0], posts[r[9]][5][0]
            if a is not None and b is not None and a != b:
                weights[a, b] += 1
    want = exact_influence(weights)
    got = author_influence(frame(spark, rows)).collect()
    assert {r.user_id for r in got} == set(want) and len(got) == len(want)
    assert sum(r.score for r in got) == pytest.approx(1)
    for r in got:
        assert r.score == pytest.approx(want[r.user_id], rel=0.01)
        to = [w for (_, b), w in weights.items() if b == r.user_id]
        assert (r.retweets, r.retweeters) == (sum(to), len(to))


def test_influence_without_retweets(spark):
    assert author_influence(frame(spark, [tweet(1), tweet(2, parent=99)])).count() == 0


def test_watermark_loss(spark):
    rnd = random.Random(1)
    delays = [0, 5, 600, 90_000]
    rows = []
    for i in range(600):
        received = rnd.randrange(3 * 86_400) if i % 3 else rnd.randrange(60)
        rows.append(tweet(i, received=received, at=received - rnd.choice([0, 1, 5, 10, 700, 100_000])))
    rows += rows[:70]
    order = sorted((seconds(r[2]) // 10, seconds(r[1])) for r in rows)
    want = {}
    for d in delays:
        late = 0
        for batch, at in order:
            seen = [t for b, t in order if b < batch]
            late += bool(seen) and at < max(seen) - d
        want[d] = (late, len(rows))
    posts = to_posts(frame(spark, rows))
    assert {r.delay_seconds: (r.late_posts, r.posts) for r in watermark_loss(posts, delays).collect()} == want
    assert [tuple(r) for r in watermark_loss(posts.where("false"), [0]).collect()] == [(0, 0, 0)]


def test_retweets_take_the_sentiment_of_the_whole_text(spark):
    rows = [tweet(1, text="Bitcoin is good"), tweet(2, text="RT: Bitcoin is", parent=1), tweet(3, text="RT: RT:", parent=2), tweet(4, text=None),
            tweet(5, text="bad", parent=4), tweet(6, text="iota", parent=77), tweet(7, parent=8), tweet(8, parent=7)]
    rows += rows[:3]
    got = core.retweet_sentiment(frame(spark, rows), LexiconClassifier({"good": 1, "bad": -1})).collect()
    assert sorted(tuple(r) for r in got) == [
        (2, 1, "Bitcoin is good", "BITCOIN", "POSITIVE", "BITCOIN", "NEUTRAL"),
        (3, 1, "Bitcoin is good", "BITCOIN", "POSITIVE", "", "NEUTRAL"),
        (5, 4, None, "", "NOT_UNDERSTOOD", "", "NEGATIVE")]


def test_authors_share_the_sentiment_counts(spark):
    rnd = random.Random(11)
    rows = [tweet(i, text=rnd.choice(["bitcoin good", "bitcoin", "iota bad", "iota bitcoin"]), user=rnd.choice([None, 1, 1, 1, 2])) for i in range(200)]
    tweets, classifier = frame(spark, rows + rows[:20]), LexiconClassifier({"good": 1, "bad": -1})
    label = {"bitcoin good": ("BITCOIN", "POSITIVE"), "bitcoin": ("BITCOIN", "NEUTRAL"), "iota bad": ("IOTA", "NEGATIVE")}
    counts = Counter((r[5][0], *label[r[3]]) for r in rows + rows[:20] if r[3] in label)
    of_all = Counter()
    for (_, *key), n in counts.items():
        of_all[tuple(key)] += n
    got = core.coin_sentiment_by_author(tweets.select(*post_columns(), "user.user_id"), classifier).collect()
    assert {tuple(r[:3]): (r.posts, r.share) for r in got} == {k: (n, pytest.approx(n / of_all[k[1:]])) for k, n in counts.items()}
