"""Sentence splitting, the lexicon classifier and the score roll-up on hand-built input."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postwatch.functions import sentiment as S
from postwatch.operators.sentiment import (JoinLexiconClassifier, LexiconClassifier, classified_sentences,
                                           with_post_scores)

# A small word list made up for the tests.
LEXICON = {"love": 2, "great": 1, "good": 1, "bad": -1, "crash": -1, "terrible": -2, "scam": -2, "can't": -1}


def test_split_sentences(spark):
    df = spark.createDataFrame([("Good. Bad!",), ("3.5% up",), ("bad.Good",), ("a\nb",), ("  ",), (None,),
                                ("Why?!  Now.\r\n\tok",)], "text string")
    got = [r[0] for r in df.select(S.sentence_texts("text")).collect()]
    assert got == [["Good.", "Bad!"], ["3.5% up"], ["bad.Good"], ["a\nb"], [], [], ["Why?!", "Now.", "ok"]]


def test_sentence_tokens(spark):
    df = spark.createDataFrame([("Can't believe #BTC 2x!",), ("42 !!",)], "s string")
    assert [r[0] for r in df.select(S.sentence_tokens("s")).collect()] == [["can't", "believe", "btc", "x"], []]


ROLLUPS = [
    ([], -1.0, -1.0, -1, "NOT_UNDERSTOOD"),
    ([(0, 10)], 0.0, 0.0, 0, "NOT_UNDERSTOOD"),
    ([(0, 30), (1, 10)], 0.25, 0.5, 0, "VERY_NEGATIVE"),
    ([(1, 10)], 1.0, 1.0, 1, "NEGATIVE"),
    ([(2, 99), (1, 1)], 1.99, 1.5, 2, "NEGATIVE"),
    ([(1, 10), (3, 10)], 2.0, 2.0, 1, "NEUTRAL"),
    ([(2, 10), (3, 90)], 2.9, 2.5, 3, "NEUTRAL"),
    ([(3, 10)], 3.0, 3.0, 3, "POSITIVE"),
    ([(4, 99), (3, 1)], 3.99, 3.5, 4, "POSITIVE"),
    ([(4, 5), (4, 20)], 4.0, 4.0, 4, "VERY_POSITIVE"),
]


def test_rollups(spark):
    rows = [([{"pos": i, "class": c, "length": n} for i, (c, n) in enumerate(s)],) for s, *_ in ROLLUPS]
    df = spark.createDataFrame(rows, "s array<struct<pos:int,class:int,length:int>>")
    out = df.select(S.weighted_score(F.col("s")).alias("w"), S.average_score(F.col("s")).alias("a"),
                    S.main_class(F.col("s")).alias("m")).withColumn("label", S.sentiment_label("w")).collect()
    for r, (_, w, a, m, label) in zip(out, ROLLUPS):
        assert r.w == pytest.approx(w) and r.a == pytest.approx(a) and r.m == m and r.label == label


def test_label_edges(spark):
    df = spark.createDataFrame([(5.0,), (float("nan"),), (None,), (4.999,), (-0.5,), (6.0,)], "w double")
    got = [r[0] for r in df.select(S.sentiment_label("w")).collect()]
    assert got == ["NOT_UNDERSTOOD", "NOT_UNDERSTOOD", "NOT_UNDERSTOOD", "VERY_POSITIVE", "NOT_UNDERSTOOD",
                   "NOT_UNDERSTOOD"]


def _lexicon_df(spark):
    return spark.createDataFrame(list(LEXICON.items()), "word string, weight int")


def test_lexicon_classes(spark):
    posts = spark.createDataFrame([(1, "I love it. Terrible scam! ok"), (2, None), (3, "Can't stop. Great great great!")],
                                  "post_id long, text string")
    clf = LexiconClassifier.from_table(_lexicon_df(spark))
    got = sorted((r.post_id, r.pos, r["class"], r.length) for r in classified_sentences(posts, clf, keep=["post_id"]).collect())
    assert got == [(1, 0, 4, 10), (1, 1, 0, 14), (1, 2, 2, 2), (3, 0, 1, 11), (3, 1, 4, 18)]


def test_join_lexicon_matches_inline(spark):
    """The join-based classifier, used past the inline size bound, gives the same scores."""
    texts = ["I love it. Terrible scam! ok", None, "", "bad bad bad. good", "Can't stop. Great great great!",
             "love love love love. crash"] * 3
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, text string")
    inline = LexiconClassifier.from_table(_lexicon_df(spark))
    joined = LexiconClassifier.from_table(_lexicon_df(spark), max_entries=3)
    assert isinstance(joined, JoinLexiconClassifier)
    cols = ["post_id", "sentences", "weighted", "average", "main", "sentiment"]
    a = sorted(tuple(r) for r in with_post_scores(posts, inline).select(*cols).collect())
    b = sorted(tuple(r) for r in with_post_scores(posts, joined).select(*cols).collect())
    assert a == b


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(1, 500)), min_size=1, max_size=8))
def test_weighted_lies_between_classes(spark, sentences):
    df = spark.createDataFrame([([{"class": c, "length": n} for c, n in sentences],)],
                               "s array<struct<class:int,length:int>>")
    w = df.select(S.weighted_score(F.col("s"))).first()[0]
    classes = [c for c, _ in sentences]
    assert min(classes) - 1e-9 <= w <= max(classes) + 1e-9


def test_join_lexicon_matches_inline_on_a_whole_table(spark, sf_dir):
    from postwatch.plans.common import posts
    from postwatch.sources.tables import read_table
    lexicon = read_table(spark, sf_dir, "lexicon")
    cols = ["post_id", "sentences", "weighted", "average", "main", "sentiment"]
    rows = posts(spark, sf_dir).select("post_id", "text")
    a = with_post_scores(rows, LexiconClassifier.from_table(lexicon)).select(*cols)
    b = with_post_scores(rows, LexiconClassifier.from_table(lexicon, max_entries=10)).select(*cols)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, classified_sentences(rows, LexiconClassifier.from_table(lexicon, max_entries=10),
                                                  keep=["post_id"]).collect())) == sorted(
        map(tuple, classified_sentences(rows, LexiconClassifier.from_table(lexicon), keep=["post_id"]).collect()))
