"""Keyword, mention, word and hashtag rules on small hand-built texts.

Every text below is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postwatch.config import WATCH_LIST_A, WATCH_LIST_B
from postwatch.functions import text as X
from postwatch.operators import hashtags as H


def one(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


KEYWORD_CASES = [
    ("holding bitcoin", "BITCOIN"),
    ("#Ethereum up", "ETHEREUM"),
    ("ripple beats bitcoin", "BITCOIN, RIPPLE"),
    ("bitcoin #bitcoin BITCOIN", "BITCOIN"),
    ("bitcoin, wow", ""),
    ("bitcoin, ripple", "RIPPLE"),
    ("bit#coin", "BITCOIN"),
    ("#bitcoin#iota", ""),
    ("buy\nbitcoin", ""),
    ("$bitcoin @ripple", ""),
    ("", ""),
    (None, ""),
]


def test_keyword_string(spark):
    texts = [t for t, _ in KEYWORD_CASES]
    got = one(spark, texts, X.keyword_string(X.match_keywords("text", WATCH_LIST_A)))
    assert got == [k for _, k in KEYWORD_CASES]


def test_keyword_case_never_matters(spark):
    texts = ["Ripple BEATS bitcoin", "rIpPlE beats BITCOIN"]
    assert one(spark, texts, X.keyword_string(X.match_keywords("text", WATCH_LIST_A))) == ["BITCOIN, RIPPLE"] * 2


MENTION_CASES = [
    ("#bitcoin,", True), ("(Bitcoin)", True), ("bitcoins", False), ("bit#coin", False),
    ("ｂｉｔｃｏｉｎ", False), ("BitCoin and more", True), ("", False), (None, False),
    ("bitcoin_x", False), ("x-ripple-y", True),
]


def test_mentions(spark):
    got = one(spark, [t for t, _ in MENTION_CASES], X.mentions_any("text", WATCH_LIST_A))
    assert got == [m for _, m in MENTION_CASES]


def test_list_b_bit_is_a_whole_word(spark):
    got = one(spark, ["bitcoin rally", "a bit late", "litcoin"], X.mentions_any("text", ["bit", "litcoin"]))
    assert got == [False, True, True]
    assert one(spark, ["a bit late"], X.mentions_any("text", WATCH_LIST_B)) == [True]


def test_sharp_s_upper_cases_to_ss(spark):
    assert one(spark, ["straße"], X.mentions_any("text", ["STRASSE"])) == [True]


SPACE_CASES = [
    ("a  b ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\nc", ["a\tb\nc"]),
    (None, None),
]


def test_space_words(spark):
    assert one(spark, [t for t, _ in SPACE_CASES], X.space_words("text")) == [w for _, w in SPACE_CASES]


HASHTAG_CASES = [
    ("#a #A #a", ["#a", "#A", "#a"]),
    ("#a, b", ["#a,"]),
    ("# x", ["#"]),
    ("x\n#a", []),
    ("#a\n#b", ["#a\n#b"]),
    ("(#a) x#b", []),
    ("＃tag #ok", ["#ok"]),
]


def test_hashtag_tokens(spark):
    posts = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(HASHTAG_CASES)], "post_id long, text string")
    got = {}
    for r in H.hashtag_tokens(posts).orderBy("post_id", "pos").collect():
        got.setdefault(r.post_id, []).append(r.hashtag)
    assert [got.get(i, []) for i in range(len(HASHTAG_CASES))] == [h for _, h in HASHTAG_CASES]


def test_normalize_tokens(spark):
    got = one(spark, ["bitcoin, bit#coin #X", None], X.normalize_tokens("text"))
    assert got == [["BITCOIN,", "BITCOIN", "X"], []]


@pytest.mark.parametrize("iso", ["2024-03-04T00:00:37Z", "2024-03-04T00:00:37.120Z", "2024-03-04T00:00:37.123456Z",
                                 "1969-12-31T23:59:59.500Z"])
def test_iso_timestamp_round_trips(spark, iso):
    df = spark.createDataFrame([(iso,)], "s string").select(F.col("s").cast("timestamp").alias("ts"))
    assert df.select(X.iso_timestamp("ts")).first()[0] == iso


def test_iso_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-04T23:30:00Z",)], "s string").select(F.col("s").cast("timestamp").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(X.iso_timestamp("ts")).first()[0] == "2024-03-04T23:30:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_geo_string(spark):
    rows = [((33.5, -117.576048),), ((0.0, -0.0),), ((0.0001, 12345678.5),), (None,), ((None, 1.0),)]
    df = spark.createDataFrame(rows, "geo struct<latitude:double,longitude:double>")
    got = [r[0] for r in df.select(X.geo_string("geo")).collect()]
    assert got == ["33.5,-117.576048", "0.0,-0.0", "1.0E-4,1.23456785E7", None, None]


def test_entity_hashtags(spark):
    df = spark.createDataFrame([([{"text": "BTC"}, {"text": "x"}, {"text": "BTC"}],), (None,), ([],)],
                               "h array<struct<text:string>>")
    assert [r[0] for r in df.select(X.entity_hashtags("h")).collect()] == [["BTC", "x", "BTC"], [], []]


def test_utf16_length(spark):
    assert one(spark, ["🚀", "a", "é", "👍🏽"], X.utf16_length("text")) == [2, 1, 1, 4]
