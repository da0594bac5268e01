"""The record builders of the jobs, on a few rows written by hand."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from postwatch.operators.sentiment import LexiconClassifier
from postwatch.plans import core
from postwatch.sources.tables import TWEETS_SCHEMA, to_posts

AT = datetime(2024, 3, 4, 1, 2, 3, 120000, tzinfo=timezone.utc)
# Made-up posts for the test.
ROWS = [
    (1, AT, AT, "BitCoin is great! Bad day.", "en", (7, "ann", " Rome "), (1.5, -0.25), {"hashtags": [{"text": "BTC"}, {"text": "b"}]}, 3, None),
    (2, AT.replace(microsecond=0), AT, "bit by bit\n\"#IOTA\"", "de", (8, "Bo", None), None, {"hashtags": None}, 0, 1),
    (3, AT, AT, "bitcoins and cardanos", None, (None, None, ""), (0.0, 0.0), {"hashtags": []}, 1, None),
    (4, AT, AT, None, "en", (9, "cy", None), None, {"hashtags": [{"text": None}]}, 2, None),
]
# "BitCoin is great!" has 17 characters and class 3, "Bad day." has 8 and class 1: (51 + 8) / 25 = 2.36.
ENRICHED = {
    1: ("ann", "2024-03-04T01:02:03.120Z", "1.5,-0.25", ROWS[0][3], ["BTC", "b"], 3, "NEUTRAL"),
    2: ("Bo", "2024-03-04T01:02:03Z", None, ROWS[1][3], [], 0, "NEUTRAL"),
    3: (None, "2024-03-04T01:02:03.120Z", "0.0,0.0", ROWS[2][3], [], 1, "NEUTRAL"),
    4: ("cy", "2024-03-04T01:02:03.120Z", None, None, [None], 2, "NOT_UNDERSTOOD"),
}
WEIGHTS = {"great": 1, "bad": -1}


def _posts(spark):
    return to_posts(spark.createDataFrame(ROWS, TWEETS_SCHEMA))


def test_enriched_records(spark):
    got = core.enriched_records(_posts(spark), LexiconClassifier(WEIGHTS))
    assert got.columns == ["user", "created_at", "location", "text", "hashtags", "retweet", "sentiment"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(ENRICHED.values(), key=str)


def test_wide_sentiment_rows(spark):
    got = core.sentiment_rows_wide(_posts(spark), LexiconClassifier(WEIGHTS)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("BITCOIN", "NEUTRAL", "ann", " Rome ", ROWS[0][3], 3, "1.5,-0.25", ["BTC", "b"], 1.5, -0.25),
        ("", "NEUTRAL", "Bo", None, ROWS[1][3], 0, None, [], None, None),
        ("", "NEUTRAL", None, "", ROWS[2][3], 1, "0.0,0.0", [], 0.0, 0.0),
        ("", "NOT_UNDERSTOOD", "cy", None, None, 2, None, [None], None, None),
    ], key=str)
