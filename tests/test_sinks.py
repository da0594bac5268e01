"""Table and file sinks."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from postwatch.config import scratch_database, work_path
from postwatch.sources import sinks

ROWS = [("BITCOIN", "NEUTRAL", "ann", None, "bitcoin today"), ("RIPPLE", "POSITIVE", "bo", "x", "ripple, wow")]


def test_insert_append_needs_the_table(spark):
    db = scratch_database(spark, "t")
    df = spark.createDataFrame(ROWS, "a string, b string, c string, d string, e string")
    with pytest.raises(ValueError):
        sinks.insert_append(df, f"{db}.crypto_sentiments")
    assert not spark.catalog.tableExists(f"{db}.crypto_sentiments")


def test_insert_append_by_position_keeps_earlier_rows(spark):
    table = f"{scratch_database(spark, 't')}.crypto_sentiments"
    sinks.create_sentiment_table(spark, table)
    df = spark.createDataFrame(ROWS, "z string, y string, x string, w string, v string")
    sinks.insert_append(df, table)
    sinks.insert_append(df, table)
    got = sorted(tuple(r) for r in spark.table(table).collect())
    assert got == sorted(ROWS * 2)
    assert spark.table(table).columns == sinks.SENTIMENT_COLUMNS


def test_insert_overwrite_replaces(spark):
    table = f"{scratch_database(spark, 't')}.crypto_sentiments"
    sinks.create_sentiment_table(spark, table)
    df = spark.createDataFrame(ROWS, "a string, b string, c string, d string, e string")
    sinks.insert_overwrite(df, table)
    sinks.insert_overwrite(df.limit(1), table)
    assert spark.table(table).count() == 1


def test_save_append_creates_then_appends_by_name(spark):
    table = f"{scratch_database(spark, 't')}.popular_hashtags"
    df = spark.createDataFrame([("#a", 2, 1)], "popular_hashtag_name string, counts long, rank int")
    sinks.save_append(df, table)
    sinks.save_append(df.select("rank", "counts", "popular_hashtag_name"), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("#a", 2, 1)] * 2


def test_json_lines_round_trip(spark):
    # Made-up records with characters that need escaping.
    rows = [("u1", "2024-03-04T00:00:37Z", None, 'line1\nline2\t"q" \\ é 🚀\r', ["a", "b"], 3, "NEUTRAL"),
            ("u2", "2024-03-04T00:00:38.120Z", "1.0,2.0", "", [], 0, "NOT_UNDERSTOOD")]
    df = spark.createDataFrame(rows, sinks.ENRICHED_SCHEMA)
    path = work_path(spark, "json")
    sinks.export_json_lines(df, path)
    text = spark.read.text(path).collect()
    assert len(text) == 2
    back = sorted(tuple(r) for r in sinks.read_json_lines(spark, path).collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_per_window_folders(spark):
    schema = T.StructType([T.StructField("popular_hashtag_name", T.StringType()),
                           T.StructField("counts", T.LongType()),
                           T.StructField("window_end", T.TimestampType()),
                           T.StructField("rank", T.IntegerType())])
    df = spark.sql("SELECT '#a' popular_hashtag_name, 2L counts, TIMESTAMP'2024-03-04 00:00:10Z' window_end, 1 rank "
                   "UNION ALL SELECT '#b', 1L, TIMESTAMP'2024-03-04 00:00:20Z', 1")
    path = work_path(spark, "pw")
    sinks.export_per_window(df, path)
    back = sorted(tuple(r) for r in sinks.read_per_window(spark, path, schema).collect())
    assert back == sorted(tuple(r) for r in df.collect())
    files = spark.read.parquet(path).select("window_end").distinct().collect()
    assert sorted(r[0] for r in files) == ["20240304T000010Z", "20240304T000020Z"]
