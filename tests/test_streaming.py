"""Streaming jobs over small landed files, with a stop and restart between deliveries."""

from __future__ import annotations

import threading
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from postwatch.config import scratch_database, work_path
from postwatch.operators import hashtags as H
from postwatch.operators import model as M
from postwatch.operators.sentiment import JoinLexiconClassifier, LexiconClassifier
from postwatch.plans import core
from postwatch.plans.hashtags import TRENDING_SCHEMA
from postwatch.sources import sinks
from postwatch.sources.tables import TWEETS_SCHEMA, read_posts_stream, to_posts
from postwatch.streaming import jobs, launcher, rollups
from tests.conftest import spark_rows

T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)
AVAILABLE_NOW = {"availableNow": True}


def tweet(i, created_s, received_s, text, lang="en"):
    # Made-up posts for the test.
    return (i, T0 + timedelta(seconds=created_s), T0 + timedelta(seconds=received_s), text, lang,
            (i, f"user{i}", None), None, {"hashtags": []}, 0, None)


# The second delivery holds a post created two days before the others (a very late row)
# and a repeated row.
FIRST = [tweet(1, 0, 1, "bitcoin up #a #b"), tweet(2, 5, 6, "ripple down #a"), tweet(3, 20, 21, "nothing #z")]
SECOND = [tweet(4, 400, 401, "bitcoin #a. Great!"), tweet(5, -172800, 402, "ethereum #late"),
          tweet(4, 400, 401, "bitcoin #a. Great!"), tweet(6, 15, 700, "iota late #b")]


def replay(spark, start, deliveries=(FIRST, SECOND)):
    landing = work_path(spark, "landing")
    for k, rows in enumerate(deliveries):
        spark.createDataFrame(rows, TWEETS_SCHEMA).write.parquet(f"{landing}/chunk-{k}")
        q = start(read_posts_stream(spark, f"{landing}/*"))
        q.processAllAvailable()
        q.stop()


def all_posts(spark):
    return to_posts(spark.createDataFrame(FIRST + SECOND, TWEETS_SCHEMA))


def test_stream_to_table_exactly_once(spark):
    table, ckpt = f"{scratch_database(spark, 's')}.posts", work_path(spark, "ckpt")
    replay(spark, lambda s: jobs.start_stream_to_table(s, table, ckpt, AVAILABLE_NOW))
    assert spark_rows(spark.table(table)) == spark_rows(all_posts(spark))


def test_keyword_sentiment_stream_equals_batch(spark):
    clf = LexiconClassifier({"great": 1})
    table, ckpt = f"{scratch_database(spark, 's')}.crypto_sentiments", work_path(spark, "ckpt")
    replay(spark, lambda s: jobs.start_keyword_sentiment(s, clf, table, ckpt, AVAILABLE_NOW))
    assert spark_rows(spark.table(table)) == spark_rows(core.keyword_sentiment_rows(all_posts(spark), clf))


def test_trending_stream_keeps_late_rows_and_replaces_windows(spark, capsys):
    view, ckpt = f"{scratch_database(spark, 's')}.popular_hashtags", work_path(spark, "ckpt")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    replay(spark, lambda s: [capsys.readouterr()] and rollups.start_trending_hashtags(core.watched_hashtags(s), view, ckpt, AVAILABLE_NOW), (SECOND, FIRST))
    want = core.trending_hashtag_rows(all_posts(spark))
    assert spark_rows(spark.table(view)) == spark_rows(want)
    assert spark.table(view).where("popular_hashtag_name = '#late'").count() == 30
    # The last delivery's watched posts lie in the first ten seconds: windows that end from 00:00:10 to 00:05:00.
    lines = capsys.readouterr().out.splitlines()
    assert [line[:19] for line in lines] == [str((T0 + timedelta(seconds=s)).replace(tzinfo=None)) for s in range(10, 301, 10)]
    assert lines[0].endswith("  1. #a (2)  2. #b (1)")
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def test_replayed_window_counts_replace_themselves(spark):
    changes = f"{scratch_database(spark, 's')}.changes"
    write = rollups._changes(spark, changes, "window_end TIMESTAMP, hashtag STRING, counts BIGINT")
    rows = lambda n: spark.createDataFrame([(T0, "#a", n), (T0 + timedelta(hours=2), "#a", 1)], "window_end timestamp, hashtag string, counts long")
    for batch, n in ((0, 9), (1, 5), (1, 5)):
        write(rows(n), batch, "window_end")
    assert spark.table(changes).count() == 4
    assert sorted(r.counts for r in spark.sql(rollups._latest_counts(changes)).collect()) == [1, 5]


def test_streams_keep_panes(spark):
    view = f"{scratch_database(spark, 's')}.trending"
    ckpt = work_path(spark, "ck")
    replay(spark, lambda s: rollups.start_trending_hashtags(core.watched_hashtags(s), view, ckpt, AVAILABLE_NOW), [FIRST])
    # Three hashtag occurrences lie in thirty windows each.
    assert spark.table(f"{view}_changes").count() == 2 and spark.table(view).count() == 60
    # Windows to export stay in as many tasks as asked for, however few their rows.
    assert rollups._changed_windows(spark, f"{view}_changes", 0, 5).rdd.getNumPartitions() == 5


def test_changes_of_an_hour_are_written_to_few_files(spark):
    view = f"{scratch_database(spark, 's')}.trending"
    ckpt = work_path(spark, "ck")
    many = [tweet(i, i, i, f"bitcoin #tag{i}") for i in range(100)]
    replay(spark, lambda s: rollups.start_trending_hashtags(core.watched_hashtags(s), view, ckpt, AVAILABLE_NOW), [many])
    assert spark.table(f"{view}_changes").count() == 100
    assert len(spark.table(f"{view}_changes").inputFiles()) == 1


def test_sliding_and_batch_counts_stream(spark):
    db = scratch_database(spark, "s")
    checkpoints = work_path(spark, "ck"), work_path(spark, "ck")
    replay(spark, lambda s: rollups.start_sliding_counts(H.hashtag_tokens(s, keep=["created_at"]), f"{db}.sc", checkpoints[0], trigger=AVAILABLE_NOW))
    assert spark_rows(spark.table(f"{db}.sc")) == spark_rows(H.sliding_counts(H.hashtag_tokens(all_posts(spark), keep=["created_at"])))
    replay(spark, lambda s: rollups.start_batch_counts(s, f"{db}.bc", checkpoints[1], AVAILABLE_NOW))
    assert spark_rows(spark.table(f"{db}.bc")) == spark_rows(H.batch_counts(all_posts(spark)))


def test_windowed_stream_does_not_replace_a_table(spark):
    table = f"{scratch_database(spark, 't')}.trending"
    spark.sql(f"CREATE TABLE {table} (popular_hashtag_name STRING, counts BIGINT) USING parquet")
    with pytest.raises(AnalysisException):
        rollups.start_trending_hashtags(core.watched_hashtags(all_posts(spark)), table, work_path(spark, "ck"))
    assert spark.table(table).columns == ["popular_hashtag_name", "counts"]


def test_per_window_folders_stream(spark):
    out, ckpt, changes = work_path(spark, "pw"), work_path(spark, "ck"), f"{scratch_database(spark, 's')}.changes"
    replay(spark, lambda s: rollups.start_export_per_window(core.watched_hashtags(s), out, changes, ckpt, AVAILABLE_NOW))
    got = sinks.read_per_window(spark, out, TRENDING_SCHEMA)
    assert spark_rows(got) == spark_rows(core.trending_hashtag_rows(all_posts(spark)))


def test_hourly_sentiment_stream_takes_any_classifier(spark):
    lexicon = spark.createDataFrame([("great", 1), ("late", -1)], "word string, weight int")
    labels = [(i, text, c) for i, (text, c) in enumerate([("Great!", 4), ("late now", 1), ("so so", 2)] * 9)]
    model = M.fit(spark.createDataFrame(labels, "label_id long, sentence string, class int"), max_iter=5)
    for classifier in (LexiconClassifier.from_table(lexicon), JoinLexiconClassifier(lexicon), M.ModelClassifier(model)):
        view, ckpt = f"{scratch_database(spark, 'h')}.hourly", work_path(spark, "ck")
        replay(spark, lambda s: rollups.start_coin_sentiment_hourly(s, classifier, view, ckpt, AVAILABLE_NOW))
        want = core.coin_sentiment_counts(core.keyword_sentiment_timed(all_posts(spark), classifier), by_hour=True)
        assert spark_rows(spark.table(view)) == spark_rows(want) and want.count() > 2


def _run(arguments, spark):
    """Launch a job in a thread of its own; returns the thread and the errors it ended with."""
    errors = []

    def main():
        try:
            launcher.main(arguments, spark)
        except Exception as error:
            errors.append(error)

    thread = threading.Thread(target=main, daemon=True)
    thread.start()
    return thread, errors


def _active(spark, name):
    for _ in range(600):
        found = [q for q in spark.streams.active if q.name == name]
        if found:
            return found[0]
        time.sleep(0.1)
    raise AssertionError(f"{name} did not start")


def test_launcher_runs_one_job_until_stopped_and_resumes(spark):
    landing, lexicon = work_path(spark, "landing"), work_path(spark, "lexicon")
    spark.createDataFrame([("great", 1)], "word string, weight int").write.parquet(lexicon)
    table = f"{scratch_database(spark, 'l')}.crypto_sentiments"
    arguments = ["--posts", landing, "--lexicon", lexicon, "--output", table, "--checkpoint", work_path(spark, "ck")]
    for part in (FIRST, SECOND):
        spark.createDataFrame(part, TWEETS_SCHEMA).write.mode("append").parquet(landing)
        thread, errors = _run(arguments, spark)
        query = _active(spark, "keyword_sentiment")
        query.processAllAvailable()
        assert thread.is_alive() and [q.name for q in spark.streams.active] == ["keyword_sentiment"]
        query.stop()
        thread.join(60)
        assert not thread.is_alive() and not errors
    assert spark_rows(spark.table(table)) == spark_rows(core.keyword_sentiment_rows(all_posts(spark), LexiconClassifier({"great": 1})))


def test_preview_runs_each_batch(spark):
    """The console preview consumes every micro-batch (its printout goes to the JVM's stdout)."""
    seen = []

    def start(stream):
        q = jobs.start_preview(stream.select("post_id", "text"), ckpt, 2, AVAILABLE_NOW)
        seen.append(q)
        return q

    ckpt = work_path(spark, "ck")
    replay(spark, start)
    rows = sum(p["numInputRows"] for q in seen for p in q.recentProgress)
    assert rows == len(FIRST) + len(SECOND) and all(q.exception() is None for q in seen)


def _posts_stream(spark, path, rows):
    spark.createDataFrame(rows, "id long, text string").write.mode("append").parquet(path)
    return spark.readStream.schema("id long, text string").parquet(path)


def test_stream_and_batches_share_a_table_and_a_folder(spark, tmp_path):
    table, folder = f"{scratch_database(spark, 's')}.shared", str(tmp_path / "json")
    first, last = ([(i, "x")] for i in (1, 9))
    spark.createDataFrame(first, "id long, text string").write.format("parquet").saveAsTable(table)
    spark.createDataFrame(first, "id long, text string").write.json(folder)
    stream = _posts_stream(spark, str(tmp_path / "in"), [(2, "y"), (3, "z")])
    jobs.start_table_append(stream, table, str(tmp_path / "c1"), AVAILABLE_NOW).awaitTermination()
    jobs.start_files_append(stream, folder, "json", str(tmp_path / "c2"), AVAILABLE_NOW).awaitTermination()
    spark.createDataFrame(last, "id long, text string").write.insertInto(table)
    spark.createDataFrame(last, "id long, text string").write.mode("append").json(folder)
    for found in (spark.table(table), spark.newSession().table(table), sinks.read_json_lines(spark, folder, "id long")):
        assert sorted(r.id for r in found.collect()) == [1, 2, 3, 9]


def test_replayed_batch_neither_loses_nor_doubles_rows(spark):
    table = f"{scratch_database(spark, 's')}.rows"
    spark.range(5).write.format("parquet").saveAsTable(table)
    sinks.find_in_subfolders(spark, table)
    for batch, rows in ((0, 100), (1, 10), (1, 10)):
        sinks.insert_batch(spark.range(rows).repartition(4), table, "s", batch)
    assert spark.table(table).count() == 115
