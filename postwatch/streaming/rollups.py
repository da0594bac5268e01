"""Exact windowed counts on a stream, late rows included.

Spark counts in its state store, in update mode and without a watermark, so nothing is dropped for being
late. A micro-batch hands over the new totals of what it changed; they are appended to a table of changes,
in partitions that a replay of the batch replaces. A view over the changes shows the latest total of every
key, so readers see each key once.

Sliding windows are kept as the counts of the ten-second panes they are made of: one row for each hashtag and
pane, not one for each of the thirty windows over it. Readers add the panes up.

The state grows with the number of different keys. For large ones set the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwatch.config import BATCH_SECONDS, SLIDE_SECONDS, TOP_K, WINDOW_SECONDS
from postwatch.functions import text as X
from postwatch.operators import hashtags as H
from postwatch.plans import core
from postwatch.sources.sinks import window_folder_name
from postwatch.streaming.jobs import DEFAULT_TRIGGER, start_table_append


def _start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    return (stream.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)).queryName(name).start())


def _hour(ts: Column) -> Column:
    """A time-zone-free partition value for the UTC hour holding ts, e.g. 20240304T010000Z."""
    return window_folder_name(X.floor_to_seconds(ts, 3600))


def _changes(spark: SparkSession, table: str, columns: str) -> Callable[[DataFrame, int, str], None]:
    """Create ``table`` for changed totals if it is absent; return the writer of one micro-batch's changes."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, hour STRING, batch BIGINT) USING parquet PARTITIONED BY (hour, batch)")

    def write(changed: DataFrame, batch_id: int, time_col: str) -> None:
        rows = changed.withColumn("hour", _hour(F.col(time_col))).withColumn("batch", F.lit(batch_id).cast("long"))
        # Each ten minutes of post time go to one task, so an hour's folder gets a few files, not one from every task.
        rows = rows.select(*spark.table(table).columns).repartition(X.floor_to_seconds(time_col, 600))
        # The overwrite mode belongs to this statement, so the session's own setting stays as it is.
        changed.sparkSession.sql(f"INSERT OVERWRITE {table} WITH (partitionOverwriteMode = 'dynamic') SELECT * FROM {{rows}}", rows=rows)

    return write


def _pane_counts(occurrences: DataFrame, time_col: str) -> DataFrame:
    """Occurrences per hashtag and pane; ``window_end`` is the pane's end, and that of the first window over it."""
    pane = F.window(time_col, f"{SLIDE_SECONDS} seconds")
    counts = occurrences.where(F.col(time_col).isNotNull()).groupBy(pane.alias("pane"), "hashtag").agg(F.count(F.lit(1)).alias("counts"))
    return counts.select(F.col("pane.end").alias("window_end"), "hashtag", "counts")


def _latest_counts(changes: str) -> str:
    return f"SELECT window_end, hashtag, max_by(counts, batch) AS counts FROM {changes} GROUP BY hour, window_end, hashtag"


def _sliding(panes: str) -> str:
    """Window counts from pane counts, as windows_from_panes makes them: changes are added up, then windows written out."""
    slide, length, stretch = (f"INTERVAL {n} SECONDS" for n in (SLIDE_SECONDS, WINDOW_SECONDS, 360 * SLIDE_SECONDS))
    start = lambda end: f"timestamp_seconds(unix_seconds({end}) - pmod(unix_seconds({end}), {360 * SLIDE_SECONDS}))"
    stretches = f"sequence({start('window_end')}, {start(f'window_end + {length} - {slide}')}, {stretch})"
    changes = (f"SELECT hashtag, stretch, inline(array(struct(greatest(window_end, stretch) AS end, counts AS change), "
               f"struct(least(window_end + {length}, stretch + {stretch}) AS end, -counts AS change))) "
               f"FROM (SELECT *, explode({stretches}) AS stretch FROM ({panes}))")
    counts = (f"SELECT hashtag, end, sum(change) OVER by_end AS counts, lead(end) OVER by_end AS next FROM ({changes}) "
              "WINDOW by_end AS (PARTITION BY hashtag, stretch ORDER BY end)")
    return (f"SELECT explode(sequence(end, greatest(end, next - {slide}), {slide})) AS window_end, hashtag, counts "
            f"FROM ({counts}) WHERE counts > 0 AND next > end")


def _ranked(counts: str) -> str:
    """The trending rows over window counts: each window's hashtags by count, ties by name."""
    return ("SELECT hashtag AS popular_hashtag_name, counts, window_end, CAST(row_number() OVER "
            f"(PARTITION BY window_end ORDER BY counts DESC, hashtag) AS INT) AS rank FROM ({counts})")


def start_sliding_counts(occurrences: DataFrame, view: str, checkpoint: str, time_col: str = "created_at",
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep (window_end, hashtag, counts) exact in ``view`` as hashtag occurrences stream in."""
    spark, changes = occurrences.sparkSession, f"{view}_changes"
    write = _changes(spark, changes, "window_end TIMESTAMP, hashtag STRING, counts BIGINT")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {_sliding(_latest_counts(changes))}")
    return _start(_pane_counts(occurrences, time_col), lambda changed, n: write(changed, n, "window_end"), checkpoint, trigger, "sliding_counts")


def _changed_windows(spark: SparkSession, changes: str, batch_id: int, tasks: int | None = None) -> DataFrame:
    """The ranked rows, as they are now, of the windows that a micro-batch changed, in ``tasks`` partitions if given."""
    step, reach = (F.expr(f"INTERVAL {n} SECONDS") for n in (SLIDE_SECONDS, WINDOW_SECONDS - SLIDE_SECONDS))
    end, panes = F.col("window_end"), spark.table(changes)
    touched = panes.where(F.col("batch") == batch_id).select("window_end").distinct()
    touched = touched.select(F.explode(F.sequence(end, end + reach, step)).alias("window_end")).distinct()
    parts = touched.select(F.explode(F.sequence(end - reach, end, step)).alias("window_end")).distinct()
    # Both have at most one row for every ten seconds of post time, however many posts there are.
    latest = (panes.join(F.broadcast(parts.withColumn("hour", _hour(end))), ["hour", "window_end"], "left_semi")
              .groupBy("window_end", "hashtag").agg(F.max_by("counts", "batch").alias("n")))
    counts = H.windows_from_panes(latest.select("hashtag", "n", F.unix_micros(end - step).alias("pane_us")))
    counts = counts.join(F.broadcast(touched), "window_end", "left_semi")
    ranked = H.rank_hashtags(counts.repartition(tasks, "window_end") if tasks else counts)
    return ranked.select(F.col("hashtag").alias("popular_hashtag_name"), "counts", "window_end", "rank")


def start_trending_hashtags(occurrences: DataFrame, view: str, checkpoint: str, trigger: dict | None = None,
                            show_top: int = TOP_K) -> StreamingQuery:
    """Keep the ranked trending rows exact in ``view``; print the top of the windows that changed."""
    spark, changes = occurrences.sparkSession, f"{view}_changes"
    write = _changes(spark, changes, "window_end TIMESTAMP, hashtag STRING, counts BIGINT")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {_ranked(_sliding(_latest_counts(changes)))}")

    def sink(changed: DataFrame, batch_id: int) -> None:
        write(changed, batch_id, "window_end")
        if show_top:
            H.print_top(_changed_windows(changed.sparkSession, changes, batch_id), show_top)

    return _start(_pane_counts(occurrences, "created_at"), sink, checkpoint, trigger, "trending_hashtags")


def start_export_per_window(occurrences: DataFrame, path: str, changes: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Ranked trending rows, one folder per window end; a changed window's folder is replaced.

    ``changes`` names a table for the changed pane counts, from which whole windows are put together.
    """
    spark = occurrences.sparkSession
    write = _changes(spark, changes, "window_end TIMESTAMP, hashtag STRING, counts BIGINT")

    def sink(changed: DataFrame, batch_id: int) -> None:
        write(changed, batch_id, "window_end")
        session = changed.sparkSession
        # Creating a file for each window takes far longer than its few rows, so tasks are not merged by size.
        windows = _changed_windows(session, changes, batch_id, int(session.conf.get("spark.sql.shuffle.partitions")))
        # Tasks put their files in place themselves. They do so in a staging folder, so readers never see a part of them.
        (windows.withColumn("window_end", window_folder_name(F.col("window_end"))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .partitionBy("window_end").parquet(path))

    return _start(_pane_counts(occurrences, "created_at"), sink, checkpoint, trigger, "export_per_window")


def start_batch_counts(posts: DataFrame, view: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the posts per 10-second arrival interval exact in ``view``, empty intervals as 0."""
    spark, changes = posts.sparkSession, f"{view}_changes"
    write = _changes(spark, changes, "batch_start TIMESTAMP, posts BIGINT")
    step = f"INTERVAL {BATCH_SECONDS} SECONDS"
    spark.sql(f"""CREATE OR REPLACE VIEW {view} AS
        SELECT batch_start, max(posts) AS posts FROM (
            SELECT batch_start, max_by(posts, batch) AS posts FROM {changes} GROUP BY hour, batch_start
            UNION ALL
            SELECT explode(sequence(min(batch_start), max(batch_start), {step})), 0 FROM {changes}
        ) GROUP BY batch_start""")
    interval = F.window("received_at", f"{BATCH_SECONDS} seconds")
    counts = posts.where("received_at is not null").groupBy(interval.alias("window")).agg(F.count(F.lit(1)).alias("posts"))
    counts = counts.select(F.col("window.start").alias("batch_start"), "posts")
    return _start(counts, lambda changed, n: write(changed, n, "batch_start"), checkpoint, trigger, "batch_counts")


def start_coin_sentiment_hourly(posts: DataFrame, classifier, view: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the labelled single-coin posts per hour, coin and label exact in ``view``, with any classifier.

    Posts are scored inside the micro-batch, on plain DataFrames. Its counts are appended to a table of parts,
    which the view sums.
    """
    parts = f"{view}_parts"
    query = start_table_append(posts, parts, checkpoint, trigger, "coin_sentiment_hourly", lambda batch: core.coin_sentiment_counts(
        core.keyword_sentiment_timed(batch, classifier), by_hour=True))
    posts.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT hour_start, key_words, sentiment, sum(posts) AS posts "
                           f"FROM {parts} GROUP BY hour_start, key_words, sentiment")
    return query
