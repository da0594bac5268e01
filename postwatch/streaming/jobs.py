"""Stateless streaming jobs: read landed files as a stream, append each micro-batch exactly once."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postwatch.config import BATCH_SECONDS
from postwatch.plans import core
from postwatch.sources import landing, sinks

DEFAULT_TRIGGER = {"processingTime": f"{BATCH_SECONDS} seconds"}


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None):
    writer = (df.writeStream.option("checkpointLocation", checkpoint)
              .trigger(**(trigger or DEFAULT_TRIGGER)).outputMode("append"))
    return writer.queryName(name) if name else writer


def _unchanged(batch: DataFrame) -> DataFrame:
    return batch


def _writer_id(checkpoint: str) -> str:
    """Names a stream by its checkpoint, which numbers its batches."""
    return "stream-" + hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def start_table_append(df: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, name: str | None = None,
                       rows: Callable[[DataFrame], DataFrame] = _unchanged) -> StreamingQuery:
    """Append ``rows`` of every micro-batch to ``table`` (created if absent), each exactly once.

    Batch jobs and other streams may fill the same table. ``rows`` runs on plain DataFrames, so it may join,
    aggregate or use a fitted model.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        rows(spark.createDataFrame([], df.schema)).write.format("parquet").saveAsTable(table)
    sinks.find_in_subfolders(spark, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.insert_batch(rows(batch), table, _writer_id(checkpoint), batch_id)
        # Micro-batches run in a session of their own; this one may know an earlier list of files.
        spark.catalog.refreshTable(table)

    return _writer(df, checkpoint, trigger, name).foreachBatch(write).start()


def start_files_append(df: DataFrame, path: str, file_format: str, checkpoint: str, trigger: dict | None = None,
                       name: str | None = None, rows: Callable[[DataFrame], DataFrame] = _unchanged) -> StreamingQuery:
    """Append ``rows`` of every micro-batch to a folder that batch jobs may fill as well, each exactly once.

    Read the folder with the option recursiveFileLookup.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(rows(batch), path, file_format, _writer_id(checkpoint), batch_id)

    return _writer(df, checkpoint, trigger, name).foreachBatch(write).start()


def start_stream_to_table(posts: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver flat posts to a table every trigger, resuming from the checkpoint."""
    return start_table_append(posts, table, checkpoint, trigger, "stream_to_table")


def start_posts_files(posts: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write flat posts as Parquet files, exactly once."""
    return start_files_append(posts, path, "parquet", checkpoint, trigger, "read_posts")


def start_keyword_sentiment(posts: DataFrame, classifier, table: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """keyword_sentiment on a stream: each micro-batch's rows appended to ``table``, with any classifier."""
    sinks.create_sentiment_table(posts.sparkSession, table)
    return start_table_append(posts, table, checkpoint, trigger, "keyword_sentiment",
                              lambda batch: core.keyword_sentiment_rows(batch, classifier))


def start_enriched_export(posts: DataFrame, classifier, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Enriched JSON-lines records of list-B posts, appended to ``path`` exactly once, with any classifier."""
    return start_files_append(posts, path, "json", checkpoint, trigger, "enriched_export",
                              lambda batch: core.enriched_export_rows(batch, classifier))


def start_ingest(lines: DataFrame, posts_path: str, quarantine_path: str, checkpoint_dir: str,
                 trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries over the same landed lines: typed posts and the quarantine."""
    parsed = landing.parse_tweet_lines(lines)
    base = checkpoint_dir.rstrip("/")
    good = start_files_append(landing.typed_posts(parsed), posts_path, "parquet", base + "/posts", trigger, "ingest_posts")
    bad = start_files_append(landing.quarantined_lines(parsed), quarantine_path, "parquet", base + "/quarantine", trigger, "ingest_quarantine")
    return good, bad


def start_preview(df: DataFrame, checkpoint: str, rows: int = 10, trigger: dict | None = None,
                  name: str = "preview") -> StreamingQuery:
    """Print the first ``rows`` records of every micro-batch to the console."""
    return (_writer(df, checkpoint, trigger, name).format("console")
            .option("numRows", str(rows)).option("truncate", "false").start())
