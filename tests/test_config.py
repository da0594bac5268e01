"""Scratch space of the session helpers."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from postwatch.config import materialize


def _shuffle_files(spark) -> set[Path]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {file for folder in folders for file in Path(folder).rglob("shuffle_*")}


def test_materialized_rows_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = materialize(spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count())
    assert {r["digit"]: r["count"] for r in counts.collect()} == dict.fromkeys(range(10), 100)
    for _ in range(50):  # executors remove the files a moment later
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
