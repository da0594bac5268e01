"""Defaults shared by the jobs, and helpers for the Spark session and scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Watch list A: the coins the sentiment and hashtag jobs track, in list order.
WATCH_LIST_A = ["BitCoin", "Ethereum", "Ripple", "IOTA", "Litecoin", "cryptoCoin"]
# Watch list B: the words the enriched export tracks, in list order ('litcoin' is spelled so on purpose).
WATCH_LIST_B = ["BitCoin", "Ripple", "crypto", "cardano", "IOTA", "litcoin", "bit", "cryptoCoin"]

# Sentiment labels, from the lowest score bucket to the highest, plus the fallback label.
NOT_UNDERSTOOD = "NOT_UNDERSTOOD"
LABELS = ["VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE"]

LANGUAGE = "en"
BATCH_SECONDS = 10
WINDOW_SECONDS = 300
SLIDE_SECONDS = 10
TOP_K = 10

SENTIMENT_TABLE = "crypto_sentiments"
HASHTAG_TABLE = "popular_hashtags"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "postwatch",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh temporary folder; a cluster
    session must name a shared folder, since executors may be lost at any time.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="postwatch-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared checkpoint folder, for outputs a run makes itself."""
    base = ensure_checkpoint_dir(spark)
    leaf = "-".join(parts + (uuid.uuid4().hex[:12],))
    return base.rstrip("/") + "/postwatch-work/" + leaf


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and cut its lineage.

    Used where one result feeds a sink and is also returned, so the work is not
    repeated, and a lost executor does not force a recompute from the scan. The shuffle
    files behind it are removed once it is written; otherwise those of all steps of a job
    would fill the executors' disks until the driver collects its garbage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLES, "false")
    conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df = df.select("*")  # a DataFrame takes up the setting when it is made
    finally:
        conf.set(_REMOVE_SHUFFLES, before)
    return df.checkpoint(eager=True)


def scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a new, empty database under the checkpoint folder and return its name."""
    name = f"pw_{prefix}_{uuid.uuid4().hex[:10]}"
    location = work_path(spark, "db", name)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")
