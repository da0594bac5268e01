"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch input that has fewer partitions than the cluster has cores.

    Sentence scoring and JSON validation are CPU-heavy per row; a scan of a few large
    row groups would otherwise do all of it in a few tasks. Inputs with at least as many
    partitions as cores (any large input) are returned unchanged, so no shuffle is
    added at scale. Streams are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
