"""Shared loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwatch.operators.sentiment import LexiconClassifier
from postwatch.sources.tables import read_posts, read_table


def posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_posts(spark, sf_dir)


def lexicon_classifier(spark: SparkSession, sf_dir: str):
    """The lexicon classifier over the ``lexicon`` table (inlined when its size allows)."""
    return LexiconClassifier.from_table(read_table(spark, sf_dir, "lexicon"))
