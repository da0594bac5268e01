"""Turn raw documents into a token corpus: filter, deduplicate, mix and encode.

Each stage of ``STAGES`` takes (spark, docs, folder) and returns the documents it keeps, with the columns
of ``documents``; the last returns their token ids. ``run`` writes every stage's result as Parquet and
reads it again for the next, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postwatch.config import table_path, work_path
from postwatch.llm import bpe, exact, mixing, near, quality


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's ``labels``, does not reject."""
    weights = quality.fit(docs, spark.read.parquet(table_path(folder, "labels")))
    return quality.keep_good(docs, weights)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text, comparing up to white space."""
    return exact.drop_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    return near.drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents taken as often as the sources' target weights ask for, in the order of the mix."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document: doc_id, ids, n_tokens."""
    return bpe.encode(docs).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the result of the last."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
