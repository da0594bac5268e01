"""The training-data jobs over the tables of a folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from postwatch.config import materialize, table_path
from postwatch.llm import bpe, exact, importance, mixing, near, pages, passages, pii, quality, shards, vector_codes, vectors

# Text bytes that one shard may hold.
SHARD_BYTES = 32 * 1024 * 1024
# Rows of one label are dealt to this many groups, so that a very common label loads no task.
LABEL_SALTS = 64


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The copy group of every document, comparing texts up to white space."""
    return exact.duplicate_groups(_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The output shard of every document, none over ``SHARD_BYTES``."""
    return shards.assign_shards(_documents(spark, folder), SHARD_BYTES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_text(spark.read.parquet(table_path(folder, "pages")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85% alike."""
    return near.near_duplicates(_documents(spark, folder), k=4, percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document; a third of the ids is held out from training."""
    docs = _documents(spark, folder)
    weights = quality.fit(docs, spark.read.parquet(table_path(folder, "labels")))
    scores = quality.score(docs, weights)
    return scores.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.98."""
    return vectors.near_vectors(spark.read.parquet(table_path(folder, "embeddings")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word windows that an earlier one holds."""
    return passages.remove_repeats(_documents(spark, folder)).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    return mixing.mix_plan(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.encode(_documents(spark, folder), with_decoded=True)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_pii(_documents(spark, folder))
    counts = [pii.count_kind(F.col("base"), kind.name).alias(f"n_{kind.name}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(F.col("base")), 256).alias("base_sha256"),
                        pii.span_list(F.col("spans")).alias("spans"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable embedding, with its error, the summed error of its label and a digest of the codebooks."""
    codes, books = vector_codes.compress(spark.read.parquet(table_path(folder, "embeddings")))
    digest = hashlib.sha256(",".join(str(int(v)) for book in books for v in book.ravel()).encode()).hexdigest()
    salt = F.pmod(F.xxhash64("id"), F.lit(LABEL_SALTS)).cast("int")
    codes = materialize(codes.select("*", F.coalesce(F.col("label").cast("string"), F.lit("")).alias("key"), salt.alias("salt")))
    total = F.least(F.sum(F.col("error").cast("decimal(20,0)")), F.lit(vector_codes.LONG_MAX)).cast("long")
    totals = codes.groupBy("key").agg(total.alias("label_error"))
    totals = totals.select("*", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SALTS - 1))).alias("salt"))
    return codes.join(totals, ["key", "salt"]).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The weight and score of every document, and the rank of the quarter drawn for its likeness to the benchmark texts."""
    return importance.resample(_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
