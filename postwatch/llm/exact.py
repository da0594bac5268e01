"""Exact deduplication of texts that differ at most in white space.

Copies are combined in three steps, so that one text may make up a third of all rows: equal
texts of a partition become one row, these rows are merged under a salted digest, and the salt
winners are combined globally. Every step groups by the whole text, never by the digest alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SALTS = 16


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _combine(rows: DataFrame, *aggs: tuple[Column, Column]) -> DataFrame:
    """Group ``rows`` by (digest, body): first within each salt, then over the salts."""
    salted = rows.groupBy("salt", "digest", "body").agg(*(first for first, _ in aggs))
    return salted.groupBy("digest", "body").agg(*(then for _, then in aggs))


def _keyed(text: Column) -> list[Column]:
    # The salt is the scan partition's, so all copies inside a partition collapse before the shuffle.
    body = normalized(text)
    return [body.alias("body"), F.sha2(body, 256).alias("digest"), F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt")]


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The copy group of every row: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest id among equal texts. Null and empty texts are one group; a null id
    never wins against another and is kept only where the whole group has none. Rows that repeat both
    the text and the winning id are one document delivered again: all are marked kept. Other columns
    of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), *_keyed(F.col(text_col)))
    winners = _combine(
        rows,
        (F.min("doc_id").alias("keep_id"), F.min("keep_id").alias("keep_id")),
        (F.count(F.lit(1)).alias("n"), F.sum("n").alias("group_size")),
    ).select("digest", F.xxhash64("body").alias("check"), "keep_id", "group_size")
    return (
        rows.select("doc_id", "digest", F.xxhash64("body").alias("check"))
        .join(winners, ["digest", "check"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                F.col("digest").alias("text_sha256"))
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of ``docs`` for each text: that with the smallest id, then the smallest other values.

    Null ids sort last. Columns keep their names, order and types; all must be orderable.
    """
    text = F.col(text_col)
    others = [F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col]
    row = F.struct(F.col(id_col).isNull(), F.col(id_col), *others,
                   # The text itself travels only where normalizing changed it.
                   F.when(text.isNull() | (text != normalized(text)), F.struct(text.alias("text"))).alias("raw"))
    kept = _combine(docs.select(row.alias("row"), *_keyed(text)), (F.min("row").alias("row"), F.min("row").alias("row")))
    raw = F.col("row.raw")
    return kept.select(*(
        F.when(raw.isNull(), F.col("body")).otherwise(raw["text"]).alias(c) if c == text_col else F.col(f"row.c{i}").alias(c)
        for i, c in enumerate(docs.columns)
    ))
