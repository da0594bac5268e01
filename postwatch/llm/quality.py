"""A supervised text-quality classifier on subword vectors.

Words, word pairs and character n-grams hash into a table of learned vectors. A text is the mean of its vectors,
and a softmax layer turns the mean into a score. The model is trained by stochastic gradient descent
on a bounded sample of labelled rows; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from postwatch.llm.words import character_grams, groups, run_hashes, small, word_hashes

BUCKET_BITS = 18
GRAMS = (3, 4)
DIMENSIONS = 8
EPOCHS = 5
RATE = 0.5
# Labelled texts of each class to learn from; more labels do not make training larger.
SAMPLE_PER_CLASS = 2_500


# The bucket that stands for any word followed by itself, so that repetition is learned once for all words.
_REPEATED = np.uint64(0x5DEECE66D5DEECE6)


def _word_pairs(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring words of each text, and each text's offsets."""
    pairs = np.concatenate((run_hashes(words, 2), words[:1]))[: len(words)]
    pairs[:-1][words[1:] == words[:-1]] = _REPEATED
    inner = np.ones(len(words), bool)
    inner[at[1:][np.diff(at) > 0] - 1] = False
    return pairs[inner], np.concatenate(([0], np.cumsum(np.maximum(0, np.diff(at) - 1))))


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, word pairs and character n-grams, and the feature offsets of each text."""
    words, words_at = word_hashes(texts)
    kinds = [(words, words_at), _word_pairs(words, words_at), *(character_grams(texts, n) for n in GRAMS)]
    counts = sum(np.diff(at) for _, at in kinds)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    out = np.empty(offsets[-1], np.int32)
    begin = offsets[:-1].copy()
    for hashes, at in kinds:
        n = np.diff(at)
        out[np.arange(len(hashes)) + np.repeat(begin - at[:-1], n)] = hashes >> np.uint64(64 - BUCKET_BITS)
        begin += n
    return out, offsets


def train(texts: list[str | None], labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """Learn from texts labelled 0 or 1; return each bucket's contribution to the log-odds of label 1."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((2, DIMENSIONS), np.float32)
    bags = []
    for text in texts:
        found, counts = np.unique(features([text])[0], return_counts=True)
        bags.append((found, (counts / max(1, counts.sum())).astype(np.float32)))
    order = np.arange(len(texts))
    for step in range(EPOCHS):
        random.shuffle(order)
        rate = RATE * (1 - step / EPOCHS)
        for i in order:
            found, weight = bags[i]
            mean = weight @ vectors[found]
            odds = np.exp(layer @ mean - (layer @ mean).max())
            wrong = odds / odds.sum()
            wrong[labels[i]] -= 1
            back = wrong @ layer
            layer -= rate * np.outer(wrong, mean)
            # Each vector moves by its own share of the mean, scaled so that rare features learn as well.
            vectors[found] -= rate * np.outer(np.sqrt(weight), back)
    return vectors @ (layer[1] - layer[0])


def held_out(id_column: Column) -> Column:
    """The fixed third of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text",
        sample_per_class: int = SAMPLE_PER_CLASS) -> np.ndarray:
    """Train on at most ``sample_per_class`` labelled texts of each class, never on held-out ids.

    The sample is the rows with the smallest hashed ids. Null labels and ids are ignored; an id labelled
    twice counts as 1 if any of its labels is. Without any usable label every text scores 0.5.
    """
    known = (
        labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("id").isNotNull() & ~held_out(F.col("id")))
        .groupBy("id").agg(F.max("label").alias("label")).withColumn("order", F.xxhash64("id"))
    )
    # At most two times sample_per_class rows of ids: small enough to broadcast at any input size.
    parts = [known.where(F.col("label") == c).orderBy("order", "id").limit(sample_per_class) for c in (0, 1)]
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(parts[0].union(parts[1])), "id")

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(frames).sort_values(["order", "id", "text"], na_position="first")
        yield pd.DataFrame({"weights": [train(rows["text"].tolist(), rows["label"].to_numpy()).astype(np.float32).tobytes()]})

    found = sample.repartition(1).mapInPandas(learn, "weights binary").first()
    return np.frombuffer(found["weights"], np.float32) if found else np.zeros(1 << BUCKET_BITS, np.float32)


def _scores(texts: list[str | None], table: np.ndarray) -> np.ndarray:
    out = [np.zeros(0)]
    for a, b in groups(texts):
        found, at = features(texts[a:b])
        total = np.concatenate(([0.0], np.cumsum(table[found], dtype=np.float64)))
        out.append((total[at[1:]] - total[at[:-1]]) / np.maximum(1, np.diff(at)))
    return 1 / (1 + np.exp(-np.concatenate(out)))


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1, higher: label 1 is likelier).

    Null, empty and blank texts have no features and score 0.5. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            scores = pa.array(_scores(batch.column("text").to_pylist(), shared.value))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            yield batch.filter(pa.array(_scores(batch.column(text_col).to_pylist(), shared.value) >= least))

    return docs.mapInArrow(run, docs.schema)
