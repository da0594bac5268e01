"""Importance resampling: draw the documents that look most like a target collection.

The features of a text are its words and pairs of neighbouring words, hashed into buckets by their CRC-32.
A document's weight is the mean logarithm of how much more common its buckets are in the target than in all
documents. Gumbel noise on the weights turns "take the highest" into a weighted draw without replacement.

A few words and pairs make up most of any text. Their checksums are computed once: every task gets the
frequent words with their CRC states and the frequent pairs with their buckets. All other features take
the direct checksum, continued from the state where the first word has one. So the vocabulary decides the
speed only, and all bucket totals are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from postwatch.config import materialize
from postwatch.llm.tables import gather, pack
from postwatch.llm.words import small

BUCKETS = 10_000
# A feature is frequent if it makes up at least this share of all words, so at most 1 / share words are.
FREQUENT = 1 / 65_536
# Longer words are never in the vocabulary, which bounds its bytes.
LONGEST_FREQUENT = 64
# Features that a task counts at a time while it looks for frequent ones.
COUNTED = 200_000
PIECE_BYTES = 1_000_000

# A-Z become a-z; all ASCII characters but letters and digits separate words.
_FOLDED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def word_runs(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, some at a time; each list but the first begins with the last word of the one before."""
    data, at, last = (text or "").encode().translate(_FOLDED), 0, []
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        words = last + data[at:end].split()
        if len(words) > len(last):
            yield words
        at, last = end, words[-1:]


def _frequent(docs: DataFrame) -> tuple[dict[bytes, int], dict[tuple[bytes, bytes], int]]:
    """Frequent words with the CRC state after the word and a space, and frequent pairs with their full CRC.

    Each task counts what it reads and now and then forgets its rarest features, so rare ones may be missed
    but memory is bounded.
    """
    def trim(counts: Counter, room: int) -> None:
        least = 1
        while len(counts) > room:
            for key in [k for k, n in counts.items() if n <= least]:
                del counts[key]
            least *= 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        total = 0
        for batch in small(batches):
            for text in batch.column("text").to_pylist():
                again = 0
                for words in word_runs(text):
                    counts.update(words[again:])
                    counts.update(zip(words, words[1:]))
                    total, again = total + len(words) - again, 1
                    if len(counts) > COUNTED:
                        trim(counts, COUNTED // 2)
        # What is rare in this task alone cannot add much to a frequent feature.
        found = [(k, n) for k, n in counts.items() if n >= total * FREQUENT / 4 and len(k if isinstance(k, bytes) else k[0] + k[1]) <= LONGEST_FREQUENT]
        first = [k if isinstance(k, bytes) else k[0] for k, _ in found]
        second = [None if isinstance(k, bytes) else k[1] for k, _ in found]
        yield pa.RecordBatch.from_arrays([pa.array([*first, None], pa.binary()), pa.array([*second, None], pa.binary()),
                                          pa.array([*(n for _, n in found), total], pa.int64())], ["first", "second", "n"])

    counts = materialize(docs.mapInArrow(run, "first binary, second binary, n long").groupBy("first", "second").agg(F.sum("n").alias("n")))
    words = counts.where("first is null").agg(F.sum("n")).first()[0] or 0
    states, pairs = {}, {}
    for first, second, _ in counts.where(F.col("first").isNotNull() & (F.col("n") >= words * FREQUENT)).collect():
        if second is None:
            states[bytes(first)] = crc32(bytes(first) + b" ")
        else:
            pairs[bytes(first), bytes(second)] = crc32(bytes(first) + b" " + bytes(second))
    return states, pairs


def _features(texts: DataFrame, vocabulary, buckets: int) -> DataFrame:
    """Per text its id, number of words and the bucket of every feature; per partition one row with the bucket totals."""
    kind = np.uint16 if buckets <= 2**16 else np.uint32

    def found(text: str | None, states: dict, pairs: dict, known: dict) -> tuple[int, np.ndarray]:
        parts, words_seen = [np.zeros(0, np.int64)], 0
        for words in word_runs(text):
            own = words[1:] if words_seen else words
            words_seen += len(own)
            sums = [known[w] if w in known else crc32(w) for w in own]
            for pair in zip(words, words[1:]):
                sure = pairs.get(pair)
                if sure is None:
                    state = states.get(pair[0])
                    sure = crc32(pair[1], crc32(b" ", crc32(pair[0])) if state is None else state)
                sums.append(sure)
            parts.append(np.array(sums, np.int64) % buckets)
        return words_seen, np.concatenate(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states, pairs = vocabulary.value
        known = {word: crc32(word) for word in states}
        total = np.zeros(buckets, np.int64)
        names = ["doc_id", "n_words", "buckets", "counts"]
        for batch in small(batches):
            rows = [found(text, states, pairs, known) for text in batch.column("text").to_pylist()]
            for _, at in rows:
                total += np.bincount(at, minlength=buckets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in rows], pa.int64()),
                 pa.array([at.astype(kind).tobytes() for _, at in rows], pa.binary()), pa.nulls(len(rows), pa.binary())], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                          pa.array([pack(total)], pa.binary())], names)

    return texts.mapInArrow(run, "doc_id long, n_words long, buckets binary, counts binary")


def bucket_gains(found: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more common each bucket is in the target, floored; counts are smoothed by one."""
    size, all_found, all_target = len(found), int(found.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_found + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(found.tolist(), target.tolist())], np.int64)


def _weights(features: DataFrame, gains, buckets: int) -> DataFrame:
    kind = np.uint16 if buckets <= 2**16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            at = [np.frombuffer(b.as_buffer(), kind) for b in batch.column("buckets")]
            weights = [int(gains.value[b].sum()) // len(b) if len(b) else 0 for b in at]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array([len(b) for b in at], pa.int64()),
                                              pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like ``target`` more likely.

    Returns one row per input row: doc_id, n_features, weight (in thousandths, 0 without features), score
    (weight and noise) and rank (1, 2, 3... for the drawn ones from the highest score, equal scores by id;
    null for the others). The noise depends on the seed and the id only, so reruns agree. Null and empty
    texts have no features. Ids are whole numbers; a null id sorts first. Repeated rows count each. An empty
    target gives weights from the documents alone. Other columns of both tables are ignored.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    target = target.select(F.lit(None).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    vocabulary = context.broadcast(_frequent(docs.select("text")))
    features = materialize(_features(docs, vocabulary, buckets))
    totals = [gather(f.where("counts is not null").select("counts"), "int64", buckets, np.add)
              for f in (features, _features(target, vocabulary, buckets))]
    vocabulary.unpersist()
    gains = context.broadcast(bucket_gains(*totals))

    # The first 32 bits of a digest of seed and id, as a number between 0 and 1.
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(2**32))
    noise = F.floor(F.lit(-1000.0) * F.ln(-F.ln(even))).cast("long")
    scored = _weights(features.where("counts is null"), gains, buckets)
    scored = materialize(scored.withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= min_words))

    # Scores are whole numbers within about 100,000 of each other, so this table is small for any input.
    levels = scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.col("score").desc())) - F.col("n")
    levels = levels.select("score", above.alias("above"))
    drawn = scored.where("eligible").count() * percent // 100
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("eligible").desc(), "doc_id"))
    rank = (F.col("above") + F.col("place")).cast("long")
    return scored.withColumn("place", place).join(F.broadcast(levels), "score", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (rank <= drawn), rank).alias("rank"))
