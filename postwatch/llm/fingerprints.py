"""Document fingerprints: hashes of the terms that a text shares with random parts of a lexicon.

The lexicon holds the terms within a band of document frequencies: very rare ones are often typing errors,
very common ones say nothing. A fingerprint has one signature for each of several random parts of the
lexicon, a hash of the set of the text's terms in that part. An edit changes only the signatures of parts
that hold an added or a lost term.

How much of the lexicon a part takes depends on the text: halved for twice as many terms, so that a short
note and a book both have few terms in each part, and the same share of edits leaves the same share of
signatures alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from postwatch.llm.words import groups, mix, small, word_hashes

# Terms must occur in this share of all (document, term) pairs, which bounds the lexicon to 262,144 terms.
LEAST_SHARE = 2**-18
# Terms in more than this share of all documents are left out.
MOST_SHARE = 0.1
PARTS = 64
# A fingerprint has signatures at this many levels, so that texts of different sizes share one.
LEVELS = 4
# Likeness is the share of equal signatures among this many parts at least, so that one common term is no likeness.
FEWEST = 8
# Terms that a task counts before it passes them on.
COUNTED = 1_000_000

_U = np.uint64


def _terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct term hashes of all texts one after the other, and the number of each text's."""
    words, at = word_hashes(texts, lower=True)
    found = [np.unique(words[a:b]) for a, b in zip(at[:-1], at[1:])]
    return np.concatenate([words[:0], *found]), np.array([len(f) for f in found], np.int64)


def lexicon(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The sorted hashes of the terms in the band, from the document frequencies of all terms of all texts.

    Words are compared with A-Z as a-z. Repeated texts count each; null and empty texts count as documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, rows = [], 0, 0

        def counted() -> pa.RecordBatch:
            terms, n = np.unique(np.concatenate([np.zeros(0, _U), *waiting]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n, pa.int64())], ["term", "n"])

        for batch in small(batches):
            texts = batch.column(0).to_pylist()
            rows += len(texts)
            for a, b in groups(texts):
                waiting.append(_terms(texts[a:b])[0])
                size += len(waiting[-1])
            if size > COUNTED:
                yield counted()
                waiting, size = [], 0
        yield counted()
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([rows], pa.int64())], ["term", "n"])

    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    try:
        pairs, rows = counts.agg(F.sum(F.when(F.col("term").isNotNull(), F.col("n"))), F.sum(F.when(F.col("term").isNull(), F.col("n")))).first()
        band = F.col("n").between((pairs or 0) * LEAST_SHARE, (rows or 0) * MOST_SHARE)
        found = counts.where(F.col("term").isNotNull() & band).select("term").toArrow()
    finally:
        counts.unpersist()
    return np.sort(found.column("term").to_numpy().view(_U))


def signatures(texts: list[str | None], known: np.ndarray, parts: int = PARTS) -> list[bytes]:
    """The fingerprint of each text: its level, then a byte for each part at this and the next levels.

    At level n a part takes one in ``2**n`` of the lexicon. The byte is 0 where the text has no term in the part.
    """
    terms, sizes = _terms(texts)
    text = np.repeat(np.arange(len(texts)), sizes)
    listed = known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms if len(known) else np.zeros(len(terms), bool)
    # A text without a term in the lexicon is known by all its terms.
    listed |= (np.bincount(text[listed], minlength=len(texts)) == 0)[text]
    terms, text = terms[listed], text[listed]
    level = np.ceil(np.log2(np.maximum(np.bincount(text, minlength=len(texts)), 0.5))).astype(np.int64) + 1
    least = (_U(1) << (_U(64) - level.astype(_U)[text])) - _U(1) if len(text) else terms
    least = np.where(level[text] == 0, _U(2**64 - 1), least)
    sums = np.zeros((len(texts), LEVELS, parts), _U)
    for part, seed in enumerate(mix(np.arange(1, parts + 1, dtype=_U))):
        drawn = mix(terms ^ seed)
        taken = np.flatnonzero(drawn <= least)
        for i in range(LEVELS):
            np.add.at(sums[:, i, part], text[taken], mix(terms[taken]) | _U(1))
            taken = taken[drawn[taken] <= least[taken] >> _U(i + 1)]
    codes = np.where(sums == 0, 0, mix(sums) % _U(255) + _U(1)).astype(np.uint8)
    return [bytes([n]) + c.tobytes() for n, c in zip(level.tolist(), codes)]


def fingerprint(docs: DataFrame, known: np.ndarray, columns: dict[str, str] | None = None) -> DataFrame:
    """Replace text columns by fingerprints in hexadecimal form: ``columns`` names the new column for each text column.

    ``known`` is a lexicon. Other columns are kept, unless a new one has their name. Equal texts have equal
    fingerprints; null and blank texts have that of an empty one.
    """
    columns = columns or {"text": "fingerprint"}
    kept = [c for c in docs.columns if c not in columns and c not in columns.values()]
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = dict.fromkeys(t for c in columns for t in batch.column(c).to_pylist())
            texts = list(found)
            for a, b in groups(texts):
                found.update(zip(texts[a:b], (s.hex() for s in signatures(texts[a:b], shared.value))))
            new = [pa.array([found[t] for t in batch.column(c).to_pylist()], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], [*kept, *columns.values()])

    schema = docs.select(kept).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return docs.select(*kept, *columns).mapInArrow(run, schema)


def likeness(a: Column, b: Column, parts: int = PARTS) -> Column:
    """How alike two fingerprints are, from 0 to 1: of the parts in which both texts have terms, the share with equal signatures.

    Equal fingerprints have a likeness of 1. Fewer than ``FEWEST`` common parts count as that many.
    Where one text has many times the terms of the other, no level is common and the likeness is 0.
    """
    level = lambda f: F.conv(F.substring(f, 1, 2), 16, 10).cast("int")
    own = lambda f, other: F.substring(f, 3 + 2 * parts * F.greatest(level(other) - level(f), F.lit(0)), F.lit(2 * parts))
    pairs = F.zip_with(F.regexp_extract_all(own(a, b), F.lit(".."), F.lit(0)), F.regexp_extract_all(own(b, a), F.lit(".."), F.lit(0)),
                       lambda x, y: F.when((x == "00") | (y == "00"), None).otherwise((x == y).cast("int")))
    counts = F.aggregate(pairs, F.struct(F.lit(0).alias("same"), F.lit(0).alias("both")), lambda s, p: F.struct(
        (s["same"] + F.coalesce(p, F.lit(0))).alias("same"), (s["both"] + p.isNotNull().cast("int")).alias("both")))
    share = counts["same"] / F.greatest(counts["both"], F.lit(FEWEST))
    return F.when(a == b, 1.0).when(F.abs(level(a) - level(b)) >= LEVELS, 0.0).otherwise(share)
