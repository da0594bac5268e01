"""Substring deduplication: remove word passages that an earlier document also holds.

Two equal windows of words have the same rarest-hashed inner run, their anchor. So windows are dealt to
index shards by anchor, and all equal windows meet in one shard, whatever document they come from. Each
shard builds a compressed FM-index of its distinct pieces of text, and streams the pieces through it:
backward search finds every place of every window, and with it the smallest document that holds it.

Only anchors that occur in two documents take part. Equal pieces become one row before they are
shuffled, and windows around an anchor that very many documents share are dealt one by one, so a passage
in a third of all documents loads no task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from postwatch.config import materialize
from postwatch.llm.fmindex import FMIndex
from postwatch.llm.tables import id_filter, in_filter
from postwatch.llm.words import groups, run_hashes, small, word_hashes

WINDOW = 13
ANCHOR = 6
# Documents sharing an anchor from which on its windows are dealt one by one.
HOT_DOCUMENTS = 10_000
SHARD_WORDS = 400_000


class _Words:
    """The words of a group of texts, their windows, and the anchor of each window."""

    def __init__(self, texts: list[str | None], salts: np.ndarray, window: int):
        self.hashes, self.at = word_hashes(texts)
        self.hashes = self.hashes ^ np.repeat(salts, np.diff(self.at))
        inner = min(ANCHOR, window)
        text_of = np.repeat(np.arange(len(texts)), np.diff(self.at))
        n = max(0, len(self.hashes) - window + 1)
        self.windows = np.flatnonzero(text_of[:n] == text_of[window - 1 :]) if n else np.zeros(0, np.int64)
        self.text = text_of[self.windows]
        grams = run_hashes(self.hashes, inner)
        best, where = grams[:n].copy(), np.arange(n)
        for j in range(1, window - inner + 1):
            less = grams[j : j + n] < best
            best[less], where[less] = grams[j : j + n][less], np.flatnonzero(less) + j
        self.anchor, self.place = best[self.windows].view(np.int64), where[self.windows]


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """The distinct anchors of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts, salts = batch.column("text").to_pylist(), batch.column("salt").to_numpy().view(np.uint64)
            for a, b in groups(texts):
                words = _Words(texts[a:b], salts[a:b], window)
                order = np.lexsort((words.anchor, words.text))
                anchor, text = words.anchor[order], words.text[order]
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new])], ["anchor"])

    return docs.select("text", "salt").mapInArrow(run, "anchor long")


def _first_votes(windows: np.ndarray, text: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """The votes that each window gets from its text: none where the text held the window before."""
    order = np.lexsort((windows, text))
    again = (windows[order[1:]] == windows[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    out = votes[text]
    out[order[1:][again]] = 0
    return out


def _pieces(docs: DataFrame, window: int, shared, hot) -> DataFrame:
    """Runs of windows around one place of a shared anchor: doc_id, text_key, start, shard_key, words (32-bit codes).

    Where ``docs`` has votes, also the votes for each window, and need.
    """
    voted = "votes" in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id")
            salts = batch.column("salt").to_numpy().view(np.uint64)
            for a, b in groups(texts):
                words = _Words(texts[a:b], salts[a:b], window)
                use = np.flatnonzero(in_filter(shared.value, words.anchor))
                begin, text, key = words.windows[use], words.text[use], words.anchor[use].copy()
                alone = in_filter(hot.value, key)
                if alone.any():
                    key[alone] = run_hashes(words.hashes, window)[begin[alone]].view(np.int64)
                new = np.ones(len(use), bool)
                place = words.place[use]
                new[1:] = alone[1:] | (place[1:] != place[:-1]) | (begin[1:] != begin[:-1] + 1)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(use))[: len(first)] - 1
                codes = (words.hashes >> np.uint64(32)).astype(np.uint32).tobytes()
                runs = [codes[4 * x : 4 * (y + window)] for x, y in zip(begin[first].tolist(), begin[last].tolist())]
                columns = {"doc_id": ids.take(pa.array(text[first] + a)), "text_key": batch.column("text_key").take(pa.array(text[first] + a)), "start": pa.array((begin - words.at[text])[first].astype(np.int32)),
                           "shard_key": pa.array(key[first]), "words": pa.array(runs, pa.binary())}
                if voted:
                    votes = _first_votes(run_hashes(words.hashes, window)[begin], text, batch.column("votes").to_numpy()[a:b])
                    columns["votes"] = pa.ListArray.from_arrays(pa.array(np.append(first, len(use)).astype(np.int32)), pa.array(votes))
                    columns["need"] = batch.column("need").take(pa.array(text[first] + a))
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, "doc_id long, text_key int, start int, shard_key long, words binary" + ", votes array<long>, need long" * voted)


# Finds for every window the smallest document that holds it. Gets the codes of a shard, the places where windows
# begin, the smallest and largest document of each code's piece, and the window length. Where documents have votes,
# it gets the votes for each window and the votes needed instead of the smallest and largest document.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def first_holders(codes: np.ndarray, start: np.ndarray, least: np.ndarray, most: np.ndarray, window: int) -> np.ndarray:
    """Stream all windows backward through an FM-index of the shard."""
    index = FMIndex(codes, window)
    holder = least[start]
    active = np.arange(len(start))
    low, high = index.whole(codes[start + window - 1])
    for back in range(window - 2, -1, -1):
        low, high = index.extend(low, high, codes[start[active] + back])
        several = high - low > 1
        active, low, high = active[several], low[several], high[several]
    if len(active):
        documents = np.append(least[index.order], np.iinfo(np.int64).max)
        ranges, at = np.unique(low, return_index=True)
        smallest = np.minimum.reduceat(documents, np.stack((ranges, high[at]), 1).ravel())[::2]
        holder[active] = smallest[np.searchsorted(ranges, low)]
    return holder


def _searched(pieces: DataFrame, window: int, search: Search) -> DataFrame:
    """Search each shard of the distinct pieces; report pieces with a window that a smaller document holds."""
    def shard(rows: pa.Table) -> pa.RecordBatch:
        words = rows.column("words").to_pylist()
        sizes = np.array([len(w) // 4 for w in words])
        codes = np.unique(np.frombuffer(b"".join(words), np.uint32), return_inverse=True)[1] + 1
        # A code of 0 after each piece keeps matches inside pieces.
        codes = np.insert(codes, np.cumsum(sizes), 0)
        counts = sizes - window + 1
        at = np.concatenate(([0], np.cumsum(counts)))
        begins = np.cumsum(sizes + 1) - sizes - 1
        start = np.arange(at[-1]) + np.repeat(begins - at[:-1], counts)
        least, most = rows.column("least").to_numpy(), rows.column("most").to_numpy()
        if "votes" in rows.column_names:
            votes = rows.column("votes").combine_chunks().flatten().to_numpy().reshape(len(sizes), -1)
            votes = votes[np.arange(votes.shape[1]) < counts[:, None]]
            holder = search(codes, start, votes, np.repeat(rows.column("need").to_numpy(), counts), window)
        else:
            holder = search(codes, start, np.repeat(least, sizes + 1), np.repeat(most, sizes + 1), window)
        keep = np.flatnonzero(np.minimum.reduceat(holder, at[:-1]) < most)
        lists = [holder[at[i] : at[i + 1]] for i in keep]
        return pa.RecordBatch.from_arrays(
            [rows.column("piece").combine_chunks().take(pa.array(keep)), pa.array(lists, pa.list_(pa.int64()))], ["piece", "holders"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for part in small(batches, 4096):
            bulk = pa.compute.sum(pa.compute.binary_length(part.column("words"))).as_py() // 4
            if size + bulk > SHARD_WORDS:
                # Shards are cut between keys, so equal windows stay together.
                key = part.column("shard_key").to_numpy()
                cut = int(np.argmax(key != waiting[-1].column("shard_key")[-1].as_py())) if waiting else 0
                if waiting and key[cut] != waiting[-1].column("shard_key")[-1].as_py():
                    yield shard(pa.Table.from_batches([*waiting, part.slice(0, cut)]))
                    waiting, size, part = [], 0, part.slice(cut)
            waiting.append(part)
            size += bulk
        if waiting:
            yield shard(pa.Table.from_batches(waiting))

    return pieces.repartition("shard_key").sortWithinPartitions("shard_key").mapInArrow(run, "piece long, holders array<long>")


def with_text_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_key", F.hash("text"))


def covered_windows(docs: DataFrame, window: int, search: Search, hot_documents: int = HOT_DOCUMENTS) -> DataFrame:
    """The windows of each document that ``search`` finds in a smaller one: doc_id, text_key, starts, windows.

    ``text_key`` is a hash of the text (``with_text_key``), which tells documents with the same id apart.

    ``docs`` has doc_id, text and salt; texts match only under equal salts. Bit i of an entry of ``windows``
    stands for the window that begins i words after the same entry of ``starts``. With the further columns votes
    and need, ``search`` decides by the sum of the votes of all documents that hold a window. Need depends on the salt only.
    """
    context = docs.sparkSession.sparkContext
    docs = with_text_key(docs)
    anchors = materialize(_anchors(docs, window).groupBy("anchor").count().where("count > 1"))
    shared = context.broadcast(id_filter(anchors.select("anchor")))
    hot = context.broadcast(id_filter(anchors.where(F.col("count") > hot_documents).select("anchor")))

    pieces = _pieces(docs, window, shared, hot).withColumn("piece", F.xxhash64("words"))
    figures = [F.min("doc_id").alias("least"), F.max("doc_id").alias("most")]
    if "votes" in docs.columns:
        most_windows = window - min(ANCHOR, window) + 1
        sums = [F.sum(F.coalesce(F.get("votes", F.lit(i)), F.lit(0))) for i in range(most_windows)]
        figures += [F.array(*sums).alias("votes"), F.max("need").alias("need")]
    distinct = pieces.groupBy("piece", "words", "shard_key").agg(*figures)
    found = materialize(_searched(distinct, window, search))
    covered = F.expr("aggregate(transform(holders, (h, i) -> if(h < doc_id, shiftleft(1, i), 0)), 0, (a, b) -> a | b)")
    covered = pieces.select("doc_id", "text_key", "start", "piece").join(found, "piece").select("doc_id", "text_key", "start", covered.alias("windows"))
    return covered.where("windows != 0").groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))


def removed_words(n: int, starts: pa.Scalar, windows: pa.Scalar, window: int) -> np.ndarray:
    """Which of a text's ``n`` words its covered windows remove; null lists remove none."""
    change = np.zeros(n + window + 1, np.int32)
    if starts.is_valid:
        start, bits = starts.values.to_numpy(), windows.values.to_numpy()
        for j in range(window):
            begin = start[bits >> j & 1 == 1] + j
            np.add.at(change, begin, 1)
            np.add.at(change, begin + window, -1)
    return np.cumsum(change[:n]) > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW, hot_documents: int = HOT_DOCUMENTS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Drop every word inside a window of ``window`` words that also starts in a document with a smaller id.

    Returns one row per input row: doc_id, n_words, n_removed, text (the kept words joined by one space) and
    kept_sha256 (of that text). Words are compared as they are. Windows are judged on the input, not on what is
    left. Texts shorter than a window, null and empty ones lose nothing; rows with the same id never remove
    from each other, and rows without an id lose nothing. Ids are whole numbers; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    named = docs.where("doc_id is not null").withColumn("salt", F.lit(0).cast("long"))
    covered = covered_windows(named, window, first_holders, hot_documents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts, starts, windows = (batch.column(c) for c in ("text", "starts", "windows"))
            for a, b in groups(texts.to_pylist()):
                rows = []
                for i in range(a, b):
                    words = (texts[i].as_py() or "").encode().split()
                    kept = words
                    if starts[i].is_valid:
                        removed = removed_words(len(words), starts[i], windows[i], window)
                        kept = [w for w, r in zip(words, removed) if not r]
                    text = b" ".join(kept)
                    rows.append((len(words), len(words) - len(kept), text.decode(), hashlib.sha256(text).hexdigest()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], *map(pa.array, zip(*rows))], ["doc_id", "n_words", "n_removed", "text", "kept_sha256"])

    return with_text_key(docs).join(covered, ["doc_id", "text_key"], "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string")
