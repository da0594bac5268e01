"""Byte-pair encoding and decoding with a public word-level vocabulary file.

Supports ``tokenizers`` JSON files with an end-of-word suffix: texts are NFC-normalized and
lower-cased, split into words by the file's pattern, mapped to byte symbols and merged by rank.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from postwatch.llm.words import small

VOCABULARY = "word_bpe_49k.json"
# Words up to this many symbols merge by repeated scans; longer ones through a heap.
SHORT_WORD = 64
# Encoded words, and runs of them with punctuation, remembered by each worker process; the
# frequent ones come early.
REMEMBERED = 50_000
_NO_RANK = 1 << 30


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


# The white space that the pre-tokenizers' \\s matches.
_SPACES = "\t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


class Encoder(dict):
    """Maps each run of characters between spaces to its token ids, encoding it when first looked up."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix: str = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        # A pair of adjacent parts is keyed by both ids in one number.
        self.ranks = {self.ids[a] << 20 | self.ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [self.ids[a + b] for a, b in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in chain(self.ids.items(), self.special.items())}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.known: dict[str, tuple[int, ...]] = {}
        self.inner = [self.ids[c] for c in _byte_symbols()]
        self.last = [self.ids[c + self.suffix] for c in _byte_symbols()]

    def __missing__(self, run: str) -> tuple[int, ...]:
        out = tuple(chain.from_iterable(map(self._word, self.words(run))))
        if len(self) < REMEMBERED:
            self[run] = out
        return out

    def _word(self, word: str) -> tuple[int, ...]:
        if (known := self.known.get(word)) is not None:
            return known
        data = word.encode("utf-8", "replace")
        parts = [self.inner[b] for b in data]
        parts[-1] = self.last[data[-1]]
        out = tuple((self._scan if len(parts) <= SHORT_WORD else self._heap)(parts))
        if len(self.known) < REMEMBERED:
            self.known[word] = out
        return out

    def _scan(self, parts: list[int]) -> list[int]:
        """Delete the boundary of the lowest rank, leftmost first, until none between two parts has a rank."""
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(a << 20 | b, _NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) < _NO_RANK:
            i = ranks.index(low)
            parts[i] = part = merged[low]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(part << 20 | parts[i + 1], _NO_RANK)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 20 | part, _NO_RANK)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        """The same parts in n log n steps: boundaries wait in a heap, and outdated entries are skipped."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and (b := after[a]) < n and (rank := self.ranks.get(parts[a] << 20 | parts[b])) is not None:
                heapq.heappush(heap, (rank, a, parts[a], parts[b]))

        for a in range(n - 1):
            offer(a)
        while heap:
            rank, a, left, right = heapq.heappop(heap)
            if parts[a] == left and (b := after[a]) < n and parts[b] == right:
                parts[a], parts[b], after[a] = self.merged[rank], -1, after[b]
                if after[a] < n:
                    before[after[a]] = a
                offer(a)
                offer(before[a])
        return [p for p in parts if p >= 0]

    def encode(self, text: str | None) -> list[int]:
        out: list[int] = []
        for i, part in enumerate(self.specials(text or "")):
            if i % 2:
                out.append(self.special[part])
            elif part:
                # Lower-casing goes by character, so a capital sigma never takes its final form.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for space in _SPACES:
                    plain = plain.replace(space, " ")
                out.extend(chain.from_iterable(map(self.__getitem__, plain.split(" "))))
        return out

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


_encoders: dict[str, Encoder] = {}


def _encoder(definition) -> Encoder:
    """The encoder of a vocabulary. Worker processes outlive a job, so each keeps only its latest."""
    if definition.id not in _encoders:
        _encoders.clear()
        _encoders[definition.id] = Encoder(definition.value)
    return _encoders[definition.id]


def _vocabulary(df: DataFrame, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    return _Shared(df.sparkSession.sparkContext.broadcast(definition), hashlib.sha256(definition.encode()).hexdigest())


class _Shared:
    """A broadcast vocabulary file, known by its content, so a worker process parses it once for all jobs."""

    def __init__(self, broadcast, digest: str):
        self.broadcast, self.id = broadcast, digest

    @property
    def value(self) -> str:
        return self.broadcast.value


def encode(docs: DataFrame, vocabulary: str | None = None, with_decoded: bool = False, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: doc_id, ids, and ``decoded``, the ids decoded again, if asked for.

    ``vocabulary`` is the path of the vocabulary file on the machine that starts the job; by default
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``. Strings of special tokens in a text become these tokens.
    Null and empty texts have no ids. Rows are independent; other columns are ignored.
    """
    shared = _vocabulary(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(shared)
        for batch in small(batches):
            ids = [coder.encode(text.as_py()) for text in batch.column("text")]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))}
            if with_decoded:
                columns["decoded"] = pa.array(map(coder.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(run, schema + ", decoded string" * with_decoded)


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded`` to rows of doc_id, ids: the tokens joined by spaces, special ones included.

    Null ids decode to an empty text.
    """
    shared = _vocabulary(encoded, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(shared)
        for batch in small(batches):
            texts = [coder.decode(x.values.to_pylist()) if x.is_valid else "" for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
