"""Extract the main text of web pages, with a suffix array of each host to find boilerplate.

A page's article is marked by its elements where it has such marks. The text around it, from all pages of
a host, forms the host's token stream. Long word runs that the stream repeats on a good part of the host's
different pages are boilerplate. Pages without an article element keep their unmarked text without the runs
so covered. Near copies of a page share its main text too, so they count as one page.

A host's stream is never in one task: its repeated runs meet by content, under a hash of host and words,
and each shard sorts its own suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postwatch.config import materialize
from postwatch.llm.fmindex import sorted_suffixes
from postwatch.llm.html_blocks import ARTICLE, FURNITURE, text_blocks
from postwatch.llm.near import near_duplicates
from postwatch.llm.passages import covered_windows, removed_words
from postwatch.llm.words import small

# Words that a run must have to count as boilerplate.
MIN_RUN = 8
# Different pages of a host that must have the run: so many, and this part of all. A quotation is on fewer.
MIN_PAGES = 3
MIN_SHARE = 0.2
# Pages are near copies if their sets of word triples are this much alike (in percent).
COPY_WORDS = 3
COPY_PERCENT = 75


def _parsed(pages: DataFrame) -> DataFrame:
    """page_id, url, host, text (of the article, null without one), around (words outside), open (their kinds)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = []
            for html in batch.column("html"):
                blocks = text_blocks(html.as_py())
                article = [t for k, t in blocks if k == ARTICLE]
                around = [(k, t) for k, t in blocks if k != ARTICLE]
                rows.append(("\n".join(article) if article else None, "\n".join(t for _, t in around),
                             [] if article else [k != FURNITURE for k, _ in around]))
            text, outside, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["page_id", "url", "host"]).columns, pa.array(text, pa.string()), pa.array(outside, pa.string()),
                 pa.array(kept, pa.list_(pa.bool_()))], ["page_id", "url", "host", "text", "around", "open"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(run, f"page_id {kind}, url string, host string, text string, around string, open array<boolean>")


def on_many_pages(codes: np.ndarray, start: np.ndarray, votes: np.ndarray, need: np.ndarray, window: int) -> np.ndarray:
    """Mark the windows that enough pages share: equal ones are neighbours in the suffix array."""
    place = np.full(len(codes), -1)
    place[start] = np.arange(len(start))
    order = sorted_suffixes(codes, window)
    order = order[place[order] >= 0]
    differ = np.zeros(len(order), bool)
    differ[:1] = True
    for j in range(window):
        differ[1:] |= codes[order[1:] + j] != codes[order[:-1] + j]
    first = np.flatnonzero(differ)
    order = place[order]
    many = np.add.reduceat(votes[order], first) >= need[order[first]]
    # Below every page's id, the mark removes the window from all pages.
    limits = np.iinfo(np.int64)
    out = np.empty(len(start), np.int64)
    out[order] = np.repeat(np.where(many, limits.min, limits.max), np.diff(np.append(first, len(order))))
    return out


def _with_votes(streams: DataFrame) -> DataFrame:
    """Add votes, the different pages that a text stands for, and need, the votes that make a run boilerplate.

    The text around articles has a vote for each distinct article. Of near copies without an article, one has a vote.
    """
    plain = streams.where("articles = 0")
    votes = F.col("articles")
    if not plain.isEmpty():
        unmarked = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: F.get("open", i)), "\n")
        alike = near_duplicates(plain.select("doc_id", unmarked.alias("text")), COPY_WORDS, COPY_PERCENT)
        one = plain.select("doc_id", "salt").join(alike, "doc_id").groupBy("salt", "component_id").agg(F.min("doc_id").alias("doc_id"))
        streams = streams.join(one.select("doc_id", F.lit(1).alias("one")), "doc_id", "left")
        votes += F.coalesce("one", F.lit(0))
    streams = streams.select("doc_id", "text", "salt", votes.cast("long").alias("votes"))
    need = F.greatest(F.lit(MIN_PAGES), F.ceil(F.sum("votes") * MIN_SHARE)).cast("long")
    return materialize(streams.join(streams.groupBy("salt").agg(need.alias("need")), "salt"))


def main_text(pages: DataFrame, min_run: int = MIN_RUN, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Blocks are joined by line breaks. Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. Null and empty pages, and pages without such text, have an empty
    text. A run is boilerplate if ``MIN_PAGES`` different pages of its host and ``MIN_SHARE`` of them have it; near
    copies without an article element count as one page. Pages without a valid address form one host. Repeated
    rows repeat their result; other columns are ignored.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    pages = pages.withColumn("host", F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")))
    parsed = _parsed(pages).withColumn("stream", F.xxhash64("host", "around", F.col("text").isNull()))
    article = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    streams = parsed.where("around != ''").groupBy("stream").agg(
        F.first("around").alias("around"), F.first("host").alias("host"), F.first("open").alias("open"), F.count_distinct(article).alias("articles"))
    streams = materialize(streams.select(F.col("stream").alias("doc_id"), F.col("around").alias("text"), F.xxhash64("host").alias("salt"), "open", "articles"))
    covered = covered_windows(_with_votes(streams), min_run, on_many_pages)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts = []
            for text, around, kept, starts, windows in zip(*(batch.column(c) for c in ("text", "around", "open", "starts", "windows"))):
                if text.is_valid:
                    texts.append(text.as_py())
                    continue
                lines = [line.split(" ") for line in around.as_py().split("\n")]
                gone = removed_words(sum(map(len, lines)), starts, windows, min_run)
                blocks, at = [], 0
                for line, is_open in zip(lines, kept.as_py()):
                    words = [w for w, g in zip(line, gone[at : at + len(line)]) if not g]
                    at += len(line)
                    if is_open and words:
                        blocks.append(" ".join(words))
                texts.append("\n".join(blocks))
            yield pa.RecordBatch.from_arrays([*batch.select(["page_id", "url"]).columns, pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # Only pages without an article take part in the join; others get keys of their own.
    key = F.when(F.col("text").isNull(), F.col("stream")).otherwise(F.xxhash64("page_id", "url"))
    rows = parsed.select("page_id", "url", "text", F.when(F.col("text").isNull(), F.col("around")).alias("around"), "open", key.alias("doc_id"))
    kind = pages.schema["page_id"].dataType.simpleString()
    out = rows.join(covered, "doc_id", "left").mapInArrow(strip, f"page_id {kind}, url string, text string")
    return out.withColumn("n_chars", F.length("text").cast("long"))
