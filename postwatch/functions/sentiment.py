"""Sentence splitting, tokens, score roll-ups and label buckets as column expressions.

A post's sentences live in one array column, so scoring a post never needs a
shuffle: every step is a per-row expression over that array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postwatch.config import LABELS, NOT_UNDERSTOOD
from postwatch.functions.text import utf16_length

# A sentence ends at '.', '!' or '?' followed by spaces, tabs, CR or LF.
SENTENCE_BOUNDARY = r"(?<=[.!?])[ \t\r\n]+"
SENTENCE_TRIM = " \t\r\n"
# A token is a maximal run of Unicode letters and apostrophes (U+0027).
TOKEN_PATTERN = r"[\p{L}']+"

SENTENCE_STRUCT = "struct<pos:int,sentence:string,length:int>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentence_texts(text: Column | str) -> Column:
    """Ordered sentences of text, trimmed, blanks dropped; [] for null, empty or blank text."""
    pieces = F.split(_col(text), SENTENCE_BOUNDARY)
    trimmed = F.transform(pieces, lambda s: F.trim(s, F.lit(SENTENCE_TRIM)))
    kept = F.filter(trimmed, lambda s: s != "")
    return F.coalesce(kept, F.array().cast("array<string>"))


def sentences(text: Column | str) -> Column:
    """array<struct<pos, sentence, length>>, length in UTF-16 code units."""
    return F.transform(sentence_texts(text), lambda s, i: F.struct(
        i.cast("int").alias("pos"), s.alias("sentence"), utf16_length(s).alias("length")))


def sentence_tokens(sentence: Column | str) -> Column:
    """Lower-cased word tokens: runs of letters and apostrophes, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(sentence)), F.lit(TOKEN_PATTERN), 0)


def clamp_class(score: Column) -> Column:
    """2 plus a summed weight, clamped to the class range 0..4; a null sum counts as 0."""
    return F.least(F.greatest(F.lit(2) + F.coalesce(score, F.lit(0)), F.lit(0)), F.lit(4)).cast("int")


def weighted_score(scored: Column) -> Column:
    """Σ(class × length) / Σ(length) over array<struct<class, length>>; -1.0 with no sentences."""
    num = F.aggregate(scored, F.lit(0).cast("bigint"),
                      lambda acc, s: acc + s.getField("class") * s.getField("length"))
    den = F.aggregate(scored, F.lit(0).cast("bigint"), lambda acc, s: acc + s.getField("length"))
    return F.when(F.size(scored) == 0, F.lit(-1.0)).otherwise(
        F.try_divide(num.cast("double"), den.cast("double")))


def average_score(scored: Column) -> Column:
    """Plain mean of the classes; -1.0 with no sentences."""
    total = F.aggregate(scored, F.lit(0).cast("bigint"), lambda acc, s: acc + s.getField("class"))
    return F.when(F.size(scored) == 0, F.lit(-1.0)).otherwise(total / F.size(scored))


def main_class(scored: Column) -> Column:
    """Class of the longest sentence, the first one winning a tie; -1 with no sentences."""
    start = F.struct(F.lit(-1).alias("length"), F.lit(-1).alias("class"))
    best = F.aggregate(scored, start, lambda acc, s: F.when(
        s.getField("length") > acc.getField("length"),
        F.struct(s.getField("length").alias("length"), s.getField("class").alias("class")),
    ).otherwise(acc))
    return best.getField("class").cast("int")


def sentiment_label(weighted: Column | str) -> Column:
    """Bucket a weighted score: <= 0 and anything outside [0, 5), NaN or null are NOT_UNDERSTOOD;
    then one label per unit step, rounding down."""
    w = _col(weighted)
    expr = F.when(w <= 0, F.lit(NOT_UNDERSTOOD))
    for upper, label in enumerate(LABELS, start=1):
        expr = expr.when(w < upper, F.lit(label))
    return expr.otherwise(F.lit(NOT_UNDERSTOOD))
