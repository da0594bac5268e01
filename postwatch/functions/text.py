"""Text, keyword, hashtag, time and coordinate expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are not letters, digits or underscore separates mention pieces.
MENTION_SEPARATOR = r"[^\p{L}\p{N}_]+"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_words(words: Iterable[str]) -> Column:
    """A literal array of upper-cased words; Spark upper-cases it once, at planning time."""
    return F.array(*[F.upper(F.lit(w)) for w in words])


def space_words(text: Column | str) -> Column:
    """Cut text at single U+0020 spaces, dropping trailing empty pieces.

    Other white space stays inside words. An empty text gives one empty piece, a
    text of spaces only gives none and null gives null.
    """
    text = _col(text)
    stripped = F.rtrim(text)
    return (F.when(text.isNull(), F.lit(None))
            .when((text != "") & (stripped == ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ")))


def mention_pieces(text: Column | str) -> Column:
    """Upper-cased text cut at runs of non-word characters (letters, digits, underscore)."""
    return F.split(F.upper(_col(text)), MENTION_SEPARATOR)


def _plain_word(w: str) -> bool:
    return w.isascii() and re.fullmatch(r"[A-Za-z0-9_]+", w) is not None


def mentions_any(text: Column | str, words: Iterable[str]) -> Column:
    """True when some mention piece of text equals an upper-cased watched word; null text is false.

    Plain ASCII words are found with one scan of the upper-cased text by a regex that
    asks for a word between non-word characters, which equals comparing the pieces but
    builds no array. Other words are compared with the pieces themselves.
    """
    words = list(words)
    plain = list(dict.fromkeys(w.upper() for w in words if _plain_word(w)))
    other = [w for w in words if not _plain_word(w)]
    conds = []
    if plain:
        alternation = "|".join(r"\Q" + w + r"\E" for w in plain)
        conds.append(F.upper(_col(text)).rlike(rf"(?<![\p{{L}}\p{{N}}_])(?:{alternation})(?![\p{{L}}\p{{N}}_])"))
    if other:
        conds.append(F.arrays_overlap(mention_pieces(text), upper_words(other)))
    if not conds:
        return F.lit(False)
    cond = conds[0] if len(conds) == 1 else conds[0] | conds[1]
    return F.coalesce(cond, F.lit(False))


def mentioned_words(text: Column | str, words: Iterable[str]) -> Column:
    """The upper-cased watched words among the mention pieces of text, each once; [] for null text."""
    found = F.array_intersect(upper_words(words), mention_pieces(text))
    return F.coalesce(found, F.array().cast("array<string>"))


def normalize_tokens(text: Column | str) -> Column:
    """Space-separated pieces, upper-cased, with every '#' removed; [] for null text."""
    words = F.coalesce(space_words(text), F.array().cast("array<string>"))
    return F.transform(words, lambda w: F.replace(F.upper(w), F.lit("#"), F.lit("")))


def match_keywords(text: Column | str, words: Iterable[str]) -> Column:
    """Upper-cased watched words among the normalized tokens, in watch-list order, each once.

    For non-empty words the tokens can be cut from the text upper-cased once with '#'
    removed: that differs from normalize_tokens only in empty pieces, which never
    equal a non-empty word, and it avoids a per-token lambda.
    """
    words = list(words)
    if all(words):
        text = _col(text)
        tokens = F.split(F.upper(F.translate(text, "#", "")), " ")
        return F.coalesce(F.array_intersect(upper_words(words), tokens), F.array().cast("array<string>"))
    return F.array_intersect(upper_words(words), normalize_tokens(text))


def keyword_string(keywords: Column) -> Column:
    """Matched words joined by ', '; '' when there are none."""
    return F.array_join(keywords, ", ")


def is_hashtag(word: Column | str) -> Column:
    return _col(word).startswith("#")


def utf16_length(s: Column | str) -> Column:
    """String length in UTF-16 code units, so a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ts (time-zone free)."""
    us = epoch_micros(ts)
    step = seconds * _MICROS_PER_SECOND
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def iso_timestamp(ts: Column | str) -> Column:
    """ISO-8601 UTC text: yyyy-MM-ddTHH:mm:ss, then .SSS or .SSSSSS only for a non-zero
    fraction, then Z. Built from epoch microseconds, so the session time zone never matters."""
    us = epoch_micros(ts)
    day = F.floor(us / F.lit(_MICROS_PER_DAY))
    of_day = us - day * F.lit(_MICROS_PER_DAY)
    secs = F.floor(of_day / F.lit(_MICROS_PER_SECOND))
    frac = of_day - secs * F.lit(_MICROS_PER_SECOND)

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(secs / 3600)), two(F.floor(secs / 60) % 60), two(secs % 60))
    fraction = (F.when(frac == 0, F.lit(""))
                .when(frac % 1000 == 0, F.concat(F.lit("."), F.lpad((frac / 1000).cast("bigint").cast("string"), 3, "0")))
                .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))))
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    return F.when(us.isNotNull(), F.concat(date, F.lit("T"), clock, fraction, F.lit("Z")))


def geo_string(geo: Column | str) -> Column:
    """'latitude,longitude' with each double in its shortest round-trip form; null without both."""
    geo = _col(geo)
    lat, lon = geo.getField("latitude"), geo.getField("longitude")
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.concat(lat.cast("string"), F.lit(","), lon.cast("string")))


def entity_hashtags(entities: Column | str) -> Column:
    """The service's hashtag texts in order, as given; [] when the list is null."""
    return F.coalesce(F.transform(_col(entities), lambda e: e.getField("text")),
                      F.array().cast("array<string>"))
