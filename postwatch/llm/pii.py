"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a built-in SQL expression. Offsets are in code points, with exclusive ends.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
MIN_SCORE = 0.5
# Matches whose offsets are summed at a time.
MATCH_BLOCK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    figures = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c: c.cast("int"))
    doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number (country, check digits, number, no blanks) passes the mod-97 checksum."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        value = F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return F.when(value < 10, rest * 10 + value).otherwise(rest * 100 + value) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a literal or pattern every match contains, tested first; ``valid`` confirms a match;
    a span counts when ``score``, raised where ``context`` matches close by, reaches ``MIN_SCORE``.
    """

    name: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""


_PART = r"0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# A match begins where its first run of characters begins, or where the last match ended (\G): looking
# only there finds the same matches as trying every character, without rescanning long runs.
BASE_KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{_PART}(\.{_PART}){{3}}$")),
    Kind("card", "[0-9][ -]?[0-9]", r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
         lambda m: F.length(_digits(m)).between(12, 19) & luhn_valid(_digits(m))),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
)

# Countries by the length of their account numbers (IBAN), without blanks.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers of each country's length, so that a match takes in no word or number that follows."""
    kinds = []
    for length, countries in ACCOUNT_LENGTHS.items():
        fours, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        kinds.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}{last}")
    return f"(?<![A-Za-z0-9])(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


MORE_KINDS = (
    Kind("iban", "[A-Z]{2}[0-9]{2}", _account_pattern(), lambda m: mod97_valid(F.replace(m, F.lit(" "), F.lit("")))),
    Kind("ssn", "[0-9]-[0-9]", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), score=0.3, context=r"\b(ssn|social security|tax id|taxpayer)\b"),
)


def _score(kind: Kind, text: Column, start: Column, end: Column) -> Column:
    if not kind.context:
        return F.lit(kind.score)
    first = F.greatest(start - CONTEXT_CHARS, F.lit(0))
    near = F.lower(F.substr(text, first + 1, end + CONTEXT_CHARS - first))
    return F.lit(kind.score) + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once, however often and in whatever lambda it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(pairs: Column) -> Column:
    """The start, end and match of (match, gap before it) pairs.

    Lists grow by copying, so matches are summed in blocks first, and then each block from where it begins.
    """
    length = lambda item: item["gap"] + F.length(item["match"])

    def add(state: Column, item: Column) -> Column:
        start, end = state["at"] + item["gap"], state["at"] + length(item)
        span = F.struct(start.alias("start"), end.alias("end"), item["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    empty = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,match:string>>")

    def from_blocks(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda at, item: at + length(item)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda at, size: F.concat(at, F.array(F.element_at(at, -1) + size)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda block, at: F.aggregate(
            block, F.struct(at.alias("at"), empty.alias("found")), add, lambda state: state["found"])))

    def cut(pairs: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(MATCH_BLOCK))
        return F.transform(begins, lambda i: F.slice(pairs, i, F.lit(MATCH_BLOCK)))

    return _once(_once(pairs, cut), from_blocks)


def _spans(kind: Kind, order: int, text: Column) -> Column:
    """The confirmed spans of one kind: array of (start, order, kind, end, score), by start.

    Matches and the pieces between them add up to the text, which gives the offsets.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    good = F.filter(_placed(pairs), lambda s: kind.valid(s["match"]) & (_score(kind, text, s["start"], s["end"]) >= MIN_SCORE))
    spans = F.transform(good, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"), s["end"].alias("end"),
        _score(kind, text, s["start"], s["end"]).alias("score")))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,order:int,kind:string,end:int,score:double>>")
    return F.when(text.rlike(kind.needs), spans).otherwise(none)


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: doc_id, base (email, ip, card, phone) and spans (those and further kinds).

    Both are arrays of (start, order, kind, end, score) sorted by start, then by kind in listed order; kinds
    may overlap. Null and empty texts have none. Rows are independent: repeated ones repeat their result.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kinds = BASE_KINDS + MORE_KINDS
    found = rows.select("doc_id", *(_spans(k, i, F.col("text")).alias(k.name) for i, k in enumerate(kinds)))
    found = found.select("doc_id", F.array_sort(F.concat(*(k.name for k in BASE_KINDS))).alias("base"),
                         F.concat(*(k.name for k in MORE_KINDS)).alias("more"))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", "more")).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
