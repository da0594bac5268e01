"""Sentence classifiers and the per-post sentiment roll-up.

Two kinds of classifier plug into the same roll-up:

* expression classifiers (the lexicon, when its size is bounded) turn each sentence
  into a class with a column expression, so scoring is a narrow, shuffle-free step
  that also runs on a stream;
* DataFrame classifiers (a fitted model, or a lexicon too large to inline) classify an
  exploded (row, pos, sentence) table; the classes are then gathered back per post
  with one shuffle keyed by a row id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.config import materialize
from postwatch.functions import sentiment as S
from postwatch.functions.text import utf16_length
from postwatch.operators.partitioning import spread

# Largest lexicon inlined into the plan as hash sets; larger ones are joined instead.
MAX_INLINE_LEXICON = 200_000

SCORED = "_scored"


class LexiconClassifier:
    """class = clamp(2 + Σ weight(token), 0, 4), a token weighing its lexicon weight.

    Words are grouped by weight, and each group becomes one hash-set membership test
    (Spark plans a literal IN list as INSET), so a token costs a few hash probes.
    """

    is_expression = True

    def __init__(self, weights: dict[str, int]) -> None:
        groups: dict[int, list[str]] = {}
        for word, weight in weights.items():
            if weight:
                groups.setdefault(int(weight), []).append(word)
        self._groups = sorted(groups.items())

    @staticmethod
    def from_table(lexicon: DataFrame, max_entries: int = MAX_INLINE_LEXICON):
        """Build the classifier for a (word, weight) table.

        The table is brought to the driver only after its size is checked; a larger
        one gets the join-based classifier instead.
        """
        rows = lexicon.select("word", "weight").where(F.col("word").isNotNull())
        # One bounded job: at most max_entries + 1 rows ever reach the driver.
        sample = rows.limit(max_entries + 1).collect()
        if len(sample) > max_entries:
            return JoinLexiconClassifier(rows)
        return LexiconClassifier({r["word"]: r["weight"] for r in sample if r["weight"] is not None})

    def token_weight(self, token: Column) -> Column:
        expr = None
        for weight, words in self._groups:
            cond = token.isin(words)
            expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
        return F.lit(0) if expr is None else expr.otherwise(F.lit(0))

    def sentence_class(self, sentence: Column) -> Column:
        tokens = S.sentence_tokens(sentence)
        total = F.aggregate(tokens, F.lit(0), lambda acc, t: acc + self.token_weight(t))
        return S.clamp_class(total)


class JoinLexiconClassifier:
    """The lexicon rule for a lexicon too large to inline: tokens joined to words.

    Classes are computed once per distinct sentence text (a sentence's class depends on
    its text only) and joined back on the text; AQE splits a hot sentence on the big side.
    """

    is_expression = False

    def __init__(self, lexicon: DataFrame) -> None:
        self._lexicon = lexicon.select(F.col("word").alias("_token"), F.col("weight").alias("_weight"))

    def classify_rows(self, rows: DataFrame) -> DataFrame:
        """Add ``class`` to rows holding a ``sentence`` column; other columns are kept."""
        texts = rows.select("sentence").where(F.col("sentence").isNotNull()).distinct()
        tokens = texts.select("sentence", F.explode(S.sentence_tokens("sentence")).alias("_token"))
        sums = (tokens.join(self._lexicon, "_token")
                .groupBy("sentence").agg(F.sum("_weight").alias("_sum")))
        return (rows.join(sums, "sentence", "left")
                .withColumn("class", S.clamp_class(F.col("_sum"))).drop("_sum"))


def _scored_by_expression(text: Column, classifier) -> Column:
    return F.transform(S.sentence_texts(text), lambda s, i: F.struct(
        i.cast("int").alias("pos"),
        utf16_length(s).alias("length"),
        classifier.sentence_class(s).alias("class"),
    ))


def exploded_sentences(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per sentence: kept columns, pos, sentence, length."""
    keep = keep or []
    return (df.select(*keep, F.posexplode(S.sentence_texts(text_col)).alias("pos", "sentence"))
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("length", utf16_length("sentence")))


def with_scored_sentences(df: DataFrame, classifier, text_col: str = "text") -> DataFrame:
    """Add ``_scored``: array<struct<pos, length, class>> of the text's sentences in order."""
    df = spread(df)
    if classifier.is_expression:
        return df.withColumn(SCORED, _scored_by_expression(F.col(text_col), classifier))
    # Sentences travel without their post's columns; their classes are gathered by a row id and joined back to it.
    # The numbered rows are written down first: a task that runs again would number rows that arrive in another
    # order differently.
    keyed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    classified = classifier.classify_rows(exploded_sentences(keyed, text_col, keep=["_row"]))
    entry = F.struct("pos", "length", F.col("class").cast("int").alias("class"))
    scored = classified.groupBy("_row").agg(F.sort_array(F.collect_list(entry)).alias("_found"))
    none = F.array().cast("array<struct<pos:int,length:int,class:int>>")
    return keyed.join(scored, "_row", "left").withColumn(SCORED, F.coalesce("_found", none)).drop("_row", "_found")


def with_post_scores(df: DataFrame, classifier, text_col: str = "text") -> DataFrame:
    """Add sentences, weighted, average, main and sentiment for each row's text.

    The sentence array is a column of its own, so it is computed once per row and each
    roll-up reads it, instead of every roll-up re-deriving it.
    """
    scored = F.col(SCORED)
    return (with_scored_sentences(df, classifier, text_col)
            .withColumn("sentences", F.size(scored).cast("int"))
            .withColumn("weighted", S.weighted_score(scored))
            .withColumn("average", S.average_score(scored))
            .withColumn("main", S.main_class(scored))
            .withColumn("sentiment", S.sentiment_label(F.col("weighted")))
            .drop(SCORED))


def with_sentiment(df: DataFrame, classifier, text_col: str = "text", name: str = "sentiment") -> DataFrame:
    """Add only the sentiment label of each row's text."""
    if classifier.is_expression:
        return (spread(df).withColumn(SCORED, _scored_by_expression(F.col(text_col), classifier))
                .withColumn("_weighted", S.weighted_score(F.col(SCORED)))
                .withColumn(name, S.sentiment_label(F.col("_weighted")))
                .drop(SCORED, "_weighted"))
    extra = [c for c in ("sentences", "weighted", "average", "main") if c not in df.columns]
    labelled = with_post_scores(df, classifier, text_col).drop(*extra)
    return labelled.withColumnRenamed("sentiment", name) if name != "sentiment" else labelled


def classified_sentences(df: DataFrame, classifier, text_col: str = "text",
                         keep: list[str] | None = None) -> DataFrame:
    """One row per sentence with its class: kept columns, pos, length, class."""
    keep = keep or []
    df = spread(df)
    if classifier.is_expression:
        return (df.select(*keep, F.explode(_scored_by_expression(F.col(text_col), classifier)).alias("_s"))
                .select(*keep, "_s.pos", "_s.length", "_s.class"))
    exploded = exploded_sentences(df, text_col, keep=keep)
    return classifier.classify_rows(exploded).select(*keep, "pos", "length", F.col("class").cast("int").alias("class"))
