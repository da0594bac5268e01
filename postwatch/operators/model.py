"""A learned sentence classifier (MLlib), pluggable into the same sentiment roll-up.

Features are the lexicon classifier's tokens plus their bigrams, hashed, weighted by
IDF; a multinomial logistic regression predicts the class 0..4. Fitting is distributed
(L-BFGS over the training partitions); predicting is a per-row map, so scoring posts
needs no shuffle beyond gathering each post's sentence classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwatch.functions.sentiment import TOKEN_PATTERN
from postwatch.operators.partitioning import spread

# Hashed feature slots per feature set (words, bigrams); the optimizer keeps ~20 copies of
# slots x classes coefficients on the driver, so this bounds its memory.
NUM_FEATURES = 1 << 15


def training_rows(labels: DataFrame) -> DataFrame:
    """Labelled sentences usable for training: a class and a non-empty sentence."""
    return labels.where(F.col("class").isNotNull() & F.col("sentence").isNotNull() & (F.col("sentence") != ""))


def sentence_classifier_pipeline(reg_param: float = 0.001, max_iter: int = 30) -> Pipeline:
    pattern = TOKEN_PATTERN.replace("'", "''").replace("\\", "\\\\")
    tokens = SQLTransformer(statement=(
        f"SELECT *, regexp_extract_all(lower(sentence), '{pattern}', 0) AS _tokens FROM __THIS__"))
    bigrams = NGram(n=2, inputCol="_tokens", outputCol="_bigrams")
    tf_words = HashingTF(inputCol="_tokens", outputCol="_tf_words", numFeatures=NUM_FEATURES)
    tf_pairs = HashingTF(inputCol="_bigrams", outputCol="_tf_pairs", numFeatures=NUM_FEATURES)
    joined = VectorAssembler(inputCols=["_tf_words", "_tf_pairs"], outputCol="_tf")
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=1)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                            probabilityCol="_probability", rawPredictionCol="_raw",
                            family="multinomial", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[tokens, bigrams, tf_words, tf_pairs, joined, idf, lr])


def fit(labels: DataFrame, **params) -> PipelineModel:
    rows = spread(training_rows(labels)).withColumn("_label", F.col("class").cast("double"))
    return sentence_classifier_pipeline(**params).fit(rows)


def _likeliest_class(model: PipelineModel):
    """A function of sparse features, given as slots and values: the class that the fitted regression finds likeliest.

    MLlib keeps the coefficients sparse and walks through all of them for every row. Here a row looks up only those
    of its own slots.
    """
    regression = model.stages[-1]
    weights = np.ascontiguousarray(regression.coefficientMatrix.toArray().T)
    intercepts = regression.interceptVector.toArray()

    @F.arrow_udf("int")
    def likeliest(slots: pa.Array, values: pa.Array) -> pa.Array:
        sizes = slots.value_lengths().to_numpy(zero_copy_only=False)
        margins = np.tile(intercepts, (len(sizes), 1))
        filled = sizes > 0
        if filled.any():
            parts = weights[slots.flatten().to_numpy()] * values.flatten().to_numpy()[:, None]
            margins[filled] += np.add.reduceat(parts, (np.cumsum(sizes) - sizes)[filled])
        return pa.array(margins.argmax(axis=1), pa.int32())

    return likeliest


def predict(model: PipelineModel, sentences: DataFrame, out: str = "predicted") -> DataFrame:
    """Add ``out``: the model's class for the ``sentence`` column, an int 0..4."""
    featured = PipelineModel(model.stages[:-1]).transform(sentences)
    helper = [c for c in featured.columns if c.startswith("_") and c not in sentences.columns]
    features = F.unwrap_udt("_features")
    # Dense vectors have values only.
    slots = F.coalesce(features["indices"], F.sequence(F.lit(0), F.size(features["values"]) - 1))
    return featured.withColumn(out, _likeliest_class(model)(slots, features["values"])).drop(*helper)


def held_out(sentence: Column) -> Column:
    """Whether a sentence is kept for judging a model: one in five, by its text, so that equal ones stay together."""
    return F.crc32(sentence) % 5 == 0


def evaluate(labels: DataFrame, lexicon, **params) -> DataFrame:
    """Judge a model on labelled sentences it was not fitted on: label_id, class, predicted, lexicon_class.

    ``lexicon`` is the lexicon classifier; it sees each sentence as a whole.
    """
    rows = training_rows(labels).where(F.col("class").between(0, 4))
    model = fit(rows.where(~held_out(F.col("sentence"))), **params)
    judged = predict(model, rows.where(held_out(F.col("sentence"))))
    if lexicon.is_expression:
        judged = judged.withColumn("lexicon_class", lexicon.sentence_class(F.col("sentence")))
    else:
        judged = lexicon.classify_rows(judged.withColumnRenamed("class", "given")).withColumnRenamed("class", "lexicon_class").withColumnRenamed("given", "class")
    return judged.select("label_id", "class", "predicted", "lexicon_class")


def right_answers(judged: DataFrame) -> DataFrame:
    """The share of right answers of both classifiers, per class and, with a null class, overall."""
    share = lambda c: F.avg((F.col(c) == F.col("class")).cast("int"))
    rows = judged.select(F.col("class").alias("of"), "*")
    return rows.rollup("of").agg(F.count(F.lit(1)).alias("sentences"), share("predicted").alias("model"),
                                 share("lexicon_class").alias("lexicon")).withColumnRenamed("of", "class").orderBy("class")


class ModelClassifier:
    """A DataFrame classifier backed by a fitted sentence model."""

    is_expression = False

    def __init__(self, model: PipelineModel) -> None:
        self.model = model

    def classify_rows(self, rows: DataFrame) -> DataFrame:
        """Add ``class`` to rows holding a ``sentence`` column; a per-row map, other columns kept."""
        return predict(self.model, rows, "class")
