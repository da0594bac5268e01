"""Training the sentence model and scoring posts with it."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from postwatch.config import ensure_checkpoint_dir, materialize
from postwatch.operators import model as M
from postwatch.operators.sentiment import classified_sentences
from postwatch.plans import core
from postwatch.plans.common import lexicon_classifier, posts
from postwatch.plans.sentiment import append_rows, sentiment_table
from postwatch.sources.tables import read_table


def model_path(spark: SparkSession, sf_dir: str) -> str:
    """The default place of the model fitted on ``sf_dir``'s labelled sentences, under the checkpoint folder."""
    digest = hashlib.sha1(sf_dir.rstrip("/").encode()).hexdigest()[:12]
    return ensure_checkpoint_dir(spark).rstrip("/") + f"/postwatch-models/sentence-{digest}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def train_and_save(spark: SparkSession, sf_dir: str, path: str | None = None) -> str:
    """Fit on ``sentence_labels`` and save to ``path``, which later sessions can load; return the path."""
    path = path or model_path(spark, sf_dir)
    M.fit(read_table(spark, sf_dir, "sentence_labels")).write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, sf_dir: str, path: str | None = None) -> PipelineModel:
    """Load the model saved at ``path``. Without a path, use the default place and fit a model if it has none."""
    if path is None:
        path = model_path(spark, sf_dir)
        if not _exists(spark, path):
            train_and_save(spark, sf_dir, path)
    return PipelineModel.load(path)


def train_sentiment_model(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Fit, save, reload, and predict every training sentence with the reloaded model."""
    loaded = PipelineModel.load(train_and_save(spark, sf_dir, path))
    rows = M.training_rows(read_table(spark, sf_dir, "sentence_labels"))
    return M.predict(loaded, rows).select("label_id", "class", "predicted")


def sentence_model_evaluation(spark: SparkSession, sf_dir: str, show: bool = True) -> DataFrame:
    """Predictions of a model and of the lexicon for labelled sentences the model was not fitted on."""
    judged = materialize(M.evaluate(read_table(spark, sf_dir, "sentence_labels"), lexicon_classifier(spark, sf_dir)))
    if show:
        M.right_answers(judged).show()
    return judged


def classify_model(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """The class of every sentence from the model saved at ``path``."""
    classifier = M.ModelClassifier(load_model(spark, sf_dir, path))
    return classified_sentences(posts(spark, sf_dir), classifier, keep=["post_id"])


def keyword_sentiment_model(spark: SparkSession, sf_dir: str, table: str | None = None, path: str | None = None) -> DataFrame:
    """keyword_sentiment with sentence classes from the saved model; returns the table's contents."""
    table = sentiment_table(spark, table, "model")
    classifier = M.ModelClassifier(load_model(spark, sf_dir, path))
    append_rows(core.keyword_sentiment_rows(posts(spark, sf_dir), classifier), table)
    return spark.table(table)
