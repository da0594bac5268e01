"""The learned sentence classifier: quality on its training rows, save and load, and roll-up wiring."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from postwatch.config import work_path
from postwatch.operators import model as M
from postwatch.operators.sentiment import JoinLexiconClassifier, LexiconClassifier, with_post_scores
from postwatch.plans import model as plans
from postwatch.sources.tables import read_table


def test_fit_save_load_and_score(spark, sf_dir):
    labels = read_table(spark, sf_dir, "sentence_labels")
    fitted = M.fit(labels)
    path = work_path(spark, "model")
    fitted.write().save(path)
    loaded = PipelineModel.load(path)
    rows = M.training_rows(labels)
    a = M.predict(fitted, rows).select("label_id", "class", "predicted")
    b = M.predict(loaded, rows).select("label_id", "predicted")
    joined = a.join(b.withColumnRenamed("predicted", "again"), "label_id")
    stats = joined.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("predicted") == F.col("again")).cast("int")).alias("same"),
                       F.sum((F.col("predicted") == F.col("class")).cast("int")).alias("hits"),
                       F.min("predicted").alias("lo"), F.max("predicted").alias("hi")).first()
    majority = rows.groupBy("class").count().agg(F.max("count")).first()[0]
    assert stats.same == stats.n and stats.lo >= 0 and stats.hi <= 4
    assert stats.hits >= stats.n / 2 and stats.hits > majority

    posts = spark.createDataFrame([(1, "I love it. Bad day!"), (2, None), (3, "")], "post_id long, text string")
    scored = {r.post_id: r for r in with_post_scores(posts, M.ModelClassifier(loaded)).collect()}
    assert scored[2].sentences == 0 and scored[2].sentiment == "NOT_UNDERSTOOD" and scored[3].main == -1
    assert scored[1].sentences == 2 and 0 <= scored[1].main <= 4


def test_model_classes_every_sentence(spark, sf_dir):
    from postwatch.operators.sentiment import classified_sentences, exploded_sentences
    from postwatch.plans.common import posts
    fitted = M.fit(read_table(spark, sf_dir, "sentence_labels"))
    rows = posts(spark, sf_dir).select("post_id", "text")
    got = classified_sentences(rows, M.ModelClassifier(fitted), keep=["post_id"])
    want = exploded_sentences(rows, keep=["post_id"])
    assert got.count() == want.count()
    assert got.where("class IS NULL OR class < 0 OR class > 4").count() == 0


def test_model_outlives_its_session_and_is_loaded_unchanged(spark, small_dir, monkeypatch):
    path = work_path(spark, "named-model")
    plans.train_sentiment_model(spark, small_dir, path).count()
    monkeypatch.setattr(M, "fit", None)  # loading must not fit again
    got = plans.classify_model(spark.newSession(), small_dir, path)
    assert got.where("class is null or class not between 0 and 4").count() == 0 and got.count() > 0


def test_scoring_looks_up_only_the_words_of_a_sentence(spark, monkeypatch):
    texts = [("Great!", 4), ("late now", 1), ("so so", 2), ("bad bad day", 0)]
    model = M.fit(spark.createDataFrame([(i, *t) for i, t in enumerate(texts * 9)], "label_id long, sentence string, class int"), max_iter=5)
    sentences = spark.createDataFrame([("great day",), ("",), ("123",), ("bad now so late",), ("unknown words",)], "sentence string")
    want = [(r.sentence, int(r._prediction)) for r in model.transform(sentences).collect()]
    # MLlib's own scoring walks through all coefficients for each row.
    monkeypatch.setattr(LogisticRegressionModel, "_transform", None)
    assert [tuple(r) for r in M.predict(model, sentences).collect()] == want


def test_sentences_travel_without_their_posts_columns(spark):
    seen = []

    class Fixed:
        is_expression = False

        def classify_rows(self, rows):
            seen.extend(rows.columns)
            return rows.withColumn("class", F.length("sentence") % 5)

    posts = spark.createDataFrame([(1, "One. Three!"), (2, None), (3, " ")], "post_id long, text string")
    found = {r.post_id: (r.sentences, r.main, r.sentiment) for r in with_post_scores(posts, Fixed()).collect()}
    assert found == {1: (2, 1, "NEUTRAL"), 2: (0, -1, "NOT_UNDERSTOOD"), 3: (0, -1, "NOT_UNDERSTOOD")}
    assert "text" not in seen and "post_id" not in seen


def test_evaluation_never_sees_held_out_classes(spark, sf_dir):
    labels = read_table(spark, sf_dir, "sentence_labels").limit(1500)
    out = M.held_out(F.col("sentence"))
    changed = labels.withColumn("class", F.when(out, 4 - F.col("class")).otherwise(F.col("class")))
    lexicon = LexiconClassifier({"love": 2, "bad": -1})
    first, second = (M.evaluate(rows, lexicon, max_iter=10) for rows in (labels, changed))
    answers = {r.label_id: r for r in first.collect()}
    assert {i: r.predicted for i, r in answers.items()} == {r.label_id: r.predicted for r in second.collect()}
    rows = labels.where("class is not null and sentence != ''").collect()
    kept = [r for r in rows if zlib.crc32(r.sentence.encode()) % 5 == 0]
    assert set(answers) == {r.label_id for r in kept}
    common = Counter(r["class"] for r in rows if zlib.crc32(r.sentence.encode()) % 5).most_common(1)[0][0]
    assert sum(r.predicted == r["class"] for r in answers.values()) > sum(r["class"] == common for r in kept)
    report = M.right_answers(first).collect()
    assert report[0]["class"] is None and report[0].sentences == len(kept) == sum(r.sentences for r in report[1:])
    joined = JoinLexiconClassifier(spark.createDataFrame([("love", 2), ("bad", -1)], "word string, weight int"))
    assert {r.label_id: r.lexicon_class for r in M.evaluate(labels, joined, max_iter=1).collect()} == {i: r.lexicon_class for i, r in answers.items()}
