"""Fingerprints: what stays equal, how likeness follows edits, and the lexicon's band."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from postwatch.llm import fingerprints as P
from postwatch.llm.words import word_hashes


def _texts(n, words, seed=1):
    rnd = random.Random(seed)
    return [" ".join(f"w{rnd.randrange(5000)}" for _ in range(words)) for _ in range(n)]


def test_lexicon_holds_the_terms_in_the_band(spark, monkeypatch):
    rnd = random.Random(6)
    texts = [" ".join(f"T{int(rnd.paretovariate(0.6))}" for _ in range(30)) for _ in range(300)] + [None, "", " \n"]
    counts = Counter(w for t in texts for w in set((t or "").lower().split()))
    monkeypatch.setattr(P, "LEAST_SHARE", 0.001)
    least = sum(counts.values()) * 0.001
    want = {w for w, n in counts.items() if least <= n <= len(texts) * 0.1}
    got = P.lexicon(spark.createDataFrame([(t, 1) for t in texts], "text string, n long").repartition(3))
    assert 0 < len(want) < len(counts) and set(got.tolist()) == set(word_hashes([" ".join(want)])[0].tolist())


def test_equal_texts_have_equal_fingerprints_and_edits_lower_the_likeness(spark):
    texts = _texts(60, 400) + ["w1", "W1", None, "", "\t"]
    rows = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        small, large = words[:], words[:]
        small[-len(words) // 20:] = ["new"] * (len(words) // 20)
        large[-len(words) // 2:] = _texts(1, len(words) // 2, seed=i + 9)[0].split()
        rows.append((i, text, " ".join(small), " ".join(large), texts[(i + 1) % 60], "kept"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, small string, large string, other string, code string").repartition(3)
    known = P.lexicon(docs)
    names = {c: f"{c}_code" for c in ("text", "small", "large", "other")}
    near = [P.likeness(F.col("text_code"), F.col(f"{c}_code")).alias(c) for c in ("text", "small", "large", "other")]
    found = P.fingerprint(docs, known, names)
    assert found.columns == ["doc_id", "code", *names.values()]
    got = {r.doc_id: r for r in found.select("doc_id", "text_code", *near).collect()}
    assert all(r.text == 1.0 for r in got.values())
    assert got[60].text_code == got[61].text_code and got[62].text_code == got[63].text_code == got[64].text_code
    means = [np.mean([got[i][c] for i in range(60)]) for c in ("small", "large", "other")]
    assert means[0] > 0.85 and 0.4 < means[1] < 0.8 and means[2] < 0.1


def test_empty_lexicon_and_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    known = P.lexicon(none)
    assert len(known) == 0 and P.fingerprint(none, known).count() == 0
    one = P.fingerprint(spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "x y")], none.schema), known).collect()
    assert one[0].fingerprint == one[1].fingerprint != one[2].fingerprint
