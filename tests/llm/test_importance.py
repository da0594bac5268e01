"""Importance resampling against a plain version that hashes every feature by itself."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

import pytest

from postwatch.llm import importance as I


def plain_sample(docs, target, percent=25, least=20):
    def words(text):
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)

    def buckets(text):
        w = words(text)
        return [crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    found, wanted = [0] * 10_000, [0] * 10_000
    for rows, counts in ((docs, found), (target, wanted)):
        for _, text in rows:
            for b in buckets(text):
                counts[b] += 1
    s_all, t_all = sum(found), sum(wanted)
    out, eligible = {}, []
    for i, text in docs:
        at = buckets(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((found[b] + 1) * (t_all + 10_000)))) for b in at]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(at), weight, score, None]
        if len(words(text)) >= least:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    common = ["the", "Of", "AND", "it's", "ångström", "naïve", "42", "x_y", "日本"]
    word = lambda: rnd.choice(common) if rnd.random() < 0.7 else "".join(rnd.choices("abcdeé", k=rnd.randint(1, 7)))
    docs = [(i, " ".join(word() for _ in range(rnd.choice([0, 1, 19, 20, 21, 60, 300])))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " \t\n--"), (303, "a"), (304, "the " * 5000), (305, "w" * 5000 + " end\x00of")]
    # One text makes up a third of all rows.
    docs += [(400 + i, docs[7][1] + " tail tail") for i in range(150)]
    return docs, [(i, " ".join(word() for _ in range(40))) for i in range(20)] + [(99, None)]


def test_long_texts_are_read_in_pieces(monkeypatch, texts):
    monkeypatch.setattr(I, "PIECE_BYTES", 50)
    for _, text in texts[0]:
        runs = list(I.word_runs(text))
        assert all(a[-1] == b[0] for a, b in zip(runs, runs[1:]))
        whole = (text or "").encode().translate(I._FOLDED).split()
        assert [w for k, run in enumerate(runs) for w in run[k > 0:]] == whole


def test_ranks_equal_the_plain_version(spark, texts):
    docs, target = texts
    # Columns named like those that the operation makes itself.
    frame = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int").repartition(4)
    got = I.resample(frame, spark.createDataFrame(target, "rank long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_sample(docs, target) and len(got) == len(docs)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert I.resample(none, none).count() == 0
    row = (1, "one two three " * 10)
    got = I.resample(spark.createDataFrame([row, row, (None, row[1]), (None, None)], none.schema), none, percent=100).collect()
    assert sorted(r.rank or 0 for r in got) == [0, 1, 2, 3] and len({r.weight for r in got if r.n_features}) == 1


def test_documents_like_the_target_are_drawn_more_often(spark):
    rnd = random.Random(4)
    kinds = [[f"{k}{i}" for i in range(50)] for k in "ab"]
    docs = [(i, " ".join(rnd.choices(kinds[i % 2], k=50))) for i in range(400)]
    target = [(i, " ".join(rnd.choices(kinds[1], k=50))) for i in range(20)]
    got = I.resample(*(spark.createDataFrame(r, "doc_id long, text string") for r in (docs, target))).where("rank is not null").collect()
    assert len(got) == 100 and sum(r.doc_id % 2 for r in got) > 75
