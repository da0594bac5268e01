"""Vector compression against a plain version of the same rounds, and its parts."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from postwatch.llm import jobs, vector_codes as V


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks, one vector part at a time, with Python's whole numbers."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    split = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in kept]
    books = [[v[p] for v in split[:entries]] for p in range(parts)]

    def nearest(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for v in split:
                groups[nearest(p, v[p])[1]].append(v[p])
            for k, members in groups.items():
                books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [nearest(p, v[p]) for p in range(parts)] for (i, _), v in zip(kept, split)}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_the_plain_rounds(spark, tmp_path):
    rnd = random.Random(5)
    centres = [[rnd.gauss(0, 0.2) for _ in range(16)] for _ in range(9)]
    rows = [(i, [c + rnd.gauss(0, 0.03) for c in rnd.choice(centres)], rnd.choice([1, 1, 1, 2, None])) for i in range(700)]
    rows += [(700 + i, rows[3][1], 1) for i in range(40)]
    rows += [(0 - i, [0.0] * 16, 7) for i in range(1, 4)]
    rows += [(900, None, 1), (901, [float("nan")] * 16, 1), (902, [None] + [0.1] * 15, 1), (903, [float("inf")] * 16, 2)]
    rnd.shuffle(rows)
    # A column of another name that the operation uses itself.
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    frame.repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r for r in jobs.compressed_vectors(spark, str(tmp_path)).collect()}
    want, books = plain_codes([(i, v) for i, v, _ in rows])
    assert {i: (r.code, r.error) for i, r in got.items()} == want
    totals = defaultdict(int)
    for i, _, label in rows:
        totals[label] += want[i][1] if i in want else 0
    assert all(got[i].label_error == totals[label] for i, _, label in rows if i in want)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got.values()} == {digest}


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    codes, books = V.compress(spark.createDataFrame([], schema))
    assert codes.count() == 0 and all(len(b) == 0 for b in books)
    # Vectors of different lengths, a repeated row, a null id, and components far beyond 64 bits.
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [1.0] * 9, 1), (None, [], 1), (3, [1e300, -1e300], None)]
    codes, books = V.compress(spark.createDataFrame(rows, schema))
    found = codes.collect()
    assert len(found) == 5 and all(b.shape == (5, 2) for b in books)
    assert all(r.error == 0 for r in found)
    with pytest.raises(ValueError):
        V.compress(spark.createDataFrame(rows, schema), entries=300)


def test_restored_vectors_are_near(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(0, 1, (4, 16))
    rows = [(i, (centres[i % 4] + rnd.normal(0, 0.01, 16)).tolist(), 0) for i in range(200)]
    codes, books = V.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    again = {r.id: r.vector for r in V.restore(codes, books).collect()}
    assert max(np.abs(np.array(again[i]) - v).max() for i, v, _ in rows) < 0.1


def test_hilbert_curve_visits_neighbours():
    side = np.arange(8)
    for dimensions in (2, 3):
        cells = np.stack(np.meshgrid(*[side] * dimensions), -1).reshape(-1, dimensions)
        keys = V.hilbert_keys(cells, 3)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
