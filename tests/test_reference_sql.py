"""Every job with reference SQL returns the same multiset of rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from postwatch.plans import hashtags, posts, reference_sql as R, sentiment
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    return folder, duck_for(folder)


def test_distinct_hashtags_within_stated_error(spark, sf_dir, duck):
    """Estimates per window: within 5% in at least 95% of windows, never beyond 15%, same windows."""
    approx = {r[0]: r[1] for r in hashtags.hashtag_cardinality_approx(spark, sf_dir).collect()}
    exact = {r[0].replace(tzinfo=None): r[1] for r in duck.execute(
        "SELECT timezone('UTC', window_end), distinct_hashtags FROM (" + R.HASHTAG_WINDOW_DISTINCT_SQL + ")").fetchall()}
    assert set(approx) == set(exact) and exact
    errors = [abs(approx[w] - exact[w]) / exact[w] for w in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
