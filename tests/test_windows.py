"""Sliding windows, ranks, zero-filled windows, distinct estimates and arrival batches."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from postwatch.operators import hashtags as H

T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)


def occurrences(spark, rows):
    data = [(i, T0 + timedelta(seconds=s), tag) for i, (s, tag) in enumerate(rows)]
    return spark.createDataFrame(data, "post_id long, created_at timestamp, hashtag string")


def as_table(df):
    return {(int((r.window_end - T0.replace(tzinfo=None)).total_seconds()), r.hashtag): r.counts for r in df.collect()}


EXAMPLE = [(0, "#a"), (9, "#a"), (10, "#b"), (305, "#b"), (615, "#c")]


def test_sliding_counts_example(spark):
    got = as_table(H.sliding_counts(occurrences(spark, EXAMPLE)))
    assert got[(10, "#a")] == 2 and got[(20, "#a")] == 2 and got[(300, "#a")] == 2
    assert (310, "#a") not in got
    assert got[(20, "#b")] == 1 and got[(300, "#b")] == 1 and got[(310, "#b")] == 2 and got[(320, "#b")] == 1
    assert got[(600, "#b")] == 1 and (610, "#b") not in got
    assert got[(620, "#c")] == 1 and got[(910, "#c")] == 1 and (920, "#c") not in got
    # Each occurrence lies in exactly 30 windows.
    assert sum(got.values()) == 30 * len(EXAMPLE)


def test_windows_are_written_out_after_the_last_shuffle(spark):
    # Made-up panes around full hours, some next to each other, some with gaps, and one without a hashtag.
    panes = [(tag, 1_709_510_400 + 10 * at, n) for tag, step in (("#a", 1), ("#b", 7), (None, 31)) for n, at in enumerate(range(300, 800, step), 1)]
    rows = spark.createDataFrame(panes, "hashtag string, s long, n long").select("hashtag", (F.col("s") * 1_000_000).alias("pane_us"), "n")
    for length, slide in ((300, 10), (7200, 10), (10, 10)):
        want = {}
        for tag, start, n in panes:
            for end in range(start + slide, start + length + 1, slide):
                want[end, tag] = want.get((end, tag), 0) + n
        counts = H.windows_from_panes(rows, length, slide)
        found = counts.select(F.unix_seconds("window_end").alias("end"), "hashtag", "counts").collect()
        assert len(found) == len(want) and {(r.end, r.hashtag): r.counts for r in found} == want
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(sequence") < plan.index("Window")


def test_sliding_counts_zeros(spark):
    occ = occurrences(spark, EXAMPLE)
    start = (T0 + timedelta(seconds=300)).strftime("%Y-%m-%d %H:%M:%SZ")
    end = (T0 + timedelta(seconds=620)).strftime("%Y-%m-%d %H:%M:%SZ")
    got = as_table(H.sliding_counts_zeros(occ, start, end))
    assert got[(310, "#a")] == 0 and got[(310, "#b")] == 2 and got[(600, "#b")] == 1
    assert got[(610, "#a")] == 0 and got[(610, "#b")] == 0 and (610, "#c") not in got
    assert got[(620, "#c")] == 1 and got[(620, "#a")] == 0
    assert min(e for e, _ in got) == 310 and max(e for e, _ in got) == 620


def test_rank_breaks_ties_by_name(spark):
    counts = spark.createDataFrame([(T0, "#b", 2), (T0, "#a", 2), (T0, "#B", 2), (T0, "#c", 5)],
                                   "window_end timestamp, hashtag string, counts long")
    got = [(r.hashtag, r.rank) for r in H.rank_hashtags(counts).orderBy("rank").collect()]
    assert got == [("#c", 1), ("#B", 2), ("#a", 3), ("#b", 4)]
    top = H.top_hashtags(counts, k=2).collect()
    assert sorted(r.hashtag for r in top) == ["#B", "#c"]


def test_distinct_estimate_is_close(spark):
    rows = [(s % 600, f"#t{(s * 7) % 997}") for s in range(6000)]
    occ = occurrences(spark, rows)
    approx = {r.window_end: r.distinct_hashtags for r in H.distinct_hashtags_approx(occ).collect()}
    exact = {r.window_end: r.n for r in H.sliding_counts(occ).groupBy("window_end")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[w] - exact[w]) / exact[w] for w in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_batch_counts_fill_empty_batches(spark):
    data = [(T0 + timedelta(seconds=s),) for s in (1, 2, 35, 5, 36.5)]
    got = {(r.batch_start.replace(tzinfo=timezone.utc) - T0).total_seconds(): r.posts
           for r in H.batch_counts(spark.createDataFrame(data, "received_at timestamp")).collect()}
    assert got == {0: 3, 10: 0, 20: 0, 30: 2}


def test_preview_first_ten_per_batch(spark):
    data = [(i, T0 + timedelta(seconds=i * 0.5), f"t{i}") for i in range(30)] + [(99, T0, "dup"), (99, T0, "dup")]
    posts = spark.createDataFrame(data, "post_id long, received_at timestamp, text string")
    rows = H.preview(posts).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_start, []).append((r.rank, r.post_id))
    assert all(len(v) <= 10 for v in by_batch.values())
    first = sorted(by_batch[min(by_batch)])
    assert [p for _, p in first[:4]] == [0, 99, 99, 1]
