"""Store health checks against brute-force Python versions on small made-up rows."""

import math

from pyspark.sql import functions as F

from tests import fixtures
from wattweek.operators import quality


def brute_gaps(rows, threshold):
    by = {}
    for a, t, *_ in rows:
        if t is not None:
            by.setdefault(a, set()).add(t)
    out = {}
    for a, times in by.items():
        ts = sorted(times)
        gaps = [b - x for x, b in zip(ts, ts[1:])]
        out[a] = (len(ts), sum(g > threshold for g in gaps), max(gaps) if gaps else None)
    return out


def test_recording_gaps_across_days(spark):
    day = 86_400
    rows = [(1, t, 100, 100) for t in [0, 1, 5, day - 1, day + 30, 3 * day + 2, 3 * day + 2]]
    rows += [(2, 0, None, None), (3, 7, 1, 1), (3, 7, 2, 2), (3, 100, 1, 1)]
    got = {
        r.activity_id: (r.distinct_times, r.gaps, r.longest_gap)
        for r in quality.recording_gaps(fixtures.samples(spark, rows), 3).collect()
    }
    assert got == brute_gaps(rows, 3)


def test_duplicate_samples_tells_repeats_from_conflicts(spark):
    rows = [(1, 0, 100, 90), (1, 0, 100, 90), (1, 1, 100, 90), (1, 1, 101, 90), (1, 2, None, None),
            (1, 2, None, None), (1, 3, 5, 5)]
    got = sorted((r.time, r.copies, r.distinct_rows) for r in quality.duplicate_samples(fixtures.samples(spark, rows)).collect())
    assert got == [(0, 2, 1), (1, 2, 2), (2, 2, 1)]


def test_duplicate_samples_nan_equals_nan(spark):
    df = fixtures.samples(spark, [(1, 0, 1, 1), (1, 0, 1, 1)]).withColumn("grade_smooth", F.lit(math.nan))
    got = [(r.copies, r.distinct_rows) for r in quality.duplicate_samples(df).collect()]
    assert got == [(2, 1)]


def test_orphans_and_activities_without_samples(spark):
    s, a = fixtures.samples(spark), fixtures.activities(spark)
    assert [(r.activity_id, r.rows) for r in quality.orphan_samples(s, a).collect()] == [(99, 1)]
    lonely = fixtures.activities(spark).union(
        fixtures.activities(spark).where("id = 1").withColumn("id", F.lit(5).cast("bigint"))
    )
    assert [r.id for r in quality.activities_without_samples(lonely, s).collect()] == [5]


def test_cross_week_activity(spark):
    out = quality.cross_week_activities(fixtures.samples(spark), fixtures.activities(spark)).collect()
    assert sorted((r.id, r.weeks, r.seconds_outside) for r in out) == [(1, 2, 1), (3, 2, 1)]
