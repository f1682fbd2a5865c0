"""Approximate and fitted training analytics against exact brute-force answers."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tests.conftest import data_root
from wattweek.functions.weeks import week_start
from wattweek.operators.enrich import enrich
from wattweek.plans import jobs, reports, tables, training


@pytest.mark.parametrize(
    "job, column",
    [("weekly_power_quantiles_approx", "watts"), ("weekly_hr_quantiles_approx", "heartrate")],
)
def test_weekly_quantiles_are_within_rank_tolerance(spark, job, column):
    root = os.path.join(data_root(), "sf0.01")
    got = {r.week_start: r for r in getattr(jobs, job)(spark, root).collect()}
    acts = tables.activities(spark, root)
    rows = enrich(tables.samples(spark, root), acts, reports.newest_start(acts), 12)
    exact = rows.where(F.col(column).isNotNull()).select(
        week_start("ts").alias("week_start"), column
    ).toPandas()
    assert set(got) == set(exact["week_start"])
    for week, grp in exact.groupby("week_start"):
        values = np.sort(grp[column].to_numpy())
        n = len(values)
        row = got[week]
        assert row.n == n
        previous = None
        for q, name in ((0.10, "p10"), (0.25, "p25"), (0.50, "p50"), (0.75, "p75"), (0.90, "p90")):
            v = row[name]
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert lo <= hi, "the quantile must be one of the readings"
            target, slack = q * n, 0.01 * n + 1
            assert lo - slack <= target <= hi + slack
            assert previous is None or v >= previous
            previous = v


def test_active_athletes_within_five_percent(spark):
    root = os.path.join(data_root(), "sf0.1")
    acts = tables.activities(spark, root)
    got = {r.week_start: r.athletes for r in training.weekly_active_athletes_approx(acts).collect()}
    exact = acts.groupBy(week_start("start_date").alias("w")).agg(
        F.count_distinct("athlete.id").alias("n")
    )
    for r in exact.collect():
        assert abs(got[r.w] - r.n) <= max(0.05 * r.n, 0.5)


def test_power_hr_curve_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    hr = rng.integers(100, 180, 50)
    temp = rng.integers(5, 30, 50)
    watts = (2 * hr - 3 * temp + rng.integers(-5, 5, 50)).clip(1)
    rows = [(2, int(t), int(w), int(h)) for t, (w, h) in enumerate(zip(watts, hr))]
    s = fixtures.samples(spark, rows).withColumn(
        "temp", F.element_at(F.array(*[F.lit(int(x)) for x in temp]), F.col("time").cast("int") + 1)
    )
    a = fixtures.activities(spark).where("id = 2")
    fit = training.power_hr_curve(s, a).collect()
    assert len(fit) == 1
    x = np.column_stack([np.ones(50), hr, temp])
    beta, *_ = np.linalg.lstsq(x, watts, rcond=None)
    row = fit[0]
    assert row.n == 50
    assert np.allclose([row.intercept, row.hr_coef, row.temp_coef], beta, rtol=1e-9, atol=1e-9)
    assert np.isclose(row.watts_at_ref, beta[0] + beta[1] * 140 + beta[2] * 20)


def test_power_hr_curve_singular_gives_nulls(spark):
    s = fixtures.samples(spark, [(2, t, 100 + t, 150) for t in range(5)]).withColumn("temp", F.lit(20).cast("bigint"))
    a = fixtures.activities(spark).where("id = 2")
    row = training.power_hr_curve(s, a).first()
    assert row.n == 5 and row.hr_coef is None and row.watts_at_ref is None


def test_optimal_zone_mix_shares_sum_to_one(spark):
    root = os.path.join(data_root(), "sf0.01")
    out = jobs.optimal_zone_mix(spark, root).toPandas()
    assert sorted(out["zone_index"]) == list(range(9))
    assert abs(out["recommended_share"].sum() - 1) < 1e-9
    assert abs(out["mean_share"].sum() - 1) < 1e-9
    assert isinstance(out, pd.DataFrame)


def test_correlation_lists_every_zone_without_power_data(spark):
    rows = training.zone_mix_energy_correlation(fixtures.samples(spark).limit(0), fixtures.activities(spark), None, None)
    assert sorted((r.zone_index, r.weeks, r.correlation) for r in rows.collect()) == [(z, 0, None) for z in range(9)]


def test_optimal_zone_mix_ranks_each_athletes_own_weeks(spark):
    monday = [dt.datetime(2024, 1, d, 9, tzinfo=dt.timezone.utc) for d in (1, 8)]
    activities = fixtures.activities(
        spark, [(1, monday[0], 100.0, 7, "Ride"), (2, monday[1], 50.0, 7, "Ride"), (3, monday[1], 10.0, 8, "Ride")]
    )
    watts = {1: (150, 150), 2: (500, 500), 3: (150, 500)}
    samples = fixtures.samples(spark, [(i, t, w, None) for i, pair in watts.items() for t, w in enumerate(pair)])
    rows = {r.zone: r for r in training.optimal_zone_mix(samples, activities).collect()}
    assert len(rows) == 9
    assert {(r.top_weeks, r.weeks) for r in rows.values()} == {(2, 3)}
    used = {z: (r.recommended_share, r.mean_share) for z, r in rows.items() if r.mean_share}
    assert used.pop("(138, 188]") == (0.75, 0.5)
    assert list(used.values()) == [(0.25, 0.5)]
