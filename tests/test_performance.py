"""Training load and performance on made-up recordings, against plain computations."""

import datetime as dt
import math
import os
import random
import re
from collections import defaultdict

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tests.fixtures import UTC, activities, samples
from wattweek.operators import power_curve
from wattweek.plans import jobs, performance, performance_sql

MONDAY = dt.datetime(2024, 1, 1, tzinfo=UTC)
STATEMENTS = {
    "power_duration_curve": performance_sql.POWER_DURATION_CURVE_SQL,
    "performance_zone_mix": performance_sql.PERFORMANCE_ZONE_MIX_SQL,
    "weekly_training_load": performance_sql.WEEKLY_TRAINING_LOAD_SQL,
    "energy_drivers": performance_sql.ENERGY_DRIVERS_SQL,
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name):
    root = os.path.join(data_root(), "sf0.1")
    assert_same(getattr(jobs, name)(spark, root), duck(root), STATEMENTS[name])


def test_best_power_equals_every_window_tried(spark, monkeypatch):
    """Recordings with gaps, repeats, negative and missing power, cut into parts of 50 seconds."""
    monkeypatch.setattr(power_curve, "PART_SECONDS", 50)
    random.seed(2)
    rows = []
    for activity in range(1, 7):
        times = random.sample(range(-20, 400), 150 if activity < 6 else 4)
        rows += [(activity, t, random.choice([None, -5, 0, 120, 250, 900]), 100) for t in times + times[:20]]
    rows += [(8, t, None, 120) for t in range(100)]  # never any power
    power = defaultdict(dict)
    for activity, t, watts, _ in rows:
        power[activity][t] = max(power[activity].get(t, 0), watts or 0)
    want = set()
    for activity, held in power.items():
        first, last = min(held), max(held)
        for d in (1, 7, 60, 130):
            if activity != 8 and last - first + 1 >= d:
                best = max(sum(held.get(t, 0) for t in range(s, s + d)) for s in range(first, last - d + 2))
                want.add((activity, d, best / d))
    got = power_curve.best_power(samples(spark, rows), (1, 7, 60, 130)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("job", [performance.power_duration_curve, performance.performance_zone_mix])
def test_tasks_grow_in_number_with_the_readings(spark, monkeypatch, job):
    """Left to Spark, a few tasks would sort all readings of a large store."""
    monkeypatch.setattr(power_curve, "TASK_ROWS", 50)
    acts = activities(spark, [(i, MONDAY + dt.timedelta(days=i), 1.0, 7, "Ride") for i in range(20)])
    rides = samples(spark, [(i, t, 200, None) for i in range(20) for t in range(100)])
    plan = job(rides, acts)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(activity_id#\d+L?, part#\d+L?, 41\), REPARTITION_BY_NUM", plan)


def test_zone_mix_does_not_sort_samples_for_split_weeks(spark):
    acts = activities(spark, [(1, MONDAY, 1.0, 7, "Ride")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mix = performance.performance_zone_mix(samples(spark, [(1, t, 200, None) for t in range(100)]), acts)
        plan = mix._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("ShuffledHashJoin" in line for line in semi)


def test_curve_takes_the_lowest_activity_on_ties(spark):
    acts = activities(spark, [(i, MONDAY + dt.timedelta(days=i), 1.0, 7, "Ride") for i in (3, 4, 9)])
    rides = samples(spark, [(i, t, 200, None) for i in (3, 4, 9, 99) for t in range(5)])
    got = performance.power_duration_curve(rides, acts).collect()
    assert sorted(map(tuple, got)) == [(7, dt.date(2024, 1, 1), 5, 200.0, 3), (7, dt.date(2024, 1, 8), 5, 200.0, 9)]


def test_zone_mix_before_peak_weeks(spark):
    """Five weeks of 20 minutes each; the hardest one follows an easy and a hard week."""
    watts = [100, 300, 400, 200, 150]
    acts = activities(spark, [(i, MONDAY + dt.timedelta(weeks=i), 1.0, 7, "Ride") for i in range(5)])
    rides = samples(spark, [(i, t, w, None) for i, w in enumerate(watts) for t in range(1200)])
    got = {r.power_zone_index: r for r in performance.performance_zone_mix(rides, acts, 2).collect()}
    assert len(got) == 9 and {(r.weeks, r.peak_watts) for r in got.values()} == {(4, 400.0)}
    assert [got[z].peak_share for z in range(9)] == [0, 0.5, 0, 0, 0, 0.5, 0, 0, 0]  # of weeks 0 and 1
    # Before week 1: 100 W. Before 3: 300 and 400 W. Before 4: 400 and 200 W.
    assert [round(got[z].other_share, 9) for z in (1, 3, 5, 7)] == [round(x / 3, 9) for x in (1, 0.5, 0.5, 1)]


def test_weekly_load(spark):
    got = {(r.athlete_id, str(r.week_start)): r for r in performance.weekly_training_load(samples(spark), activities(spark)).collect()}
    ride = got[7, "2024-01-08"]  # heart rates 0, 106, 107, 211, 140 and 100 after midnight
    assert ride.hr_seconds == 6 and ride.load == pytest.approx((0 + 1 + 2 + 6 + 2 + 1) / 60) and ride.energy == 100.5
    assert got[8, "2024-01-15"].energy is None
    even = performance.weekly_training_load(samples(spark), activities(spark), [1] * 7)
    assert all(r.load == r.hr_seconds / 60 for r in even.collect() if r.hr_seconds)
    with pytest.raises(ValueError):
        performance.weekly_training_load(samples(spark), activities(spark), [1, 2])


def test_fitness_equals_a_loop_over_days(spark):
    """A long break between two recordings, one of which runs past midnight."""
    start = dt.datetime(2024, 1, 1, 23, 59, 0, tzinfo=UTC)
    acts = activities(spark, [(1, start, 1.0, 7, "Run"), (2, start + dt.timedelta(days=400), 1.0, 7, "Run")])
    runs = samples(spark, [(i, t, None, 150) for i in (1, 2) for t in range(180)] + [(1, 5, None, None)])
    got = sorted(performance.fitness_fatigue_daily(runs, acts).collect())
    loads = {0: 60 * 3 / 60, 1: 120 * 3 / 60, 400: 3.0, 401: 6.0}
    fitness = fatigue = 0.0
    assert len(got) == 402
    for day, row in enumerate(got):
        load = loads.get(day, 0.0)
        fitness, fatigue = fitness + (load - fitness) / 42, fatigue + (load - fatigue) / 7
        assert row.day == dt.date(2024, 1, 1) + dt.timedelta(days=day) and row.load == load
        assert (row.fitness, row.fatigue) == (pytest.approx(fitness, abs=6e-5), pytest.approx(fatigue, abs=6e-5))


def test_energy_drivers(spark):
    """Twice as many equal activities double the energy: frequency explains all of it."""
    from pyspark.sql import functions as F

    rows = [(i, MONDAY + dt.timedelta(days=d), 100.0, a, "Ride") for i, (d, a) in enumerate([(0, 7), (7, 7), (8, 7), (0, 8), (7, 8)])]
    acts = activities(spark, rows).withColumn("moving_time", F.lit(3600).cast("bigint"))
    got = {r.athlete_id: r for r in performance.energy_drivers(acts).collect()}
    assert tuple(got[7])[1:] == (2, 150.0, 1.0, 0.0, 0.0)
    assert tuple(got[8])[1:] == (2, 100.0, None, None, None)
    # Harder ones: the intensity's share grows with its logarithm.
    harder = acts.withColumn("kilojoules", F.when(F.col("start_date") > F.lit(MONDAY), 300.0).otherwise(100.0))
    share = math.log(2) / math.log(6)
    row = {r.athlete_id: r for r in performance.energy_drivers(harder).collect()}[7]
    assert (row.frequency_share, row.duration_share, row.intensity_share) == pytest.approx((share, 0, 1 - share), abs=1e-6)
