"""Repair of the sample store and estimates of missing energy, on made-up records."""

import datetime as dt
import os
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tests.fixtures import UTC, activities, samples
from wattweek.operators import quality_sql
from wattweek.plans import energy_estimates, jobs, repair
from wattweek.sources.store import scan_samples

MONDAY = dt.datetime(2024, 1, 1, tzinfo=UTC)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_matches_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same(jobs.repair_sample_store(spark, root), duck(root), quality_sql.REPAIR_SAMPLE_STORE_SQL)


def test_repair_keeps_one_row_a_second(spark, scratch_dir):
    acts = activities(spark, [(i, MONDAY, 1.0, 7, "Ride") for i in (1, 2, 3)])
    rows = [(1, 0, 100, 90)] * 3 + [(1, 1, None, 90), (1, 1, 150, 80), (1, 1, 150, 80), (1, 1, 120, 99)]
    rows += [(2, 0, None, None)] * 2 + [(2, 90_000, 5, 5)] + [(9, 0, 100, 90)] * 2 + [(None, 0, 7, 7)]
    store = samples(spark, rows)
    got = repair.repair_sample_store(spark, store, acts, f"{scratch_dir}/repaired").collect()
    assert {tuple(r) for r in got} == {
        (1, 7, 0, 3, 2, 2, 250), (2, 3, 0, 1, 0, 2, 5), (9, 2, 2, 0, 0, 0, None), (None, 1, 1, 0, 0, 0, None),
    }

    kept = scan_samples(spark, f"{scratch_dir}/repaired/outcome=kept")
    columns = ["activity_id", "time", "watts", "heartrate"]
    stays = {(1, 0, 100, 90), (1, 1, 150, 80), (2, 0, None, None), (2, 90_000, 5, 5)}
    assert sorted(map(repr, kept.select(columns).collect())) == sorted(map(repr, samples(spark, list(stays)).select(columns).collect()))
    removed = Counter()
    for row in spark.read.schema(repair.SORTED_OUT).parquet(f"{scratch_dir}/repaired").collect():
        removed[tuple(row[c] for c in columns)] += row.copies
    assert removed == Counter(rows)

    again = repair.repair_sample_store(spark, kept, acts, f"{scratch_dir}/again").collect()
    assert all(r.rows_before == r.rows_after for r in again) and len(again) == 2


def test_repair_of_an_empty_store(spark, scratch_dir):
    none = samples(spark).where("false")
    assert repair.repair_sample_store(spark, none, activities(spark), f"{scratch_dir}/repaired").count() == 0


def timed(spark, rows):
    """Activities of (id, athlete, sport, energy, moving time)."""
    acts = activities(spark, [(i, MONDAY + dt.timedelta(days=i), kj, who, sport) for i, who, sport, kj, _ in rows])
    seconds = spark.createDataFrame([(r[0], r[4]) for r in rows], "id bigint, s bigint")
    return acts.join(seconds, "id").withColumn("moving_time", F.col("s")).drop("s")


def test_estimates_equal_medians_of_the_others(spark):
    random.seed(4)
    rows = []
    for i in range(120):
        who, sport = random.choice([(1, "Ride"), (1, "Ride"), (1, "Run"), (2, "Ride"), (3, "Swim")])
        seconds = random.choice([0, 600, 3600, 7200])
        kj = random.choice([None, 0.0, 1e6, *[seconds * who * random.uniform(0.1, 0.3) for _ in range(7)]])
        rows.append((i, who, sport, kj, seconds))
    got = {r.id: r for r in energy_estimates.fill_missing_energy(timed(spark, rows), 20).collect()}
    assert len(got) == len(rows)
    for i, who, sport, kj, seconds in rows:
        others = [r for r in rows if r[0] != i and r[3] and r[4]]
        same = [r for r in others if r[2] == sport]
        own = [r for r in same if r[1] == who]
        used = next((g for g in (own, same) if len(g) >= 20), others)
        want = statistics.median_low(r[3] / r[4] for r in used) * seconds
        assert got[i].estimate == pytest.approx(want, rel=0.006)
        assert got[i].energy == (got[i].estimate if kj is None else kj)


def test_an_activity_does_not_teach_itself(spark):
    rows = [(i, 1, "Ride", 500.0 + 10 * i, 3600) for i in range(12)]
    before = {r.id: r.estimate for r in energy_estimates.fill_missing_energy(timed(spark, rows), 3).collect()}
    for kj in (None, 1.0, 9e9, float("nan")):
        changed = [(5, 1, "Ride", kj, 3600) if r[0] == 5 else r for r in rows]
        after = {r.id: r.estimate for r in energy_estimates.fill_missing_energy(timed(spark, changed), 3).collect()}
        assert after[5] == before[5]


def test_nothing_to_learn_from(spark):
    one = energy_estimates.fill_missing_energy(timed(spark, [(1, 1, "Ride", 500.0, 3600), (2, 1, "Run", None, 60)]))
    got = {r.id: r.estimate for r in one.collect()}
    assert got[1] is None and got[2] == pytest.approx(500 / 60, rel=0.006)


def test_estimates_are_as_good_as_one_rate_for_all(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.1")
    got = jobs.fill_missing_energy(spark, root, f"{scratch_dir}/weekly").toPandas()
    acts = spark.read.parquet(f"{root}/activities.parquet").select("id", "moving_time").toPandas()
    known = got.merge(acts, on="id").query("kilojoules > 0 and moving_time > 0")
    plain = known.moving_time * (known.kilojoules / known.moving_time).median()
    ours, theirs = (((guess - known.kilojoules).abs() / known.kilojoules).median() for guess in (known.estimate, plain))
    assert ours <= 1.25 * theirs
    weekly = spark.read.parquet(f"{scratch_dir}/weekly").toPandas()
    assert weekly.recorded.sum() == pytest.approx(got.kilojoules.sum())
    assert weekly.energy.sum() == pytest.approx(got.energy.sum())
