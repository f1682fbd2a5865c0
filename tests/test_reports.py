import datetime as dt

from pyspark.sql import functions as F

from tests import fixtures
from wattweek.functions.zones import zone_lower_bound
from wattweek.operators.enrich import enriched_samples
from wattweek.plans import reports
from wattweek.plans.ingest import high_water_mark

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_weekly_energy_all_history(spark):
    out = reports.weekly_energy(fixtures.activities(spark))
    assert out.collect() == [
        (D(2024, 1, 1), 50.0),
        (D(2024, 1, 8), 120.5),
        (D(2024, 1, 15), None),
    ]


def test_weekly_energy_lookback_starts_on_cutoff(spark):
    out = reports.weekly_energy_lookback(fixtures.activities(spark), fixtures.AS_OF, 1)
    assert rows(out, "week_start", "energy") == [(D(2024, 1, 8), 120.5), (D(2024, 1, 15), None)]


def test_weekly_power_zones_edges_and_sample_week(spark):
    out = reports.weekly_power_zones(
        fixtures.samples(spark), fixtures.activities(spark), fixtures.AS_OF, 1
    )
    assert [(r.week_start, r.power_zone_index, r.seconds) for r in out.collect()] == [
        (D(2024, 1, 8), 1, 2),
        (D(2024, 1, 8), 2, 1),
        (D(2024, 1, 8), 3, 1),
        (D(2024, 1, 8), 8, 1),
    ]
    labels = {r.power_zone_index: r.power_zone for r in out.collect()}
    assert labels[1] == "(-1, 138]" and labels[8] == "(1000, inf]"


def test_weekly_hr_zones_counts_samples_without_power(spark):
    out = reports.weekly_hr_zones(
        fixtures.samples(spark), fixtures.activities(spark), fixtures.AS_OF, 1
    )
    assert [(r.week_start, r.hr_zone_index, r.seconds) for r in out.collect()] == [
        (D(2024, 1, 8), 0, 1),
        (D(2024, 1, 8), 1, 1),
        (D(2024, 1, 8), 2, 2),
        (D(2024, 1, 8), 3, 1),
        (D(2024, 1, 8), 6, 1),
        (D(2024, 1, 15), 2, 1),
        (D(2024, 1, 15), 3, 1),
    ]


def test_latest_week_uses_power_week_for_heart_rate(spark):
    out = reports.latest_week_distributions(
        fixtures.samples(spark), fixtures.activities(spark), fixtures.AS_OF
    )
    got = rows(out, "series", "week_start", "zone_index", "seconds")
    assert {r[1] for r in got} == {D(2024, 1, 8)}
    assert [r for r in got if r[0] == "heartrate"] == [
        ("heartrate", D(2024, 1, 8), 0, 1),
        ("heartrate", D(2024, 1, 8), 1, 1),
        ("heartrate", D(2024, 1, 8), 2, 2),
        ("heartrate", D(2024, 1, 8), 3, 1),
        ("heartrate", D(2024, 1, 8), 6, 1),
    ]
    assert {r.week_label for r in out.collect()} == {"2024-01-08"}


def test_latest_week_is_empty_without_power(spark):
    acts = fixtures.activities(spark)
    no_power = fixtures.samples(spark, [(4, 0, None, 120)])
    out = reports.latest_week_distributions(no_power, acts, fixtures.AS_OF)
    assert out.count() == 0
    assert reports.latest_power_week(no_power, acts, fixtures.AS_OF).count() == 0


def test_enriched_samples_rows_and_order(spark):
    out = enriched_samples(fixtures.samples(spark), fixtures.activities(spark), fixtures.AS_OF, 1)
    got = out.collect()
    assert len(got) == 8
    assert [r.ts for r in got] == sorted(r.ts for r in got)
    nulls = [r for r in got if r.watts is None]
    assert all(r.power_zone_index is None and r.power_zone is None for r in nulls)


def test_high_water_mark_and_default(spark):
    acts = fixtures.activities(spark)
    assert high_water_mark(acts).first().cursor == dt.datetime(2024, 1, 16, 8, 0, 0)
    empty = acts.where(F.lit(False))
    assert high_water_mark(empty).first().cursor == dt.datetime(2024, 1, 1)


def test_weekly_distributions_series(spark):
    out = reports.weekly_distributions(
        fixtures.samples(spark), fixtures.activities(spark), fixtures.AS_OF, 1
    )
    energy = rows(out.where("series = 'energy'"), "week_start", "value")
    assert energy == [(D(2024, 1, 8), 120.5), (D(2024, 1, 15), None)]
    lower = {r.zone_index: r.zone_lower for r in out.where("series = 'power'").collect()}
    assert lower[1] == -1.0 and lower[8] == 1000.0


def test_zone_lower_bound_parses_labels(spark):
    df = spark.createDataFrame([("(-inf, -1]",), ("(138, 188]",)], "z string")
    assert [r[0] for r in df.select(zone_lower_bound("z")).collect()] == [float("-inf"), 138.0]


def test_by_athlete_sums_to_total(spark):
    s, a = fixtures.samples(spark), fixtures.activities(spark)
    by = reports.weekly_power_zones_by_athlete(s, a, fixtures.AS_OF, 1)
    total = reports.weekly_power_zones(s, a, fixtures.AS_OF, 1)
    summed = by.groupBy("week_start", "power_zone_index").agg(F.sum("seconds").alias("s"))
    assert rows(summed, "week_start", "power_zone_index", "s") == rows(
        total, "week_start", "power_zone_index", "seconds"
    )


def test_local_week_moves_late_evening_start(spark):
    acts = fixtures.activities(
        spark, [(1, dt.datetime(2024, 11, 4, 1, 0, tzinfo=dt.timezone.utc), 10.0, 1, "Ride")]
    ).withColumn("utc_offset", F.lit(-8 * 3600.0))
    out = reports.weekly_zones_local_week(fixtures.samples(spark, [(1, 0, 100, 100)]), acts)
    assert {r.week_start for r in out.collect()} == {D(2024, 10, 28)}


def test_time_zone_option_moves_week(spark):
    acts = fixtures.activities(
        spark, [(1, dt.datetime(2024, 11, 4, 1, 0, tzinfo=dt.timezone.utc), 10.0, 1, "Ride")]
    )
    utc = reports.weekly_energy(acts).collect()
    local = reports.weekly_energy(acts, tz="America/Los_Angeles").collect()
    assert [r.week_start for r in utc] == [D(2024, 11, 4)]
    assert [r.week_start for r in local] == [D(2024, 10, 28)]
    zones = reports.weekly_power_zones(
        fixtures.samples(spark, [(1, 0, 100, 100)]), acts, None, None, tz="America/Los_Angeles"
    )
    assert [r.week_start for r in zones.collect()] == [D(2024, 10, 28)]


def test_all_history_keyed_zones_match_lookback_path(spark):
    s, a = fixtures.samples(spark), fixtures.activities(spark)
    wide = reports.weekly_power_zones_by_athlete(s, a, fixtures.AS_OF, 52).collect()
    all_history = reports.weekly_power_zones_by_athlete(s, a, None, None).collect()
    assert sorted(map(tuple, wide)) == sorted(map(tuple, all_history))


def test_week_distributions_for_a_chosen_week(spark):
    out = reports.week_distributions_for_week(
        fixtures.samples(spark), fixtures.activities(spark), "2024-01-15"
    )
    got = sorted(((r.series, r.zone_index, r.value) for r in out.collect()), key=repr)
    # Activity 4 starts that week without energy; activity 3's second sample
    # and activity 4's sample fall in it.
    assert ("energy", None, None) in got
    hr = sorted((z, round(v * 3600)) for s, z, v in got if s == "heartrate")
    assert hr == [(2, 1), (3, 1)]
    assert [g for g in got if g[0] == "power"] == []
