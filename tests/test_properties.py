"""Properties: results do not depend on partitioning; zone time adds up to the readings."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import fixtures
from tests.compare import rows_of_spark
from wattweek.plans import reports

readings = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, 4, 99]),
        st.one_of(st.integers(0, 8 * 86_400), st.integers(0, 30)),
        st.one_of(st.none(), st.integers(-5, 1200)),
        st.one_of(st.none(), st.integers(0, 230)),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(readings, st.integers(1, 7))
def test_partitioning_does_not_change_results(spark, rows, parts):
    s = fixtures.samples(spark, rows)
    a = fixtures.activities(spark)
    as_of = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)
    one = reports.weekly_distributions(s.coalesce(1), a.coalesce(1), as_of, 4)
    many = reports.weekly_distributions(s.repartition(parts), a.repartition(parts), as_of, 4)
    assert rows_of_spark(one) == rows_of_spark(many)


@settings(max_examples=8, deadline=None)
@given(readings)
def test_zone_seconds_sum_to_readings(spark, rows):
    s = fixtures.samples(spark, rows)
    a = fixtures.activities(spark)
    totals = {r.series: r.total for r in reports.zone_time_totals(s, a).groupBy("series").agg(F.sum("seconds").alias("total")).collect()}
    known = {1, 2, 3, 4}
    assert totals.get("power", 0) == sum(1 for r in rows if r[0] in known and r[2] is not None)
    assert totals.get("heartrate", 0) == sum(1 for r in rows if r[0] in known and r[3] is not None)


@settings(max_examples=25, deadline=None)
@given(readings, st.sampled_from([None, -8 * 3600.0, 5.5 * 3600.0]))
def test_bucketed_weeks_equal_per_sample_weeks(spark, rows, offset):
    from wattweek.functions.weeks import week_start
    from wattweek.operators import bucketed
    from wattweek.operators.enrich import enrich

    s = fixtures.samples(spark, rows)
    a = fixtures.activities(spark).withColumn("utc_offset", F.lit(offset or 0.0))
    got = bucketed.weekly_zone_seconds(s, a, offset="utc_offset" if offset else None)
    e = enrich(s, a, None, None, extra=["utc_offset"])
    wk = week_start("ts", "utc_offset" if offset else None).alias("week_start")
    want = (
        e.select(wk, F.explode(F.array(
            F.struct(F.lit("power").alias("series"), F.col("power_zone_index").alias("zone_index")),
            F.struct(F.lit("heartrate").alias("series"), F.col("hr_zone_index").alias("zone_index")),
        )).alias("z"))
        .select("week_start", "z.series", "z.zone_index")
        .where(F.col("zone_index").isNotNull())
        .groupBy("week_start", "series", "zone_index")
        .agg(F.count(F.lit(1)).alias("seconds"))
    )
    cols = ["week_start", "series", "zone_index", "seconds"]
    assert rows_of_spark(got.select(*cols)) == rows_of_spark(want.select(*cols))


def test_boundary_group_does_not_recount_other_zones(spark):
    from wattweek.operators import bucketed

    # Activity 3 starts one second before Monday: two readings straddle the
    # boundary in one zone while a third, in another zone, lies after it.
    s = fixtures.samples(spark, [(3, 0, None, 150), (3, 1, None, 150), (3, 2, None, 100)])
    got = bucketed.weekly_zone_seconds(s, fixtures.activities(spark), series=["heartrate"])
    assert sorted((r.week_start.isoformat(), r.zone_index, r.seconds) for r in got.collect()) == [
        ("2024-01-08", 3, 1),
        ("2024-01-15", 1, 1),
        ("2024-01-15", 3, 1),
    ]
