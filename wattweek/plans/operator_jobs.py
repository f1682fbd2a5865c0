"""Single operators applied to whole store tables, each a function of ``(spark, root)``.

These expose the building blocks of the reports one at a time: week
truncation, sample timestamps, zone bucketing, the sample-activity join, the
lookback filter, per-key weekly counts, latest week, sorts and label parsing.
Each reads the full tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweek.functions.weeks import (
    lookback_cutoff,
    sample_timestamp,
    seconds_to_hours,
    week_label,
    week_start,
)
from wattweek.functions.zones import HR_BREAKS, POWER_BREAKS, zone_index, zone_lower_bound
from wattweek.operators import bucketed
from wattweek.operators import enrich as enrich_ops
from wattweek.operators import rollups
from wattweek.plans import reports, tables
from wattweek.session import configure


def _load(spark: SparkSession, root: str):
    configure(spark)
    return tables.samples(spark, root), tables.activities(spark, root)


def week_start_of_activities(spark: SparkSession, root: str) -> DataFrame:
    """Every activity with the Monday of its UTC start week."""
    _, a = _load(spark, root)
    return a.select("id", "start_date", week_start("start_date").alias("week_start"))


def sample_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every joined sample with its absolute time."""
    s, a = _load(spark, root)
    joined = enrich_ops.join_samples_activities(s.select("activity_id", "time"), a)
    return joined.select("activity_id", "time", sample_timestamp("start_date", "time").alias("ts"))


def lookback_cutoff_of_store(spark: SparkSession, root: str) -> DataFrame:
    """The 12-week lookback cutoff as of the newest stored start (one row)."""
    configure(spark)
    a = tables.activities(spark, root)
    newest = a.agg(F.max("start_date").alias("as_of"))
    return newest.where(F.col("as_of").isNotNull()).select(
        lookback_cutoff(F.col("as_of"), 12).alias("cutoff"), "as_of"
    )


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Every joined sample with all its columns kept, plus ``ts`` and its ``week_start``."""
    s, a = _load(spark, root)
    joined = enrich_ops.join_samples_activities(s, a)
    ts = sample_timestamp("start_date", "time")
    return joined.select(
        *[F.col(c) for c in s.columns],
        ts.alias("ts"),
        week_start(ts).alias("week_start"),
    )


def zone_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every stored sample's power and heart-rate zone index."""
    s, _ = _load(spark, root)
    return s.select(
        "activity_id",
        "time",
        "watts",
        zone_index("watts", POWER_BREAKS).alias("power_zone_index"),
        "heartrate",
        zone_index("heartrate", HR_BREAKS).alias("hr_zone_index"),
    )


def join_samples_activities(spark: SparkSession, root: str) -> DataFrame:
    """Samples with their activity's start; samples without a record are dropped."""
    s, a = _load(spark, root)
    return enrich_ops.join_samples_activities(s.select("activity_id", "time", "watts"), a)


def lookback_filter(spark: SparkSession, root: str) -> DataFrame:
    """Activities starting in the 12-week lookback."""
    _, a = _load(spark, root)
    as_of = reports.newest_start(a)
    return enrich_ops.lookback_filter(a, as_of, 12).select("id", "start_date")


def drop_null_readings(spark: SparkSession, root: str) -> DataFrame:
    """Enriched samples (all history) that have a power zone."""
    s, a = _load(spark, root)
    rows = enrich_ops.enrich(s, a, None, None).dropna(subset=["ts", "power_zone_index"])
    return rows.select("activity_id", "time", "ts", "power_zone_index")


def weekly_count_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Samples per week and power zone over all history."""
    s, a = _load(spark, root)
    counts = bucketed.weekly_zone_seconds(s, a, series=[bucketed.SERIES_POWER])
    return counts.select("week_start", F.col("zone_index").alias("power_zone_index"), "seconds")


def latest_week(spark: SparkSession, root: str) -> DataFrame:
    """The newest week with a power reading over all history."""
    return rollups.latest_week(weekly_count_by_key(spark, root))


def filter_week(spark: SparkSession, root: str) -> DataFrame:
    """Power-zone rows (12-week lookback) of the newest week."""
    s, a = _load(spark, root)
    as_of = reports.newest_start(a)
    power = reports.weekly_power_zones(s, a, as_of, 12, sort=False)
    return rollups.filter_week(power, power.select(F.max("week_start")).scalar())


def sort_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Joined samples ordered by absolute time."""
    return rollups.sort_by_time(sample_timestamps(spark, root), "ts")


def sort_by_week_zone(spark: SparkSession, root: str) -> DataFrame:
    """Heart-rate zone rows of the 12-week lookback ordered by week and zone."""
    s, a = _load(spark, root)
    as_of = reports.newest_start(a)
    rows = reports.weekly_hr_zones(s, a, as_of, 12, sort=False)
    return rollups.sort_by_week_zone(rows, "hr_zone_index")


def seconds_to_hours_of_zones(spark: SparkSession, root: str) -> DataFrame:
    """All-history zone seconds turned into hours."""
    s, a = _load(spark, root)
    totals = reports.zone_time_totals(s, a)
    return totals.select("series", "zone_index", "seconds", seconds_to_hours("seconds").alias("hours"))


def zone_lower_bounds_from_labels(spark: SparkSession, root: str) -> DataFrame:
    """Lower bounds parsed back from the zone labels of all-history zone totals."""
    s, a = _load(spark, root)
    totals = reports.zone_time_totals(s, a)
    return totals.select("series", "zone_index", "zone", zone_lower_bound("zone").alias("zone_lower"))


def week_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every week with power data, newest first, with its date label."""
    s, a = _load(spark, root)
    weeks = reports.power_weeks_desc(s, a)
    return weeks.select("week_start", week_label("week_start").alias("week_label"), "position")
