"""All-history weekly zone time without joining every sample to its activity.

A sample's week depends on its activity's start, so a plain plan joins every
reading to the activity table. Over all history that table is too large to
broadcast, and the join would shuffle every sample. Instead, samples are
first aggregated per (activity, hour of recording, series, zone), keeping the
group's first and last ``time``; only these groups meet the activity table.
The week function is monotonic in time, so a group whose first and last
sample fall in the same week belongs wholly to that week. The few groups
that span a Monday midnight are recounted from their raw rows, found by a
semi-join on the full group keys. The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweek.functions.weeks import sample_timestamp, week_start
from wattweek.functions.zones import HR_BREAKS, POWER_BREAKS
from wattweek.operators.enrich import with_zones

BUCKET_SECONDS = 3_600

SERIES_POWER = "power"
SERIES_HR = "heartrate"
# Every sample row once, whatever its readings (zone index 0).
SERIES_ROWS = "rows"


def _long_readings(
    samples: DataFrame,
    series: Sequence[str],
    power_breaks: Sequence[float] = POWER_BREAKS,
    hr_breaks: Sequence[float] = HR_BREAKS,
) -> DataFrame:
    """One row per sample and requested series with a zone: ``activity_id, time, bucket, series, zone_index``."""
    zoned = with_zones(
        samples.select("activity_id", "time", "watts", "heartrate"),
        power_breaks,
        hr_breaks,
        labels=False,
    )
    parts = []
    if SERIES_POWER in series:
        parts.append(F.struct(F.lit(SERIES_POWER).alias("series"), F.col("power_zone_index").alias("zone_index")))
    if SERIES_HR in series:
        parts.append(F.struct(F.lit(SERIES_HR).alias("series"), F.col("hr_zone_index").alias("zone_index")))
    if SERIES_ROWS in series:
        parts.append(F.struct(F.lit(SERIES_ROWS).alias("series"), F.lit(0).alias("zone_index")))
    long = zoned.select("activity_id", "time", F.explode(F.array(*parts)).alias("z"))
    return long.select(
        "activity_id",
        "time",
        F.floor(F.col("time") / F.lit(BUCKET_SECONDS)).alias("bucket"),
        "z.series",
        "z.zone_index",
    ).where(F.col("zone_index").isNotNull() & F.col("time").isNotNull())


def weekly_sums(
    rows: DataFrame,
    activities: DataFrame,
    sums: dict[str, Column],
    row_keys: Sequence[str] = (),
    keys: Sequence[str | Column] = (),
    offset: str | None = None,
    per_activity: bool = False,
    period: Callable[..., Column] = week_start,
) -> DataFrame:
    """Sums of ``sums`` per (activity ``keys``, week of ``ts``, ``row_keys``) over all history.

    ``rows`` holds sample-level rows with ``activity_id``, ``time`` and the
    ``row_keys`` columns; ``sums`` maps output names to row-level expressions
    (use ``F.lit(1)`` for a count). ``keys`` are activity columns;
    ``offset`` names an activity column of seconds added to ``ts`` before
    taking the week. Rows without an activity record are dropped;
    ``per_activity`` keeps ``activity_id`` as a key. ``period`` gives the start of an
    instant's period, a week unless stated; it is returned as ``week_start`` all the same.
    """
    extra = list(keys) + ([offset] if offset else [])
    acts = activities.select(F.col("id").alias("activity_id"), "start_date", *extra)
    key_names = [c for c in acts.columns if c not in ("activity_id", "start_date")]
    group_keys = (["activity_id"] if per_activity else []) + [k for k in key_names if k != offset]

    def week_at(time: Column) -> Column:
        return period(sample_timestamp("start_date", time), F.col(offset) if offset else None)

    bucket = F.floor(F.col("time") / F.lit(BUCKET_SECONDS))
    valued = rows.where(F.col("time").isNotNull() & bucket.isNotNull()).select(
        "activity_id",
        "time",
        bucket.alias("bucket"),
        *row_keys,
        *[expr.alias(name) for name, expr in sums.items()],
    )
    groups = valued.groupBy("activity_id", "bucket", *row_keys).agg(
        *[F.sum(name).alias(name) for name in sums],
        F.min("time").alias("tmin"),
        F.max("time").alias("tmax"),
    )
    placed = groups.join(acts, "activity_id").withColumns(
        {"lo": week_at(F.col("tmin")), "hi": week_at(F.col("tmax"))}
    )
    whole = placed.where(F.col("lo") == F.col("hi")).select(
        *group_keys, F.col("lo").alias("week_start"), *row_keys, *sums
    )
    group = ["activity_id", "bucket", *row_keys]
    # That a group is complete, and that a bucket has a number, always holds. Stated, they give this
    # branch the columns and filters of the one above: Spark aggregates the samples once for both.
    complete = F.coalesce(*sums, "tmin").isNotNull()
    split = placed.where((F.col("lo") != F.col("hi")) & complete).select(*group).distinct()
    # Hashing the few split groups lets the samples stream past them; a merge join would sort every sample.
    raw = valued.join(split.hint("shuffle_hash"), group, "left_semi").join(acts, "activity_id")
    exact = raw.groupBy(*group_keys, week_at(F.col("time")).alias("week_start"), *row_keys).agg(
        *[F.sum(name).alias(name) for name in sums]
    )
    return (
        whole.unionByName(exact)
        .groupBy(*group_keys, "week_start", *row_keys)
        .agg(*[F.sum(name).alias(name) for name in sums])
    )


def weekly_zone_seconds(
    samples: DataFrame,
    activities: DataFrame,
    keys: Sequence[str | Column] = (),
    offset: str | None = None,
    series: Sequence[str] = (SERIES_POWER, SERIES_HR),
    per_activity: bool = False,
    power_breaks: Sequence[float] = POWER_BREAKS,
    hr_breaks: Sequence[float] = HR_BREAKS,
    period: Callable[..., Column] = week_start,
) -> DataFrame:
    """Seconds per (activity ``keys``, week of ``ts``, series, zone) over all history."""
    long = _long_readings(samples, series, power_breaks, hr_breaks)
    return weekly_sums(
        long,
        activities,
        {"seconds": F.lit(1).cast("bigint")},
        row_keys=["series", "zone_index"],
        keys=keys,
        offset=offset,
        per_activity=per_activity,
        period=period,
    )
