"""Weekly energy and time-in-zone reports over the activity and sample stores.

Every report is a function of DataFrames that returns a lazy DataFrame; the
caller decides when to act. ``as_of`` is the report's "now" (a datetime, an
ISO string or a Column such as :func:`latest_start`), and lookbacks count
whole weeks back from the Monday of ``as_of``'s week.

Plans: the activity side is filtered and projected to a few columns before it
meets the samples, the samples are read with only the channels a report
uses, and every rollup is a partial-then-final hash aggregate on a handful of
week and zone keys. No sample reaches the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattweek.functions.weeks import (
    as_date,
    date_to_instant,
    latest_week_caption,
    seconds_to_hours,
    week_label,
    week_start,
)
from wattweek.functions.zones import (
    HR_BREAKS,
    POWER_BREAKS,
    zone_index,
    zone_label,
    zone_lower,
)
from wattweek.operators import bucketed
from wattweek.operators.enrich import athlete_id, enrich, lookback_filter, with_zones
from wattweek.operators.rollups import exact_sum, latest_week, week_of, weekly_sum

SERIES_POWER = "power"
SERIES_HR = "heartrate"
SERIES_ENERGY = "energy"


def latest_start(activities: DataFrame) -> Column:
    """The newest stored activity start, as a scalar subquery usable as ``as_of``."""
    return activities.select(F.max("start_date")).scalar()


def newest_start(activities: DataFrame):
    """The newest stored activity start as a Python value (one aggregate row).

    Falls back to the scalar subquery when the store is empty, so every
    lookback is empty rather than relative to the wall clock.
    """
    micros = activities.agg(F.unix_micros(F.max("start_date"))).first()[0]
    if micros is None:
        return latest_start(activities)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return epoch + _dt.timedelta(microseconds=micros)


# ---------------------------------------------------------------------------
# Energy
# ---------------------------------------------------------------------------


def weekly_energy(activities: DataFrame, sort: bool = True, tz: str | None = None) -> DataFrame:
    """Energy (kJ) per Monday-based UTC week of ``start_date`` over all history.

    The whole activity counts in its start week; weeks with only null energy
    are null, weeks without activities have no row. With ``tz`` (an IANA zone
    name) weeks follow that zone's calendar.
    """
    out = weekly_sum(activities, "start_date", "kilojoules", tz=tz)
    return out.orderBy("week_start") if sort else out


def weekly_energy_lookback(
    activities: DataFrame, as_of=None, weeks: int = 12, sort: bool = True, tz: str | None = None
) -> DataFrame:
    """:func:`weekly_energy` restricted to activities in the lookback."""
    return weekly_energy(lookback_filter(activities, as_of, weeks), sort, tz)


def weekly_energy_by_athlete(activities: DataFrame) -> DataFrame:
    """Energy per athlete and week over all history."""
    return weekly_sum(activities, "start_date", "kilojoules", by=[athlete_id().alias("athlete_id")])


# ---------------------------------------------------------------------------
# Zone time
# ---------------------------------------------------------------------------


def _zone_frame(
    enriched: DataFrame,
    index: str,
    breaks: Sequence[float],
    label: str | None,
    keys: Sequence[str] = (),
    week: Column | None = None,
) -> DataFrame:
    """Seconds and hours per key, week and zone of one metric, in one aggregate."""
    wk = week if week is not None else week_start("ts")
    rolled = (
        enriched.where(F.col(index).isNotNull())
        .groupBy(*keys, wk.alias("week_start"), index)
        .agg(F.count(F.lit(1)).alias("seconds"))
    )
    cols = [*keys, "week_start", index]
    if label:
        cols.append(zone_label(index, breaks).alias(label))
    cols += ["seconds", seconds_to_hours("seconds").alias("hours")]
    return rolled.select(*cols)


def _all_history_zones(
    samples: DataFrame,
    activities: DataFrame,
    series: str,
    index: str,
    breaks: Sequence[float],
    label: str,
) -> DataFrame:
    """One metric's weekly zone time over all history, aggregated before the join."""
    kw = {"power_breaks": breaks} if series == SERIES_POWER else {"hr_breaks": breaks}
    counts = bucketed.weekly_zone_seconds(samples, activities, series=[series], **kw)
    return counts.select(
        "week_start",
        F.col("zone_index").alias(index),
        zone_label("zone_index", breaks).alias(label),
        "seconds",
        seconds_to_hours("seconds").alias("hours"),
    )


def weekly_power_zones(
    samples: DataFrame,
    activities: DataFrame,
    as_of=None,
    weeks: int = 12,
    sort: bool = True,
    breaks: Sequence[float] = POWER_BREAKS,
    tz: str | None = None,
) -> DataFrame:
    """Seconds and hours per week and power zone (a sample counts in its own week).

    With ``tz`` weeks follow that zone's calendar; the lookback stays in UTC.
    ``weeks=None`` covers all history.
    """
    if weeks is None and tz is None:
        out = _all_history_zones(samples, activities, SERIES_POWER, "power_zone_index", breaks, "power_zone")
    else:
        enriched = enrich(samples, activities, as_of, weeks, power_breaks=breaks)
        out = _zone_frame(enriched, "power_zone_index", breaks, "power_zone", week=week_of("ts", tz=tz))
    return out.orderBy("week_start", "power_zone_index") if sort else out


def weekly_hr_zones(
    samples: DataFrame,
    activities: DataFrame,
    as_of=None,
    weeks: int = 12,
    sort: bool = True,
    breaks: Sequence[float] = HR_BREAKS,
    tz: str | None = None,
) -> DataFrame:
    """Seconds and hours per week and heart-rate zone; samples without power count."""
    if weeks is None and tz is None:
        out = _all_history_zones(samples, activities, SERIES_HR, "hr_zone_index", breaks, "hr_zone")
    else:
        enriched = enrich(samples, activities, as_of, weeks, hr_breaks=breaks)
        out = _zone_frame(enriched, "hr_zone_index", breaks, "hr_zone", week=week_of("ts", tz=tz))
    return out.orderBy("week_start", "hr_zone_index") if sort else out


def _keyed_zones(
    samples: DataFrame,
    activities: DataFrame,
    key: Column,
    key_name: str,
    index: str,
    as_of,
    weeks: int | None,
) -> DataFrame:
    if weeks is None:
        series = SERIES_POWER if index == "power_zone_index" else SERIES_HR
        counts = bucketed.weekly_zone_seconds(
            samples, activities, keys=[key.alias(key_name)], series=[series]
        )
        return counts.select(
            key_name,
            "week_start",
            F.col("zone_index").alias(index),
            "seconds",
            seconds_to_hours("seconds").alias("hours"),
        )
    enriched = enrich(samples, activities, as_of, weeks, extra=[key.alias(key_name)])
    return _zone_frame(enriched, index, (), None, keys=[key_name])


def weekly_power_zones_by_athlete(
    samples: DataFrame, activities: DataFrame, as_of=None, weeks: int = 12
) -> DataFrame:
    """Power-zone time per athlete, week and zone; sums over athletes to the weekly total."""
    return _keyed_zones(
        samples, activities, athlete_id(), "athlete_id", "power_zone_index", as_of, weeks
    )


def weekly_hr_zones_by_athlete(
    samples: DataFrame, activities: DataFrame, as_of=None, weeks: int = 12
) -> DataFrame:
    """Heart-rate-zone time per athlete, week and zone."""
    return _keyed_zones(
        samples, activities, athlete_id(), "athlete_id", "hr_zone_index", as_of, weeks
    )


def weekly_power_zones_by_sport(
    samples: DataFrame, activities: DataFrame, as_of=None, weeks: int = 12
) -> DataFrame:
    """Power-zone time per sport type (exact text), week and zone."""
    return _keyed_zones(
        samples, activities, F.col("sport_type"), "sport_type", "power_zone_index", as_of, weeks
    )


def weekly_power_zones_by_trainer(
    samples: DataFrame, activities: DataFrame, as_of=None, weeks: int = 12
) -> DataFrame:
    """Power-zone time per week and zone, split into indoor (trainer) and outdoor riding."""
    return _keyed_zones(
        samples, activities, F.col("trainer"), "trainer", "power_zone_index", as_of, weeks
    )


def _series_counts(
    enriched: DataFrame,
    keys: Sequence[str | Column] = (),
) -> DataFrame:
    """Power and heart-rate zone seconds as ``(series, keys..., zone_index, seconds)``.

    Every sample is unpivoted into a power row and a heart-rate row before the
    aggregate, so both series come from one scan and one shuffle. ``keys`` may
    be names or aliased Columns (such as the week of ``ts``).
    """
    pair = F.explode(
        F.array(
            F.struct(F.lit(SERIES_POWER).alias("series"), F.col("power_zone_index").alias("zone_index")),
            F.struct(F.lit(SERIES_HR).alias("series"), F.col("hr_zone_index").alias("zone_index")),
        )
    ).alias("z")
    long = enriched.select(*keys, pair)
    names = [c for c in long.columns if c != "z"]
    return (
        long.select(*names, "z.series", "z.zone_index")
        .where(F.col("zone_index").isNotNull())
        .groupBy("series", *names, "zone_index")
        .agg(F.count(F.lit(1)).alias("seconds"))
    )


def _with_labels(counts: DataFrame) -> DataFrame:
    """Add ``zone``, ``zone_lower`` and ``hours`` to series counts."""
    power = F.col("series") == SERIES_POWER
    return counts.withColumns(
        {
            "zone": F.when(power, zone_label("zone_index", POWER_BREAKS)).otherwise(
                zone_label("zone_index", HR_BREAKS)
            ),
            "zone_lower": F.when(power, zone_lower("zone_index", POWER_BREAKS)).otherwise(
                zone_lower("zone_index", HR_BREAKS)
            ),
            "hours": seconds_to_hours("seconds"),
        }
    )


def _series_rows(enriched: DataFrame, keys: Sequence[str | Column] = ()) -> DataFrame:
    """Labelled power and heart-rate zone rows of enriched samples."""
    return _with_labels(_series_counts(enriched, keys))


def _per_activity_counts(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Zone seconds per stored activity, aggregated before meeting the activity table.

    A zone depends only on the reading, so samples are reduced to at most one
    row per activity, series and zone first; the semi-join against the
    activity ids then sees that small table instead of every reading.
    """
    zoned = with_zones(samples.select("activity_id", "watts", "heartrate"), labels=False)
    counts = _series_counts(zoned, ["activity_id"])
    ids = activities.select(F.col("id").alias("activity_id"))
    return counts.join(ids, "activity_id", "left_semi")


WEEK = "week_start"


def _week_of_ts() -> Column:
    return week_start("ts").alias(WEEK)


def weekly_distributions(
    samples: DataFrame, activities: DataFrame, as_of=None, weeks: int = 12
) -> DataFrame:
    """Energy, power-zone hours and heart-rate-zone hours on one week axis.

    ``value`` is kJ for the energy series and hours for the zone series; zone
    columns are null on energy rows. Both zone series come from one pass over
    the samples.
    """
    energy = weekly_energy_lookback(activities, as_of, weeks, sort=False).select(
        F.lit(SERIES_ENERGY).alias("series"),
        "week_start",
        F.lit(None).cast("int").alias("zone_index"),
        F.lit(None).cast("string").alias("zone"),
        F.lit(None).cast("double").alias("zone_lower"),
        F.col("energy").alias("value"),
    )
    zones = _series_rows(enrich(samples, activities, as_of, weeks), [_week_of_ts()]).select(
        "series", "week_start", "zone_index", "zone", "zone_lower", F.col("hours").alias("value")
    )
    return energy.unionByName(zones)


def latest_power_week(samples: DataFrame, activities: DataFrame, as_of=None) -> DataFrame:
    """The newest week with power data in a one-week lookback (zero or one row)."""
    power = weekly_power_zones(samples, activities, as_of, 1, sort=False)
    return latest_week(power)


def latest_week_distributions(
    samples: DataFrame, activities: DataFrame, as_of=None, caption: bool = False
) -> DataFrame:
    """Power and heart-rate zone time of the latest power week (one-week lookback).

    Heart rate is taken from that same week even when it has a newer week.
    ``week_label`` is the date text, or the full figure caption with ``caption``.
    """
    rows = _series_rows(enrich(samples, activities, as_of, 1), [_week_of_ts()])
    # Over rolled-up rows, at most one per week and zone, so the samples are read once.
    latest = F.max(F.when(F.col("series") == SERIES_POWER, F.col("week_start"))).over(Window.partitionBy())
    label = latest_week_caption("week_start") if caption else week_label("week_start")
    return rows.withColumn("latest", latest).where(F.col("week_start") == F.col("latest")).select(
        "series",
        "week_start",
        label.alias("week_label"),
        "zone_index",
        "zone",
        "seconds",
        "hours",
    )


def athlete_latest_week_distributions(
    samples: DataFrame, activities: DataFrame, as_of=None
) -> DataFrame:
    """For every athlete, zone time of that athlete's own latest power week."""
    enriched = enrich(samples, activities, as_of, 1, extra=[athlete_id().alias("athlete_id")])
    rows = _series_rows(enriched, ["athlete_id", _week_of_ts()])
    # An athlete's latest power week: bounded by zones per athlete in the lookback.
    per_athlete = Window.partitionBy("athlete_id")
    latest = F.max(F.when(F.col("series") == SERIES_POWER, F.col("week_start"))).over(per_athlete)
    return (
        rows.withColumn("latest", latest)
        .where(F.col("week_start") == F.col("latest"))
        .select("athlete_id", "series", "week_start", "zone_index", "seconds", "hours")
    )


def week_distributions_for_week(samples: DataFrame, activities: DataFrame, week) -> DataFrame:
    """Energy, power-zone hours and heart-rate-zone hours of one chosen week.

    ``week`` is a Monday date. Energy counts activities starting that week; zone
    time counts samples whose absolute time lies in that week, whichever week
    their activity started in.
    """
    monday = as_date(week)
    lo = date_to_instant(monday)
    hi = date_to_instant(F.date_add(monday, 7))
    in_week = activities.where((F.col("start_date") >= lo) & (F.col("start_date") < hi))
    energy = in_week.agg(exact_sum("kilojoules").alias("value"), F.count(F.lit(1)).alias("n"))
    energy = energy.where(F.col("n") > 0).select(
        F.lit(SERIES_ENERGY).alias("series"),
        F.lit(None).cast("int").alias("zone_index"),
        F.lit(None).cast("string").alias("zone"),
        "value",
    )
    started = activities.where(F.col("start_date") < hi)
    enriched = enrich(samples, started, None, None).where((F.col("ts") >= lo) & (F.col("ts") < hi))
    zones = _series_rows(enriched).select(
        "series", "zone_index", "zone", F.col("hours").alias("value")
    )
    return energy.unionByName(zones)


def power_weeks_desc(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Every week with a power reading, newest first, with its position (1 = newest)."""
    counts = bucketed.weekly_zone_seconds(samples, activities, series=[SERIES_POWER])
    weeks = counts.select("week_start").distinct()
    # The distinct weeks are bounded by the calendar span, not by the data size.
    order = Window.orderBy(F.desc("week_start"))
    return weeks.select("week_start", F.row_number().over(order).cast("int").alias("position"))


def zone_time_totals(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """All-history seconds and hours in each power and heart-rate zone reached."""
    per_activity = _per_activity_counts(samples, activities)
    totals = per_activity.groupBy("series", "zone_index").agg(F.sum("seconds").alias("seconds"))
    return _with_labels(totals).select("series", "zone_index", "zone", "seconds", "hours")


def activity_zone_time(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Power and heart-rate zone time of each activity over all history."""
    return _with_labels(_per_activity_counts(samples, activities)).select(
        "activity_id", "series", "zone_index", "seconds", "hours"
    )


def weekly_zone_shares(
    samples: DataFrame, activities: DataFrame, as_of=None, weeks: int = 12
) -> DataFrame:
    """Share of each week's measured time per zone, for power and heart rate."""
    rows = _series_rows(enrich(samples, activities, as_of, weeks), [_week_of_ts()])
    # A (series, week) group holds at most one row per zone.
    total = F.sum("seconds").over(Window.partitionBy("series", "week_start"))
    return rows.select(
        "series",
        "week_start",
        "zone_index",
        "seconds",
        (F.col("seconds") / total).alias("share"),
    ).where(F.col("seconds") > 0)


def three_zone_intensity(
    samples: DataFrame,
    activities: DataFrame,
    b1: float,
    b2: float,
    as_of=None,
    weeks: int = 12,
) -> DataFrame:
    """Weekly share of power time below ``b1``, between ``b1`` and ``b2``, and above ``b2``.

    The three zones are right-closed like all zones: ``watts <= b1`` is 0,
    ``b1 < watts <= b2`` is 1 and ``watts > b2`` is 2.
    """
    if not b1 < b2:
        raise ValueError("the thresholds must satisfy b1 < b2")
    enriched = enrich(samples, activities, as_of, weeks)
    rows = (
        enriched.where(F.col("watts").isNotNull())
        .groupBy(week_start("ts").alias("week_start"), zone_index("watts", [b1, b2]).alias("zone"))
        .agg(F.count(F.lit(1)).alias("seconds"))
        .where(F.col("zone").isNotNull())
    )
    total = F.sum("seconds").over(Window.partitionBy("week_start"))
    return rows.select("week_start", "zone", "seconds", (F.col("seconds") / total).alias("share"))


def weekly_zones_local_week(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Weekly energy and zone seconds with weeks on each activity's local calendar.

    Local time is the instant plus the activity's ``utc_offset`` seconds.
    """
    energy = weekly_sum(
        activities, "start_date", "kilojoules", offset_seconds="utc_offset"
    ).select(
        F.lit(SERIES_ENERGY).alias("series"),
        "week_start",
        F.lit(None).cast("int").alias("zone_index"),
        F.col("energy").alias("value"),
    )
    counts = bucketed.weekly_zone_seconds(samples, activities, offset="utc_offset")
    zones = counts.select(
        "series", "week_start", "zone_index", F.col("seconds").cast("double").alias("value")
    )
    return energy.unionByName(zones)
