"""Joining samples to their activities and deriving absolute time and zones.

The join is many samples to one activity. Only the activity columns a report
needs are projected before the join, so the activity side stays narrow: Spark
broadcasts it when its measured size is under the broadcast threshold and
falls back to a sort-merge join otherwise, with adaptive execution splitting
a hot activity's partition. Samples of activities outside the lookback are
removed by the inner join (and by the runtime filter Spark derives from it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattweek.functions.weeks import lookback_cutoff, lookback_cutoff_date, sample_timestamp
from wattweek.functions.zones import HR_BREAKS, POWER_BREAKS, zone_index, zone_label
from wattweek.sources.schemas import READING_CHANNELS

def athlete_id() -> Column:
    """The owning athlete of an activity record."""
    return F.col("athlete.id")


def activity_keys(activities: DataFrame, extra: Sequence[str | Column] = ()) -> DataFrame:
    """The narrow activity side of the join: ``activity_id``, ``start_date`` and extras."""
    return activities.select(F.col("id").alias("activity_id"), "start_date", *extra)


def lookback_filter(activities: DataFrame, as_of, weeks: int | None) -> DataFrame:
    """Activities starting at or after the lookback cutoff; ``None`` keeps all history."""
    if weeks is None:
        return activities
    return activities.where(F.col("start_date") >= lookback_cutoff(as_of, weeks))


def join_samples_activities(
    samples: DataFrame,
    activities: DataFrame,
    extra: Sequence[str | Column] = (),
) -> DataFrame:
    """Each sample with its activity's ``start_date`` (and ``extra`` columns).

    Samples without an activity record are dropped.
    """
    return samples.join(activity_keys(activities, extra), "activity_id", "inner")


def with_zones(
    df: DataFrame,
    power_breaks: Sequence[float] = POWER_BREAKS,
    hr_breaks: Sequence[float] = HR_BREAKS,
    labels: bool = True,
) -> DataFrame:
    """Add power and heart-rate zone indexes (and labels) from ``watts`` and ``heartrate``."""
    def may_be_nan(name: str) -> bool:
        return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))

    cols = {
        "power_zone_index": zone_index("watts", power_breaks, may_be_nan("watts")),
        "hr_zone_index": zone_index("heartrate", hr_breaks, may_be_nan("heartrate")),
    }
    out = df.withColumns(cols)
    if labels:
        out = out.withColumns(
            {
                "power_zone": zone_label("power_zone_index", power_breaks),
                "hr_zone": zone_label("hr_zone_index", hr_breaks),
            }
        )
    return out


ENRICHED_COLUMNS = [
    "ts",
    "activity_id",
    "time",
    *READING_CHANNELS,
    "power_zone_index",
    "power_zone",
    "hr_zone_index",
    "hr_zone",
]


def enrich(
    samples: DataFrame,
    activities: DataFrame,
    as_of=None,
    weeks: int | None = 52,
    extra: Sequence[str | Column] = (),
    power_breaks: Sequence[float] = POWER_BREAKS,
    hr_breaks: Sequence[float] = HR_BREAKS,
) -> DataFrame:
    """Samples of activities in the lookback with ``ts`` and both zones (unsorted).

    ``weeks=None`` keeps all history. ``extra`` activity columns (for example
    ``athlete.id`` or ``sport_type``) are carried along for grouping.
    """
    acts = lookback_filter(activities, as_of, weeks)
    if weeks is not None and "start_week" in samples.columns:
        # A store laid out by start week: skip the folders of weeks before the cutoff.
        samples = samples.where(F.col("start_week") >= lookback_cutoff_date(as_of, weeks))
    joined = join_samples_activities(samples, acts, extra)
    out = joined.withColumn("ts", sample_timestamp("start_date", "time"))
    return with_zones(out, power_breaks, hr_breaks)


def enriched_samples(
    samples: DataFrame,
    activities: DataFrame,
    as_of=None,
    weeks: int = 52,
    sort: bool = True,
) -> DataFrame:
    """Recent samples with absolute time and both zones, ascending by ``ts``."""
    out = enrich(samples, activities, as_of, weeks).select(*ENRICHED_COLUMNS)
    return out.orderBy(F.asc_nulls_last("ts")) if sort else out
