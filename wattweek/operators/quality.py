"""Store health checks over samples and activities.

Samples are aggregated per activity (or per key) before they meet the
activity table, so the join sees one row per activity instead of one per
reading, and partial aggregation keeps a very long recording from landing
on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweek.functions.weeks import sample_timestamp, week_start
from wattweek.operators import bucketed
from wattweek.sources.schemas import CHANNELS, READING_CHANNELS


def per_activity_span(samples: DataFrame) -> DataFrame:
    return samples.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )


def orphan_samples(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Sample sets whose activity record was never committed."""
    return per_activity_span(samples).join(
        activities.select(F.col("id").alias("activity_id")), "activity_id", "left_anti"
    )


def activities_without_samples(activities: DataFrame, samples: DataFrame) -> DataFrame:
    """Stored activities with no stored sample at all."""
    with_samples = samples.select(F.col("activity_id").alias("id")).distinct()
    return activities.join(with_samples, "id", "left_anti").select(
        "id", "start_date", "sport_type", "manual"
    )


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """Sample keys ``(activity_id, time)`` stored more than once.

    ``distinct_rows`` counts different full rows among the copies; grouping
    treats two nulls, and two NaNs, as equal. Keys are counted first, which
    shuffles only the two key columns; full rows are grouped only for the
    few keys that repeat, which Spark can semi-join by broadcast.
    """
    keys = samples.groupBy("activity_id", "time").agg(F.count(F.lit(1)).alias("k"))
    repeated = keys.where(F.col("k") > 1).select("activity_id", "time")
    rows = samples.join(repeated, ["activity_id", "time"], "left_semi")
    full = rows.groupBy("activity_id", *CHANNELS).agg(F.count(F.lit(1)).alias("c"))
    return (
        full.groupBy("activity_id", "time")
        .agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("copies") > 1)
    )


def channel_coverage(samples: DataFrame) -> DataFrame:
    """Per activity, the rows and the non-null count of every channel (NaN counts)."""
    return samples.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"{c}_n") for c in READING_CHANNELS],
    )


# Distinct times are ordered within one day of one activity at a time; the
# gaps between days are found from each day's first and last time.
GAP_CHUNK_SECONDS = 86_400


def recording_gaps(samples: DataFrame, threshold: int) -> DataFrame:
    """Per activity, pauses between neighbouring distinct times longer than ``threshold``.

    Ordering is done per (activity, day of recording), so a recording that
    spans months is spread over many window partitions instead of one.
    """
    times = samples.where(F.col("time").isNotNull()).select("activity_id", "time").distinct()
    chunked = times.withColumn("chunk", F.floor(F.col("time") / F.lit(GAP_CHUNK_SECONDS)))
    inner = Window.partitionBy("activity_id", "chunk").orderBy("time")
    gaps = chunked.withColumn("gap", F.col("time") - F.lag("time").over(inner))
    per_chunk = gaps.groupBy("activity_id", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("time").alias("lo"),
        F.max("time").alias("hi"),
        F.count(F.when(F.col("gap") > threshold, 1)).alias("big"),
        F.max("gap").alias("longest"),
    )
    across = Window.partitionBy("activity_id").orderBy("chunk")
    edges = per_chunk.withColumn("edge", F.col("lo") - F.lag("hi").over(across))
    return edges.groupBy("activity_id").agg(
        F.sum("n").alias("distinct_times"),
        (F.sum("big") + F.count(F.when(F.col("edge") > threshold, 1))).alias("gaps"),
        F.greatest(F.max("longest"), F.max("edge")).alias("longest_gap"),
    )


def cross_week_activities(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Activities with samples outside the week they started in.

    Samples are counted per activity, hour of recording and week before they
    meet the activity table (see :mod:`wattweek.operators.bucketed`).
    """
    acts = activities.select("id", week_start("start_date").alias("start_week"), "start_date")
    per_week = bucketed.weekly_zone_seconds(
        samples, acts, keys=["start_week"], series=[bucketed.SERIES_ROWS], per_activity=True
    )
    return (
        per_week.groupBy("activity_id", "start_week")
        .agg(
            F.count(F.lit(1)).cast("int").alias("weeks"),
            F.sum(F.when(F.col("week_start") != F.col("start_week"), F.col("seconds")).otherwise(0)).alias(
                "seconds_outside"
            ),
        )
        .where(F.col("seconds_outside") > 0)
        .select(F.col("activity_id").alias("id"), "start_week", "weeks", "seconds_outside")
    )


def energy_reconciliation(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Recorded energy against the energy the power samples add up to (1 sample = 1 s)."""
    power = (
        samples.where(F.col("watts").isNotNull())
        .groupBy("activity_id")
        .agg(F.sum("watts").alias("joules"))
    )
    acts = activities.where(F.col("kilojoules").isNotNull()).select(
        F.col("id").alias("activity_id"), "device_watts", "kilojoules"
    )
    sample_kj = F.col("joules") / F.lit(1000.0)
    return acts.join(power, "activity_id").select(
        F.col("activity_id").alias("id"),
        "device_watts",
        "kilojoules",
        sample_kj.alias("sample_kj"),
        F.when(F.col("kilojoules") != 0, sample_kj / F.col("kilojoules")).alias("ratio"),
    )


def activity_sample_summary(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Per activity with samples: count, time span and power and heart-rate summary."""
    per = samples.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.avg("watts").alias("avg_watts"),
        F.max("watts").alias("max_watts"),
        F.avg("heartrate").alias("avg_heartrate"),
        F.max("heartrate").alias("max_heartrate"),
    )
    acts = activities.select(F.col("id").alias("activity_id"), "start_date")
    return per.join(acts, "activity_id").select(
        F.col("activity_id").alias("id"),
        "samples",
        sample_timestamp("start_date", "min_time").alias("first_ts"),
        sample_timestamp("start_date", "max_time").alias("last_ts"),
        "avg_watts",
        "max_watts",
        "avg_heartrate",
        "max_heartrate",
    )
