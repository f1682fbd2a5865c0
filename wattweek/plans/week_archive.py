"""The distributions of every week, saved for browsing.

Each run saves all weeks as a new version, one folder per week, and then adds the
version to a list. Readers use the newest listed one, so they never see a version that
is half written, and weeks that no longer exist vanish with the version that held them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattweek.functions.weeks import as_date, seconds_to_hours
from wattweek.functions.zones import HR_BREAKS, POWER_BREAKS, zone_label
from wattweek.operators.bucketed import SERIES_POWER, weekly_zone_seconds
from wattweek.plans.reports import SERIES_ENERGY, weekly_energy
from wattweek.sources.store import read_store

VERSION = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType())])
WEEK = "series string, zone_index int, zone string, value double, week_start date"


def all_week_distributions(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Energy, power-zone hours and heart-rate-zone hours of every week in history."""
    zones = weekly_zone_seconds(samples, activities)
    label = F.when(F.col("series") == SERIES_POWER, zone_label("zone_index", POWER_BREAKS)).otherwise(zone_label("zone_index", HR_BREAKS))
    zones = zones.select("week_start", "series", "zone_index", label.alias("zone"), seconds_to_hours("seconds").alias("value"))
    energy = weekly_energy(activities, sort=False).select("week_start", F.lit(SERIES_ENERGY).alias("series"), F.col("energy").alias("value"))
    return zones.unionByName(energy, allowMissingColumns=True)


def _newest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the newest version; 0 and None before the first."""
    newest = read_store(spark, f"{root}/versions", VERSION).orderBy(F.desc("version"), F.desc("folder")).first()
    return tuple(newest) if newest else (0, None)


def publish_week_distributions(spark: SparkSession, samples: DataFrame, activities: DataFrame, root: str) -> DataFrame:
    """Save every week's distributions below ``root`` and return them as saved.

    Earlier versions are kept; nothing reads them any more.
    """
    folder = f"weeks-{uuid.uuid4().hex}"
    distributions = all_week_distributions(samples, activities)
    distributions.repartition("week_start").write.partitionBy("week_start").parquet(f"{root}/{folder}")
    spark.createDataFrame([(_newest(spark, root)[0] + 1, folder)], VERSION).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return saved_distributions(spark, root)


def saved_distributions(spark: SparkSession, root: str, week=None) -> DataFrame:
    """The saved distributions, of one week (its Monday) or of all; reads only that week's folder."""
    saved = spark.read.schema(WEEK).parquet(f"{root}/{_newest(spark, root)[1]}")
    if week is not None:
        saved = saved.where(F.col("week_start") == as_date(week))
    return saved.select("week_start", "series", "zone_index", "zone", "value")


def saved_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The weeks that are saved, newest first."""
    return saved_distributions(spark, root).select("week_start").distinct().orderBy(F.desc("week_start"))
