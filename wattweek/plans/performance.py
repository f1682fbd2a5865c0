"""Training load and performance of each athlete, and what drives them.

All of these cover the whole history. Samples are aggregated before they meet the
activity table, and what follows works on weeks or days of an athlete.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweek.functions.weeks import day_start, week_start
from wattweek.functions.zones import HR_BREAKS, POWER_BREAKS
from wattweek.operators.bucketed import SERIES_HR, SERIES_POWER, weekly_zone_seconds
from wattweek.operators.enrich import athlete_id
from wattweek.operators.power_curve import DURATIONS, best_power
from wattweek.operators.rollups import exact_sum
from wattweek.plans.reports import weekly_energy_by_athlete

THRESHOLD_SECONDS = 1200
PREPARATION_WEEKS = 6
FITNESS_DAYS, FATIGUE_DAYS = 42, 7


def power_duration_curve(samples: DataFrame, activities: DataFrame, durations: Sequence[int] = DURATIONS) -> DataFrame:
    """Best mean power that each athlete held for each duration, by start week of the activity.

    ``activity_id`` is the activity that reached it, the lowest on ties.
    """
    owners = activities.select(
        F.col("id").alias("activity_id"), athlete_id().alias("athlete_id"), week_start("start_date").alias("week_start")
    )
    best = F.max(F.struct("best_watts", (-F.col("activity_id")).alias("id")))
    found = best_power(samples, durations).join(owners, "activity_id")
    return found.groupBy("athlete_id", "week_start", "duration").agg(best.alias("best")).select(
        "athlete_id", "week_start", "duration", "best.best_watts", (-F.col("best.id")).alias("activity_id")
    )


def performance_zone_mix(samples: DataFrame, activities: DataFrame, k: int = PREPARATION_WEEKS) -> DataFrame:
    """The power-zone mix of the ``k`` weeks before each athlete's peak weeks, and before the others.

    A week's performance is the best mean power held for 20 minutes. The best quarter of
    the weeks that have one, and power readings in the weeks before, are peak weeks.
    """
    performance = power_duration_curve(samples, activities, (THRESHOLD_SECONDS,)).select("athlete_id", "week_start", "best_watts")
    weekly = weekly_zone_seconds(samples, activities, [athlete_id().alias("athlete_id")], series=[SERIES_POWER])
    later = F.explode(F.sequence(F.lit(1), F.lit(k)))
    ahead = weekly.select("athlete_id", "zone_index", "seconds", "week_start", later.alias("ahead"))
    prepared = ahead.groupBy("athlete_id", F.date_add("week_start", F.col("ahead") * 7).alias("week_start")).agg(
        *[F.sum(F.when(F.col("zone_index") == z, F.col("seconds")).otherwise(0)).alias(f"zone_{z}") for z in range(len(POWER_BREAKS) + 1)],
        F.sum("seconds").alias("seconds"),
    )
    weeks = performance.join(prepared, ["athlete_id", "week_start"])
    best_first = Window.partitionBy("athlete_id").orderBy(F.desc("best_watts"), F.desc("week_start"))
    n = F.count(F.lit(1)).over(Window.partitionBy("athlete_id"))
    ranked = weeks.withColumn("peak", F.row_number().over(best_first) <= F.ceil(n / 4))
    zones = F.array(*[F.struct(F.lit(z).alias("power_zone_index"), (F.col(f"zone_{z}") / F.col("seconds")).alias("share")) for z in range(len(POWER_BREAKS) + 1)])
    return ranked.select("athlete_id", "peak", "best_watts", F.inline(zones)).groupBy("athlete_id", "power_zone_index").agg(
        F.avg(F.when(F.col("peak"), F.col("share"))).alias("peak_share"),
        F.avg(F.when(~F.col("peak"), F.col("share"))).alias("other_share"),
        F.count(F.lit(1)).alias("weeks"),
        F.avg(F.when(F.col("peak"), F.col("best_watts"))).alias("peak_watts"),
    )


def weekly_training_load(samples: DataFrame, activities: DataFrame, weights: Sequence[float] | None = None) -> DataFrame:
    """Heart-rate time of each athlete and week weighted by zone, in minutes, next to the week's energy.

    ``weights`` has one number per heart-rate zone; by default it is the zone's index.
    """
    weights = list(range(len(HR_BREAKS) + 1)) if weights is None else list(weights)
    if len(weights) != len(HR_BREAKS) + 1:
        raise ValueError(f"{len(HR_BREAKS) + 1} heart-rate zones need as many weights")
    zones = weekly_zone_seconds(samples, activities, [athlete_id().alias("athlete_id")], series=[SERIES_HR])
    weight = F.array(*map(F.lit, weights))[F.col("zone_index")]
    loads = zones.groupBy("athlete_id", "week_start").agg(
        F.sum("seconds").alias("hr_seconds"), (F.sum(F.col("seconds") * weight) / 60).alias("load")
    )
    every = loads.unionByName(weekly_energy_by_athlete(activities).select("athlete_id", "week_start", "energy"), allowMissingColumns=True)
    return every.groupBy("athlete_id", "week_start").agg(
        F.coalesce(F.max("hr_seconds"), F.lit(0)).alias("hr_seconds"), F.max("load").alias("load"), F.max("energy").alias("energy")
    )


def _moving_averages(fitness_days: float, fatigue_days: float):
    """A function of an athlete's days and loads: load, fitness and fatigue of every day from first to last."""

    @F.pandas_udf("array<struct<load double, fitness double, fatigue double>>")
    def averages(days: pd.Series, loads: pd.Series) -> pd.Series:
        out = []
        for day, load in zip(days, loads):
            every = np.zeros(day[-1] - day[0] + 1)
            every[np.asarray(day) - day[0]] = load
            fitness = fatigue = 0.0
            rows = []
            for today in every.tolist():
                fitness += (today - fitness) / fitness_days
                fatigue += (today - fatigue) / fatigue_days
                rows.append({"load": today, "fitness": fitness, "fatigue": fatigue})
            out.append(rows)
        return pd.Series(out)

    return averages


def fitness_fatigue_daily(
    samples: DataFrame, activities: DataFrame, fitness_days: float = FITNESS_DAYS, fatigue_days: float = FATIGUE_DAYS
) -> DataFrame:
    """Long-term and short-term average of each athlete's daily training load.

    A day's load is its heart-rate time weighted by zone index, in minutes. Every day
    from the first to the last heart-rate reading has a row; rest days have load 0. Each
    average depends on the day before, so an athlete's days (one value each, never the
    samples) are averaged in one row.
    """
    zones = weekly_zone_seconds(
        samples, activities, [athlete_id().alias("athlete_id")], series=[SERIES_HR], period=day_start
    )
    load = (F.sum(F.col("seconds") * F.col("zone_index")) / 60).alias("load")
    daily = zones.groupBy("athlete_id", F.unix_date("week_start").alias("day")).agg(load)
    athletes = daily.groupBy("athlete_id").agg(F.sort_array(F.collect_list(F.struct("day", "load"))).alias("days"))
    averages = _moving_averages(fitness_days, fatigue_days)("days.day", "days.load")
    rows = athletes.select("athlete_id", F.col("days")[0]["day"].alias("first"), averages.alias("averages"))
    rows = rows.select("athlete_id", "first", F.posexplode("averages").alias("later", "average"))
    return rows.select(
        "athlete_id",
        F.date_from_unix_date(F.col("first") + F.col("later")).alias("day"),
        "average.load",
        F.round("average.fitness", 4).alias("fitness"),
        F.round("average.fatigue", 4).alias("fatigue"),
    )


def energy_drivers(activities: DataFrame) -> DataFrame:
    """How far an athlete's weekly energy varies with the number, length and intensity of activities.

    Energy is the product of the three, so its logarithm is a sum, and its variance the
    sum of each part's covariance with it. Only activities with energy and moving time count.
    """
    counted = activities.where("kilojoules > 0 and moving_time > 0")
    weekly = counted.groupBy(athlete_id().alias("athlete_id"), week_start("start_date").alias("week_start")).agg(
        exact_sum("kilojoules").alias("energy"), F.count(F.lit(1)).alias("n"), (F.sum("moving_time") / 3600).alias("hours")
    )
    total = F.log("energy")
    factors = {"frequency": F.log("n"), "duration": F.log(F.col("hours") / F.col("n")), "intensity": F.log(F.col("energy") / F.col("hours"))}
    rounded = F.round("energy", 1)
    differs = F.max(rounded) > F.min(rounded)
    return weekly.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        (exact_sum("energy") / F.count(F.lit(1))).alias("mean_energy"),
        *[F.when(differs, F.round(F.covar_pop(part, total) / F.var_pop(total), 6)).alias(f"{name}_share") for name, part in factors.items()],
    )
