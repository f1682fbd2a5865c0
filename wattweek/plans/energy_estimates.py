"""Energy of activities that were recorded without it.

An activity's energy is its moving time times a typical rate (kJ per second): the
median rate of other activities of the same athlete and sport, or of the sport, or of
all, whichever is the first to have enough of them. A median isn't moved by the odd
record in joules instead of kilojoules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattweek.functions.weeks import week_start
from wattweek.operators.enrich import athlete_id
from wattweek.operators.rollups import exact_sum

ENOUGH_ACTIVITIES = 10
# Rates are rounded to steps of 1 %, so their counts stay small however many activities there are.
STEP = math.log(1.01)
LEVELS = (["athlete_id", "sport_type"], ["sport_type"], [])


def _typical_rates(known: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the number ``n`` of rates and the two in the middle that a median without one of them needs."""
    counts = known.groupBy(*keys, "step").agg(F.count(F.lit(1)).alias("c"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumns({"n": F.sum("c").over(group), "upto": F.sum("c").over(group.orderBy("step"))})
    half = F.floor(F.col("n") / 2)
    return ranked.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.min(F.when(F.col("upto") >= half, F.col("step"))).alias("low"),
        F.min(F.when(F.col("upto") >= half + 1, F.col("step"))).alias("high"),
    )


def _others(typical: Column) -> tuple[Column, Column]:
    """Number and median (the lower of two) of a group's rates other than the activity's own ``step``."""
    own = F.col("step")
    n, low, high = (typical[name] for name in ("n", "low", "high"))
    without_own = F.when(own <= low, high).otherwise(low)
    whole = F.when(n % 2 == 0, low).otherwise(high)
    count = F.coalesce(n, F.lit(0)) - own.isNotNull().cast("int")
    return count, F.when(own.isNull(), whole).otherwise(without_own)


def fill_missing_energy(activities: DataFrame, enough: int = ENOUGH_ACTIVITIES) -> DataFrame:
    """Every activity with its recorded energy, an estimate from the other activities, and the one to use.

    Activities with energy and moving time are learned from, each for all but itself, so
    the estimates of recorded activities show how good the others are. The estimate is
    null only if there is nothing else to learn from, and 0 without moving time.
    """
    seconds = F.greatest(F.coalesce("moving_time", F.lit(0)), F.lit(0))
    usable = (F.col("kilojoules") > 0) & (F.col("kilojoules") < float("inf")) & (seconds > 0)
    rows = activities.select(
        "id", athlete_id().alias("athlete_id"), "sport_type", week_start("start_date").alias("week_start"), "kilojoules",
        seconds.alias("seconds"), F.when(usable, F.round(F.log(F.col("kilojoules") / seconds) / STEP).cast("int")).alias("step"),
    )
    known = rows.where(F.col("step").isNotNull())
    medians = []
    for level, keys in enumerate(LEVELS):
        rates = _typical_rates(known, keys)
        name = f"level_{level}"
        rate = F.struct("n", "low", "high")
        if keys:
            rows = rows.join(rates.select(*keys, rate.alias(name)), keys, "left")
        else:
            rows = rows.withColumn(name, rates.select(rate).scalar())
        count, median = _others(F.col(name))
        medians.append(F.when(count >= (enough if keys else 1), median))
    estimate = F.exp(F.coalesce(*medians) * STEP) * F.col("seconds")
    return rows.select("id", "athlete_id", "week_start", "kilojoules", estimate.alias("estimate")).withColumn(
        "energy", F.coalesce("kilojoules", "estimate")
    )


def weekly_filled_energy(filled: DataFrame) -> DataFrame:
    """Energy per week with its recorded and its estimated part."""
    return filled.groupBy("week_start").agg(
        exact_sum("kilojoules").alias("recorded"),
        exact_sum(F.when(F.col("kilojoules").isNull(), F.col("estimate"))).alias("estimated"),
        exact_sum("energy").alias("energy"),
    )
