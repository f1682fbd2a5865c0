"""Training analytics beyond the zone reports: volume, efficiency, fits and mixes.

Fits and correlations are computed from sums that Spark aggregates per
group (partial aggregation first), never by collecting a group's readings.
The power-versus-heart-rate fit solves the normal equations from exact
integer moments, so its result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattweek.functions.weeks import seconds_to_hours, week_start
from wattweek.functions.zones import POWER_BREAKS, zone_label
from wattweek.operators import bucketed
from wattweek.operators.enrich import athlete_id, enrich
from wattweek.operators.rollups import exact_sum
from wattweek.plans.reports import weekly_energy_by_athlete, weekly_energy_lookback, weekly_power_zones

QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)
# Relative accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def sport_weekly_volume(activities: DataFrame) -> DataFrame:
    """Per week and sport: activity count, moving hours, distance (km) and energy."""
    return activities.groupBy(
        week_start("start_date").alias("week_start"), "sport_type"
    ).agg(
        F.count(F.lit(1)).alias("activities"),
        seconds_to_hours(F.sum("moving_time")).alias("moving_hours"),
        (exact_sum("distance") / F.lit(1000.0)).alias("distance_km"),
        exact_sum("kilojoules").alias("energy"),
    )


def estimated_power_share(activities: DataFrame) -> DataFrame:
    """Per week, energy from measured and from estimated power, and the estimated share."""
    kj = F.col("kilojoules")
    device = F.coalesce(exact_sum(F.when(F.col("device_watts"), kj)), F.lit(0.0))
    estimated = F.coalesce(exact_sum(F.when(~F.col("device_watts"), kj)), F.lit(0.0))
    rolled = activities.groupBy(week_start("start_date").alias("week_start")).agg(
        device.alias("device_energy"), estimated.alias("estimated_energy")
    )
    total = F.col("device_energy") + F.col("estimated_energy")
    return rolled.withColumn(
        "estimated_share", F.when(total != 0, F.col("estimated_energy") / total)
    )


def power_hr_efficiency_weekly(
    samples: DataFrame, activities: DataFrame, as_of=None, weeks: int = 12
) -> DataFrame:
    """Weekly mean power over mean heart rate for samples with both readings."""
    rows = enrich(samples, activities, as_of, weeks).where(
        F.col("watts").isNotNull() & (F.col("heartrate") > 0)
    )
    rolled = rows.groupBy(week_start("ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("watts").alias("mean_watts"),
        F.avg("heartrate").alias("mean_heartrate"),
    )
    return rolled.withColumn("efficiency", F.col("mean_watts") / F.col("mean_heartrate"))


def _weekly_quantiles(
    samples: DataFrame, activities: DataFrame, column: str, as_of, weeks: int
) -> DataFrame:
    rows = enrich(samples, activities, as_of, weeks).where(F.col(column).isNotNull())
    q = F.percentile_approx(column, list(QUANTILES), QUANTILE_ACCURACY)
    rolled = rows.groupBy(week_start("ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    names = [f"p{round(x * 100)}" for x in QUANTILES]
    return rolled.select(
        "week_start", "n", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)]
    )


def weekly_power_quantiles_approx(
    samples: DataFrame, activities: DataFrame, as_of=None, weeks: int = 12
) -> DataFrame:
    """Approximate weekly power quantiles (p10 to p90) and the exact reading count."""
    return _weekly_quantiles(samples, activities, "watts", as_of, weeks)


def weekly_hr_quantiles_approx(
    samples: DataFrame, activities: DataFrame, as_of=None, weeks: int = 12
) -> DataFrame:
    """Approximate weekly heart-rate quantiles (p10 to p90) and the exact reading count."""
    return _weekly_quantiles(samples, activities, "heartrate", as_of, weeks)


def weekly_active_athletes_approx(activities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct athletes per week (HyperLogLog++, relative error ``rsd``)."""
    est = F.approx_count_distinct(athlete_id(), rsd)
    return activities.groupBy(week_start("start_date").alias("week_start")).agg(
        F.greatest(est, F.lit(1)).cast("bigint").alias("athletes")
    )


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def power_hr_curve(
    samples: DataFrame,
    activities: DataFrame,
    hr_ref: float = 140.0,
    temp_ref: float = 20.0,
) -> DataFrame:
    """Weekly least-squares fit ``watts = intercept + hr_coef * hr + temp_coef * temp``.

    One fit per athlete and week over samples with ``watts > 0``,
    ``heartrate > 0`` and a temperature. ``watts_at_ref`` is the fitted power
    at ``hr_ref`` and ``temp_ref``. With fewer than three rows or a singular
    system the coefficients are null.
    """
    rows = samples.where(
        (F.col("watts") > 0) & (F.col("heartrate") > 0) & F.col("temp").isNotNull()
    )
    w, h, t = F.col("watts"), F.col("heartrate"), F.col("temp")
    # Moments are sums, so they are built per activity and hour of recording
    # before meeting the activity table (see wattweek.operators.bucketed).
    m = bucketed.weekly_sums(
        rows,
        activities,
        {
            "n": F.lit(1).cast("bigint"),
            "sh": h,
            "st": t,
            "sw": w,
            "shh": h * h,
            "stt": t * t,
            "sht": h * t,
            "shw": h * w,
            "stw": t * w,
        },
        keys=[athlete_id().alias("athlete_id")],
    )
    n = _dec(F.col("n"))
    sh, st, sw = _dec(F.col("sh")), _dec(F.col("st")), _dec(F.col("sw"))
    a = n * _dec(F.col("shh")) - sh * sh
    b = n * _dec(F.col("sht")) - sh * st
    c = n * _dec(F.col("stt")) - st * st
    d = n * _dec(F.col("shw")) - sh * sw
    e = n * _dec(F.col("stw")) - st * sw
    det = a * c - b * b
    solvable = (F.col("n") >= 3) & (det != 0)
    hr_coef = F.when(solvable, (d * c - b * e).cast("double") / det.cast("double"))
    temp_coef = F.when(solvable, (a * e - b * d).cast("double") / det.cast("double"))
    fit = m.select("athlete_id", "week_start", "n", "sh", "st", "sw",
                   hr_coef.alias("hr_coef"), temp_coef.alias("temp_coef"))
    intercept = (
        F.col("sw").cast("double")
        - F.col("hr_coef") * F.col("sh").cast("double")
        - F.col("temp_coef") * F.col("st").cast("double")
    ) / F.col("n").cast("double")
    fit = fit.withColumn("intercept", intercept)
    at_ref = F.col("intercept") + F.col("hr_coef") * F.lit(float(hr_ref)) + F.col(
        "temp_coef"
    ) * F.lit(float(temp_ref))
    return fit.select(
        "athlete_id", "week_start", "n", "intercept", "hr_coef", "temp_coef",
        at_ref.alias("watts_at_ref"),
    )


def _weekly_zone_shares_grid(
    samples: DataFrame, activities: DataFrame, as_of, weeks: int | None
) -> DataFrame:
    """Weeks with energy and power data, with every power zone's share (0 when absent)."""
    energy = weekly_energy_lookback(activities, as_of, weeks, sort=False).where(
        F.col("energy").isNotNull()
    )
    power = weekly_power_zones(samples, activities, as_of, weeks, sort=False)
    totals = power.groupBy("week_start").agg(F.sum("seconds").alias("total"))
    used = energy.join(totals, "week_start")
    zones = F.explode(F.sequence(F.lit(0), F.lit(len(POWER_BREAKS)))).alias("zone_index")
    grid = used.select("week_start", "energy", "total", zones)
    per_zone = power.select(
        "week_start", F.col("power_zone_index").alias("zone_index"), "seconds"
    )
    return grid.join(per_zone, ["week_start", "zone_index"], "left").withColumn(
        "share", F.coalesce(F.col("seconds"), F.lit(0)) / F.col("total")
    )


def zone_mix_energy_correlation(
    samples: DataFrame, activities: DataFrame, as_of=None, weeks: int = 24
) -> DataFrame:
    """Per power zone, the correlation across weeks of its time share with weekly energy."""
    grid = _weekly_zone_shares_grid(samples, activities, as_of, weeks)
    stats = grid.groupBy("zone_index").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.covar_pop("share", "energy").alias("cov"),
        F.var_pop("share").alias("vs"),
        F.var_pop("energy").alias("ve"),
    )
    ok = (F.col("weeks") >= 2) & (F.col("vs") > 0) & (F.col("ve") > 0)
    r = F.try_divide(F.col("cov"), F.sqrt(F.col("vs") * F.col("ve")))
    zones = samples.sparkSession.range(len(POWER_BREAKS) + 1).withColumnRenamed("id", "zone_index")
    return zones.join(stats, "zone_index", "left").select(
        F.col("zone_index").cast("int").alias("zone_index"),
        F.coalesce("weeks", F.lit(0)).alias("weeks"),
        F.when(ok, r).alias("correlation"),
    )


def optimal_zone_mix(samples: DataFrame, activities: DataFrame, top_fraction: float = 0.25) -> DataFrame:
    """Recommend a weekly power-zone mix from the weeks in which athletes spent the most energy.

    Each athlete's weeks with energy and power data are ranked by energy, so an
    athlete is compared only with themselves. The recommended share of a zone is its
    mean share over the top ``top_fraction`` of those weeks, set against its mean
    share over all of them. An athlete's ranking covers one row per calendar week.
    """
    week = ["athlete_id", "week_start"]
    power = bucketed.weekly_zone_seconds(
        samples, activities, keys=[athlete_id().alias("athlete_id")], series=[bucketed.SERIES_POWER]
    )
    in_zone = [F.sum(F.when(F.col("zone_index") == z, F.col("seconds")).otherwise(0)) for z in range(len(POWER_BREAKS) + 1)]
    mixes = power.groupBy(*week).agg(F.sum("seconds").alias("total"), F.array(*in_zone).alias("zones"))
    energy = weekly_energy_by_athlete(activities).where(F.col("energy").isNotNull())
    by_energy = Window.partitionBy("athlete_id").orderBy(F.desc("energy"), F.desc("week_start"))
    ranked = mixes.join(energy, week).withColumn("top", F.percent_rank().over(by_energy) < F.lit(top_fraction))
    shares = ranked.select("top", "total", F.posexplode("zones").alias("zone_index", "seconds")).withColumn(
        "share", F.col("seconds") / F.col("total")
    )
    out = shares.groupBy("zone_index").agg(
        F.avg(F.when(F.col("top"), F.col("share"))).alias("recommended_share"),
        F.avg("share").alias("mean_share"),
        F.count(F.when(F.col("top"), 1)).alias("top_weeks"),
        F.count(F.lit(1)).alias("weeks"),
    )
    return out.select(
        "zone_index",
        zone_label("zone_index", POWER_BREAKS).alias("zone"),
        "recommended_share",
        "mean_share",
        "top_weeks",
        "weeks",
    )
