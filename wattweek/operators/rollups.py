"""Weekly rollups: sums and counts per calendar week, optionally per key.

All rollups are plain hash aggregates. Spark computes a partial aggregate in
every map task before the shuffle, so the shuffle carries at most one row per
task and group: a hot athlete or activity does not become a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweek.functions.weeks import week_start, week_start_in_zone

# Energy is summed as an exact decimal and returned as a double, so the result
# does not depend on the order in which partitions are added up.
ENERGY_DECIMAL = "decimal(38,6)"


def exact_sum(value: Column | str) -> Column:
    """Sum of non-null values, exact whatever the order; null when all are null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v.cast(ENERGY_DECIMAL)).cast("double")


def week_of(time: str | Column, offset_seconds=None, tz: str | None = None) -> Column:
    """Week of ``time``: UTC by default, shifted by an offset column, or in time zone ``tz``."""
    if tz is not None:
        return week_start_in_zone(time, tz)
    return week_start(time, offset_seconds)


def weekly_sum(
    df: DataFrame,
    time: str,
    value: str,
    by: Sequence[str | Column] = (),
    name: str = "energy",
    offset_seconds: str | Column | None = None,
    tz: str | None = None,
) -> DataFrame:
    """One row per (``by``, week of ``time``) with the sum of ``value``.

    Weeks without rows have no row; an all-null week sums to null, not 0.
    """
    return df.groupBy(*by, week_of(time, offset_seconds, tz).alias("week_start")).agg(
        exact_sum(value).alias(name)
    )


def weekly_count_by_key(
    df: DataFrame,
    time: str,
    key: str,
    by: Sequence[str | Column] = (),
) -> DataFrame:
    """Rows per (``by``, one-week tumbling window of ``time``, ``key``) as ``seconds``.

    Rows with a null ``key`` or ``time`` are not counted.
    """
    return (
        df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(*by, week_start(time).alias("week_start"), key)
        .agg(F.count(F.lit(1)).alias("seconds"))
    )


def latest_week(rollup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Greatest ``week_start`` of a rollup, per ``by`` key (zero rows when empty)."""
    out = rollup.groupBy(*by).agg(F.max("week_start").alias("week_start"))
    return out.where(F.col("week_start").isNotNull())


def filter_week(rollup: DataFrame, week) -> DataFrame:
    """Rows of a rollup for one week (a date, a date string or a Column)."""
    w = week if isinstance(week, Column) else F.lit(week).cast("date")
    return rollup.where(F.col("week_start") == w)


def sort_by_time(df: DataFrame, column: str) -> DataFrame:
    """Ascending on one time column, nulls last (final output only)."""
    return df.orderBy(F.asc_nulls_last(column))


def sort_by_week_zone(df: DataFrame, zone: str, by: Sequence[str] = ()) -> DataFrame:
    """Ascending by ``by`` keys, week, then zone index (final output only)."""
    return df.orderBy(*by, "week_start", zone)
