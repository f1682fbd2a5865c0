"""Joins and running totals that spread a frequent key over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys with more than one in this many rows are broadcast; there are fewer of them than this.
FREQUENT = 1000
#: Rows that a running total orders in one group, about.
ROWS_PER_STRETCH = 1 << 15


def join_counted(rows: DataFrame, table: DataFrame, key: str, n: str) -> DataFrame:
    """``rows`` joined on ``key`` with ``table``, which has one row per key.

    ``n`` is the column of ``table`` that counts the key's rows. Keys that hold a
    large share of all rows are broadcast, so their rows stay where they are; only the
    rows of other keys are shuffled. ``table`` is read several times: stage it first.
    """
    total = table.agg(F.sum(n)).first()[0] or 0
    frequent = table.where(F.col(n) * FREQUENT > total)
    others = table.where(F.col(n) * FREQUENT <= total)
    spread = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(others, key)
    return rows.join(F.broadcast(frequent), key).unionByName(spread)


def running_total(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str, n_rows: int) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the earlier rows of the same ``keys``.

    Rows stand in an order that the first column of ``order``, a hash, decides. Only
    stretches of it are sorted in one group, whatever the number of rows (``n_rows``) of a key.
    """
    stretches = n_rows // ROWS_PER_STRETCH + 1
    valued = rows.withColumns({"stretch": F.pmod(F.col(order[0]), F.lit(stretches)), "counted": value})
    sums = valued.groupBy(*keys, "stretch").agg(F.sum("counted").alias("total"))
    earlier = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, "stretch", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy(*keys, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = valued.withColumn("inside", F.coalesce(F.sum("counted").over(before), F.lit(0)))
    placed = inside.join(starts, [*keys, "stretch"])
    return placed.select(*rows.columns, (F.col("start") + F.col("inside")).alias(name))
