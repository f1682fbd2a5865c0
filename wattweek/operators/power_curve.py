"""The best mean power held for set durations.

The power of a window of ``d`` seconds is a difference of running sums over the
recording, in which seconds without a reading count as 0 W. A best window can always
end at a reading, so gaps never have to be filled: for each reading, the running sum
up to it minus the one up to ``d`` seconds earlier is the window's total. Running
sums grow along the sorted readings, so the work doesn't depend on ``d``.

A recording may last for months. It is cut into days, and each day also gets the
readings before it that its first windows reach back to. The number of tasks follows
the number of readings, so what a task sorts doesn't grow with the store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DURATIONS = (5, 60, 300, 1200, 3600)
PART_SECONDS = 86_400
#: Readings that one task sorts, about.
TASK_ROWS = 1_000_000


def best_power(samples: DataFrame, durations: Sequence[int] = DURATIONS) -> DataFrame:
    """(activity_id, duration, best_watts) of every activity that lasts for ``duration``.

    An activity needs a power reading, and lasts from its first to its last sample.
    Repeated seconds count once, with their greatest power; negative power is 0.
    """
    reach = max(durations) - 1
    own = F.floor(F.col("time") / F.lit(PART_SECONDS))
    last = F.floor((F.col("time") + reach) / F.lit(PART_SECONDS))
    parts = samples.select("activity_id", "time", "watts", own.alias("own"), F.explode(F.sequence(own, last)).alias("part"))
    # Spark would merge small partitions by their compressed size, and readings compress well.
    tasks = max(samples.sparkSession.sparkContext.defaultParallelism, samples.count() // TASK_ROWS + 1)
    day = Window.partitionBy("activity_id", "part")
    repeated = F.lag("time").over(day.orderBy("time", F.desc("watts"))).eqNullSafe(F.col("time"))
    power = F.when(F.col("repeated"), 0).otherwise(F.greatest(F.coalesce("watts", F.lit(0)), F.lit(0)))
    seconds = parts.repartition(tasks, "activity_id", "part").withColumn("repeated", repeated).withColumn("power", power)
    upto = lambda end: F.coalesce(F.sum("power").over(day.orderBy("time").rangeBetween(Window.unboundedPreceding, end)), F.lit(0))
    totals = {f"total_{d}": upto(Window.currentRow) - upto(-d) for d in durations}
    windows = seconds.withColumns(totals).where("own = part")
    activity = windows.groupBy("activity_id").agg(
        (F.max("time") - F.min("time") + 1).alias("seconds"),
        F.count("watts").alias("readings"),
        *[F.max(name).alias(name) for name in totals],
    )
    held = [F.struct(F.lit(d).alias("duration"), (F.col(f"total_{d}") / F.lit(d)).alias("best_watts")) for d in durations]
    listed = activity.where("readings > 0").select("activity_id", "seconds", F.inline(F.array(*held)))
    return listed.where(F.col("seconds") >= F.col("duration")).drop("seconds")
