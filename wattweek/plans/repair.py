"""Cleaning a sample store after stopped or repeated ingests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattweek.sources.schemas import CHANNELS, SAMPLE_SCHEMA
from wattweek.sources.sinks import MAX_RECORDS_PER_FILE, WRITE_CHUNK_SECONDS

KEPT, ORPHAN, REPEAT, CONFLICT = "kept", "orphan", "repeat", "conflict"
SORTED_OUT = T.StructType(
    [*SAMPLE_SCHEMA.fields, T.StructField("copies", T.LongType()), T.StructField("outcome", T.StringType())]
)


def sort_out_samples(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Every sample with its ``outcome``, equal rows of one outcome once with their number as ``copies``.

    ``orphan`` rows have no activity. Of equal rows all but one are a ``repeat`` (two
    nulls are equal, two NaNs too). Of the different rows left for one second of an
    activity, the one with the greatest power is ``kept`` and the others ``conflict``.
    """
    # Equal rows are counted before any shuffle, so a row stored many times costs no more than another.
    rows = samples.groupBy("activity_id", *CHANNELS).agg(F.count(F.lit(1)).alias("copies"))
    known = activities.select(F.col("id").alias("activity_id"))
    unknown = samples.select("activity_id").distinct().join(known, "activity_id", "left_anti")
    marked = rows.join(unknown.withColumn("unknown", F.lit(True)), "activity_id", "left")
    orphan = F.col("activity_id").isNull() | F.col("unknown").isNotNull()

    # The window and the writer both use this partitioning: a day of one activity.
    spread = marked.withColumn("day", F.floor(F.col("time") / F.lit(WRITE_CHUNK_SECONDS))).repartition("activity_id", "day")
    others = [c for c in CHANNELS if c not in ("time", "watts")]
    second = Window.partitionBy("activity_id", "day", "time").orderBy(F.desc_nulls_last("watts"), *others)
    ranked = spread.withColumn("place", F.row_number().over(second))

    def part(outcome, copies):
        return F.struct(outcome.alias("outcome"), copies.cast("bigint").alias("copies"))

    parts = F.when(orphan, F.array(part(F.lit(ORPHAN), F.col("copies")))).otherwise(
        F.array(
            part(F.when(F.col("place") == 1, KEPT).otherwise(CONFLICT), F.lit(1)),
            part(F.lit(REPEAT), F.col("copies") - 1),
        )
    )
    outcomes = ranked.select("activity_id", *CHANNELS, F.inline(parts))
    return outcomes.where(F.col("copies") > 0).select(*SORTED_OUT.names)


def repair_sample_store(spark: SparkSession, samples: DataFrame, activities: DataFrame, target: str) -> DataFrame:
    """Write the repaired store and the removed rows to the new folder ``target``; count both per activity.

    ``<target>/outcome=kept`` is the repaired store, with one folder per activity;
    :func:`wattweek.sources.store.scan_samples` reads it. The folders beside it hold the
    removed rows by reason. One write makes them all, so no row is lost between them,
    and the store that was read stays as it is.
    """
    (
        sort_out_samples(samples, activities)
        .write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("outcome", "activity_id")
        .parquet(target)
    )
    saved = spark.read.schema(SORTED_OUT).parquet(target)

    def rows(outcome):
        return F.sum(F.when(F.col("outcome") == outcome, F.col("copies")).otherwise(0))

    return saved.groupBy("activity_id").agg(
        F.sum("copies").alias("rows_before"),
        rows(ORPHAN).alias("orphans"),
        rows(REPEAT).alias("repeats"),
        rows(CONFLICT).alias("conflicts"),
        rows(KEPT).alias("rows_after"),
        F.sum(F.when(F.col("outcome") == KEPT, F.col("watts"))).alias("watts_sum"),
    )
