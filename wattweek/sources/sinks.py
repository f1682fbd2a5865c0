"""Writers for the sample store, the activity store and report outputs.

The sample store keeps one Parquet partition per activity
(``activity_id=<id>`` folders), as the ingest has always laid it out. Writes
use dynamic partition overwrite, so a batch replaces exactly the partitions
of its own activities and every other activity keeps its files. Before the
write the batch is hash-partitioned on ``activity_id`` and day of recording,
so an ordinary activity is written by one task into one file, while a
recording spanning months is split over many tasks.

For scale the store can also be laid out by each activity's start week
(:func:`write_samples_by_week`), which keeps partitions large and lets
week-bounded reports prune folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattweek.functions.weeks import week_start
from wattweek.sources.schemas import ACTIVITY_SCHEMA, CHANNEL_FIELDS


def conform_samples(samples: DataFrame) -> DataFrame:
    """Cast to the declared sample schema, adding null columns for missing channels."""
    cols = [F.col("activity_id").cast("bigint").alias("activity_id")]
    for name, dtype in CHANNEL_FIELDS:
        if name in samples.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return samples.select(*cols)


def conform_activities(activities: DataFrame) -> DataFrame:
    """Select the 54 declared activity fields in order, cast to their types."""
    return activities.select(*[F.col(f.name).cast(f.dataType) for f in ACTIVITY_SCHEMA.fields])


# Rows of one activity are spread over write tasks by day of recording, so a
# recording that spans months is written by many tasks into one folder.
WRITE_CHUNK_SECONDS = 86_400
MAX_RECORDS_PER_FILE = 5_000_000


def write_samples(samples: DataFrame, path: str) -> None:
    """Write samples into the per-activity store, replacing only the batch's activities."""
    batch = conform_samples(samples)
    chunk = F.floor(F.col("time") / F.lit(WRITE_CHUNK_SECONDS))
    (
        batch.repartition("activity_id", chunk)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("activity_id")
        .parquet(path)
    )


def clear_partition(spark: SparkSession, path: str, column: str, value, schema: T.StructType) -> None:
    """Overwrite one partition of a table with no rows; dynamic overwrite cannot write an empty one."""
    folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
    fields = [f for f in schema.fields if f.name != column]
    spark.createDataFrame([], T.StructType(fields)).write.mode("overwrite").parquet(f"{path}/{column}={folder}")


def _text_options(fmt: str) -> dict[str, str]:
    """JSON keeps null fields and whole microseconds."""
    if fmt != "json":
        return {}
    return {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


def append_activities(records: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append whole activity records to the store, null fields written out."""
    writer = conform_activities(records).write.mode("append")
    writer.options(**_text_options(fmt)).format(fmt).save(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` as the whole table at ``path``, replacing its previous content."""
    df.write.mode("overwrite").options(**_text_options(fmt)).format(fmt).save(path)


def write_series(report: DataFrame, path: str, fmt: str = "json") -> None:
    """Save a report's rows, replacing the previous output and keeping null values.

    Reports are small (weeks by zones), so they are written as one file.
    """
    replace_table(report.coalesce(1), path, fmt)


def write_samples_by_week(samples: DataFrame, activities: DataFrame, path: str) -> None:
    """Write samples partitioned by their activity's start week (``start_week``).

    Samples without an activity record go to the null ``start_week``
    partition. Dynamic overwrite replaces only the weeks present in the input,
    so callers pass the whole content of every week they rewrite.
    """
    write_weeked_samples(with_start_week(samples, activities), path)


def with_start_week(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Samples in the declared schema plus their activity's ``start_week`` (null if none)."""
    weeks = activities.select(
        F.col("id").alias("activity_id"), week_start("start_date").alias("start_week")
    )
    return conform_samples(samples).join(weeks, "activity_id", "left")


def write_weeked_samples(rows: DataFrame, path: str) -> None:
    """Write rows that carry ``start_week``, replacing only the weeks they hold."""
    (
        rows.repartition("start_week", "activity_id", F.floor(F.col("time") / F.lit(WRITE_CHUNK_SECONDS)))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("start_week")
        .parquet(path)
    )
