"""Streaming reads of landed tables and idempotent per-batch outputs.

Landed tables are Parquet files in a landing folder; a table is selected by
its file-name pattern, so several tables can share one folder. Every
streaming job here processes micro-batches with ``foreachBatch`` and writes
each batch's output into its own ``batch_id=<n>`` partition with dynamic
partition overwrite. When a batch is replayed after a failure, its output
is replaced rather than appended again, so a restart never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over the Parquet files in ``folder`` matching ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing a replay's output.

    ``by`` names further partition columns placed before ``batch_id``, so
    later lookups can prune on them.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything written by :func:`write_batch` so far (zero rows when nothing yet)."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(parts: DataFrame, keys) -> DataFrame:
    """Rows of each key from the newest batch that wrote that key.

    A key recomputed in a later batch supersedes its earlier output, so the
    result is the same whatever order the inputs arrived in.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    newest = parts.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return parts.join(newest, [*keys, "batch_id"], "left_semi")
