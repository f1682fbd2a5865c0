"""Taking over a store of many small files: one JSON record and one sample file per activity.

Sample files differ in their channels, and one device's power may be whole numbers where
another's are real ones, so no single schema reads them all. Spark lists the files, and
tasks read each one under its own schema and return its rows under the store's.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wattweek.sources.schemas import SAMPLE_SCHEMA
from wattweek.sources.sinks import replace_table
from wattweek.sources.store import scan_activities

#: Rows of a file that a task holds at once.
ROWS_READ = 65_536
FILES_PER_TASK = 200


def _open(path: str) -> pa.NativeFile:
    """A file by the address that Spark gives it, ``file:/...`` for local ones."""
    if path.startswith("file:"):
        path = "file:///" + path[5:].lstrip("/")
    system, inner = pyarrow.fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def _read_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the listed files in the store's schema: null where a file lacks a channel.

    A cast that would change a value, such as a power of 100.5 W, fails and names the file.
    """
    schema = to_arrow_schema(SAMPLE_SCHEMA)
    for batch in batches:
        for path, activity_id in zip(batch["path"].to_pylist(), batch["activity_id"].to_pylist()):
            with _open(path) as file:
                for rows in pyarrow.parquet.ParquetFile(file).iter_batches(ROWS_READ):
                    held = dict(zip(rows.schema.names, rows.columns)) | {"activity_id": pa.repeat(activity_id, len(rows))}
                    try:
                        columns = [held[f.name].cast(f.type) if f.name in held else pa.nulls(len(rows), f.type) for f in schema]
                    except pa.ArrowInvalid as err:
                        raise ValueError(f"{path} holds values that the sample store cannot keep: {err}") from err
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)


def scan_sample_files(spark: SparkSession, root: str) -> DataFrame:
    """All samples below ``root``, which has a folder ``activity_id=<id>`` with Parquet files per activity.

    Workers open the files themselves, so the storage must be one that Arrow can address.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("basePath", root).load(root)
    listed = files.select("path", F.col("activity_id").cast("bigint").alias("activity_id"))
    tasks = listed.count() // FILES_PER_TASK + spark.sparkContext.defaultParallelism
    return listed.repartition(tasks, "path").mapInArrow(_read_samples, SAMPLE_SCHEMA)


def import_activity_files(spark: SparkSession, records: str, samples: str, activities_table: str, samples_table: str) -> DataFrame:
    """Import a folder of JSON records and one of sample files into an activity and a sample table.

    Returns one row per activity found in either: its record's start, name and energy,
    the number of its samples and the sums of their power and heart rate.
    """
    replace_table(scan_activities(spark, records, "json"), activities_table)
    replace_table(scan_sample_files(spark, samples), samples_table)
    found = spark.read.schema(SAMPLE_SCHEMA).parquet(samples_table).groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("sample_rows"), F.sum("watts").alias("watts_sum"), F.sum("heartrate").alias("heartrate_sum")
    )
    imported = scan_activities(spark, activities_table).select(F.col("id").alias("activity_id"), "start_date", "name", "kilojoules")
    return imported.join(found, "activity_id", "full").select(
        "activity_id", "start_date", "name", "kilojoules",
        F.coalesce("sample_rows", F.lit(0)).alias("sample_rows"), "watts_sum", "heartrate_sum",
    )
