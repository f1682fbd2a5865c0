"""Readers for the activity store and the sample store.

Both stores are read under declared schemas. A missing or empty store reads
as zero rows with the declared schema, so a first run needs no special case.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattweek.sources.schemas import ACTIVITY_SCHEMA, SAMPLE_SCHEMA


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    name = cond() if callable(cond) else None
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def holds_files(spark: SparkSession, path: str, fmt: str) -> bool:
    """Whether there is anything at ``path``, wherever it is stored."""
    try:
        spark.read.schema(ACTIVITY_SCHEMA).format(fmt).load(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return False
        raise
    return True


def read_store(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read ``path`` in format ``fmt`` under ``schema``; missing gives zero rows."""
    reader = spark.read.schema(schema).options(**options)
    try:
        df = reader.format(fmt).load(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return empty_frame(spark, schema)
        raise
    return df.select(*[F.col(f.name) for f in schema.fields])


def scan_activities(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All stored activity records as one typed table of 54 declared fields.

    ``fmt`` is ``parquet`` or ``json`` (one JSON record per line or per file,
    instants written with a trailing ``Z``). Text fields are returned as stored;
    ``start_date_local`` stays text because its trailing ``Z`` is misleading.
    """
    options = {}
    if fmt == "json":
        options = {
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
            "mode": "PERMISSIVE",
        }
    return read_store(spark, path, ACTIVITY_SCHEMA, fmt, **options)


def scan_samples(spark: SparkSession, path: str) -> DataFrame:
    """All stored samples under the declared sample schema.

    Works on a flat Parquet table and on a store partitioned by
    ``activity_id=<id>`` folders (the id is then taken from the folder name as
    a 64-bit integer). Channels a file lacks are null; repeats are kept.
    """
    return read_store(spark, path, SAMPLE_SCHEMA, "parquet")


def scan_samples_by_week(spark: SparkSession, path: str) -> DataFrame:
    """A sample store laid out by activity start week, with its ``start_week`` column.

    Lookback reports filter on ``start_week``, so Spark reads only the folders
    of weeks inside the lookback.
    """
    schema = T.StructType([*SAMPLE_SCHEMA.fields, T.StructField("start_week", T.DateType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return empty_frame(spark, schema)
        raise
