"""The layout of a training-data warehouse folder.

A warehouse root holds one Parquet table per name: ``activities`` (committed
records), ``samples`` (stored time series), ``activity_feed`` (the landed
activity listing) and ``stream_payloads`` (landed channel payloads), each at
``<root>/<name>.parquet``. The activity store may instead be ``<root>/activities.json``,
a folder of JSON records such as one file per activity. Jobs take the root as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattweek.sources.schemas import FEED_SCHEMA, PAYLOADS_SCHEMA
from wattweek.sources.store import holds_files, scan_activities, scan_samples

ACTIVITIES = "activities"
SAMPLES = "samples"
FEED = "activity_feed"
PAYLOADS = "stream_payloads"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def activity_store(spark: SparkSession, root: str) -> tuple[str, str]:
    """Path and format of the activity store: Parquet, unless only a JSON one exists."""
    parquet, json = table_path(root, ACTIVITIES), f"{root.rstrip('/')}/{ACTIVITIES}.json"
    if not holds_files(spark, parquet, "parquet") and holds_files(spark, json, "json"):
        return json, "json"
    return parquet, "parquet"


def activities(spark: SparkSession, root: str) -> DataFrame:
    return scan_activities(spark, *activity_store(spark, root))


def samples(spark: SparkSession, root: str) -> DataFrame:
    return scan_samples(spark, table_path(root, SAMPLES))


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed listing; unlike the stores, it must exist."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(root, FEED))


def payloads(spark: SparkSession, root: str) -> DataFrame:
    """The landed payloads; without them a sync would commit activities as having no samples."""
    return spark.read.schema(PAYLOADS_SCHEMA).parquet(table_path(root, PAYLOADS))
