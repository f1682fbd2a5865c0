"""Parsing and validating the landed activity listing.

Each feed row carries one activity record as JSON text. A record is usable
when it is a JSON object with a non-null integer ``id`` and a non-null
ISO-8601 ``start_date`` in UTC (trailing ``Z``). Records are parsed under the
declared record schema, never inferred; unusable rows are kept aside with
their original text and a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattweek.sources.schemas import ACTIVITY_FIELDS, FEED_RECORD_SCHEMA

# ISO-8601 instant in UTC with an optional fraction of up to six digits.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

STATUS_OK = "ok"
STATUS_BAD_JSON = "bad_json"
STATUS_MISSING_ID = "missing_id"
STATUS_MISSING_START = "missing_start_date"
STATUS_DUPLICATE = "duplicate"


def parse_instant(text: Column, any_offset: bool = False) -> Column:
    """An ISO-8601 text as an instant; null unless it ends in ``Z`` or, if allowed, in an offset."""
    return F.when(
        text.rlike(ISO_PATTERN if any_offset else ISO_UTC_PATTERN), F.try_to_timestamp(text, F.lit(ISO_UTC_FORMAT))
    )


def is_one_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; JSON functions ignore what follows the first value."""
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<id: string>>")
    return F.json_object_keys(text).isNotNull() & (F.size(whole) == 1)


def with_parsed_record(feed: DataFrame, column: str = "record", any_offset: bool = False) -> DataFrame:
    """Add ``rec`` (the record parsed under the declared schema), ``start`` and ``status``.

    ``status`` is ``bad_json`` when the text is not a JSON object,
    ``missing_id`` when ``id`` is absent, null or not an integer,
    ``missing_start_date`` when ``start_date`` is absent, null or not an ISO
    UTC instant (or one with another offset, if ``any_offset``), and ``ok`` otherwise.
    """
    text = F.col(column)
    rec = F.from_json(text, FEED_RECORD_SCHEMA)
    out = feed.withColumns(
        {
            "_whole": F.coalesce(is_one_object(text), F.lit(False)),
            "rec": rec,
        }
    ).withColumn("start", parse_instant(F.col("rec.start_date"), any_offset))
    status = (
        F.when(~F.col("_whole"), F.lit(STATUS_BAD_JSON))
        .when(F.col("rec.id").isNull(), F.lit(STATUS_MISSING_ID))
        .when(F.col("start").isNull(), F.lit(STATUS_MISSING_START))
        .otherwise(F.lit(STATUS_OK))
    )
    return out.withColumn("status", status).drop("_whole")


def record_columns() -> list[Column]:
    """The 54 activity fields of a parsed record, ``start_date`` as an instant."""
    return [
        (F.col("start") if name == "start_date" else F.col(f"rec.{name}")).alias(name)
        for name, _ in ACTIVITY_FIELDS
    ]


def parse_activity_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the landed listing into typed records and a quarantine.

    Returns ``(records, quarantine)``. ``records`` has one row per usable feed
    row (repeats and versions kept) with the main typed fields; ``quarantine``
    has the unusable rows with ``received_at``, ``athlete_id``, the original
    ``record`` text and a ``reason``.
    """
    parsed = with_parsed_record(feed)
    good = parsed.where(F.col("status") == STATUS_OK).select(
        "received_at",
        F.col("rec.id").alias("id"),
        F.col("rec.athlete.id").alias("athlete_id"),
        F.col("start").alias("start_date"),
        F.col("rec.name").alias("name"),
        F.col("rec.sport_type").alias("sport_type"),
        F.col("rec.kilojoules").alias("kilojoules"),
        F.col("rec.device_watts").alias("device_watts"),
        F.col("rec.moving_time").alias("moving_time"),
        F.col("rec.elapsed_time").alias("elapsed_time"),
    )
    bad = parsed.where(F.col("status") != STATUS_OK).select(
        "received_at", "athlete_id", "record", F.col("status").alias("reason")
    )
    return good, bad


def valid_records(feed: DataFrame) -> DataFrame:
    """Usable feed rows as ``received_at``, ``record`` text and the full typed record.

    Columns: ``received_at``, ``record``, then the 54 activity fields.
    """
    parsed = with_parsed_record(feed).where(F.col("status") == STATUS_OK)
    return parsed.select("received_at", "record", *record_columns())


def latest_versions(records: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key``: the latest ``received_at``, ties broken by the greatest text.

    A key holds only its own re-listings and edits, so each window partition is
    small however many keys there are.
    """
    order = Window.partitionBy(key).orderBy(F.desc("received_at"), F.desc("record"))
    return (
        records.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def current_records(feed: DataFrame) -> DataFrame:
    """The current version of every listed activity (full typed record plus ``received_at``)."""
    return latest_versions(valid_records(feed))


def dedupe_activity_feed(feed: DataFrame) -> DataFrame:
    """One row per listed id: its current version and how many distinct texts it had."""
    records = valid_records(feed)
    versions = records.groupBy("id").agg(F.count_distinct("record").alias("versions"))
    current = latest_versions(records).select(
        "id",
        "received_at",
        F.col("athlete.id").alias("athlete_id"),
        "start_date",
        "name",
        "kilojoules",
    )
    return current.join(versions, "id")


def feed_validation(feed: DataFrame) -> DataFrame:
    """Status of every feed row; of ``k`` identical rows, ``k - 1`` are ``duplicate``.

    Identical means the same ``received_at``, ``athlete_id`` and record text.
    """
    parsed = with_parsed_record(feed)
    same = Window.partitionBy("received_at", "athlete_id", "record").orderBy("received_at")
    return parsed.select(
        "received_at",
        "athlete_id",
        F.when(F.col("status") != STATUS_BAD_JSON, F.col("rec.id")).alias("id"),
        F.when(F.row_number().over(same) > 1, F.lit(STATUS_DUPLICATE))
        .otherwise(F.col("status"))
        .alias("status"),
    )
