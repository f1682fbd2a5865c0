"""Small hand-built stores with a hand-computed expected result.

The activities and samples are made up for the tests. They cover the start
of an activity before the lookback cutoff, a start exactly on it, zone edges,
a gap, null readings, an activity crossing into the next week, a newest week
without power and samples without an activity record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweek.sources.schemas import ACTIVITY_SCHEMA, SAMPLE_SCHEMA

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 1, 17, 12, 0, 0, tzinfo=UTC)


def activities(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [
        (1, dt.datetime(2024, 1, 7, 23, 59, 59, tzinfo=UTC), 50.0, 7, "Ride"),
        (2, dt.datetime(2024, 1, 8, 0, 0, 0, tzinfo=UTC), 100.5, 7, "Ride"),
        (3, dt.datetime(2024, 1, 14, 23, 59, 59, tzinfo=UTC), 20.0, 8, "VirtualRide"),
        (4, dt.datetime(2024, 1, 16, 8, 0, 0, tzinfo=UTC), None, 8, "Run"),
    ]
    small = spark.createDataFrame(
        rows, "id bigint, start_date timestamp, kilojoules double, athlete_id bigint, sport_type string"
    )
    cols = []
    for field in ACTIVITY_SCHEMA.fields:
        if field.name == "athlete":
            cols.append(F.struct(F.col("athlete_id").alias("id"), F.lit(1).cast("bigint").alias("resource_state")).alias("athlete"))
        elif field.name in small.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "utc_offset":
            cols.append(F.lit(0.0).alias("utc_offset"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return small.select(*cols)


SAMPLE_ROWS = [
    (1, 0, 100, 100),
    (1, 5, 100, 100),
    (2, 0, 0, 0),
    (2, 1, 138, 106),
    (2, 2, 139, 107),
    (2, 60, 1001, 211),
    (2, 61, None, 140),
    (3, 0, 200, 150),
    (3, 1, None, 150),
    (4, 0, None, 120),
    (99, 0, 300, 160),
]


def samples(spark: SparkSession, rows=None) -> DataFrame:
    small = spark.createDataFrame(
        rows or SAMPLE_ROWS, "activity_id bigint, time bigint, watts bigint, heartrate bigint"
    )
    cols = [
        (F.col(f.name) if f.name in small.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SAMPLE_SCHEMA.fields
    ]
    return small.select(*cols)
