"""Declared schemas of the activity store, the sample store and landed payloads.

Every reader uses these instead of inference: inference needs an extra pass,
turns always-null fields into strings and fails on an empty folder.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_S = T.StringType()

# The 54 fields of an activity record, in the order the upstream API writes them.
ACTIVITY_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", _L),
    ("achievement_count", _L),
    ("athlete", T.StructType([T.StructField("id", _L), T.StructField("resource_state", _L)])),
    ("athlete_count", _L),
    ("average_speed", _D),
    ("average_watts", _D),
    ("comment_count", _L),
    ("commute", _B),
    ("device_watts", _B),
    ("distance", _D),
    ("elapsed_time", _L),
    ("elev_high", _D),
    ("elev_low", _D),
    ("end_latlng", T.ArrayType(_D)),
    ("external_id", _S),
    ("flagged", _B),
    ("gear_id", _S),
    ("has_kudoed", _B),
    ("hide_from_home", _B),
    ("kilojoules", _D),
    ("kudos_count", _L),
    ("manual", _B),
    (
        "map",
        T.StructType(
            [
                T.StructField("id", _S),
                T.StructField("polyline", _S),
                T.StructField("summary_polyline", _S),
            ]
        ),
    ),
    ("max_speed", _D),
    ("max_watts", _L),
    ("moving_time", _L),
    ("name", _S),
    ("photo_count", _L),
    ("private", _B),
    ("sport_type", _S),
    ("start_date", T.TimestampType()),
    ("start_date_local", _S),
    ("start_latlng", T.ArrayType(_D)),
    ("timezone", _S),
    ("total_elevation_gain", _D),
    ("total_photo_count", _L),
    ("trainer", _B),
    ("type", _S),
    ("upload_id", _L),
    ("upload_id_str", _S),
    ("weighted_average_watts", _L),
    ("workout_type", _L),
    ("utc_offset", _D),
    ("location_city", _S),
    ("location_state", _S),
    ("location_country", _S),
    ("pr_count", _L),
    ("suffer_score", _L),
    ("has_heartrate", _B),
    ("average_heartrate", _D),
    ("max_heartrate", _L),
    ("average_cadence", _D),
    ("from_accepted_tag", _B),
    ("visibility", _S),
]

ACTIVITY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACTIVITY_FIELDS])

# A landed JSON record: same fields, but start_date arrives as ISO-8601 text
# and is validated before it becomes an instant.
FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(n, _S if n == "start_date" else t, True)
        for n, t in ACTIVITY_FIELDS
    ]
)

# Sample channels with their stored types, in store order.
CHANNEL_FIELDS: list[tuple[str, T.DataType]] = [
    ("time", _L),
    ("watts", _L),
    ("heartrate", _L),
    ("cadence", _L),
    ("temp", _L),
    ("distance", _D),
    ("altitude", _D),
    ("velocity_smooth", _D),
    ("grade_smooth", _D),
    ("moving", _B),
    ("latlng", T.ArrayType(_D)),
]
CHANNELS: list[str] = [n for n, _ in CHANNEL_FIELDS]
READING_CHANNELS: list[str] = [n for n in CHANNELS if n != "time"]

SAMPLE_SCHEMA = T.StructType(
    [T.StructField("activity_id", _L, True)]
    + [T.StructField(n, t, True) for n, t in CHANNEL_FIELDS]
)

# A landed channel payload: channel name -> {"data": [...], ...}. Devices write whole
# readings as 100 or as 100.0, so every number is parsed as a real one.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(
            n,
            T.StructType(
                [
                    T.StructField("data", T.ArrayType(_D if t == _L else t), True),
                    T.StructField("series_type", _S, True),
                    T.StructField("original_size", _L, True),
                    T.StructField("resolution", _S, True),
                ]
            ),
            True,
        )
        for n, t in CHANNEL_FIELDS
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("athlete_id", _L, True),
        T.StructField("record", _S, True),
    ]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", _L, True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("payload", _S, True),
    ]
)
