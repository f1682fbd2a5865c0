"""The ingest reads restated as DuckDB SQL over the landed and stored tables.

A feed record is usable when it is a JSON object with an integer ``id`` and
a ``start_date`` text in ISO-8601 UTC form. The tests compare each statement
with the Spark result.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

from wattweek.sources.payload_sql import CHANNEL_TYPES, checked, decoded
from wattweek.sources.schemas import ACTIVITY_FIELDS

_ISO = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$'"

_VALID_FEED = f"""
f AS (
  SELECT received_at, athlete_id, record,
         CASE WHEN json_valid(record) THEN record END AS j
  FROM activity_feed
),
o AS (
  SELECT received_at, athlete_id, record,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j
  FROM f
),
p AS (
  SELECT received_at, athlete_id, record, j,
         CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
         json_extract_string(j, '$.start_date') AS sd
  FROM o
),
v AS (
  SELECT received_at, record, id,
         CAST(json_extract(j, '$.athlete.id') AS BIGINT) AS rec_athlete_id,
         TRY_CAST(replace(sd, 'Z', '+00:00') AS TIMESTAMPTZ) AS start_date,
         json_extract_string(j, '$.name') AS name,
         json_extract_string(j, '$.sport_type') AS sport_type,
         CAST(json_extract(j, '$.kilojoules') AS DOUBLE) AS kilojoules,
         CAST(json_extract(j, '$.device_watts') AS BOOLEAN) AS device_watts,
         CAST(json_extract(j, '$.moving_time') AS BIGINT) AS moving_time,
         CAST(json_extract(j, '$.elapsed_time') AS BIGINT) AS elapsed_time
  FROM p WHERE id IS NOT NULL AND regexp_matches(sd, {_ISO})
    AND TRY_CAST(replace(sd, 'Z', '+00:00') AS TIMESTAMPTZ) IS NOT NULL
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, record DESC) AS rk FROM v
  ) WHERE rk = 1
),
cursor AS (
  SELECT coalesce(max(start_date), TIMESTAMPTZ '2024-01-01 00:00:00+00') AS c FROM activities
)"""

SCAN_ACTIVITIES_SQL = "SELECT * REPLACE (start_date AT TIME ZONE 'UTC' AS start_date) FROM activities"

SCAN_SAMPLES_SQL = "SELECT * FROM samples"

HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(start_date), TIMESTAMPTZ '2024-01-01 00:00:00+00') AT TIME ZONE 'UTC' AS cursor
FROM activities"""

HIGH_WATER_MARK_BY_ATHLETE_SQL = """
SELECT struct_extract(athlete, 'id') AS athlete_id, max(start_date) AT TIME ZONE 'UTC' AS cursor,
       count(*) AS activities
FROM activities GROUP BY 1"""

PARSE_ACTIVITY_FEED_SQL = f"""
WITH {_VALID_FEED}
SELECT received_at AT TIME ZONE 'UTC' AS received_at, id, rec_athlete_id AS athlete_id,
       start_date AT TIME ZONE 'UTC' AS start_date, name, sport_type, kilojoules, device_watts,
       moving_time, elapsed_time
FROM v"""

DEDUPE_ACTIVITY_FEED_SQL = f"""
WITH {_VALID_FEED},
n AS (SELECT id, count(DISTINCT record) AS versions FROM v GROUP BY 1)
SELECT cur.id, received_at AT TIME ZONE 'UTC' AS received_at, rec_athlete_id AS athlete_id,
       start_date AT TIME ZONE 'UTC' AS start_date, name, kilojoules, versions
FROM cur JOIN n ON cur.id = n.id"""

ACTIVITIES_AFTER_SQL = f"""
WITH {_VALID_FEED}
SELECT id, rec_athlete_id AS athlete_id, start_date AT TIME ZONE 'UTC' AS start_date,
       received_at AT TIME ZONE 'UTC' AS received_at
FROM cur, cursor WHERE start_date > c"""

MISSED_LATE_UPLOADS_SQL = f"""
WITH {_VALID_FEED},
first AS (SELECT id, min(received_at) AS first_received_at FROM v GROUP BY 1)
SELECT cur.id, start_date AT TIME ZONE 'UTC' AS start_date,
       first_received_at AT TIME ZONE 'UTC' AS first_received_at,
       CAST(epoch_us(first_received_at) - epoch_us(start_date) AS DOUBLE) / 3.6e9 AS lag_hours
FROM cur JOIN first ON cur.id = first.id, cursor
WHERE start_date <= c AND cur.id NOT IN (SELECT id FROM activities)"""

_CHANNELS = [
    "time", "watts", "heartrate", "cadence", "temp", "distance", "altitude",
    "velocity_smooth", "grade_smooth", "moving", "latlng",
]


def _len(channel: str) -> str:
    return f"json_array_length(json_extract(payload, '$.{channel}.data'))"


_UNEQUAL = " OR ".join(
    f"coalesce({_len(c)} <> {_len('time')}, false)" for c in _CHANNELS if c != "time"
)

VALIDATE_CHANNEL_PAYLOADS_SQL = f"""
WITH k0 AS (
  SELECT activity_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload
  FROM stream_payloads
),
k AS (
  SELECT activity_id, received_at, payload,
         CASE WHEN json_type(payload) = 'OBJECT' THEN len(json_keys(payload)) END AS channels
  FROM k0
)
SELECT activity_id, received_at AT TIME ZONE 'UTC' AS received_at,
       CASE WHEN channels IS NULL THEN 'bad_json'
            WHEN channels = 0 THEN 'empty'
            WHEN {_len('time')} IS NULL THEN 'no_time'
            WHEN {_UNEQUAL} THEN 'unequal_lengths'
            ELSE 'ok' END AS status,
       CAST(channels AS INTEGER) AS channels,
       CAST(CASE WHEN channels IS NOT NULL THEN {_len('time')} END AS BIGINT) AS time_length
FROM k"""


def _latest_payloads_of(ids: str) -> str:
    return f"""
lp AS (
  SELECT activity_id, received_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY received_at DESC, payload DESC) AS rk
    FROM stream_payloads WHERE activity_id IN (SELECT id FROM {ids})
  ) WHERE rk = 1
)"""


_ARRAY_COLUMNS = ",\n".join(
    f"  CAST(json_extract(j, '$.{c}.data') AS {t}[]) AS {c}" for c, t in CHANNEL_TYPES
)

ACTIVITY_CHANNELS_SQL = f"""
WITH {_VALID_FEED[1:]},
after AS (SELECT id FROM cur, cursor WHERE start_date > c),
{_latest_payloads_of("after")[1:]},
pj AS (SELECT activity_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM lp)
SELECT activity_id,
{_ARRAY_COLUMNS}
FROM pj"""

_ALL_LATEST = """
lp AS (
  SELECT activity_id, received_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY received_at DESC, payload DESC) AS rk
    FROM stream_payloads
  ) WHERE rk = 1
)"""

MERGE_CHANNEL_SETS_SQL = f"""
WITH {_ALL_LATEST[1:]},
{decoded()[1:]}
SELECT * FROM samples
UNION ALL
SELECT * FROM smp"""

WRITE_SAMPLES_SQL = f"""
WITH {_ALL_LATEST[1:]},
{decoded()[1:]},
after AS (
  SELECT activity_id, time FROM samples WHERE activity_id NOT IN (SELECT activity_id FROM smp)
  UNION ALL
  SELECT activity_id, time FROM smp
)
SELECT activity_id, count(*) AS rows, min(time) AS min_time, max(time) AS max_time
FROM after GROUP BY 1"""

WRITE_ACTIVITIES_SQL = f"""
WITH {_VALID_FEED[1:]},
batch AS (SELECT * FROM cur WHERE id NOT IN (SELECT id FROM activities))
SELECT id, start_date AT TIME ZONE 'UTC' AS start_date, name, kilojoules, false AS is_new
FROM activities
UNION ALL
SELECT id, start_date AT TIME ZONE 'UTC', name, kilojoules, true FROM batch"""

INCREMENTAL_SYNC_SQL = f"""
WITH {_VALID_FEED[1:]},
newv AS (
  SELECT v.* FROM v, cursor WHERE start_date > c AND id NOT IN (SELECT id FROM activities)
),
newcur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, record DESC) AS rk2
    FROM newv
  ) WHERE rk2 = 1
),
{_latest_payloads_of("newcur")[1:]},
{checked("lp")[1:]}
SELECT n.id AS activity_id, n.start_date AT TIME ZONE 'UTC' AS start_date,
       coalesce(st.time_length, 0) AS sample_rows
FROM newcur n LEFT JOIN st ON st.activity_id = n.id
WHERE st.status IS NULL OR st.status IN ('ok', 'empty', 'no_time')"""

STREAM_INGEST_SQL = f"""
WITH {_VALID_FEED[1:]},
cand AS (SELECT * FROM cur WHERE id NOT IN (SELECT id FROM activities)),
{_latest_payloads_of("cand")[1:]},
{checked("lp")[1:]}
SELECT cand.id AS activity_id, cand.start_date AT TIME ZONE 'UTC' AS start_date,
       coalesce(st.time_length, 0) AS sample_rows
FROM cand JOIN st ON st.activity_id = cand.id
WHERE st.status IN ('ok', 'empty', 'no_time')"""

STREAM_FEED_VALIDATION_SQL = f"""
WITH f0 AS (
  SELECT received_at, athlete_id, record, CASE WHEN json_valid(record) THEN record END AS j0
  FROM activity_feed
),
o AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM f0),
p AS (
  SELECT received_at, athlete_id, record, j,
         CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
         json_extract_string(j, '$.start_date') AS sd
  FROM o
),
s AS (
  SELECT *,
         CASE WHEN j IS NULL THEN 'bad_json'
              WHEN id IS NULL THEN 'missing_id'
              WHEN sd IS NULL OR NOT regexp_matches(sd, {_ISO})
                   OR TRY_CAST(replace(sd, 'Z', '+00:00') AS TIMESTAMPTZ) IS NULL
                THEN 'missing_start_date'
              ELSE 'ok' END AS st,
         row_number() OVER (PARTITION BY received_at, athlete_id, record) AS rn
  FROM p
)
SELECT received_at AT TIME ZONE 'UTC' AS received_at, athlete_id, id,
       CASE WHEN rn > 1 THEN 'duplicate' ELSE st END AS status
FROM s"""


def _duck_type(dtype) -> object:
    if isinstance(dtype, T.StructType):
        return {f.name: _duck_type(f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return [_duck_type(dtype.elementType)]
    return {
        "bigint": "BIGINT",
        "double": "DOUBLE",
        "boolean": "BOOLEAN",
        "string": "VARCHAR",
        "timestamp": "VARCHAR",
    }[dtype.simpleString()]


def _upsert_sql() -> str:
    spec = json.dumps({n: _duck_type(t) for n, t in ACTIVITY_FIELDS})
    names = [n for n, _ in ACTIVITY_FIELDS]
    differs = " OR ".join(
        (
            "a.start_date IS DISTINCT FROM r.start_ts"
            if n == "start_date"
            else f'a."{n}" IS DISTINCT FROM r.rec."{n}"'
        )
        for n in names
    )

    def pick(n: str) -> str:
        new = "start_ts" if n == "start_date" else f'rec."{n}"'
        return f'CASE WHEN changed THEN {new} ELSE "{n}" END'

    return f"""
WITH {_VALID_FEED[1:]},
r AS (
  SELECT id, start_date AS start_ts, json_transform(record, '{spec}') AS rec FROM cur
),
m AS (
  SELECT a.*, r.start_ts, r.rec, coalesce(r.id IS NOT NULL AND ({differs}), false) AS changed
  FROM activities a LEFT JOIN r ON a.id = r.id
)
SELECT id, ({pick("start_date")}) AT TIME ZONE 'UTC' AS start_date, {pick("name")} AS name,
       {pick("kilojoules")} AS kilojoules, {pick("private")} AS private, changed
FROM m"""


UPSERT_ACTIVITY_RECORDS_SQL = _upsert_sql()


def _week(expr: str) -> str:
    return f"CAST(date_trunc('week', ({expr}) AT TIME ZONE 'UTC') AS DATE)"


def _power(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} <= -1 THEN 0 WHEN {col} <= 138 THEN 1 "
        f"WHEN {col} <= 188 THEN 2 WHEN {col} <= 225 THEN 3 WHEN {col} <= 263 THEN 4 "
        f"WHEN {col} <= 300 THEN 5 WHEN {col} <= 375 THEN 6 WHEN {col} <= 1000 THEN 7 ELSE 8 END"
    )


def _hr(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} <= 0 THEN 0 WHEN {col} <= 106 THEN 1 "
        f"WHEN {col} <= 140 THEN 2 WHEN {col} <= 157 THEN 3 WHEN {col} <= 174 THEN 4 "
        f"WHEN {col} <= 210 THEN 5 ELSE 6 END"
    )


def _lookback(weeks: int) -> str:
    return (
        "(date_trunc('week', (SELECT max(start_date) FROM acts2) AT TIME ZONE 'UTC')"
        f" - INTERVAL '{7 * weeks} days')"
    )


def _zone_rows(weeks: int) -> str:
    return f"""
  SELECT {_week('a.start_date + to_seconds(s.time)')} AS week_start,
         {_power('s.watts')} AS pz, {_hr('s.heartrate')} AS hz
  FROM samples2 s JOIN acts2 a ON s.activity_id = a.id
  WHERE a.start_date AT TIME ZONE 'UTC' >= {_lookback(weeks)}"""


DAILY_REFRESH_SQL = f"""
WITH {_VALID_FEED[1:]},
newv AS (
  SELECT v.* FROM v, cursor WHERE start_date > c AND id NOT IN (SELECT id FROM activities)
),
newcur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, record DESC) AS rk2
    FROM newv
  ) WHERE rk2 = 1
),
{_latest_payloads_of("newcur")[1:]},
{decoded("lp")[1:]},
committed AS (
  SELECT n.id, n.start_date, n.kilojoules FROM newcur n LEFT JOIN st ON st.activity_id = n.id
  WHERE st.status IS NULL OR st.status IN ('ok', 'empty', 'no_time')
),
acts2 AS (
  SELECT id, start_date, kilojoules FROM activities
  UNION ALL SELECT id, start_date, kilojoules FROM committed
),
samples2 AS (
  SELECT activity_id, time, watts, heartrate FROM samples
  WHERE activity_id NOT IN (SELECT id FROM committed)
  UNION ALL
  SELECT activity_id, time, watts, heartrate FROM smp WHERE activity_id IN (SELECT id FROM committed)
),
z24 AS ({_zone_rows(24)}),
z1 AS ({_zone_rows(1)}),
latest AS (SELECT max(week_start) AS w FROM z1 WHERE pz IS NOT NULL)
SELECT 'sync' AS stage, (SELECT count(*) FROM committed) AS rows
UNION ALL
SELECT 'weekly_energy', (SELECT count(DISTINCT {_week('start_date')}) FROM acts2)
UNION ALL
SELECT 'weekly_distributions',
       (SELECT count(DISTINCT {_week('start_date')}) FROM acts2
        WHERE start_date AT TIME ZONE 'UTC' >= {_lookback(24)})
       + (SELECT count(DISTINCT (week_start, pz)) FROM z24 WHERE pz IS NOT NULL)
       + (SELECT count(DISTINCT (week_start, hz)) FROM z24 WHERE hz IS NOT NULL)
UNION ALL
SELECT 'latest_week',
       (SELECT count(DISTINCT pz) FROM z1, latest WHERE week_start = w AND pz IS NOT NULL)
       + (SELECT count(DISTINCT hz) FROM z1, latest WHERE week_start = w AND hz IS NOT NULL)"""
