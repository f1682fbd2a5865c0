"""Payload checks and decoding restated as DuckDB SQL over ``stream_payloads``.

Channel arrays are cast from JSON to typed lists and read by position. The
tests compare each statement with the Spark result.
"""

from __future__ import annotations

CHANNEL_TYPES = [
    ("time", "BIGINT"),
    ("watts", "BIGINT"),
    ("heartrate", "BIGINT"),
    ("cadence", "BIGINT"),
    ("temp", "BIGINT"),
    ("distance", "DOUBLE"),
    ("altitude", "DOUBLE"),
    ("velocity_smooth", "DOUBLE"),
    ("grade_smooth", "DOUBLE"),
    ("moving", "BOOLEAN"),
    ("latlng", "DOUBLE[]"),
]


def _len(channel: str) -> str:
    return f"json_array_length(json_extract(payload, '$.{channel}.data'))"


_UNEQUAL = " OR ".join(
    f"coalesce({_len(c)} <> {_len('time')}, false)" for c, _ in CHANNEL_TYPES if c != "time"
)

_ARRAYS = ",\n".join(
    f"  CAST(json_extract(payload, '$.{c}.data') AS {t}[]) AS {c}" for c, t in CHANNEL_TYPES
)


def checked(source: str) -> str:
    """CTEs ``k0``, ``k`` and ``st`` adding status, channels and time_length to ``source``."""
    return f"""
k0 AS (
  SELECT activity_id, received_at, payload AS raw,
         CASE WHEN json_valid(payload) THEN payload END AS payload
  FROM {source}
),
k AS (
  SELECT *, CASE WHEN json_type(payload) = 'OBJECT' THEN len(json_keys(payload)) END AS channels
  FROM k0
),
st AS (
  SELECT activity_id, received_at, raw, payload,
         CASE WHEN channels IS NULL THEN 'bad_json'
              WHEN channels = 0 THEN 'empty'
              WHEN {_len('time')} IS NULL THEN 'no_time'
              WHEN {_UNEQUAL} THEN 'unequal_lengths'
              ELSE 'ok' END AS status,
         CAST(channels AS INTEGER) AS channels,
         CAST(CASE WHEN channels IS NOT NULL THEN {_len('time')} END AS BIGINT) AS time_length
  FROM k
)"""


LATEST_PAYLOADS = """
lp AS (
  SELECT activity_id, received_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY received_at DESC, payload DESC) AS rk
    FROM stream_payloads
  ) WHERE rk = 1
)"""


def decoded(source: str = "lp") -> str:
    """CTEs decoding the ok payloads of ``source`` into sample rows ``smp``."""
    cols = ", ".join(f"{c}[i] AS {c}" for c, _ in CHANNEL_TYPES)
    return f"""{checked(source)},
arr AS (
  SELECT activity_id,
{_ARRAYS}
  FROM st WHERE status = 'ok'
),
idx AS (SELECT *, generate_subscripts(time, 1) AS i FROM arr),
smp AS (SELECT activity_id, {cols} FROM idx)"""


CHANNELS_TO_SAMPLES_SQL = f"""
WITH {LATEST_PAYLOADS[1:]},
{decoded()[1:]}
SELECT * FROM smp"""
