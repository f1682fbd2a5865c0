"""The store health checks restated as DuckDB SQL over the store tables.

The tests compare each statement's rows with the Spark result.
"""

from __future__ import annotations


def _week(expr: str) -> str:
    return f"CAST(date_trunc('week', ({expr}) AT TIME ZONE 'UTC') AS DATE)"


ORPHAN_SAMPLES_SQL = """
SELECT activity_id, count(*) AS rows, min(time) AS min_time, max(time) AS max_time
FROM samples WHERE activity_id NOT IN (SELECT id FROM activities WHERE id IS NOT NULL)
GROUP BY 1"""

ACTIVITIES_WITHOUT_SAMPLES_SQL = """
SELECT id, start_date AT TIME ZONE 'UTC' AS start_date, sport_type, manual FROM activities
WHERE id NOT IN (SELECT activity_id FROM samples WHERE activity_id IS NOT NULL)"""

DUPLICATE_SAMPLES_SQL = """
WITH full_rows AS (
  SELECT activity_id, time, count(*) AS c FROM samples
  GROUP BY activity_id, time, watts, heartrate, cadence, temp, distance, altitude,
           velocity_smooth, grade_smooth, moving, latlng
)
SELECT activity_id, time, CAST(sum(c) AS BIGINT) AS copies, count(*) AS distinct_rows
FROM full_rows GROUP BY 1, 2 HAVING sum(c) > 1"""

CHANNEL_COVERAGE_SQL = """
SELECT activity_id, count(*) AS rows, count(watts) AS watts_n, count(heartrate) AS heartrate_n,
       count(cadence) AS cadence_n, count(temp) AS temp_n, count(distance) AS distance_n,
       count(altitude) AS altitude_n, count(velocity_smooth) AS velocity_smooth_n,
       count(grade_smooth) AS grade_smooth_n, count(moving) AS moving_n, count(latlng) AS latlng_n
FROM samples GROUP BY 1"""

RECORDING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT activity_id, time FROM samples WHERE time IS NOT NULL),
g AS (SELECT activity_id, time - lag(time) OVER (PARTITION BY activity_id ORDER BY time) AS gap FROM t)
SELECT activity_id, count(*) AS distinct_times, count(CASE WHEN gap > 10 THEN 1 END) AS gaps,
       max(gap) AS longest_gap
FROM g GROUP BY 1"""

CROSS_WEEK_ACTIVITIES_SQL = f"""
WITH j AS (
  SELECT a.id, {_week('a.start_date')} AS start_week,
         {_week('a.start_date + to_seconds(s.time)')} AS wk
  FROM samples s JOIN activities a ON s.activity_id = a.id
)
SELECT id, start_week, CAST(count(DISTINCT wk) AS INTEGER) AS weeks,
       count(CASE WHEN wk <> start_week THEN 1 END) AS seconds_outside
FROM j GROUP BY 1, 2 HAVING count(CASE WHEN wk <> start_week THEN 1 END) > 0"""

ENERGY_RECONCILIATION_SQL = """
WITH p AS (SELECT activity_id, sum(watts) AS joules FROM samples WHERE watts IS NOT NULL GROUP BY 1)
SELECT a.id, a.device_watts, a.kilojoules, CAST(p.joules AS DOUBLE) / 1000.0 AS sample_kj,
       CASE WHEN a.kilojoules <> 0 THEN (CAST(p.joules AS DOUBLE) / 1000.0) / a.kilojoules END AS ratio
FROM activities a JOIN p ON p.activity_id = a.id WHERE a.kilojoules IS NOT NULL"""

ACTIVITY_SAMPLE_SUMMARY_SQL = """
WITH p AS (
  SELECT activity_id, count(*) AS samples, min(time) AS min_time, max(time) AS max_time,
         avg(watts) AS avg_watts, max(watts) AS max_watts,
         avg(heartrate) AS avg_heartrate, max(heartrate) AS max_heartrate
  FROM samples GROUP BY 1
)
SELECT a.id, p.samples,
       (a.start_date + to_seconds(p.min_time)) AT TIME ZONE 'UTC' AS first_ts,
       (a.start_date + to_seconds(p.max_time)) AT TIME ZONE 'UTC' AS last_ts,
       p.avg_watts, p.max_watts, p.avg_heartrate, p.max_heartrate
FROM p JOIN activities a ON p.activity_id = a.id"""

REPAIR_SAMPLE_STORE_SQL = """
WITH different AS (SELECT *, count(*) AS copies FROM samples GROUP BY ALL),
ranked AS (
  SELECT *, activity_id IS NULL OR activity_id NOT IN (SELECT id FROM activities) AS orphan,
         row_number() OVER (PARTITION BY activity_id, time ORDER BY watts DESC NULLS LAST) AS place
  FROM different
)
SELECT activity_id, CAST(sum(copies) AS BIGINT) AS rows_before,
       CAST(sum(CASE WHEN orphan THEN copies ELSE 0 END) AS BIGINT) AS orphans,
       CAST(sum(CASE WHEN orphan THEN 0 ELSE copies - 1 END) AS BIGINT) AS repeats,
       count(*) FILTER (NOT orphan AND place > 1) AS conflicts,
       count(*) FILTER (NOT orphan AND place = 1) AS rows_after,
       CAST(sum(watts) FILTER (NOT orphan AND place = 1) AS BIGINT) AS watts_sum
FROM ranked GROUP BY activity_id"""
