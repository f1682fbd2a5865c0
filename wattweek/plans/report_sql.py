"""The weekly reports restated as plain SQL over the four store tables.

Each constant states in DuckDB SQL what one report returns, for the views
``activities``, ``samples``, ``activity_feed`` and ``stream_payloads``. The
tests run these statements and compare their rows with the Spark reports.
"as of" is the newest stored activity start, as in :mod:`wattweek.plans.jobs`.
Weeks are taken on the UTC wall clock, whatever the engine's time zone.
"""

from __future__ import annotations


def _week(expr: str) -> str:
    return f"CAST(date_trunc('week', ({expr}) AT TIME ZONE 'UTC') AS DATE)"


_AS_OF = "(SELECT max(start_date) FROM activities)"


def _cutoff(weeks: int) -> str:
    return (
        f"(date_trunc('week', {_AS_OF} AT TIME ZONE 'UTC') - INTERVAL '{7 * weeks} days')"
    )


_POWER_INDEX = (
    "CASE WHEN watts IS NULL THEN NULL WHEN watts <= -1 THEN 0 WHEN watts <= 138 THEN 1 "
    "WHEN watts <= 188 THEN 2 WHEN watts <= 225 THEN 3 WHEN watts <= 263 THEN 4 "
    "WHEN watts <= 300 THEN 5 WHEN watts <= 375 THEN 6 WHEN watts <= 1000 THEN 7 ELSE 8 END"
)
_HR_INDEX = (
    "CASE WHEN heartrate IS NULL THEN NULL WHEN heartrate <= 0 THEN 0 "
    "WHEN heartrate <= 106 THEN 1 WHEN heartrate <= 140 THEN 2 WHEN heartrate <= 157 THEN 3 "
    "WHEN heartrate <= 174 THEN 4 WHEN heartrate <= 210 THEN 5 ELSE 6 END"
)
_POWER_LABELS = (
    "['(-inf, -1]', '(-1, 138]', '(138, 188]', '(188, 225]', '(225, 263]', "
    "'(263, 300]', '(300, 375]', '(375, 1000]', '(1000, inf]']"
)
_HR_LABELS = (
    "['(-inf, 0]', '(0, 106]', '(106, 140]', '(140, 157]', '(157, 174]', "
    "'(174, 210]', '(210, inf]']"
)
_POWER_LOWER = "[-'inf'::DOUBLE, -1, 138, 188, 225, 263, 300, 375, 1000]"
_HR_LOWER = "[-'inf'::DOUBLE, 0, 106, 140, 157, 174, 210]"


def _enriched(weeks: int | None) -> str:
    where = "" if weeks is None else f"WHERE start_date AT TIME ZONE 'UTC' >= {_cutoff(weeks)}"
    return f"""
a AS (
  SELECT id, struct_extract(athlete, 'id') AS athlete_id, sport_type, trainer, start_date, utc_offset
  FROM activities {where}
),
e AS (
  SELECT s.*, a.athlete_id, a.sport_type, a.trainer, a.utc_offset,
         a.start_date + to_seconds(s.time) AS ts,
         CAST({_POWER_INDEX} AS INTEGER) AS power_zone_index,
         CAST({_HR_INDEX} AS INTEGER) AS hr_zone_index
  FROM samples s JOIN a ON s.activity_id = a.id
)"""


def _energy(weeks: int | None) -> str:
    where = "" if weeks is None else f"WHERE start_date AT TIME ZONE 'UTC' >= {_cutoff(weeks)}"
    return f"""
SELECT {_week('start_date')} AS week_start,
       CAST(sum(CAST(kilojoules AS DECIMAL(38,6))) AS DOUBLE) AS energy
FROM activities {where}
GROUP BY 1"""


def _zones(weeks: int | None, index: str, labels: str, label_name: str) -> str:
    return f"""
WITH {_enriched(weeks)}
SELECT {_week('ts')} AS week_start, {index},
       {labels}[{index} + 1] AS {label_name},
       count(*) AS seconds, CAST(count(*) AS DOUBLE) / 3600 AS hours
FROM e WHERE {index} IS NOT NULL
GROUP BY 1, 2"""


def _series(weeks: int | None, keys: str, week_expr: str | None = "ts") -> str:
    """Power and heart-rate zone rows of ``e`` as one long table."""
    week_col = f"{_week(week_expr)} AS week_start, " if week_expr else ""
    group_week = "week_start, " if week_expr else ""
    parts = []
    for series, index, labels, lower in (
        ("power", "power_zone_index", _POWER_LABELS, _POWER_LOWER),
        ("heartrate", "hr_zone_index", _HR_LABELS, _HR_LOWER),
    ):
        parts.append(
            f"""SELECT '{series}' AS series, {keys}{week_col}{index} AS zone_index,
       {labels}[{index} + 1] AS zone, {lower}[{index} + 1] AS zone_lower,
       count(*) AS seconds, CAST(count(*) AS DOUBLE) / 3600 AS hours
FROM e WHERE {index} IS NOT NULL
GROUP BY {keys}{group_week}{index}"""
        )
    return f"WITH {_enriched(weeks)},\nz AS (\n" + "\nUNION ALL\n".join(parts) + "\n)"


WEEKLY_ENERGY_SQL = _energy(None)

WEEKLY_ENERGY_LOOKBACK_SQL = _energy(12)

WEEKLY_ENERGY_BY_ATHLETE_SQL = f"""
SELECT struct_extract(athlete, 'id') AS athlete_id, {_week('start_date')} AS week_start,
       CAST(sum(CAST(kilojoules AS DECIMAL(38,6))) AS DOUBLE) AS energy
FROM activities GROUP BY 1, 2"""

WEEKLY_POWER_ZONES_SQL = _zones(12, "power_zone_index", _POWER_LABELS, "power_zone")

WEEKLY_HR_ZONES_SQL = _zones(12, "hr_zone_index", _HR_LABELS, "hr_zone")

ENRICHED_SAMPLES_SQL = f"""
WITH {_enriched(52)}
SELECT ts AT TIME ZONE 'UTC' AS ts, activity_id, time, watts, heartrate, cadence, temp,
       distance, altitude, velocity_smooth, grade_smooth, moving, latlng,
       power_zone_index, {_POWER_LABELS}[power_zone_index + 1] AS power_zone,
       hr_zone_index, {_HR_LABELS}[hr_zone_index + 1] AS hr_zone
FROM e"""


def _keyed(index: str, key: str) -> str:
    return f"""
WITH {_enriched(12)}
SELECT {key}, {_week('ts')} AS week_start, {index}, count(*) AS seconds,
       CAST(count(*) AS DOUBLE) / 3600 AS hours
FROM e WHERE {index} IS NOT NULL
GROUP BY 1, 2, 3"""


WEEKLY_POWER_ZONES_BY_ATHLETE_SQL = _keyed("power_zone_index", "athlete_id")
WEEKLY_HR_ZONES_BY_ATHLETE_SQL = _keyed("hr_zone_index", "athlete_id")
WEEKLY_POWER_ZONES_BY_SPORT_SQL = _keyed("power_zone_index", "sport_type")
WEEKLY_POWER_ZONES_BY_TRAINER_SQL = _keyed("power_zone_index", "trainer")

WEEKLY_DISTRIBUTIONS_SQL = f"""
{_series(12, "")}
SELECT 'energy' AS series, week_start, CAST(NULL AS INTEGER) AS zone_index,
       CAST(NULL AS VARCHAR) AS zone, CAST(NULL AS DOUBLE) AS zone_lower, energy AS value
FROM ({_energy(12)})
UNION ALL
SELECT series, week_start, zone_index, zone, zone_lower, hours AS value FROM z"""

LATEST_POWER_WEEK_SQL = f"""
WITH {_enriched(1)}
SELECT max({_week('ts')}) AS week_start FROM e WHERE watts IS NOT NULL
HAVING max({_week('ts')}) IS NOT NULL"""

LATEST_WEEK_DISTRIBUTIONS_SQL = f"""
{_series(1, "")}
SELECT series, week_start, strftime(week_start, '%Y-%m-%d') AS week_label, zone_index, zone,
       seconds, hours
FROM z WHERE week_start = (SELECT max(week_start) FROM z WHERE series = 'power')"""

ATHLETE_LATEST_WEEK_DISTRIBUTIONS_SQL = f"""
{_series(1, "athlete_id, ")},
w AS (SELECT athlete_id, max(week_start) AS latest FROM z WHERE series = 'power' GROUP BY 1)
SELECT z.athlete_id, series, week_start, zone_index, seconds, hours
FROM z JOIN w ON z.athlete_id = w.athlete_id AND z.week_start = w.latest"""

ZONE_TIME_TOTALS_SQL = f"""
{_series(None, "", None)}
SELECT series, zone_index, zone, seconds, hours FROM z"""

ACTIVITY_ZONE_TIME_SQL = f"""
{_series(None, "activity_id, ", None)}
SELECT activity_id, series, zone_index, seconds, hours FROM z"""

WEEKLY_ZONE_SHARES_SQL = f"""
{_series(12, "")}
SELECT series, week_start, zone_index, seconds,
       seconds / sum(seconds) OVER (PARTITION BY series, week_start) AS share
FROM z"""

POWER_WEEKS_DESC_SQL = f"""
WITH {_enriched(None)}
SELECT week_start, CAST(row_number() OVER (ORDER BY week_start DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT {_week('ts')} AS week_start FROM e WHERE watts IS NOT NULL)"""

THREE_ZONE_INTENSITY_SQL = f"""
WITH {_enriched(12)},
t AS (
  SELECT {_week('ts')} AS week_start,
         CAST(CASE WHEN watts <= 188 THEN 0 WHEN watts <= 300 THEN 1 ELSE 2 END AS INTEGER) AS zone,
         count(*) AS seconds
  FROM e WHERE watts IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, zone, seconds, seconds / sum(seconds) OVER (PARTITION BY week_start) AS share
FROM t"""

WEEK_DISTRIBUTIONS_FOR_WEEK_SQL = f"""
WITH wk AS (SELECT date_trunc('week', {_AS_OF} AT TIME ZONE 'UTC') AS lo),
{_enriched(None)[1:]},
z AS (
  SELECT 'power' AS series, power_zone_index AS zone_index,
         {_POWER_LABELS}[power_zone_index + 1] AS zone, CAST(count(*) AS DOUBLE) / 3600 AS value
  FROM e, wk WHERE power_zone_index IS NOT NULL
    AND ts AT TIME ZONE 'UTC' >= lo AND ts AT TIME ZONE 'UTC' < lo + INTERVAL '7 days'
  GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'heartrate', hr_zone_index, {_HR_LABELS}[hr_zone_index + 1], CAST(count(*) AS DOUBLE) / 3600
  FROM e, wk WHERE hr_zone_index IS NOT NULL
    AND ts AT TIME ZONE 'UTC' >= lo AND ts AT TIME ZONE 'UTC' < lo + INTERVAL '7 days'
  GROUP BY 1, 2, 3
),
en AS (
  SELECT 'energy' AS series, CAST(NULL AS INTEGER) AS zone_index, CAST(NULL AS VARCHAR) AS zone,
         CAST(sum(CAST(kilojoules AS DECIMAL(38,6))) AS DOUBLE) AS value, count(*) AS n
  FROM activities, wk
  WHERE start_date AT TIME ZONE 'UTC' >= lo AND start_date AT TIME ZONE 'UTC' < lo + INTERVAL '7 days'
)
SELECT series, zone_index, zone, value FROM en WHERE n > 0
UNION ALL SELECT series, zone_index, zone, value FROM z"""

WEEKLY_ZONES_LOCAL_WEEK_SQL = f"""
WITH {_enriched(None)[1:]}
SELECT 'energy' AS series,
       {_week("start_date + to_microseconds(CAST(utc_offset * 1000000 AS BIGINT))")} AS week_start,
       CAST(NULL AS INTEGER) AS zone_index,
       CAST(sum(CAST(kilojoules AS DECIMAL(38,6))) AS DOUBLE) AS value
FROM activities GROUP BY 2
UNION ALL
SELECT 'power', {_week("ts + to_microseconds(CAST(utc_offset * 1000000 AS BIGINT))")},
       power_zone_index, CAST(count(*) AS DOUBLE)
FROM e WHERE power_zone_index IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'heartrate', {_week("ts + to_microseconds(CAST(utc_offset * 1000000 AS BIGINT))")},
       hr_zone_index, CAST(count(*) AS DOUBLE)
FROM e WHERE hr_zone_index IS NOT NULL GROUP BY 2, 3"""

WEEKLY_ENERGY_REPORT_SQL = WEEKLY_ENERGY_SQL

WEEKLY_DISTRIBUTIONS_REPORT_SQL = f"""
{_series(24, "")}
SELECT 'energy' AS series, week_start, CAST(NULL AS INTEGER) AS zone_index,
       CAST(NULL AS VARCHAR) AS zone, CAST(NULL AS DOUBLE) AS zone_lower, energy AS value
FROM ({_energy(24)})
UNION ALL
SELECT series, week_start, zone_index, zone, zone_lower, hours AS value FROM z"""

LATEST_WEEK_REPORT_SQL = f"""
{_series(1, "")}
SELECT series, week_start,
       'Power and heart rate distributions for the latest week (starting '
         || strftime(week_start, '%Y-%m-%d') || ')' AS week_label,
       zone_index, zone, seconds, hours
FROM z WHERE week_start = (SELECT max(week_start) FROM z WHERE series = 'power')"""

STREAM_WEEKLY_ROLLUP_SQL = f"""
{_series(None, "")}
SELECT 'energy' AS series, week_start, CAST(NULL AS INTEGER) AS zone_index,
       CAST(NULL AS BIGINT) AS seconds, energy
FROM ({_energy(None)})
UNION ALL
SELECT series, week_start, zone_index, seconds, CAST(NULL AS DOUBLE) AS energy FROM z"""

STREAM_ENRICHED_SAMPLES_SQL = f"""
WITH {_enriched(None)}
SELECT ts AT TIME ZONE 'UTC' AS ts, activity_id, time, watts, heartrate,
       power_zone_index, {_POWER_LABELS}[power_zone_index + 1] AS power_zone,
       hr_zone_index, {_HR_LABELS}[hr_zone_index + 1] AS hr_zone
FROM e"""

RELAYOUT_SAMPLES_BY_WEEK_SQL = f"""
SELECT {_week('a.start_date')} AS start_week, s.activity_id, count(*) AS rows
FROM samples s LEFT JOIN activities a ON s.activity_id = a.id
GROUP BY 1, 2"""

WEEKLY_POWER_ZONES_24_SQL = _zones(24, "power_zone_index", _POWER_LABELS, "power_zone")

WEEK_START_SQL = f"""
SELECT id, start_date AT TIME ZONE 'UTC' AS start_date, {_week('start_date')} AS week_start
FROM activities"""

SAMPLE_TIMESTAMP_SQL = """
SELECT s.activity_id, s.time, (a.start_date + to_seconds(s.time)) AT TIME ZONE 'UTC' AS ts
FROM samples s JOIN activities a ON s.activity_id = a.id"""

ZONE_BUCKET_SQL = f"""
SELECT activity_id, time, watts, CAST({_POWER_INDEX} AS INTEGER) AS power_zone_index,
       heartrate, CAST({_HR_INDEX} AS INTEGER) AS hr_zone_index
FROM samples"""

JOIN_SAMPLES_ACTIVITIES_SQL = """
SELECT s.activity_id, s.time, s.watts, a.start_date AT TIME ZONE 'UTC' AS start_date
FROM samples s JOIN activities a ON s.activity_id = a.id"""

LOOKBACK_FILTER_SQL = f"""
SELECT id, start_date AT TIME ZONE 'UTC' AS start_date FROM activities
WHERE start_date AT TIME ZONE 'UTC' >= {_cutoff(12)}"""

WEEKLY_COUNT_BY_KEY_SQL = f"""
WITH {_enriched(None)}
SELECT {_week('ts')} AS week_start, power_zone_index, count(*) AS seconds
FROM e WHERE power_zone_index IS NOT NULL GROUP BY 1, 2"""

LATEST_WEEK_SQL = f"""
WITH {_enriched(None)}
SELECT max({_week('ts')}) AS week_start FROM e WHERE power_zone_index IS NOT NULL
HAVING max({_week('ts')}) IS NOT NULL"""

FILTER_WEEK_SQL = f"""
WITH z AS ({WEEKLY_POWER_ZONES_SQL})
SELECT * FROM z WHERE week_start = (SELECT max(week_start) FROM z)"""

SORT_BY_WEEK_ZONE_SQL = WEEKLY_HR_ZONES_SQL

SECONDS_TO_HOURS_SQL = f"""
{_series(None, "", None)}
SELECT series, zone_index, seconds, hours FROM z"""

ZONE_LOWER_BOUND_SQL = f"""
{_series(None, "", None)}
SELECT series, zone_index, zone, zone_lower FROM z"""

WEEK_LABEL_SQL = f"""
WITH {_enriched(None)},
w AS (SELECT DISTINCT {_week('ts')} AS week_start FROM e WHERE watts IS NOT NULL)
SELECT week_start, strftime(week_start, '%Y-%m-%d') AS week_label,
       CAST(row_number() OVER (ORDER BY week_start DESC) AS INTEGER) AS position
FROM w"""

LOOKBACK_CUTOFF_SQL = f"""
SELECT {_cutoff(12)} AS cutoff, {_AS_OF} AT TIME ZONE 'UTC' AS as_of"""

DROP_NULL_READINGS_SQL = f"""
WITH {_enriched(None)}
SELECT activity_id, time, ts AT TIME ZONE 'UTC' AS ts, power_zone_index
FROM e WHERE power_zone_index IS NOT NULL"""

PROJECT_RENAME_SQL = f"""
SELECT s.*, (a.start_date + to_seconds(s.time)) AT TIME ZONE 'UTC' AS ts,
       {_week('a.start_date + to_seconds(s.time)')} AS week_start
FROM samples s JOIN activities a ON s.activity_id = a.id"""
