"""Training analytics restated as DuckDB SQL over the store tables.

"As of" is the newest stored activity start, as in the registered jobs. The
tests compare each statement's rows with the Spark result.
"""

from __future__ import annotations

from wattweek.plans.report_sql import _cutoff, _enriched, _series, _week

SPORT_WEEKLY_VOLUME_SQL = f"""
SELECT {_week('start_date')} AS week_start, sport_type, count(*) AS activities,
       CAST(sum(moving_time) AS DOUBLE) / 3600.0 AS moving_hours,
       CAST(sum(CAST(distance AS DECIMAL(38,6))) AS DOUBLE) / 1000.0 AS distance_km,
       CAST(sum(CAST(kilojoules AS DECIMAL(38,6))) AS DOUBLE) AS energy
FROM activities GROUP BY 1, 2"""

ESTIMATED_POWER_SHARE_SQL = f"""
WITH w AS (
  SELECT {_week('start_date')} AS week_start,
         coalesce(CAST(sum(CAST(CASE WHEN device_watts THEN kilojoules END AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS device_energy,
         coalesce(CAST(sum(CAST(CASE WHEN NOT device_watts THEN kilojoules END AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS estimated_energy
  FROM activities GROUP BY 1
)
SELECT week_start, device_energy, estimated_energy,
       CASE WHEN device_energy + estimated_energy <> 0
            THEN estimated_energy / (device_energy + estimated_energy) END AS estimated_share
FROM w"""

POWER_HR_EFFICIENCY_WEEKLY_SQL = f"""
WITH {_enriched(12)}
SELECT {_week('ts')} AS week_start, count(*) AS samples, avg(watts) AS mean_watts,
       avg(heartrate) AS mean_heartrate, avg(watts) / avg(heartrate) AS efficiency
FROM e WHERE watts IS NOT NULL AND heartrate > 0 GROUP BY 1"""

POWER_HR_CURVE_SQL = f"""
WITH {_enriched(None)},
m AS (
  SELECT athlete_id, {_week('ts')} AS week_start, count(*) AS n,
         CAST(sum(heartrate) AS HUGEINT) AS sh, CAST(sum(temp) AS HUGEINT) AS st,
         CAST(sum(watts) AS HUGEINT) AS sw,
         CAST(sum(heartrate * heartrate) AS HUGEINT) AS shh, CAST(sum(temp * temp) AS HUGEINT) AS stt,
         CAST(sum(heartrate * temp) AS HUGEINT) AS sht, CAST(sum(heartrate * watts) AS HUGEINT) AS shw,
         CAST(sum(temp * watts) AS HUGEINT) AS stw
  FROM e WHERE watts > 0 AND heartrate > 0 AND temp IS NOT NULL GROUP BY 1, 2
),
k AS (
  SELECT *, n * shh - sh * sh AS a, n * sht - sh * st AS b, n * stt - st * st AS c,
         n * shw - sh * sw AS d, n * stw - st * sw AS e2
  FROM m
),
f AS (
  SELECT athlete_id, week_start, n, sh, st, sw,
         CASE WHEN n >= 3 AND a * c - b * b <> 0
              THEN CAST(d * c - b * e2 AS DOUBLE) / CAST(a * c - b * b AS DOUBLE) END AS hr_coef,
         CASE WHEN n >= 3 AND a * c - b * b <> 0
              THEN CAST(a * e2 - b * d AS DOUBLE) / CAST(a * c - b * b AS DOUBLE) END AS temp_coef
  FROM k
),
g AS (
  SELECT *, (CAST(sw AS DOUBLE) - hr_coef * CAST(sh AS DOUBLE) - temp_coef * CAST(st AS DOUBLE))
            / CAST(n AS DOUBLE) AS intercept
  FROM f
)
SELECT athlete_id, week_start, n, intercept, hr_coef, temp_coef,
       intercept + hr_coef * 140.0 + temp_coef * 20.0 AS watts_at_ref
FROM g"""

ZONE_MIX_ENERGY_CORRELATION_SQL = f"""
{_series(24, "")},
en AS (
  SELECT {_week('start_date')} AS week_start,
         CAST(sum(CAST(kilojoules AS DECIMAL(38,6))) AS DOUBLE) AS energy
  FROM activities WHERE start_date AT TIME ZONE 'UTC' >= {_cutoff(24)} GROUP BY 1
),
p AS (SELECT week_start, zone_index, seconds FROM z WHERE series = 'power'),
tot AS (SELECT week_start, sum(seconds) AS total FROM p GROUP BY 1),
used AS (SELECT en.week_start, energy, total FROM en JOIN tot USING (week_start) WHERE energy IS NOT NULL),
grid AS (
  SELECT used.week_start, zi.zone_index, energy, coalesce(p.seconds, 0) / total AS share
  FROM used CROSS JOIN (SELECT CAST(range AS INTEGER) AS zone_index FROM range(9)) zi
  LEFT JOIN p ON p.week_start = used.week_start AND p.zone_index = zi.zone_index
)
SELECT zone_index, count(*) AS weeks,
       CASE WHEN count(*) >= 2 AND var_pop(share) > 0 AND var_pop(energy) > 0
            THEN covar_pop(share, energy) / sqrt(var_pop(share) * var_pop(energy)) END AS correlation
FROM grid GROUP BY 1"""
