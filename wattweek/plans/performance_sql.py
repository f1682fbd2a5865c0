"""Training load and performance restated as DuckDB SQL over the store tables."""

from __future__ import annotations

from wattweek.plans.report_sql import _HR_INDEX, _HR_LABELS, _POWER_INDEX, _POWER_LABELS, _week

_OWNED = """
a AS (SELECT id AS activity_id, struct_extract(athlete, 'id') AS athlete_id, start_date, kilojoules, moving_time FROM activities)"""

_CURVE = f"""{_OWNED},
p AS (
  SELECT activity_id, time, greatest(coalesce(max(watts), 0), 0) AS power, count(watts) AS readings
  FROM samples GROUP BY ALL
),
spans AS (
  SELECT activity_id, max(time) - min(time) + 1 AS seconds FROM p GROUP BY 1 HAVING sum(readings) > 0
),
sums AS (
  SELECT activity_id, unnest([5, 60, 300, 1200, 3600]) AS duration, unnest([
    sum(power) OVER (w RANGE BETWEEN CURRENT ROW AND 4 FOLLOWING),
    sum(power) OVER (w RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING),
    sum(power) OVER (w RANGE BETWEEN CURRENT ROW AND 299 FOLLOWING),
    sum(power) OVER (w RANGE BETWEEN CURRENT ROW AND 1199 FOLLOWING),
    sum(power) OVER (w RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING)]) AS total
  FROM p WINDOW w AS (PARTITION BY activity_id ORDER BY time)
),
best AS (
  SELECT activity_id, duration, CAST(max(total) AS DOUBLE) / duration AS best_watts
  FROM sums JOIN spans USING (activity_id) WHERE seconds >= duration GROUP BY 1, 2
),
curve AS (
  SELECT athlete_id, {_week('start_date')} AS week_start, CAST(duration AS INTEGER) AS duration, best_watts, activity_id
  FROM best JOIN a USING (activity_id)
  QUALIFY row_number() OVER (PARTITION BY athlete_id, {_week('start_date')}, duration ORDER BY best_watts DESC, activity_id) = 1
)"""
POWER_DURATION_CURVE_SQL = f"WITH {_CURVE} SELECT * FROM curve"

PERFORMANCE_ZONE_MIX_SQL = f"""
WITH {_CURVE},
z AS (
  SELECT athlete_id, {_week('start_date + to_seconds(time)')} AS week, CAST({_POWER_INDEX} AS INTEGER) AS zone
  FROM samples JOIN a USING (activity_id) WHERE watts IS NOT NULL
),
weekly AS (SELECT athlete_id, week, zone, count(*) AS n FROM z GROUP BY ALL),
mix AS (
  SELECT c.athlete_id, c.week_start, c.best_watts, zones.zone AS power_zone_index,
         sum(CASE WHEN w.zone = zones.zone THEN n ELSE 0 END) / sum(n) AS share
  FROM curve c JOIN weekly w ON c.athlete_id = w.athlete_id AND w.week < c.week_start AND w.week >= c.week_start - 42
  CROSS JOIN (SELECT CAST(unnest(range(9)) AS INTEGER) AS zone) zones
  WHERE c.duration = 1200 GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id, power_zone_index ORDER BY best_watts DESC, week_start DESC)
         <= ceil(count(*) OVER (PARTITION BY athlete_id, power_zone_index) / 4) AS peak
  FROM mix
)
SELECT athlete_id, power_zone_index, avg(share) FILTER (peak) AS peak_share, avg(share) FILTER (NOT peak) AS other_share,
       count(*) AS weeks, avg(best_watts) FILTER (peak) AS peak_watts
FROM ranked GROUP BY 1, 2"""

WEEKLY_TRAINING_LOAD_SQL = f"""
WITH {_OWNED},
h AS (
  SELECT athlete_id, {_week('start_date + to_seconds(time)')} AS week_start, count(*) AS hr_seconds,
         sum({_HR_INDEX}) / 60.0 AS load
  FROM samples JOIN a USING (activity_id) WHERE heartrate IS NOT NULL GROUP BY 1, 2
),
e AS (
  SELECT athlete_id, {_week('start_date')} AS week_start, CAST(sum(CAST(kilojoules AS DECIMAL(38,6))) AS DOUBLE) AS energy
  FROM a GROUP BY 1, 2
)
SELECT athlete_id, week_start, coalesce(hr_seconds, 0) AS hr_seconds, CAST(load AS DOUBLE) AS load, energy
FROM h FULL JOIN e USING (athlete_id, week_start)"""

ENERGY_DRIVERS_SQL = f"""
WITH {_OWNED},
w AS (
  SELECT athlete_id, {_week('start_date')} AS week_start, CAST(sum(CAST(kilojoules AS DECIMAL(38,6))) AS DOUBLE) AS energy,
         count(*) AS n, sum(moving_time) / 3600.0 AS hours
  FROM a WHERE kilojoules > 0 AND moving_time > 0 GROUP BY 1, 2
),
s AS (
  SELECT athlete_id, count(*) AS weeks, CAST(sum(CAST(energy AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS mean_energy,
         CASE WHEN max(round(energy, 1)) > min(round(energy, 1)) THEN var_pop(ln(energy)) END AS spread,
         covar_pop(ln(n), ln(energy)) AS f, covar_pop(ln(hours / n), ln(energy)) AS d, covar_pop(ln(energy / hours), ln(energy)) AS i
  FROM w GROUP BY 1
)
SELECT athlete_id, weeks, mean_energy, round(f / spread, 6) AS frequency_share, round(d / spread, 6) AS duration_share,
       round(i / spread, 6) AS intensity_share
FROM s"""

ALL_WEEK_DISTRIBUTIONS_SQL = f"""
WITH {_OWNED},
z AS (
  SELECT {_week('start_date + to_seconds(time)')} AS week_start,
         unnest(['power', 'heartrate']) AS series, unnest([{_POWER_INDEX}, {_HR_INDEX}]) AS zone_index
  FROM samples JOIN a USING (activity_id)
)
SELECT week_start, series, CAST(zone_index AS INTEGER) AS zone_index,
       CASE series WHEN 'power' THEN {_POWER_LABELS}[zone_index + 1] ELSE {_HR_LABELS}[zone_index + 1] END AS zone,
       count(*) / 3600.0 AS value
FROM z WHERE zone_index IS NOT NULL GROUP BY ALL
UNION ALL
SELECT {_week('start_date')}, 'energy', NULL, NULL, CAST(sum(CAST(kilojoules AS DECIMAL(38,6))) AS DOUBLE) FROM a GROUP BY 1"""
