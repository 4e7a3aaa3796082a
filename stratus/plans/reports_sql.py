"""Reference SQL (DuckDB dialect) for the report-feed jobs, used by the tests as an independent oracle."""

from stratus import schema as S
from stratus.plans.preparation_sql import _CLASS, _FORM, BUILD_OBSERVATIONS_SQL

_COLS = ("report_id, station, observed_at, received_at, temperature, humidity, pressure, wind_direction, "
         "wind_speed, description")

# One row per valid report_id (copies are identical), classified.
CLEAN_CTE = f"""clean AS (
  SELECT {_COLS}, {_CLASS.format(x='description')} AS weather_condition
  FROM (SELECT DISTINCT {_COLS} FROM station_reports WHERE observed_at IS NOT NULL))"""

INGEST_STATION_REPORTS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

QUARANTINE_STATION_REPORTS_SQL = (f"SELECT DISTINCT {_COLS}, 'missing observed_at' AS reason "
                                  "FROM station_reports WHERE observed_at IS NULL")

SUPERSEDED_READINGS_SQL = f"""WITH {CLEAN_CTE}
SELECT station, observed_at, count(*) AS versions, min(received_at) AS first_received_at,
  max(received_at) AS last_received_at, arg_max(report_id, (received_at, report_id)) AS current_report_id
FROM clean GROUP BY station, observed_at HAVING count(*) >= 2"""

STATION_REPORT_VOLUME_SQL = f"""WITH {CLEAN_CTE},
c AS (SELECT station, count(*) AS reports FROM clean GROUP BY station)
SELECT station, reports, reports / sum(reports) OVER () AS share,
  CAST(rank() OVER (ORDER BY reports DESC) AS INTEGER) AS rank FROM c"""

CURRENT_CTE = f"""current AS (
  SELECT {_COLS}, {_CLASS.format(x='description')} AS weather_condition FROM (
    SELECT *, row_number() OVER (PARTITION BY station, observed_at
                                 ORDER BY received_at DESC, report_id DESC) AS rn
    FROM station_reports WHERE observed_at IS NOT NULL) WHERE rn = 1)"""

UPSERT_OBSERVATIONS_SQL = f"WITH {CURRENT_CTE} SELECT * FROM current"

LATEST_STATION_STATE_SQL = f"""WITH {CURRENT_CTE}
SELECT station, report_id, observed_at, received_at, temperature, humidity, pressure, wind_direction,
  wind_speed, description, weather_condition FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY observed_at DESC) AS rn FROM current)
WHERE rn = 1"""

FEED_OBSERVATIONS_SQL = f"""WITH {CURRENT_CTE},
dim AS (
  SELECT form, Country, Latitude, Longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY form ORDER BY Latitude NULLS FIRST, Longitude NULLS FIRST,
                                 Country NULLS FIRST, City NULLS FIRST) AS rn
    FROM (SELECT *, {_FORM.format(x='City')} AS form FROM city_attributes))
  WHERE rn = 1)
SELECT c.observed_at AS datetime, c.station AS city, dim.Country AS country,
  CAST(dim.Latitude AS DOUBLE) AS latitude, CAST(dim.Longitude AS DOUBLE) AS longitude,
  c.temperature, c.humidity, c.pressure, c.wind_direction, c.wind_speed, c.weather_condition
FROM current c JOIN dim ON {_FORM.format(x='c.station')} = dim.form
WHERE c.station IN (SELECT City FROM city_attributes)
  AND dim.Country IS NOT NULL AND dim.Latitude IS NOT NULL AND dim.Longitude IS NOT NULL
  AND NOT isnan(dim.Latitude) AND NOT isnan(dim.Longitude)
  AND c.temperature IS NOT NULL AND NOT isnan(c.temperature) AND c.humidity IS NOT NULL AND NOT isnan(c.humidity)
  AND c.pressure IS NOT NULL AND NOT isnan(c.pressure) AND c.wind_direction IS NOT NULL
  AND NOT isnan(c.wind_direction) AND c.wind_speed IS NOT NULL AND NOT isnan(c.wind_speed)
  AND c.weather_condition IS NOT NULL"""

_DELAY = "(epoch_us(received_at) - epoch_us(observed_at)) / 1e6"

LATE_REPORTS_SQL = f"""WITH {CLEAN_CTE}
SELECT report_id, station, observed_at, received_at, {_DELAY} AS delay_seconds
FROM clean WHERE {_DELAY} > 3600"""

CONDITION_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT station, CAST(observed_at AS DATE) AS day, weather_condition, count(*) AS n
FROM clean GROUP BY ALL"""

_MEASURE_ROWS = " UNION ALL ".join(
    f"SELECT {station} AS station, '{m}' AS measure, CASE WHEN NOT isnan({m}) THEN {m} END AS value, {side} AS feed FROM {table}"
    for m in S.MEASURES for table, station, side in (("feed", "station", 1), ("training", "city", 0)))

STATION_MEASURE_DRIFT_SQL = f"""WITH feed AS ({UPSERT_OBSERVATIONS_SQL}), training AS ({BUILD_OBSERVATIONS_SQL}),
readings AS ({_MEASURE_ROWS}),
shares AS (
  SELECT *, sum(feed) OVER upto / nullif(sum(feed) OVER everything, 0) AS f,
    sum(1 - feed) OVER upto / nullif(sum(1 - feed) OVER everything, 0) AS t
  FROM readings WHERE value IS NOT NULL
  WINDOW upto AS (PARTITION BY station, measure ORDER BY value), everything AS (PARTITION BY station, measure)),
distances AS (SELECT station, measure, max(abs(f - t)) AS distance FROM shares GROUP BY ALL),
counts AS (
  SELECT station, measure, count(value) FILTER (feed = 1) AS n, count(value) FILTER (feed = 0) AS m,
    avg(value) FILTER (feed = 1) AS feed_mean, avg(value) FILTER (feed = 0) AS training_mean
  FROM readings GROUP BY ALL)
SELECT c.station, c.measure, n AS feed_values, m AS training_values, feed_mean, training_mean, distance,
  distance > 1.95 * sqrt((n + m) / nullif(n * m, 0)) AS drifted
FROM counts c LEFT JOIN distances d ON c.station IS NOT DISTINCT FROM d.station AND c.measure = d.measure"""

STATION_OUTAGES_SQL = """WITH readings AS (SELECT DISTINCT station, observed_at FROM station_reports WHERE observed_at IS NOT NULL),
gaps AS (
  SELECT station, observed_at AS started_at, lead(observed_at) OVER (PARTITION BY station ORDER BY observed_at) AS ended_at,
    epoch_us(max(observed_at) OVER ()) AS newest,
    (epoch_us(max(observed_at) OVER s) - epoch_us(min(observed_at) OVER s)) / 1e6 / nullif(count(*) OVER s - 1, 0) AS usual
  FROM readings WINDOW s AS (PARTITION BY station))
SELECT station, started_at, ended_at, (coalesce(epoch_us(ended_at), newest) - epoch_us(started_at)) / 1e6 AS seconds
FROM gaps WHERE (coalesce(epoch_us(ended_at), newest) - epoch_us(started_at)) / 1e6 > 5 * usual"""
