"""Reference SQL (DuckDB dialect) for the preparation jobs, used by the tests as an independent oracle.

Each constant is a complete query over the tables registered as views under
their own names (temperature, ..., weather_description, city_attributes,
station_reports) and states what the matching job returns.
"""

# Column form of a station name: lower-case, runs outside a-z/0-9 -> '_', no '_' at the ends.
_FORM = "regexp_replace(regexp_replace(lower({x}), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')"

# Class of a description: first rule whose keyword occurs in the lower-cased text.
_CLASS = """CASE
  WHEN contains(lower({x}), 'squall') OR contains(lower({x}), 'thunderstorm') THEN 'thunderstorm'
  WHEN contains(lower({x}), 'drizzle') OR contains(lower({x}), 'rain') THEN 'rainy'
  WHEN contains(lower({x}), 'sleet') OR contains(lower({x}), 'snow') THEN 'snowy'
  WHEN contains(lower({x}), 'cloud') THEN 'cloudy'
  WHEN contains(lower({x}), 'fog') OR contains(lower({x}), 'mist') OR contains(lower({x}), 'haze') THEN 'foggy'
  WHEN contains(lower({x}), 'clear') OR contains(lower({x}), 'sun') THEN 'sunny'
  END"""


def _long(table: str, value: str) -> str:
    return (f"{table}_long AS (SELECT * FROM {table} UNPIVOT INCLUDE NULLS "
            f"({value} FOR station IN (COLUMNS(* EXCLUDE (datetime)))))")


# Aligned rows: per station and datetime, every combination of the six tables' rows.
ALIGNED_CTES = ",\n".join([
    _long("temperature", "temperature"), _long("humidity", "humidity"), _long("pressure", "pressure"),
    _long("wind_direction", "wind_direction"), _long("wind_speed", "wind_speed"),
    _long("weather_description", "description"),
    """aligned AS (
  SELECT t.datetime, t.station AS city, t.temperature, h.humidity, p.pressure, d.wind_direction,
         s.wind_speed, w.description
  FROM temperature_long t
  JOIN humidity_long h ON h.datetime = t.datetime AND h.station = t.station
  JOIN pressure_long p ON p.datetime = t.datetime AND p.station = t.station
  JOIN wind_direction_long d ON d.datetime = t.datetime AND d.station = t.station
  JOIN wind_speed_long s ON s.datetime = t.datetime AND s.station = t.station
  JOIN weather_description_long w ON w.datetime = t.datetime AND w.station = t.station)""",
    f"""dim AS (
  SELECT form, City, Country, Latitude, Longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY form ORDER BY Latitude IS NULL OR Longitude IS NULL OR Country IS NULL,
      Latitude NULLS FIRST, Longitude NULLS FIRST,
                                 Country NULLS FIRST, City NULLS FIRST) AS rn
    FROM (SELECT *, {_FORM.format(x='City')} AS form FROM city_attributes))
  WHERE rn = 1)""",
    """attached AS (
  SELECT a.datetime, dim.City AS city, a.temperature, a.humidity, a.pressure, a.wind_direction,
         a.wind_speed, a.description, dim.Country AS country, CAST(dim.Latitude AS DOUBLE) AS latitude,
         CAST(dim.Longitude AS DOUBLE) AS longitude
  FROM aligned a JOIN dim ON a.city = dim.form)""",
    f"""observations AS (
  SELECT datetime, city, country, latitude, longitude, temperature, humidity, pressure, wind_direction,
         wind_speed, {_CLASS.format(x='description')} AS weather_condition
  FROM attached
  WHERE datetime IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND temperature IS NOT NULL
    AND humidity IS NOT NULL AND pressure IS NOT NULL AND wind_direction IS NOT NULL
    AND wind_speed IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND NOT isnan(temperature) AND NOT isnan(humidity) AND NOT isnan(pressure)
    AND NOT isnan(wind_direction) AND NOT isnan(wind_speed)
    AND ({_CLASS.format(x='description')}) IS NOT NULL)""",
])

_WITH = "WITH " + ALIGNED_CTES + "\n"

BUILD_OBSERVATIONS_SQL = _WITH + "SELECT * FROM observations"

ALIGN_MEASURES_SQL = _WITH + "SELECT * FROM aligned"

ATTACH_STATION_SQL = _WITH + "SELECT * FROM attached"

OBSERVATION_PROJECTION_SQL = _WITH + """SELECT datetime, city, country, latitude, longitude, temperature, humidity,
  pressure, wind_direction, wind_speed, description AS weather_condition
FROM attached"""

DROP_UNCLASSIFIED_SQL = BUILD_OBSERVATIONS_SQL

DROP_INCOMPLETE_SQL = _WITH + """SELECT datetime, city, country, latitude, longitude, temperature, humidity,
  pressure, wind_direction, wind_speed, description AS weather_condition
FROM attached
WHERE datetime IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND pressure IS NOT NULL
  AND wind_direction IS NOT NULL AND wind_speed IS NOT NULL AND description IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(temperature) AND NOT isnan(humidity)
  AND NOT isnan(pressure) AND NOT isnan(wind_direction) AND NOT isnan(wind_speed)"""

STATION_SERIES_SQL = "SELECT datetime, port_merrow AS temperature FROM temperature"

STATION_LOOKUP_SQL = f"""SELECT City AS city, Country AS country, CAST(Latitude AS DOUBLE) AS latitude,
  CAST(Longitude AS DOUBLE) AS longitude
FROM city_attributes
WHERE {_FORM.format(x='City')} IN (SELECT name FROM (DESCRIBE temperature) d(name) WHERE name <> 'datetime')"""


def _unpivot_part(table: str) -> str:
    if table == "weather_description":
        return (f"SELECT 'weather_description' AS measure, datetime, station, CAST(NULL AS DOUBLE) AS value, "
                f"CAST(cell AS VARCHAR) AS text FROM (SELECT * FROM weather_description UNPIVOT INCLUDE NULLS "
                f"(cell FOR station IN (COLUMNS(* EXCLUDE (datetime)))))")
    return (f"SELECT '{table}' AS measure, datetime, station, CAST(cell AS DOUBLE) AS value, "
            f"CAST(NULL AS VARCHAR) AS text FROM (SELECT * FROM {table} UNPIVOT INCLUDE NULLS "
            f"(cell FOR station IN (COLUMNS(* EXCLUDE (datetime)))))")


UNPIVOT_MEASURES_SQL = "\nUNION ALL\n".join(_unpivot_part(t) for t in [
    "temperature", "humidity", "pressure", "wind_direction", "wind_speed", "weather_description"])

_CELLS = ("cells AS (SELECT station, description FROM (UNPIVOT weather_description "
          "ON COLUMNS(* EXCLUDE (datetime)) INTO NAME station VALUE description) WHERE description IS NOT NULL)")
_TEXTS = (_CELLS + ",\ntexts AS (SELECT description FROM cells UNION "
          "SELECT description FROM station_reports WHERE description IS NOT NULL)")

CLASSIFY_CONDITION_SQL = ("WITH " + _TEXTS + "\nSELECT description, "
                          + _CLASS.format(x="description") + " AS weather_condition FROM texts")


def _flag(words: list[str]) -> str:
    return "(" + " OR ".join(f"contains(lower(description), '{w}')" for w in words) + ")"


_FLAGS = [("thunderstorm", ["squall", "thunderstorm"]), ("rainy", ["drizzle", "rain"]),
          ("snowy", ["sleet", "snow"]), ("cloudy", ["cloud"]), ("foggy", ["fog", "mist", "haze"]),
          ("sunny", ["clear", "sun"])]

CONDITION_FLAGS_SQL = ("WITH " + _TEXTS + "\nSELECT description, "
                       + ", ".join(f"{_flag(w)} AS is_{n}" for n, w in _FLAGS) + " FROM texts")

UNMATCHED_DESCRIPTIONS_SQL = ("WITH " + _CELLS + "\nSELECT description, count(*) AS n, "
                              "count(DISTINCT station) AS stations FROM cells WHERE "
                              + _CLASS.format(x="description") + " IS NULL GROUP BY description")

_MATCHES = " + ".join(f"CAST({_flag(w)} AS INTEGER)" for _, w in _FLAGS)

AMBIGUOUS_DESCRIPTIONS_SQL = ("WITH " + _CELLS + f"\nSELECT description, CAST({_MATCHES} AS INTEGER) AS matches, "
                              + _CLASS.format(x="description") + " AS weather_condition, count(*) AS n "
                              f"FROM cells WHERE {_MATCHES} >= 2 GROUP BY description")

_CLASSES = ("classes AS (SELECT * FROM (VALUES ('rainy'), ('snowy'), ('sunny'), ('foggy'), ('cloudy'), "
            "('thunderstorm')) v(weather_condition))")
_COUNTS = (_CLASSES + """,
counts AS (SELECT c.weather_condition, CAST(coalesce(o.n, 0) AS BIGINT) AS n FROM classes c
  LEFT JOIN (SELECT weather_condition, count(*) AS n FROM observations GROUP BY 1) o USING (weather_condition))""")

CLASS_COUNTS_SQL = _WITH.rstrip() + ",\n" + _COUNTS + "\nSELECT * FROM counts"

BALANCE_FRACTIONS_SQL = (_WITH.rstrip() + ",\n" + _COUNTS + "\nSELECT weather_condition, "
                         "(SELECT min(n) FROM counts WHERE n > 0) / n AS fraction FROM counts WHERE n > 0")

CLASS_BALANCE_SUMMARY_SQL = (_WITH.rstrip() + ",\n" + _COUNTS + "\nSELECT weather_condition, n, "
                             "CASE WHEN n > 0 THEN (SELECT min(n) FROM counts WHERE n > 0) / n END AS fraction "
                             "FROM counts")

STATION_CLASS_COUNTS_SQL = (_WITH.rstrip() + ",\n" + _CLASSES + """,
grid AS (SELECT DISTINCT o.city, c.weather_condition FROM observations o, classes c),
cnt AS (SELECT g.city, g.weather_condition, CAST(coalesce(x.n, 0) AS BIGINT) AS n FROM grid g
  LEFT JOIN (SELECT city, weather_condition, count(*) AS n FROM observations GROUP BY 1, 2) x
  USING (city, weather_condition))
SELECT city, weather_condition, n,
  CASE WHEN n > 0 THEN min(n) FILTER (WHERE n > 0) OVER (PARTITION BY city) / n END AS fraction
FROM cnt""")

_NUMERIC = ["latitude", "longitude", "temperature", "humidity", "pressure", "wind_direction", "wind_speed"]

COLUMN_PROFILE_SQL = _WITH + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
     f"min({c}) AS min, max({c}) AS max FROM observations" for c in _NUMERIC]
    + [f"SELECT '{c}' AS column_name, count({c}) AS count, CAST(NULL AS DOUBLE) AS mean, "
       f"CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max "
       f"FROM observations" for c in ["city", "country", "weather_condition"]])


def _grouped_profile(group: str) -> str:
    return _WITH + "\nUNION ALL\n".join(
        f"SELECT {group}, '{m}' AS measure, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS stddev, "
        f"min({m}) AS min, max({m}) AS max FROM observations GROUP BY {group}"
        for m in ["temperature", "humidity", "pressure", "wind_direction", "wind_speed"])


PROFILE_BY_CLASS_SQL = _grouped_profile("weather_condition")
CITY_PROFILE_SQL = _grouped_profile("city")


def _coverage(table: str) -> str:
    is_text = table == "weather_description"
    blanks = ("count(*) FILTER (WHERE regexp_full_match(cell, '\\s*'))" if is_text else "0")
    nans = "0" if is_text else "count(*) FILTER (WHERE isnan(cell))"
    return f"""SELECT '{table}' AS measure, station, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE cell IS NULL) AS BIGINT) AS nulls, CAST({nans} AS BIGINT) AS nans,
  CAST({blanks} AS BIGINT) AS blanks,
  CAST((SELECT count(DISTINCT datetime) FROM {table}) AS BIGINT) AS distinct_times,
  CAST((SELECT count(*) - count(DISTINCT datetime) FROM {table}) AS BIGINT) AS repeated_times
FROM (SELECT * FROM {table} UNPIVOT INCLUDE NULLS (cell FOR station IN (COLUMNS(* EXCLUDE (datetime)))))
GROUP BY station"""


MEASURE_COVERAGE_SQL = "\nUNION ALL\n".join(_coverage(t) for t in [
    "temperature", "humidity", "pressure", "wind_direction", "wind_speed", "weather_description"])


def _duplicates(table: str) -> str:
    return f"""SELECT '{table}' AS measure, datetime, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)
GROUP BY datetime HAVING sum(n) > 1"""


DUPLICATE_TIMESTAMPS_SQL = "\nUNION ALL\n".join(_duplicates(t) for t in [
    "temperature", "humidity", "pressure", "wind_direction", "wind_speed", "weather_description"])
