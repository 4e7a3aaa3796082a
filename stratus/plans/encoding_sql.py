"""Reference SQL (DuckDB dialect) for the encoding jobs, used by the tests as an independent oracle."""

from stratus.plans.preparation_sql import ALIGNED_CTES

_WITH = "WITH " + ALIGNED_CTES + ",\n"

# Class labels: by falling row count, ties alphabetical, from 0.
_LABELS = """labels AS (SELECT weather_condition, n,
  CAST(row_number() OVER (ORDER BY n DESC, weather_condition) - 1 AS DOUBLE) AS label
  FROM (SELECT weather_condition, count(*) AS n FROM observations GROUP BY 1))"""

LABEL_INDEX_SQL = _WITH + _LABELS + "\nSELECT weather_condition, label, n FROM labels"

DECODE_LABEL_SQL = _WITH + _LABELS + "\nSELECT label, weather_condition FROM labels"

_FEATURES = ["humidity", "pressure", "temperature", "wind_direction", "wind_speed", "latitude", "longitude"]

ENCODER_STATISTICS_SQL = _WITH.rstrip().rstrip(",") + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS slot, '{f}' AS feature, avg({f}) AS mean, stddev_samp({f}) AS stddev, "
    f"min({f}) AS min, max({f}) AS max FROM observations" for i, f in enumerate(_FEATURES))


def _vocab(col: str) -> str:
    return (f"{col}_vocab AS (SELECT {col} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 "
            f"AS DOUBLE) AS idx FROM observations WHERE {col} IS NOT NULL GROUP BY {col})")


_PAIRS = """pairs AS (SELECT DISTINCT City AS city, Country AS country FROM city_attributes),
indexed AS (SELECT p.city, p.country,
  coalesce(cv.idx, (SELECT count(*) FROM city_vocab)) AS city_index,
  coalesce(kv.idx, (SELECT count(*) FROM country_vocab)) AS country_index
  FROM pairs p LEFT JOIN city_vocab cv ON cv.v = p.city LEFT JOIN country_vocab kv ON kv.v = p.country)"""

CATEGORY_INDEX_SQL = (_WITH + _vocab("city") + ",\n" + _vocab("country") + ",\n" + _PAIRS
                      + "\nSELECT city, country, CAST(city_index AS DOUBLE) AS city_index, "
                        "CAST(country_index AS DOUBLE) AS country_index FROM indexed")

ONE_HOT_SQL = (_WITH + _vocab("city") + ",\n" + _vocab("country") + ",\n" + _PAIRS + """
SELECT city, country,
  list_transform(range(CAST((SELECT count(*) FROM city_vocab) + 1 AS BIGINT)),
                 lambda i: CASE WHEN i = city_index THEN 1.0 ELSE 0.0 END) AS city_vector,
  list_transform(range(CAST((SELECT count(*) FROM country_vocab) + 1 AS BIGINT)),
                 lambda i: CASE WHEN i = country_index THEN 1.0 ELSE 0.0 END) AS country_vector
FROM indexed""")

ASSEMBLE_FEATURES_SQL = (_WITH.rstrip().rstrip(",") + "\nSELECT *, [" + ", ".join(_FEATURES)
                         + "] AS features FROM observations")
