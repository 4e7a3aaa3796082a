"""From wide per-station tables to one observation row per station and reading time.

A wide table has a ``datetime`` column and one column per station. The six
wide tables (five measures and the text description) are aligned on
``datetime``: the tables are joined on that key while still wide, so each
table is shuffled once and every join after the first reuses the same hash
partitioning; the joined wide rows are then turned into one row per station
with a single ``inline`` generator, which stays in the same codegen stage.
Joining while wide gives, for every station, one row per combination of the
datetime's rows in the six tables (repeats multiply, a datetime missing from
any table gives none), the same as joining six long tables on
(datetime, station), but shuffles each value once instead of six keys-and-value
rows per station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.functions.conditions import classify
from stratus.functions.stations import column_form
from stratus.operators.joins import broadcast_if_small


def station_columns(table: DataFrame) -> list[str]:
    """Station columns of one wide table, in table order."""
    return [c for c in table.columns if c != S.DATETIME]


def common_stations(wide: dict[str, DataFrame]) -> list[str]:
    """Station columns present in every given wide table, in the order of the first."""
    tables = list(wide.values())
    present = set(station_columns(tables[0]))
    for t in tables[1:]:
        present &= set(station_columns(t))
    return [c for c in station_columns(tables[0]) if c in present]


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def station_series(table: DataFrame, measure: str, station: str) -> DataFrame:
    """One station's column of a wide table as a (datetime, <measure>) series; repeats, nulls, NaN kept."""
    if station not in station_columns(table):
        raise ValueError(f"station {station!r} has no column in the {measure} table")
    return table.select(S.DATETIME, _quoted(station).alias(measure))


def preview(series: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest rows of a series (a top-k, planned as TakeOrderedAndProject)."""
    return series.orderBy(S.DATETIME).limit(n)


def unpivot_measures(wide: dict[str, DataFrame]) -> DataFrame:
    """All wide tables as long (measure, datetime, station, value, text) rows; nulls and NaN kept."""
    parts = []
    for measure, table in wide.items():
        stations = station_columns(table)
        is_text = measure == S.DESCRIPTION_TABLE
        long = table.unpivot(S.DATETIME, [f"`{s}`" for s in stations], "station", "cell") \
            if stations else None
        if long is None:
            continue
        # unpivot names the station by its column name exactly.
        parts.append(long.select(
            F.lit(measure).alias("measure"),
            F.col(S.DATETIME),
            F.col("station"),
            (F.lit(None).cast("double") if is_text else F.col("cell").cast("double")).alias("value"),
            (F.col("cell").cast("string") if is_text else F.lit(None).cast("string")).alias("text"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def station_lookup(stations: DataFrame, names: list[str]) -> DataFrame:
    """Dimension rows whose City equals a listed name exactly, renamed to observation columns."""
    return stations.where(F.col("City").isin(list(names))).select(
        F.col("City").alias(S.CITY), F.col("Country").alias(S.COUNTRY),
        F.col("Latitude").cast("double").alias(S.LATITUDE),
        F.col("Longitude").cast("double").alias(S.LONGITUDE))


def stations_with_columns(stations: DataFrame, columns: list[str]) -> DataFrame:
    """Dimension rows whose City's column form names one of ``columns``."""
    return stations.where(column_form(F.col("City")).isin(list(columns)))


def align_measures(wide: dict[str, DataFrame], stations: list[str] | None = None) -> DataFrame:
    """Join the six wide tables on datetime and return one row per station and row combination.

    Output: datetime, city (the station column name), the five measures, description (raw text).
    """
    names = stations if stations is not None else common_stations(wide)
    joined = None
    for measure in S.WIDE_TABLES:
        t = wide[measure].select(
            S.DATETIME, *[_quoted(s).alias(f"{measure}__{i}") for i, s in enumerate(names)])
        joined = t if joined is None else joined.join(t, S.DATETIME, "inner")
    per_station = F.array(*[
        F.struct(F.lit(s).alias(S.CITY),
                 *[F.col(f"{m}__{i}").alias(m) for m in S.MEASURES],
                 F.col(f"{S.DESCRIPTION_TABLE}__{i}").alias(S.DESCRIPTION))
        for i, s in enumerate(names)])
    return joined.select(S.DATETIME, F.inline(per_station))


def station_dimension(stations: DataFrame) -> DataFrame:
    """One attribute row per station column form.

    Identical rows count once; when the rows of one form differ, one without
    nulls is preferred, then the smallest by (Latitude, Longitude, Country,
    City), the same for every reading.
    """
    incomplete = F.col("Latitude").isNull() | F.col("Longitude").isNull() | F.col("Country").isNull()
    pick = F.min(F.struct(incomplete.alias("incomplete"), F.col("Latitude").cast("double").alias("lat"),
                          F.col("Longitude").cast("double").alias("lon"),
                          F.col("Country").alias("country"),
                          F.col("City").alias("city")))
    return (stations.groupBy(column_form(F.col("City")).alias("_form"))
            .agg(pick.alias("_p"))
            .select("_form",
                    F.col("_p.city").alias("_City"), F.col("_p.country").alias(S.COUNTRY),
                    F.col("_p.lat").alias(S.LATITUDE), F.col("_p.lon").alias(S.LONGITUDE)))


def attach_station(aligned: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace the station column name by its City and append country, latitude, longitude.

    The dimension is reduced to one row per station first, so a row never
    multiplies; it is broadcast only after its size is checked.
    """
    dim = broadcast_if_small(station_dimension(stations))
    joined = aligned.join(dim, aligned[S.CITY] == dim["_form"], "inner")
    cols = [S.DATETIME, F.col("_City").alias(S.CITY), *S.MEASURES, S.DESCRIPTION,
            S.COUNTRY, S.LATITUDE, S.LONGITUDE]
    return joined.select(*cols)


def complete(columns: list[str], doubles: list[str]) -> Column:
    """No null in ``columns`` and no NaN in ``doubles``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    for c in doubles:
        cond = cond & ~F.isnan(F.col(c))
    return cond


def observation_projection(attached: DataFrame) -> DataFrame:
    """The eleven observation columns in canonical order; the raw description stands as weather_condition."""
    return attached.select(
        S.DATETIME, S.CITY, S.COUNTRY, S.LATITUDE, S.LONGITUDE, *S.MEASURES,
        F.col(S.DESCRIPTION).alias(S.WEATHER_CONDITION))


def drop_incomplete(attached: DataFrame) -> DataFrame:
    """The eleven observation columns (raw description as weather_condition), rows with no null or NaN."""
    return observation_projection(attached).where(
        complete(S.OBSERVATION_COLUMNS, S.NUMERIC_OBSERVATION_COLUMNS))


def drop_unclassified(rows: DataFrame) -> DataFrame:
    """Replace the description text by its weather class and drop rows whose text has none."""
    classified = rows.withColumn(S.WEATHER_CONDITION, classify(F.col(S.WEATHER_CONDITION)))
    return classified.where(F.col(S.WEATHER_CONDITION).isNotNull())


def build_observations(wide: dict[str, DataFrame], stations: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Classified, complete observation rows of the named stations (all without ``names``).

    Steps: align, attach the station, drop incomplete, classify.
    """
    return drop_unclassified(drop_incomplete(attach_station(align_measures(wide, names), stations)))
