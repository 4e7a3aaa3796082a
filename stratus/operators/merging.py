"""Observations from several sources: repeated records, one row per station and time, gaps filled from reports.

Rows of a station and time meet in aggregates that are combined before the
shuffle, and readings near a time are looked up by time slots, so a busy station
is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.functions.conditions import classify
from stratus.operators.observations import complete
from stratus.operators.reports import delay_seconds

#: The columns that two sources can disagree on, in the order in which rows are compared.
VALUES = [*S.MEASURES, S.WEATHER_CONDITION]
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def repeated_records(exports: DataFrame) -> DataFrame:
    """Records that occur in two files or more: their first occurrence, number of copies and files.

    ``exports`` has path, line_no and the observation columns; all of these are
    compared by value, and null equals null.
    """
    first = F.min(F.struct("path", "line_no"))
    return (exports.groupBy(*S.OBSERVATION_COLUMNS)
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_set("path")).alias("paths"))
            .where(F.size("paths") >= 2)
            .select(F.col("_first.path").alias("first_path"), F.col("_first.line_no").alias("first_line_no"),
                    *S.OBSERVATION_COLUMNS, "copies", "paths"))


def merge_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per city and datetime from complete observation rows of several sources, the most trusted first.

    The row comes whole from the first source that has the observation; of several
    such rows the smallest by VALUES is taken. ``source`` names that source,
    ``sources`` all that have the observation, ``source_rows`` counts their rows and
    ``conflicting`` tells whether any two of them differ in VALUES.
    """
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(rank).alias("_rank"), *S.OBSERVATION_COLUMNS)
                                          for rank, df in enumerate(sources.values())])
    others = [c for c in S.OBSERVATION_COLUMNS if c not in (S.DATETIME, S.CITY, *VALUES)]
    values = F.struct(*VALUES)
    names = F.array(*map(F.lit, sources))
    merged = rows.groupBy(S.DATETIME, S.CITY).agg(
        F.min(F.struct("_rank", *VALUES, *others)).alias("_row"), F.sort_array(F.collect_set("_rank")).alias("_ranks"),
        F.count(F.lit(1)).alias("source_rows"), F.min(values).alias("_least"), F.max(values).alias("_most"))
    kept = [F.col(c) if c in (S.DATETIME, S.CITY) else F.col(f"_row.{c}").alias(c) for c in S.OBSERVATION_COLUMNS]
    return merged.select(*kept, names[F.col("_row._rank")].alias("source"), F.transform("_ranks", lambda r: names[r]).alias("sources"),
                         "source_rows", (F.col("_least") != F.col("_most")).alias("conflicting"))


def _present(column: str) -> Column:
    """Neither null nor, for a measure, NaN."""
    return F.col(column).isNotNull() & (~F.isnan(column) if column in S.MEASURES else F.lit(True))


def has_gaps() -> Column:
    """A measure or the description of a station row is missing."""
    return ~reduce(Column.__and__, map(_present, [*S.MEASURES, S.DESCRIPTION]))


def nearest_values(times: DataFrame, readings: DataFrame, hours: int) -> DataFrame:
    """For each city and datetime of ``times``, the nearest present value of every measure and the description.

    ``readings`` (station, observed_at, the values) count up to ``hours`` before or
    after; of two equally near ones the earlier is taken. Times with no reading in
    reach are left out. The values stand in columns named ``near_`` and their name.
    """
    columns = [*S.MEASURES, S.DESCRIPTION]
    width = 3600 * hours

    def slot(time: str) -> Column:
        return F.floor(delay_seconds(time, EPOCH) / width)

    # A reading within reach lies in the slot of the time or in one beside it.
    wanted = (times.select(S.CITY, S.DATETIME).distinct()
              .withColumn("_slot", F.explode(F.array(*[slot(S.DATETIME) + i for i in (-1, 0, 1)]))))
    near = wanted.join(readings.select(F.col("station").alias(S.CITY), "observed_at", *columns, slot("observed_at").alias("_slot")),
                       [S.CITY, "_slot"])
    distance = F.abs(F.col("observed_at") - F.col(S.DATETIME))
    near = near.withColumn("_distance", distance).where(F.col("_distance") <= F.expr(f"INTERVAL '{hours}' HOUR"))
    nearest = [F.min(F.when(_present(c), F.struct("_distance", "observed_at", c)))[c].alias(f"near_{c}") for c in columns]
    return near.groupBy(S.CITY, S.DATETIME).agg(*nearest)


def fill_gaps(rows: DataFrame, readings: DataFrame, hours: int = 3) -> DataFrame:
    """Station rows with gaps, completed from the station's nearest readings and classified.

    ``rows`` are station rows with their attributes and raw description. Returned are
    those that end complete with a weather class: the observation columns and
    ``filled``, the names of the columns that were missing.
    """
    columns = [*S.MEASURES, S.DESCRIPTION]
    found = rows.join(nearest_values(rows, readings, hours), [S.CITY, S.DATETIME], "left")
    output = {S.DESCRIPTION: S.WEATHER_CONDITION}
    names = F.array_compact(F.array(*[F.when(~_present(c), F.lit(output.get(c, c))) for c in columns]))
    value = {c: F.when(_present(c), F.col(c)).otherwise(F.col(f"near_{c}")) for c in columns}
    whole = found.select(S.DATETIME, S.CITY, S.COUNTRY, S.LATITUDE, S.LONGITUDE, *[value[c].alias(c) for c in S.MEASURES],
                         classify(value[S.DESCRIPTION]).alias(S.WEATHER_CONDITION), names.alias("filled"))
    return whole.where(complete(S.OBSERVATION_COLUMNS, S.NUMERIC_OBSERVATION_COLUMNS))
