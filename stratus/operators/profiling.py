"""Profiles and counts of observation tables.

Every profile is a single aggregation pass with partial (map-side)
aggregation, so a class or station holding a large share of the rows only
adds work to many tasks, never to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus import schema as S
from stratus.functions.conditions import WEATHER_CLASSES


def column_profile(df: DataFrame, numeric: list[str] | None = None,
                   text: list[str] | None = None) -> DataFrame:
    """One row per column: count, mean, sample stddev, min, max (text columns: count only).

    Numbers are compared as numbers. One ``agg`` computes every statistic and
    ``inline`` transposes the single result row into one row per column.
    """
    numeric = numeric if numeric is not None else S.NUMERIC_OBSERVATION_COLUMNS
    text = text if text is not None else S.TEXT_OBSERVATION_COLUMNS
    order = [c for c in df.columns if c in set(numeric) | set(text)]
    aggs = []
    for c in order:
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                     F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                     F.max(x).alias(f"{c}__max")]
        else:
            aggs += [F.count(F.col(c)).alias(f"{c}__count")]
    row = df.agg(*aggs)
    null = F.lit(None).cast("double")
    structs = []
    for c in order:
        if c in numeric:
            structs.append(F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                                    F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                                    F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")))
        else:
            structs.append(F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                                    null.alias("mean"), null.alias("stddev"), null.alias("min"),
                                    null.alias("max")))
    return row.select(F.inline(F.array(*structs)))


def _long_measures(df: DataFrame, group: str, measures: list[str]) -> DataFrame:
    stacked = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"))
                        for m in measures])
    return df.select(group, F.inline(stacked))


def grouped_profile(df: DataFrame, group: str, measures: list[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min, max of each measure within each value of ``group``."""
    measures = measures or S.MEASURES
    long = _long_measures(df, group, measures)
    return (long.groupBy(group, "measure")
            .agg(F.count("x").alias("count"), F.avg("x").alias("mean"),
                 F.stddev_samp("x").alias("stddev"), F.min("x").alias("min"), F.max("x").alias("max")))


def approx_quantiles(df: DataFrame, group: str, measures: list[str] | None = None,
                     levels=(0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Per group and measure, quantiles with rank error at most 1/accuracy of the group size.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    station with a third of all rows is summarised by many tasks and merged.
    """
    measures = measures or S.MEASURES
    long = _long_measures(df, group, measures)
    q = F.percentile_approx("x", list(levels), accuracy)
    names = [f"q{int(round(p * 100)):02d}" for p in levels]
    return (long.groupBy(group, "measure").agg(q.alias("_q"))
            .select(group, "measure", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def class_counts(df: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """Rows per class, every class of the domain listed, 0 when absent.

    One grouped count (K result rows) is joined to the K-row class list; both
    sides are bounded by the number of classes.
    """
    spark = df.sparkSession
    domain = spark.createDataFrame([(c,) for c in (classes or WEATHER_CLASSES)],
                                   "weather_condition string")
    counts = df.groupBy(S.WEATHER_CONDITION).agg(F.count(F.lit(1)).alias("n"))
    return (domain.join(F.broadcast(counts), S.WEATHER_CONDITION, "left")
            .select(S.WEATHER_CONDITION, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def balance_fractions(counts: DataFrame) -> DataFrame:
    """fraction = smallest non-zero n / n for each class with n > 0 (the class-sized table only)."""
    present = counts.where(F.col("n") > 0)
    smallest = F.min("n").over(Window.partitionBy())
    return present.select(S.WEATHER_CONDITION,
                          (smallest.cast("double") / F.col("n").cast("double")).alias("fraction"))


def class_balance_summary(counts: DataFrame) -> DataFrame:
    """n per class with its keep fraction (null when n = 0)."""
    smallest = F.min(F.when(F.col("n") > 0, F.col("n"))).over(Window.partitionBy())
    return counts.select(S.WEATHER_CONDITION, "n",
                         F.when(F.col("n") > 0, smallest.cast("double") / F.col("n").cast("double"))
                         .alias("fraction"))


def station_class_counts(df: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """n per (city, class) for every city present and every class, with per-city keep fractions."""
    counts = df.groupBy(S.CITY, S.WEATHER_CONDITION).agg(F.count(F.lit(1)).alias("n"))
    names = F.array(*[F.lit(c) for c in (classes or WEATHER_CLASSES)])
    grid = counts.select(S.CITY).distinct().select(S.CITY, F.explode(names).alias(S.WEATHER_CONDITION))
    full = (grid.join(counts, [S.CITY, S.WEATHER_CONDITION], "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))
    smallest = F.min(F.when(F.col("n") > 0, F.col("n"))).over(Window.partitionBy(S.CITY))
    return full.select(S.CITY, S.WEATHER_CONDITION, "n",
                       F.when(F.col("n") > 0, smallest.cast("double") / F.col("n").cast("double"))
                       .alias("fraction"))


def measure_coverage(wide: dict[str, DataFrame]) -> DataFrame:
    """Per wide table and station: rows, null cells, NaN cells, blank texts, distinct and repeated times.

    The six tables are unpivoted into one long (measure, station, value, text)
    relation and profiled by a single partially aggregated ``groupBy``; row
    and distinct-time counts come from one small aggregation per table (six
    result rows, joined back by broadcast).
    """
    cells = []
    times = []
    for measure, table in wide.items():
        stations = [c for c in table.columns if c != S.DATETIME]
        is_text = measure == S.DESCRIPTION_TABLE
        long = table.unpivot(S.DATETIME, [f"`{s}`" for s in stations], "station", "cell")
        cells.append(long.select(
            F.lit(measure).alias("measure"), "station",
            (F.lit(None).cast("double") if is_text else F.col("cell").cast("double")).alias("value"),
            (F.col("cell").cast("string") if is_text else F.lit(None).cast("string")).alias("text"),
            F.col("cell").isNull().alias("is_null")))
        times.append(table.agg(F.lit(measure).alias("measure"), F.count(F.lit(1)).alias("rows"),
                               F.countDistinct(S.DATETIME).alias("distinct_times")))
    everything = cells[0]
    for c in cells[1:]:
        everything = everything.unionByName(c)
    per_station = everything.groupBy("measure", "station").agg(
        F.sum(F.col("is_null").cast("long")).alias("nulls"),
        F.sum(F.coalesce(F.isnan("value"), F.lit(False)).cast("long")).alias("nans"),
        F.sum(F.coalesce(F.col("text").rlike(r"^\s*$"), F.lit(False)).cast("long")).alias("blanks"))
    per_table = times[0]
    for t in times[1:]:
        per_table = per_table.unionByName(t)
    joined = per_station.join(F.broadcast(per_table), "measure")  # one row per wide table
    return joined.select("measure", "station", F.col("rows").cast("long"), F.col("nulls").cast("long"),
                         F.col("nans").cast("long"), F.col("blanks").cast("long"),
                         F.col("distinct_times").cast("long"),
                         (F.col("rows") - F.col("distinct_times")).cast("long").alias("repeated_times"))


def duplicate_timestamps(wide: dict[str, DataFrame]) -> DataFrame:
    """Reading times occurring more than once per table, and whether all their rows are equal.

    Two partially aggregated passes: count each distinct row (grouping treats
    two nulls, and two NaN, as equal), then per datetime sum the copies and
    count the distinct rows; the rows agree when there is one distinct row.
    """
    parts = []
    for measure, table in wide.items():
        cols = [f"`{c}`" for c in table.columns]
        per_row = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        grouped = (per_row.groupBy(S.DATETIME)
                   .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
                   .where(F.col("copies") > 1))
        parts.append(grouped.select(F.lit(measure).alias("measure"), S.DATETIME,
                                    F.col("copies").cast("long").alias("copies"),
                                    (F.col("_variants") == 1).alias("identical")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
