"""Description texts and their weather classes: maintenance views of the keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.functions.conditions import classify, flag_columns, match_count


def description_cells(descriptions: DataFrame) -> DataFrame:
    """Non-null (station, description) cells of the wide description table, repeats kept."""
    stations = [c for c in descriptions.columns if c != S.DATETIME]
    long = descriptions.unpivot(S.DATETIME, [f"`{s}`" for s in stations], "station", S.DESCRIPTION)
    return long.where(F.col(S.DESCRIPTION).isNotNull()).select("station", S.DESCRIPTION)


def distinct_texts(*texts: DataFrame) -> DataFrame:
    """Distinct non-null texts of one-column DataFrames named ``description`` (exact comparison)."""
    out = None
    for t in texts:
        t = t.select(S.DESCRIPTION).where(F.col(S.DESCRIPTION).isNotNull())
        out = t if out is None else out.unionByName(t)
    return out.distinct()


def classify_texts(texts: DataFrame) -> DataFrame:
    """(description, weather_condition) for each text."""
    return texts.select(S.DESCRIPTION, classify(F.col(S.DESCRIPTION)).alias(S.WEATHER_CONDITION))


def flag_texts(texts: DataFrame) -> DataFrame:
    """(description, is_thunderstorm, ..., is_sunny) for each text."""
    return texts.select(S.DESCRIPTION, *flag_columns(F.col(S.DESCRIPTION)))


def unmatched_descriptions(cells: DataFrame) -> DataFrame:
    """Texts with no class: n cells and the number of stations using them.

    The class test is per cell and runs before the aggregation, so only
    unmatched cells are shuffled, already partially aggregated per task.
    """
    return (cells.where(classify(F.col(S.DESCRIPTION)).isNull())
            .groupBy(S.DESCRIPTION)
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("station").alias("stations")))


def ambiguous_descriptions(cells: DataFrame) -> DataFrame:
    """Texts matching two or more classes, with the winning class and their cell count."""
    text = F.col(S.DESCRIPTION)
    return (cells.where(match_count(text) >= 2)
            .groupBy(S.DESCRIPTION).agg(F.count(F.lit(1)).alias("n"))
            .select(S.DESCRIPTION, match_count(text).cast("int").alias("matches"),
                    classify(text).alias(S.WEATHER_CONDITION), "n"))
