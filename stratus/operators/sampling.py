"""Repeatable balancing, train/test splitting and fold assignment.

Every decision is a comparison of a per-row hash uniform (see
``stratus.functions.random``) with a threshold: no row is shuffled for the
draw itself, no class is gathered into one task (a ``row_number`` over the
class would make six busy tasks), and the result is the same for any
partitioning or row order. Sample, split and fold use different hash
purposes, so a row's three draws are independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.functions.random import COPY_NO, ROW_HASH, identity_columns, uniform, with_row_identity
from stratus.operators.joins import broadcast_if_small
from stratus.operators.profiling import balance_fractions, class_counts

SAMPLE = "sample"
SPLIT = "split"
FOLD = "fold"


def _identified(df: DataFrame) -> tuple[DataFrame, bool]:
    if ROW_HASH in df.columns and COPY_NO in df.columns:
        return df, False
    return with_row_identity(df), True


def _finish(df: DataFrame, added: bool) -> DataFrame:
    return df.drop(ROW_HASH, COPY_NO) if added else df


def stratified_undersample(df: DataFrame, seed: int, fractions: DataFrame | None = None,
                           label: str = S.WEATHER_CONDITION) -> DataFrame:
    """Keep each row of class c independently with probability fraction_c.

    ``fractions`` defaults to the balance fractions of ``df`` (smallest
    non-empty class / class size), so the smallest class is kept whole and the
    others keep about as many rows in expectation. The class-sized fraction
    table is broadcast after a size check.
    """
    if fractions is None:
        fractions = balance_fractions(class_counts(df))
    ided, added = _identified(df)
    fr = broadcast_if_small(fractions.select(F.col(S.WEATHER_CONDITION).alias(label), "fraction"))
    kept = (ided.join(fr, label, "inner")
            .where(uniform(SAMPLE, seed, *identity_columns()) < F.col("fraction"))
            .drop("fraction"))
    return kept.select(*df.columns)


def split_column(seed: int, weights=(0.8, 0.2), names=("train", "test")):
    """Name of the part each row falls in, by cumulative normalised weights."""
    total = float(sum(weights))
    u = uniform(SPLIT, seed, *identity_columns())
    expr = None
    cumulative = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        cumulative += w / total
        expr = F.when(u < F.lit(cumulative), F.lit(name)) if expr is None \
            else expr.when(u < F.lit(cumulative), F.lit(name))
    return expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])


def train_test_split(df: DataFrame, seed: int, weights=(0.8, 0.2),
                     names=("train", "test")) -> DataFrame:
    """Every input row once, with a ``split`` column; each row's part is drawn independently of class."""
    ided, added = _identified(df)
    out = ided.withColumn("split", split_column(seed, weights, names))
    return _finish(out, added)


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Every input row once with a fold in 0..k-1, uniform and independent of sample and split draws."""
    ided, added = _identified(df)
    fold = F.least(F.floor(uniform(FOLD, seed, *identity_columns()) * k), F.lit(k - 1)).cast("int")
    return _finish(ided.withColumn(fold_col, fold), added)


def prepare_split(observations: DataFrame, seed: int, weights=(0.8, 0.2)) -> DataFrame:
    """Balanced sample of ``observations`` with a train/test ``split`` column.

    The row identity is computed once and carried through sampling and
    splitting; the output keeps it (``_row_hash``, ``_copy_no``) so that later
    fold assignment stays consistent. Use ``drop_identity`` to remove it.
    """
    fractions = balance_fractions(class_counts(observations))
    ided = with_row_identity(observations)
    fr = broadcast_if_small(fractions)
    kept = (ided.join(fr, S.WEATHER_CONDITION, "inner")
            .where(uniform(SAMPLE, seed, *identity_columns()) < F.col("fraction"))
            .drop("fraction"))
    return kept.select(*observations.columns, ROW_HASH, COPY_NO,
                       split_column(seed, weights).alias("split"))


def drop_identity(df: DataFrame) -> DataFrame:
    """Remove the row-identity columns added for repeatable draws."""
    return df.drop(ROW_HASH, COPY_NO)


def split_sizes(split_df: DataFrame, names=("train", "test")) -> DataFrame:
    """Row count of each part, both parts listed."""
    spark = split_df.sparkSession
    domain = spark.createDataFrame([(n,) for n in names], "split string")
    counts = split_df.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    return (domain.join(F.broadcast(counts), "split", "left")
            .select("split", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def split_class_balance(split_df: DataFrame) -> DataFrame:
    """Rows per part and class present in it."""
    return split_df.groupBy("split", S.WEATHER_CONDITION).agg(F.count(F.lit(1)).cast("long").alias("n"))
