"""Classification metrics from one grouped count of (actual, predicted) pairs.

The only pass over the scored rows is ``groupBy(actual, predicted).count()``,
partially aggregated per task; every metric below is computed from that
K x K table, so the metric cost does not grow with the data beyond one scan.
The class set is the union of the actual and predicted values present.
Macro F1 is the harmonic mean of macro precision and macro recall, not the
mean of per-class F1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ACTUAL = "actual"
PREDICTED = "predicted"


def pair_counts(scored: DataFrame, actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """(actual, predicted, n) for the pairs present."""
    return (scored.groupBy(F.col(actual).alias(ACTUAL), F.col(predicted).alias(PREDICTED))
            .agg(F.count(F.lit(1)).alias("n")))


def class_set(pairs: DataFrame) -> DataFrame:
    """One row per class in the union of actual and predicted values."""
    return (pairs.select(F.col(ACTUAL).alias("c"))
            .union(pairs.select(F.col(PREDICTED).alias("c"))).distinct())


def per_class_metrics(pairs: DataFrame, class_col: str = "weather_condition") -> DataFrame:
    """support, predicted_n, tp, precision, recall, f1 per class of the class set."""
    support = pairs.groupBy(F.col(ACTUAL).alias("c")).agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col(PREDICTED).alias("c")).agg(F.sum("n").alias("predicted_n"))
    tp = (pairs.where(F.col(ACTUAL) == F.col(PREDICTED))
          .select(F.col(ACTUAL).alias("c"), F.col("n").alias("tp")))
    zero = F.lit(0).cast("long")
    joined = (class_set(pairs).join(support, "c", "left").join(predicted, "c", "left")
              .join(tp, "c", "left")
              .select("c", F.coalesce("support", zero).cast("long").alias("support"),
                      F.coalesce("predicted_n", zero).cast("long").alias("predicted_n"),
                      F.coalesce("tp", zero).cast("long").alias("tp")))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted_n").cast("double")),
                           F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")),
                        F.lit(0.0))
    with_pr = joined.select("*", precision.alias("precision"), recall.alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return with_pr.select(F.col("c").alias(class_col), "support", "predicted_n", "tp",
                          "precision", "recall", f1.alias("f1"))


def prediction_metrics(pairs: DataFrame) -> DataFrame:
    """One row: accuracy, macro_precision, macro_recall, macro_f1."""
    per_class = per_class_metrics(pairs, "c")
    macro = per_class.agg(F.sum("tp").alias("_tp"), F.sum("support").alias("_rows"),
                          F.avg("precision").alias("macro_precision"),
                          F.avg("recall").alias("macro_recall"))
    p, r = F.col("macro_precision"), F.col("macro_recall")
    return macro.select(
        F.try_divide(F.col("_tp").cast("double"), F.col("_rows").cast("double")).alias("accuracy"),
        "macro_precision", "macro_recall",
        F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0)).alias("macro_f1"))


def metrics_by(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``prediction_metrics`` and the number of ``rows`` for every combination of ``keys``.

    ``pairs`` has the keys, actual, predicted and n, at most K x K rows for each combination.
    """
    n, hit = F.col("n"), F.when(F.col(ACTUAL) == F.col(PREDICTED), F.col("n")).otherwise(0)
    zero = F.lit(0).cast("long")
    sides = F.array(F.struct(F.col(ACTUAL).alias("c"), n.alias("support"), zero.alias("predicted_n"), hit.cast("long").alias("tp")),
                    F.struct(F.col(PREDICTED).alias("c"), zero.alias("support"), n.alias("predicted_n"), zero.alias("tp")))
    classes = (pairs.select(*keys, F.inline(sides)).groupBy(*keys, "c")
               .agg(*[F.sum(x).alias(x) for x in ("support", "predicted_n", "tp")]))

    def share(of: str) -> Column:
        return F.coalesce(F.try_divide(F.col("tp"), F.col(of)), F.lit(0.0))

    p, r = F.col("macro_precision"), F.col("macro_recall")
    return (classes.groupBy(*keys)
            .agg(F.sum("support").alias("rows"), F.try_divide(F.sum("tp"), F.sum("support")).alias("accuracy"),
                 F.avg(share("predicted_n")).alias("macro_precision"), F.avg(share("support")).alias("macro_recall"))
            .withColumn("macro_f1", F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))))


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """(actual, predicted, n) for every ordered pair of the class set, zeros filled.

    The pair grid comes from exploding the collected class set (at most K
    values, the number of classes) twice, then a left join to the counts.
    """
    classes = class_set(pairs).agg(F.sort_array(F.collect_set("c")).alias("cs"))
    grid = (classes.select(F.explode("cs").alias(ACTUAL), "cs")
            .select(ACTUAL, F.explode("cs").alias(PREDICTED)))
    return (grid.join(pairs, [ACTUAL, PREDICTED], "left")
            .select(ACTUAL, PREDICTED, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def confusion_normalized(matrix: DataFrame) -> DataFrame:
    """Share of each actual class's rows predicted as each class; null for a row that sums to 0."""
    total = F.sum("n").over(Window.partitionBy(ACTUAL))
    return matrix.select(ACTUAL, PREDICTED,
                         F.try_divide(F.col("n").cast("double"), total.cast("double")).alias("share"))


def confusion_matrix_wide(matrix: DataFrame, classes: list[str]) -> DataFrame:
    """One row per actual class, one count column per listed predicted class (0 when none)."""
    wide = matrix.groupBy(ACTUAL).pivot(PREDICTED, classes).agg(F.sum("n"))
    return wide.select(ACTUAL, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in classes]) \
        .orderBy(ACTUAL)
