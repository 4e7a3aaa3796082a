"""Watching the stations: sensors whose values have changed, periods without readings, and unusual temperatures.

The first two compare every value or reading of a station with its neighbours in sorted
order. A busy station is cut into ranges (``stratus.operators.ranges``), so no
task sorts or holds one station as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.operators.ranges import RANGE, in_ranges, with_range_values
from stratus.operators.reports import delay_seconds


def _measures(df: DataFrame, station: str, feed: int) -> DataFrame:
    """One row per station, measure and value; NaN is null."""
    values = [F.struct(F.lit(m).alias("measure"), F.when(~F.isnan(m), F.col(m)).alias("value")) for m in S.MEASURES]
    return (df.select(F.col(station).alias("station"), F.explode(F.array(*values)).alias("v"))
            .select("station", "v.measure", "v.value", F.lit(feed).alias("feed"), F.lit(1 - feed).alias("training")))


def measure_drift(feed: DataFrame, training: DataFrame, critical: float = 1.95) -> DataFrame:
    """How far each station's measures in the feed lie from the training observations.

    ``feed`` has a ``station`` column, ``training`` a ``city``. One row per
    station and measure of either: the number and mean of both inputs' values
    (null and NaN skipped), ``distance``, the largest difference between the shares
    of values at or below any number, and ``drifted``, whether it exceeds
    ``critical`` * sqrt((n + m) / (n * m)). Without values on one side, both are null.

    Equal values are counted first; the running counts then start in every range
    from the sums of the ranges before it.
    """
    counts = (_measures(feed, "station", 1).unionByName(_measures(training, "city", 0))
              .groupBy("station", "measure", "value").agg(F.sum("feed").alias("feed"), F.sum("training").alias("training")))
    ranged = in_ranges(counts, ["station", "measure", "value"])
    known = F.col("value").isNotNull()
    group = Window.partitionBy("station", "measure")
    earlier = group.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.where(known).groupBy("station", "measure", RANGE).agg(F.sum("feed").alias("f"), F.sum("training").alias("t"))
    starts = sums.select("station", "measure", RANGE, *[c.alias(n) for x in "ft" for c, n in (
        (F.coalesce(F.sum(x).over(earlier), F.lit(0)), f"{x}_before"), (F.sum(x).over(group), f"{x}_all"))])
    upto = Window.partitionBy("station", "measure", RANGE).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = with_range_values(ranged.where(known), starts, ["station", "measure"]).select("station", "measure", "value", "feed", "training", F.abs(
        F.try_divide(F.col("f_before") + F.sum("feed").over(upto), F.col("f_all"))
        - F.try_divide(F.col("t_before") + F.sum("training").over(upto), F.col("t_all"))).alias("apart"))
    # Stations without any value are listed as well.
    everything = shares.unionByName(ranged.where(~known).select(
        "station", "measure", "value", F.lit(0).cast("long").alias("feed"), F.lit(0).cast("long").alias("training"), F.lit(None).cast("double").alias("apart")))
    n, m = F.col("feed_values"), F.col("training_values")
    return (everything.groupBy("station", "measure")
            .agg(F.sum("feed").alias("feed_values"), F.sum("training").alias("training_values"),
                 F.try_divide(F.sum(F.col("value") * F.col("feed")), F.sum("feed")).alias("feed_mean"),
                 F.try_divide(F.sum(F.col("value") * F.col("training")), F.sum("training")).alias("training_mean"),
                 F.max("apart").alias("distance"))
            .withColumn("drifted", F.col("distance") > critical * F.sqrt(F.try_divide(n + m, n * m.cast("double")))))


def station_outages(readings: DataFrame, factor: float = 5.0) -> DataFrame:
    """Periods in which a station sent no reading for more than ``factor`` times its usual interval.

    ``readings`` has ``station`` and ``observed_at``; repeated pairs count once.
    The usual interval is the mean one between the station's first and last reading.
    The time from its last reading to the newest one of all stations can be an
    outage too; it has no ``ended_at`` yet. A station with one reading gives no row.
    """
    ranged = in_ranges(readings.where("observed_at is not null").select("station", "observed_at").distinct(), ["station", "observed_at"])
    newest = ranged.agg(F.max("observed_at")).first()[0]
    station = Window.partitionBy("station")
    spans = ranged.groupBy("station", RANGE).agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"), F.count(F.lit(1)).alias("n"))
    borders = spans.select("station", RANGE, F.lead("first").over(station.orderBy(RANGE)).alias("following"), F.sum("n").over(station).alias("n"),
                           F.min("first").over(station).alias("first"), F.max("last").over(station).alias("last"))
    borders = borders.withColumn("usual", F.try_divide(delay_seconds("last", "first"), F.col("n") - 1)).select("station", RANGE, "following", "usual")
    after = F.lead("observed_at").over(Window.partitionBy("station", RANGE).orderBy("observed_at"))
    gaps = (with_range_values(ranged.withColumn("after", after), borders, ["station"])
            .select("station", F.col("observed_at").alias("started_at"), F.coalesce("after", "following").alias("ended_at"), "usual")
            .withColumn("until", F.coalesce("ended_at", F.lit(newest).cast("timestamp_ntz"))))
    return (gaps.withColumn("seconds", delay_seconds("until", "started_at"))
            .where(F.col("seconds") > factor * F.col("usual")).select("station", "started_at", "ended_at", "seconds"))


def temperature_anomalies(readings: DataFrame, window: int = 7) -> DataFrame:
    """Each station's mean temperature of a day against the same time of year in all other years.

    ``normal`` is the mean over ``normal_days``: the station's days at most ``window``
    days from the same date of another year (29 February: from 28 February where there
    is none). Every day counts equally; without such days ``normal`` is null.
    Readings are reduced to days first, and a date meets only its own years.
    """
    if not 0 <= window <= 182:
        raise ValueError("window must be 0 to 182 days, so that the windows of two years never overlap")
    days = (readings.where(F.col(S.TEMPERATURE).isNotNull() & ~F.isnan(S.TEMPERATURE))
            .groupBy("station", F.to_date("observed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(S.TEMPERATURE).alias("mean")))
    around = days.withColumn("shift", F.explode(F.sequence(F.lit(-window), F.lit(window))))
    own = F.col("shift") == 0
    dates = (around.groupBy("station", F.date_add("day", F.col("shift")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("mean").alias("total"),
                  F.max(F.when(own, F.col("readings"))).alias("readings"), F.max(F.when(own, F.col("mean"))).alias(S.TEMPERATURE)))
    date = F.date_format("day", "MM-dd")
    # In a year without 29 February, 28 February stands for it as well.
    stands_in = (date == "02-28") & (F.dayofmonth(F.last_day("day")) == 28)
    named = dates.withColumn("leap", F.explode(F.when(stands_in, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    years = Window.partitionBy("station", F.when(F.col("leap"), F.lit("02-29")).otherwise(date)).orderBy("day")
    others = [years.rowsBetween(Window.unboundedPreceding, -1), years.rowsBetween(1, Window.unboundedFollowing)]

    def elsewhere(column: str):
        return sum(F.coalesce(F.sum(column).over(w), F.lit(0)) for w in others)

    normal = F.try_divide(F.col("_total"), F.col("normal_days"))
    return (named.select("*", elsewhere("n").cast("long").alias("normal_days"), elsewhere("total").alias("_total"))
            .where(F.col("readings").isNotNull() & ~F.col("leap"))
            .select("station", "day", "readings", S.TEMPERATURE, "normal_days", normal.alias("normal"),
                    (F.col(S.TEMPERATURE) - normal).alias("anomaly")))
