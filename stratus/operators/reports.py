"""The station report feed: validation, de-duplication, corrections and summaries.

A report is valid when its reading time (``observed_at``) is set; others are
quarantined with a reason. Redelivered copies share a ``report_id`` and are
exact copies, so one row per id is kept (``dropDuplicates`` on the id, a
partially aggregated shuffle on a near-unique key). A correction is a new
report for the same (station, observed_at) with a later ``received_at``; the
current value of a key is its report with the latest ``received_at``, ties to
the larger ``report_id``. "Latest per key" is always a ``max_by`` aggregate,
never a window, so a busy station is reduced by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus import schema as S
from stratus.functions.conditions import classify
from stratus.functions.stations import column_form
from stratus.operators.joins import broadcast_if_small
from stratus.operators.observations import complete, station_dimension

MISSING_OBSERVED_AT = "missing observed_at"
KEY = ["station", "observed_at"]


def is_valid(reports: DataFrame) -> Column:
    """A report is valid when its reading time is set."""
    return F.col("observed_at").isNotNull()


def quarantine(reports: DataFrame) -> DataFrame:
    """Rejected reports, once per report_id, all columns unchanged plus ``reason``."""
    rejected = reports.where(~is_valid(reports)).dropDuplicates(["report_id"])
    return rejected.select(*S.REPORT_COLUMNS, F.lit(MISSING_OBSERVED_AT).alias("reason"))


def clean_reports(reports: DataFrame) -> DataFrame:
    """Valid reports, one row per report_id, with the class of their description."""
    valid = reports.where(is_valid(reports)).dropDuplicates(["report_id"])
    return valid.select(*S.REPORT_COLUMNS, classify(F.col(S.DESCRIPTION)).alias(S.WEATHER_CONDITION))


def _version_order() -> Column:
    return F.struct(F.col("received_at"), F.col("report_id"))


def latest_per_key(reports: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The report with the latest received_at per key (ties: larger report_id), all its columns."""
    key = key or KEY
    value_cols = [c for c in reports.columns if c not in key]
    winner = F.max_by(F.struct(*[F.col(c) for c in value_cols]), _version_order())
    return (reports.groupBy(*key).agg(winner.alias("_w"))
            .select(*[F.col(k) for k in key], *[F.col(f"_w.{c}").alias(c) for c in value_cols]))


def current_observations(reports: DataFrame) -> DataFrame:
    """Valid reports merged by (station, observed_at): later corrections replace earlier values."""
    valid = reports.where(is_valid(reports)).select(*S.REPORT_COLUMNS)
    merged = latest_per_key(valid)
    return merged.select(*S.REPORT_COLUMNS, classify(F.col(S.DESCRIPTION)).alias(S.WEATHER_CONDITION))


def superseded_readings(clean: DataFrame) -> DataFrame:
    """Readings with two or more versions: counts, first/last arrival and the current report."""
    return (clean.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.max_by("report_id", _version_order()).alias("current_report_id"))
            .where(F.col("versions") >= 2))


def station_report_volume(clean: DataFrame) -> DataFrame:
    """Reports per station, share of the feed and rank (1 = most; ties share the smallest rank).

    The window runs over the per-station counts only (one row per station).
    """
    counts = clean.groupBy("station").agg(F.count(F.lit(1)).alias("reports"))
    everything = Window.partitionBy()
    return counts.select(
        "station", "reports",
        (F.col("reports") / F.sum("reports").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.desc("reports"))).cast("int").alias("rank"))


def delay_seconds(received: str = "received_at", observed: str = "observed_at") -> Column:
    """received minus observed in seconds, microseconds kept, negatives kept.

    The two local-clock timestamps are subtracted as a day-time interval,
    without passing through the session time zone, so a daylight-saving
    change between them does not shift the delay.
    """
    d = f"({received} - {observed})"
    return F.expr(f"CAST(extract(DAY FROM {d}) * 86400 + extract(HOUR FROM {d}) * 3600 "
                  f"+ extract(MINUTE FROM {d}) * 60 + extract(SECOND FROM {d}) AS DOUBLE)")


def report_lateness(clean: DataFrame, late_after: float = 3600.0, accuracy: int = 10_000) -> DataFrame:
    """Per station: reports, late reports, max delay (exact) and approximate p50/p90/p99 delay."""
    d = delay_seconds()
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy("station")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.sum((d > late_after).cast("long")).alias("late_reports"),
                 F.max(d).alias("max_delay"), q.alias("_q"))
            .select("station", "reports", "late_reports", "max_delay",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_distinct_descriptions(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per station: exact report count and a HyperLogLog++ estimate of its distinct description texts."""
    return (clean.groupBy("station")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.approx_count_distinct(S.DESCRIPTION, rsd).alias("distinct_texts")))


def latest_station_state(current: DataFrame) -> DataFrame:
    """Each station's row with the largest observed_at, of several versions the newest.

    Takes current observations or all valid reports: the result is the same.
    """
    cols = [c for c in current.columns if c != "station"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("observed_at", "received_at", "report_id"))
    return (current.groupBy("station").agg(latest.alias("_s"))
            .select("station", *[F.col(f"_s.{c}").alias(c) for c in cols]))


def late_reports(clean: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Reports received more than ``max_delay_seconds`` after their reading time."""
    d = delay_seconds()
    return (clean.select("report_id", "station", "observed_at", "received_at", d.alias("delay_seconds"))
            .where(F.col("delay_seconds") > max_delay_seconds))


def condition_counts(clean: DataFrame) -> DataFrame:
    """Reports per station, observed day and weather class (null class counted under null)."""
    return (clean.groupBy("station", F.to_date("observed_at").alias("day"), S.WEATHER_CONDITION)
            .agg(F.count(F.lit(1)).alias("n")))


def with_station_attributes(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Reports whose station equals a City exactly, with that station's country and coordinates.

    Coordinates are those of the station's one picked attribute row (as for
    the wide tables); the dimension is reduced per station and size-checked
    before it is broadcast.
    """
    names = broadcast_if_small(stations.select(F.col("City").alias("_name")).distinct())
    dim = broadcast_if_small(station_dimension(stations))
    known = reports.join(names, reports["station"] == names["_name"], "left_semi")
    return (known.join(dim, column_form(F.col("station")) == dim["_form"], "inner")
            .drop("_form", "_City"))


def scorable(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Reports a model can score: station attributes attached, five measures and both coordinates set.

    The model reads the five measures and the station coordinates, so a
    report missing any of them (null or NaN) is left out rather than failing
    the job.
    """
    attached = with_station_attributes(clean, stations)
    usable = F.lit(True)
    for c in S.MEASURES + [S.LATITUDE, S.LONGITUDE]:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return attached.where(usable)


def feed_observations(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Current reports as observation rows; rows with a null, NaN or unclassified value are dropped."""
    attached = with_station_attributes(current, stations)
    shaped = attached.select(
        F.col("observed_at").alias(S.DATETIME), F.col("station").alias(S.CITY),
        S.COUNTRY, S.LATITUDE, S.LONGITUDE, *S.MEASURES, S.WEATHER_CONDITION)
    return shaped.where(complete(S.OBSERVATION_COLUMNS, S.NUMERIC_OBSERVATION_COLUMNS))
