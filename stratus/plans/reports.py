"""Jobs over the station report feed (batch): ingest, corrections, summaries, the observation feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.functions.conditions import classify
from stratus.operators import monitoring
from stratus.operators import reports as R
from stratus.plans.preparation import observations_once
from stratus.session import new_work_dir
from stratus.sources.latest_table import LatestLog, LatestTable
from stratus.sources.tables import read_reports, read_stations


@dataclass
class IngestedReports:
    clean: DataFrame
    quarantined: DataFrame
    out_dir: str


def ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> IngestedReports:
    """Validate, quarantine, de-duplicate and classify the feed; write clean and quarantine tables."""
    out_dir = out_dir or new_work_dir(spark, "reports")
    reports = read_reports(spark, base_dir)
    R.clean_reports(reports).write.mode("overwrite").parquet(f"{out_dir}/clean")
    R.quarantine(reports).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return IngestedReports(spark.read.parquet(f"{out_dir}/clean"),
                           spark.read.parquet(f"{out_dir}/quarantine"), out_dir)


def ingest_station_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean reports (one per valid report_id, classified), after writing clean and quarantine tables."""
    return ingest(spark, base_dir).clean


def quarantine_station_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports without a reading time, once per report_id, with the rejection reason."""
    return R.quarantine(read_reports(spark, base_dir))


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.clean_reports(read_reports(spark, base_dir))


def superseded_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings corrected after first delivery: version count, arrival span and current report."""
    return R.superseded_readings(_clean(spark, base_dir))


def station_report_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports per station, share of the feed and rank."""
    return R.station_report_volume(_clean(spark, base_dir))


def report_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: report count, reports over an hour late, maximum and approximate percentile delays."""
    return R.report_lateness(_clean(spark, base_dir))


def approx_distinct_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: report count and an estimate of its distinct description texts."""
    return R.approx_distinct_descriptions(_clean(spark, base_dir))


def observation_table(path: str) -> LatestTable:
    """The current-observation table: key (station, observed_at), newest received_at (then report_id) wins.

    Stored by reading month: a batch of fresh reports, late ones (days) and
    corrections touches one or two months, which are all a merge rewrites.
    """
    return LatestTable(path, key=R.KEY, order=["received_at", "report_id"],
                       partition_by=F.date_format("observed_at", "yyyy-MM"))


def observation_log(path: str) -> LatestLog:
    """The current-observation table as a merge-on-read log, for continuous feeds."""
    return LatestLog(path, key=R.KEY, order=["received_at", "report_id"])


def merge_reports(table: LatestTable, reports: DataFrame) -> None:
    """Merge valid reports into the current-observation table (classified at merge time)."""
    valid = reports.where(R.is_valid(reports)).select(*S.REPORT_COLUMNS)
    table.merge(valid.withColumn(S.WEATHER_CONDITION, classify(F.col(S.DESCRIPTION))))


def _ordered(df: DataFrame) -> DataFrame:
    return df.select(*S.REPORT_COLUMNS, S.WEATHER_CONDITION)


def upsert_observations(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the whole feed into a persistent current-observation table and return the table."""
    table = observation_table(table_path or new_work_dir(spark, "current_observations") + "/table")
    merge_reports(table, read_reports(spark, base_dir))
    return _ordered(table.read(spark))


def latest_station_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's newest reading after corrections."""
    return R.latest_station_state(_clean(spark, base_dir)).select(
        "station", "report_id", "observed_at", "received_at", *S.MEASURES, S.DESCRIPTION, S.WEATHER_CONDITION)


def feed_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports of known stations as complete, classified observation rows."""
    current = R.current_observations(read_reports(spark, base_dir))
    return R.feed_observations(current, read_stations(spark, base_dir))


def append_to_observations(feed: DataFrame, dataset_path: str) -> None:
    """Append feed observation rows to a written observation dataset."""
    feed.select(*S.OBSERVATION_COLUMNS).write.mode("append").parquet(dataset_path)


def late_reports(spark: SparkSession, base_dir: str, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Clean reports received more than ``max_delay_seconds`` after their reading time."""
    return R.late_reports(_clean(spark, base_dir), max_delay_seconds)


def condition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean reports per station, observed day and weather class."""
    return R.condition_counts(_clean(spark, base_dir))


def station_measure_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's measures in the corrected feed against the training observations, to flag changed sensors."""
    return monitoring.measure_drift(R.current_observations(read_reports(spark, base_dir)), observations_once(spark, base_dir))


def station_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a station sent no readings for unusually long, those that still last included."""
    return monitoring.station_outages(read_reports(spark, base_dir))


def temperature_anomalies(spark: SparkSession, base_dir: str, window: int = 7) -> DataFrame:
    """How far every station's mean temperature of a day was from normal for that time of year."""
    return monitoring.temperature_anomalies(R.current_observations(read_reports(spark, base_dir)), window)
