"""Continuous versions of the report-feed jobs (Structured Streaming).

The feed is a folder that receives Parquet files of station reports in
arrival (``received_at``) order. Every query keeps its progress in a
checkpoint folder and resumes from it after a stop, without loss or
duplicates:

* every micro-batch is stored in a folder of its own, so a replayed one
  replaces what it wrote before;
* merges keep the newest version per key, so repeating one changes nothing.

Redelivered copies share ``report_id`` and ``received_at``. A micro-batch is
compared with the stored reports of its own arrival days, so the lookup stays
small while nothing is ever dropped for lateness: reports may arrive in any
order, in any file, after any delay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus import schema as S
from stratus.functions.conditions import classify
from stratus.operators import reports as R
from stratus.operators.training import score
from stratus.session import path_exists
from stratus.sources.latest_table import CountLog, LatestLog, LatestTable

#: Storage partitions of the streams' tables.
BATCH, ARRIVAL_MONTH = "batch", "arrival_month"
#: Column that the rows of a month are sorted by, so that a lookup of some days skips the rest.
ARRIVAL_DAY = "arrival_day"
#: A micro-batch of reports from more days than this is compared with all stored ones.
MANY_DAYS = 1_000


def report_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _name(kind: str) -> str:
    """A query name for monitoring; unique, as active queries of a session must be."""
    return f"{kind}-{uuid.uuid4().hex[:8]}"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def clean_stream(stream: DataFrame) -> DataFrame:
    """Valid reports with their weather class; copies are removed where they are stored."""
    return stream.where(F.col("observed_at").isNotNull()).select(
        *S.REPORT_COLUMNS, classify(F.col(S.DESCRIPTION)).alias(S.WEATHER_CONDITION))


def quarantine_stream(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("observed_at").isNull()).select(*S.REPORT_COLUMNS, F.lit(R.MISSING_OBSERVED_AT).alias("reason"))


def stored_ids(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Ids of the stored reports that arrived on the days of ``rows``, with their micro-batch and day."""
    stored = spark.read.schema(f"report_id long, {ARRIVAL_DAY} date, {BATCH} long, {ARRIVAL_MONTH} date").parquet(path)
    days = [r[0] for r in rows.select(ARRIVAL_DAY).distinct().limit(MANY_DAYS + 1).collect()]
    if len(days) > MANY_DAYS:
        return stored
    return stored.where(F.col(ARRIVAL_DAY).isin(days) & F.col(ARRIVAL_MONTH).isin(sorted({d.replace(day=1) for d in days})))


def store_new(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store the reports of a micro-batch that no other one has stored, and return them.

    Rows lie below ``path`` by micro-batch and arrival month; only the days of the
    batch are read back, as long as they are few (``MANY_DAYS``). Storing a batch
    again replaces it.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))
    rows = batch.dropDuplicates(["report_id"]).withColumn(ARRIVAL_DAY, day)
    if path_exists(spark, path):
        stored = stored_ids(spark, path, rows).where(F.col(BATCH) != batch_id).select("report_id", ARRIVAL_DAY)
        rows = rows.join(stored, ["report_id", ARRIVAL_DAY], "left_anti").select(*rows.columns)
    folder = f"{path}/{BATCH}={int(batch_id)}"
    # One file a month unless it has very many reports.
    rows = rows.withColumn(ARRIVAL_MONTH, F.trunc(ARRIVAL_DAY, "month"))
    (rows.hint("rebalance", ARRIVAL_MONTH).sortWithinPartitions(ARRIVAL_MONTH, ARRIVAL_DAY)
     .write.mode("overwrite").partitionBy(ARRIVAL_MONTH).parquet(folder))
    return spark.read.schema(rows.schema).parquet(folder).drop(ARRIVAL_DAY, ARRIVAL_MONTH)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The rows that a stream has stored at ``path``."""
    return spark.read.parquet(path).drop(BATCH, ARRIVAL_DAY, ARRIVAL_MONTH)


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    def store(batch: DataFrame, batch_id: int) -> None:
        store_new(batch, batch_id, path)

    writer = df.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).queryName(_name(name))
    return _trigger(writer, trigger).start()


def start_station_reports(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint_dir: str,
                          trigger: dict | None = None, late_path: str | None = None,
                          max_delay_seconds: float = 3600.0) -> list[StreamingQuery]:
    """Append clean, classified reports and quarantined ones to two tables (each report once).

    With ``late_path``, the clean reports received more than
    ``max_delay_seconds`` after their reading time also go to a side output
    there; lateness depends only on the two timestamps of a report.
    """
    clean = clean_stream(stream)
    queries = [
        _file_sink(clean, clean_path, f"{checkpoint_dir}/clean", trigger, "clean_reports"),
        _file_sink(quarantine_stream(stream), quarantine_path, f"{checkpoint_dir}/quarantine", trigger,
                   "quarantined_reports"),
    ]
    if late_path:
        queries.append(_file_sink(R.late_reports(clean, max_delay_seconds), late_path,
                                  f"{checkpoint_dir}/late", trigger, "late_reports"))
    return queries


def _merge_batch(table: LatestTable | LatestLog, batch: DataFrame, batch_id: int) -> None:
    if isinstance(table, LatestLog):
        table.append(batch, batch_id)
    else:
        table.merge(batch)


def start_upsert_observations(stream: DataFrame, table: LatestTable | LatestLog, quarantine_path: str,
                              checkpoint_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Merge every micro-batch of valid reports into the current-observation table.

    The merge keeps the newest version per (station, observed_at), so a
    replayed batch, late reports and corrections in any batch order all end
    in the same table. With a ``LatestLog`` each micro-batch only appends its
    own reduced rows (merge on read; compact the log from time to time); with
    a ``LatestTable`` it rewrites the partitions it touches.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(F.col("observed_at").isNotNull()).select(
            *S.REPORT_COLUMNS, classify(F.col(S.DESCRIPTION)).alias(S.WEATHER_CONDITION))
        _merge_batch(table, valid, batch_id)

    upsert = (_trigger(stream.writeStream.foreachBatch(merge)
                       .option("checkpointLocation", f"{checkpoint_dir}/upsert")
                       .queryName(_name("upsert_observations")), trigger).start())
    return [upsert, _file_sink(quarantine_stream(stream), quarantine_path, f"{checkpoint_dir}/quarantine",
                               trigger, "upsert_quarantine")]


def condition_count_table(path: str) -> CountLog:
    """Running counts keyed by (station, day, class)."""
    return CountLog(path, key=["station", "day", S.WEATHER_CONDITION], order=["n"])


def start_condition_counts(stream: DataFrame, table: CountLog, checkpoint_dir: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Running report counts per (station, observed day, class).

    Every micro-batch adds the counts of its new reports; a replayed one replaces
    its earlier counts. The reports counted so far are kept beside the checkpoint.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        table.append(R.condition_counts(store_new(batch, batch_id, f"{checkpoint_dir}/counted")), batch_id)

    writer = (clean_stream(stream).writeStream.foreachBatch(add)
              .option("checkpointLocation", f"{checkpoint_dir}/counts").queryName(_name("condition_counts")))
    return _trigger(writer, trigger).start()


def start_late_reports(stream: DataFrame, path: str, checkpoint_dir: str,
                       max_delay_seconds: float = 3600.0, trigger: dict | None = None) -> StreamingQuery:
    """Side output of reports received more than ``max_delay_seconds`` after their reading time."""
    late = R.late_reports(clean_stream(stream), max_delay_seconds)
    return _file_sink(late, path, f"{checkpoint_dir}/late", trigger, "late_reports")


def start_scoring(stream: DataFrame, model, stations: DataFrame, path: str, checkpoint_dir: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Score each new clean report having all five measures and station coordinates."""
    scored = score(model, R.scorable(clean_stream(stream), stations))
    out = scored.select("report_id", "station", "observed_at", "received_at", S.PREDICTED, "probability")
    return _file_sink(out, path, f"{checkpoint_dir}/scores", trigger, "scored_reports")
