"""A folder of exported CSV files, watched: every new file's observations join the dataset once.

Spark's file source hands over each file once and remembers which it has seen.
What a micro-batch writes lies in a folder named after it, so a batch that is
repeated after a failure replaces its own files and nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus import schema as S
from stratus.sources import landing as L

BATCH = "batch"


@dataclass(frozen=True)
class ExportTables:
    """Where a watched folder's results lie."""
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name)).drop(BATCH)

    def observations(self, spark: SparkSession) -> DataFrame:
        """Complete records: path, line_no and the observation columns."""
        return self._read(spark, "observations")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Incomplete records with the names of their ``missing`` columns."""
        return self._read(spark, "quarantined")

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Files that cannot be read, with the reason."""
        return self._read(spark, "rejected")


def store_files(files: DataFrame, batch_id: int, tables: ExportTables) -> None:
    """Parse the files of one micro-batch and write its observations, quarantined records and rejected files."""
    def write(df: DataFrame, name: str) -> str:
        path = f"{tables.path(name)}/{BATCH}={int(batch_id)}"
        df.write.mode("overwrite").parquet(path)
        return path

    spark = files.sparkSession
    parsed = spark.read.parquet(write(L.parse_files(files), "parsed"))  # files are parsed once for the three results
    records = L.typed_exports(L.records(parsed, (L.UTF8, L.UTF16))).withColumn("missing", L.missing_columns())
    write(records.where(F.size("missing") == 0).select("path", "line_no", *S.OBSERVATION_COLUMNS), "observations")
    write(records.where(F.size("missing") > 0), "quarantined")
    write(L.rejected_files(parsed), "rejected")


def start_export_folder(spark: SparkSession, folder: str, tables: ExportTables, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Watch ``folder`` and its subfolders for ``.csv`` files, which may arrive in any order and of any age.

    By default the query takes all files present and ends; start it again with the
    same folders to go on. Files must be complete when they appear (moved in, not
    written in place).
    """
    files = L.listed_files(spark, folder, stream=True)
    return (files.writeStream.foreachBatch(lambda batch, batch_id: store_files(batch, batch_id, tables))
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True})).start())
