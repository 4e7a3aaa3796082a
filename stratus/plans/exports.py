"""Jobs over a folder of exported observation CSV files (given as a binary file listing)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratus.session import new_work_dir
from stratus.sources import csv_io
from stratus.sources import landing as L
from stratus.sources.tables import read_landing_files


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.parse_files(read_landing_files(spark, base_dir))


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of every UTF-8 CSV record, untyped, with its header name."""
    return L.cells(L.records(_parsed(spark, base_dir)))


def csv_scan_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per header name of the UTF-8 exports: non-empty values and the narrowest type fitting all."""
    parsed = _parsed(spark, base_dir).cache()
    return L.infer_types(L.cells(L.records(parsed)), L.read_files(parsed))


def csv_consolidate(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTF-8 CSV records with columns matched by header name; missing columns are null."""
    parsed = _parsed(spark, base_dir).cache()
    return L.by_name(L.records(parsed), L.header_names(L.read_files(parsed)))


def csv_encoding_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per exported CSV file: detected encoding, read or rejected, and its record count."""
    return L.file_report(_parsed(spark, base_dir))


@dataclass
class ConsolidatedExports:
    table: DataFrame
    rejected: DataFrame
    path: str


def consolidate_files(files: DataFrame, out_dir: str) -> ConsolidatedExports:
    """Read UTF-8 and UTF-16 exports by header name, type them, write one CSV table, list rejects."""
    spark = files.sparkSession
    L.parse_files(files).write.mode("overwrite").parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    typed = L.typed_exports(L.records(parsed, (L.UTF8, L.UTF16)))
    csv_io.write_csv(typed, f"{out_dir}/consolidated_csv")
    L.rejected_files(parsed).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return ConsolidatedExports(typed, spark.read.parquet(f"{out_dir}/rejected"), out_dir)


def consolidate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> ConsolidatedExports:
    """Consolidate the exports that the ``landing_files`` table lists."""
    return consolidate_files(read_landing_files(spark, base_dir), out_dir or new_work_dir(spark, "exports"))


def consolidate_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> ConsolidatedExports:
    """Consolidate the ``.csv`` files of a folder and its subfolders."""
    return consolidate_files(L.listed_files(spark, folder), out_dir or new_work_dir(spark, "exports"))


def consolidate_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """All readable export records matched by header name and typed (rejects listed separately)."""
    return consolidate(spark, base_dir).table
