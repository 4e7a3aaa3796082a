"""Readers for the table folder: one Parquet dataset, or one headered CSV file or folder, per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from stratus import schema as S
from stratus.session import path_exists
from stratus.sources import csv_io


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def csv_table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.csv"


def read_csv_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A wide table or the station table from CSV, with the types of its Parquet form. An empty field is null."""
    texts = name in (S.DESCRIPTION_TABLE, S.STATION_TABLE)
    rows = csv_io.read_csv(spark, csv_table_path(base_dir, name), options=csv_io.CSV_OPTIONS, multi_line=texts)

    def typed(column: str):
        value = F.col(f"`{column}`")
        if column == S.DATETIME:
            value = value.cast("timestamp_ntz")
        elif name in S.MEASURES or column in ("Latitude", "Longitude"):
            value = value.cast("double")
        return value.alias(column)

    return rows.select(*[typed(c) for c in rows.columns])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of the folder, lazily; Catalyst prunes columns and pushes filters into the scan."""
    if name in (*S.WIDE_TABLES, S.STATION_TABLE) and path_exists(spark, csv_table_path(base_dir, name)):
        return read_csv_table(spark, base_dir, name)
    return spark.read.parquet(table_path(base_dir, name))


def read_wide_tables(spark: SparkSession, base_dir: str,
                     names: list[str] | None = None) -> dict[str, DataFrame]:
    """The six wide per-station tables keyed by measure name (``weather_description`` for text)."""
    return {name: read_table(spark, base_dir, name) for name in (names or S.WIDE_TABLES)}


def read_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, S.STATION_TABLE)


def read_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, S.REPORTS_TABLE)


def read_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, S.LANDING_TABLE)
