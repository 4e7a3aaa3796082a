"""The tables the operators read, and intermediate tables in the shared work folder."""

from __future__ import annotations

import pathlib

from pyspark.sql import DataFrame, SparkSession

import stratus
from stratus.session import new_work_dir
from stratus.sources.tables import read_table


def corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A table of the folder. Python workers are told to look for this package where the driver found it."""
    found = str(pathlib.Path(stratus.__file__).resolve().parent.parent)
    spark.sparkContext.environment.setdefault("PYTHONPATH", found)
    return read_table(spark, sf_dir, name)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    table, and rows that several later steps use are computed once.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
