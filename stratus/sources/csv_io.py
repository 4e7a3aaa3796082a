"""Headered CSV folders for observation datasets (exact round trip).

Writing and reading use the same options: RFC 4180 quoting (a quote inside a
field is doubled), no whitespace trimming, and microsecond timestamps, so
doubles, reading times and text with commas, quotes or accents come back
unchanged. Datasets written here mark null as backslash-N so that an empty text
(written as ``""``) and a null stay distinct; a text that itself is a backslash-N
gets one backslash more, which reading takes away. ``read_csv`` with the generic
options reads other CSV files, where an empty field is null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stratus import schema as S

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
}

# Options for datasets this module writes: null is backslash-N, an empty text is "".
EXACT_OPTIONS = {**CSV_OPTIONS, "nullValue": "\\N"}


def _texts(df: DataFrame, pattern: str, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with those texts changed that match ``pattern``."""
    return df.select(*[F.when(F.col(f"`{f.name}`").rlike(pattern), change(F.col(f"`{f.name}`"))).otherwise(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, partitions: int | None = None, options: dict | None = None) -> None:
    """Replace ``path`` with headered CSV part files (one header per file)."""
    out = df.repartition(partitions) if partitions else df
    if options is None:
        out = _texts(out, r"^\\+N$", lambda text: F.concat(F.lit("\\"), text))
    out.write.mode("overwrite").options(**(options or EXACT_OPTIONS)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             options: dict | None = None, multi_line: bool = True) -> DataFrame:
    """Read a headered CSV folder written here (or, with ``CSV_OPTIONS``, any); no schema: all text.

    A quoted text may hold line breaks, so a file is read as a whole by one task.
    Without ``multi_line``, large files are split; use it for files of numbers.
    """
    reader = spark.read.options(**(options or EXACT_OPTIONS)).option("mode", "FAILFAST").option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.csv(path)
    return rows if options else _texts(rows, r"^\\{2,}N$", lambda text: F.substr(text, F.lit(2)))


def write_observations_csv(df: DataFrame, path: str) -> None:
    write_csv(df.select(*S.OBSERVATION_COLUMNS), path)


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, S.OBSERVATION_SCHEMA)
