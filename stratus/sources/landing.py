"""Exported CSV files delivered as a binary file listing (path, modification_time, length, content).

This is what ``spark.read.format("binaryFile")`` returns for a folder of
exports. Files differ in header order and content, and some are UTF-16, so
the usual positional folder read would silently swap values. The job here:

1. classifies each ``.csv`` file: valid UTF-8 (read comma-separated), else
   UTF-16 with a byte-order mark (read tab-separated), else rejected;
2. splits each readable file into records with standard CSV quoting
   (``mapInPandas``: one task handles a batch of files; only the record
   split runs in Python, everything after it is a Spark expression);
3. matches every value to its column by header name (``array_position`` on
   the file's header, no join and no shuffle), so file and column order
   never change a value;
4. types the observation columns with guarded casts (an empty or
   unparsable value becomes null) and reports the rejected files.

A single file is parsed whole by one task, as CSV with quoted fields cannot
be split safely; files are independent, so many files spread over the cluster.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schema as S

UTF8 = "utf-8"
UTF16 = "utf-16"
REJECT_REASON = "not valid UTF-8 and not UTF-16 with a byte-order mark"

PARSED_SCHEMA = ("path string, encoding string, records long, line_no int, "
                 "header array<string>, fields array<string>")

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

_BATCH = 20_000


def _decode(content: bytes) -> tuple[str | None, str | None]:
    try:
        # Valid UTF-8, with or without a leading byte-order mark (which is not part of the header).
        return UTF8, content.decode("utf-8-sig")
    except UnicodeDecodeError:
        pass
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        try:
            return UTF16, content.decode("utf-16")
        except UnicodeDecodeError:
            return None, None
    return None, None


def _records(text: str, delimiter: str) -> Iterator[list[str]]:
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar='"',
                        doublequote=True, strict=False)
    for rec in reader:
        if rec:  # a blank line is no record
            yield rec


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2**31 - 1)  # the module's own limit would stop the job at one long field
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            encoding, text = _decode(bytes(content))
            rows = []
            count = 0
            header = None
            if text is not None:
                recs = _records(text, "," if encoding == UTF8 else "\t")
                header = next(recs, None)
                for count, rec in enumerate(recs, start=1):
                    rows.append((path, encoding, None, count, header,
                                 [v if v != "" else None for v in rec]))
                    if len(rows) >= _BATCH:
                        yield pd.DataFrame(rows, columns=["path", "encoding", "records", "line_no",
                                                          "header", "fields"])
                        rows = []
            rows.append((path, encoding, count, None, header, None))
            yield pd.DataFrame(rows, columns=["path", "encoding", "records", "line_no", "header", "fields"])


def parse_files(files: DataFrame) -> DataFrame:
    """One summary row per ``.csv`` file (line_no null) and one row per data record.

    Summary rows carry the detected encoding (null when rejected), the record
    count and the header; record rows carry the file's header and the
    record's fields (empty field -> null).
    """
    csv_files = files.where(F.col("path").endswith(".csv")).select("path", "content")
    # Ship the parser with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return csv_files.mapInPandas(_parse_batches, PARSED_SCHEMA)


def file_report(parsed: DataFrame) -> DataFrame:
    """path, encoding, status ('read' or 'rejected'), records."""
    files = parsed.where(F.col("line_no").isNull())
    return files.select("path", "encoding",
                        F.when(F.col("encoding").isNotNull(), "read").otherwise("rejected").alias("status"),
                        F.when(F.col("encoding").isNotNull(), F.col("records")).otherwise(F.lit(0))
                        .cast("long").alias("records"))


def rejected_files(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("line_no").isNull() & F.col("encoding").isNull())
            .select("path", F.lit(REJECT_REASON).alias("reason")))


def records(parsed: DataFrame, encodings=(UTF8,)) -> DataFrame:
    return parsed.where(F.col("line_no").isNotNull() & F.col("encoding").isin(list(encodings)))


def cells(recs: DataFrame) -> DataFrame:
    """One row per field of a record: path, line_no, column_name (header text), value (text or null).

    A record shorter than the header gives the fields it has; a field beyond the
    header is named by its place, ``column_<number>``.
    """
    fields = recs.select("path", "line_no", "header", F.posexplode("fields").alias("at", "value"))
    beyond = F.concat(F.lit("column_"), (F.col("at") + 1).cast("string"))
    return fields.select("path", "line_no", F.coalesce(F.get("header", F.col("at")), beyond).alias("column_name"), "value")


def read_files(parsed: DataFrame, encodings=(UTF8,)) -> DataFrame:
    """Summary rows of the files read with one of ``encodings`` (header-only files included)."""
    return parsed.where(F.col("line_no").isNull() & F.col("encoding").isin(list(encodings)))


def header_names(files: DataFrame) -> list[str]:
    """Distinct header names of the given file rows (file metadata, bounded by the schema variety).

    Observation columns come first in their canonical order, then any other name sorted.
    """
    names = [r[0] for r in files.select(F.explode("header").alias("n")).distinct().collect()
             if r[0] is not None]
    canonical = [c for c in S.OBSERVATION_COLUMNS if c in names]
    return canonical + sorted(n for n in names if n not in set(canonical))


def by_name(recs: DataFrame, names: list[str]) -> DataFrame:
    """path, line_no and one text column per name, each value taken from its own header position."""
    def value(name: str):
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int"))).alias(name)
    return recs.select("path", "line_no", *[value(n) for n in names])


_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def as_double(v):
    return F.when(v.rlike(_DECIMAL), v.try_cast("double"))


def as_timestamp(v):
    return F.when(v.rlike(_TIMESTAMP), v.try_cast("timestamp_ntz"))


def infer_types(cell_rows: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per header name: non-empty count and the first of INT, DOUBLE, TIMESTAMP, STRING fitting every value.

    With ``files`` (summary rows), names found only in header-only files are
    listed too, as STRING with no values.
    """
    v = F.col("value")
    fits_int = v.rlike(_INT) & v.try_cast("int").isNotNull()
    fits_double = v.rlike(_DECIMAL)
    fits_ts = as_timestamp(v).isNotNull()

    def all_fit(cond):
        return F.coalesce(F.min(F.when(v.isNotNull(), cond.cast("int"))), F.lit(0)) == 1

    agg = cell_rows.groupBy("column_name").agg(
        F.count(v).alias("non_null"), all_fit(fits_int).alias("_i"), all_fit(fits_double).alias("_d"),
        all_fit(fits_ts).alias("_t"))
    if files is not None:
        names = files.select(F.explode("header").alias("column_name")).where(
            F.col("column_name").isNotNull()).distinct()
        agg = names.join(agg, "column_name", "left")
    kind = (F.when(F.col("_i") & (F.col("non_null") > 0), "INT")
            .when(F.col("_d") & (F.col("non_null") > 0), "DOUBLE")
            .when(F.col("_t") & (F.col("non_null") > 0), "TIMESTAMP")
            .otherwise("STRING"))
    return agg.select("column_name", kind.alias("inferred_type"),
                      F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"))


EXPORT_COLUMNS = S.OBSERVATION_COLUMNS + ["station_note"]


def typed_exports(recs: DataFrame) -> DataFrame:
    """Records matched by name and cast to the observation types (unparsable -> null), with station_note."""
    text = by_name(recs, EXPORT_COLUMNS)
    cols = []
    for f in S.OBSERVATION_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == S.DATETIME:
            cols.append(as_timestamp(c).alias(f.name))
        elif f.dataType.typeName() == "double":
            cols.append(as_double(c).alias(f.name))
        else:
            cols.append(c.alias(f.name))
    return text.select("path", "line_no", *cols, "station_note")


def listed_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """The ``.csv`` files below a folder, whole, with their paths relative to it; as a stream on request.

    A stream takes files of any age: by default Spark passes over those that are a
    week older than the newest one it has seen.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder.rstrip("/"))
    top = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    reader = spark.readStream.schema(FILE_SCHEMA).option("maxFileAge", "36500d") if stream else spark.read
    files = reader.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(folder)
    # Spark writes a local path with one or with three slashes after "file:".
    prefix = F.lit(len(top.toUri().getPath()) + 2)
    plain = F.regexp_replace("path", "^[a-z0-9]+:(//[^/]*)?", "")
    return files.withColumn("path", F.substr(plain, prefix))


def missing_columns() -> Column:
    """The observation columns of a typed record that are null or NaN."""
    def missing(name: str) -> Column:
        nan = F.isnan(name) if name in S.NUMERIC_OBSERVATION_COLUMNS else F.lit(False)
        return F.when(F.col(name).isNull() | nan, F.lit(name))

    return F.array_compact(F.array(*[missing(c) for c in S.OBSERVATION_COLUMNS]))
