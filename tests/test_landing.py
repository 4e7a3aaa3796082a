"""CSV exports read from a binary file listing, checked against hand-computed expectations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.sources import landing as L

NOW = dt.datetime(2024, 1, 1)

# Made-up export files: differing header orders, a UTF-16 file, unreadable bytes and a non-CSV file.
FILES = [
    ("d/1.csv", b"a,b\n1,2\n"),
    ("d/2.csv", b"b,a\n4,3\n"),
    ("d/3.csv", b'a,c\n7,"x, ""quoted"""\n'),
    ("d/4.csv", "a\tb\n5\té\n".encode("utf-16")),
    ("d/5.csv", b"\xff\xff\xff"),
    ("d/6.csv", b"a,b\n"),
    ("d/7.csv", b"\xef\xbb\xbfh,a\n"),
    ("d/notes.txt", b"anything"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    files = spark.createDataFrame([(p, NOW, len(c), bytearray(c)) for p, c in FILES],
                                  "path string, modification_time timestamp_ntz, length long, content binary")
    return L.parse_files(files).cache()


def test_file_report(parsed):
    got = {r["path"]: (r["encoding"], r["status"], r["records"]) for r in L.file_report(parsed).collect()}
    assert got == {"d/1.csv": ("utf-8", "read", 1), "d/2.csv": ("utf-8", "read", 1),
                   "d/3.csv": ("utf-8", "read", 1), "d/4.csv": ("utf-16", "read", 1),
                   "d/5.csv": (None, "rejected", 0), "d/6.csv": ("utf-8", "read", 0),
                   "d/7.csv": ("utf-8", "read", 0)}
    assert [r["path"] for r in L.rejected_files(parsed).collect()] == ["d/5.csv"]


def test_columns_match_by_name(parsed):
    recs = L.records(parsed, (L.UTF8, L.UTF16))
    names = L.header_names(L.read_files(parsed, (L.UTF8, L.UTF16)))
    assert names == ["a", "b", "c", "h"]
    got = {r["path"]: (r["a"], r["b"], r["c"]) for r in L.by_name(recs, names).collect()}
    assert got == {"d/1.csv": ("1", "2", None), "d/2.csv": ("3", "4", None),
                   "d/3.csv": ("7", None, 'x, "quoted"'), "d/4.csv": ("5", "é", None)}


def test_cells_and_inference(parsed):
    cells = L.cells(L.records(parsed))
    assert cells.count() == 6
    kinds = {r[0]: (r[1], r[2]) for r in L.infer_types(cells, L.read_files(parsed)).collect()}
    assert kinds == {"a": ("INT", 3), "b": ("INT", 2), "c": ("STRING", 1), "h": ("STRING", 0)}


def test_typed_casts_are_guarded(spark):
    v = spark.createDataFrame([("1,013",), ("n/a",), ("--",), ("296.88",), (None,)], "v string")
    out = [r[0] for r in v.select(L.as_double(F.col("v"))).collect()]
    assert out == [None, None, None, 296.88, None]
    ts = spark.createDataFrame([("2020-04-04 23:00:00",), ("2020-04-04",)], "v string")
    assert [r[0] for r in ts.select(L.as_timestamp(F.col("v"))).collect()] == [dt.datetime(2020, 4, 4, 23), None]
