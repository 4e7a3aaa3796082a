"""Approximate and parsed results checked against brute-force computations on the small tables."""

import csv
import io
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stratus.plans import exports, preparation, reports


def _rank_ok(values, v, p):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


def test_quantiles_within_rank_bound(spark, small_dir):
    obs = preparation.observations(spark, small_dir).collect()
    groups = defaultdict(list)
    for r in obs:
        for m in ["temperature", "humidity", "pressure", "wind_direction", "wind_speed"]:
            groups[(r["city"], m)].append(r[m])
    out = preparation.approx_measure_quantiles(spark, small_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r["city"], r["measure"])]
        for col, p in [("q05", .05), ("q25", .25), ("q50", .5), ("q75", .75), ("q95", .95)]:
            assert _rank_ok(vals, r[col], p), (r, col)


def test_lateness_percentiles_and_distinct_estimates(spark, odd_dir):
    clean = reports.ingest_station_reports(spark, odd_dir).collect()
    delays, texts = defaultdict(list), defaultdict(set)
    for r in clean:
        delays[r["station"]].append((r["received_at"] - r["observed_at"]).total_seconds())
        if r["description"] is not None:
            texts[r["station"]].add(r["description"])
    for r in reports.report_lateness(spark, odd_dir).collect():
        d = delays[r["station"]]
        assert r["reports"] == len(d) and r["max_delay"] == pytest.approx(max(d))
        assert r["late_reports"] == sum(1 for x in d if x > 3600)
        for col, p in [("p50", .5), ("p90", .9), ("p99", .99)]:
            assert _rank_ok(d, r[col], p)
    for r in reports.approx_distinct_descriptions(spark, odd_dir).collect():
        exact = len(texts[r["station"]])
        assert abs(r["distinct_texts"] - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)


def _python_cells(base):
    cells = []
    for f in pq.read_table(f"{base}/landing_files.parquet").to_pylist():
        if not f["path"].endswith(".csv"):
            continue
        try:
            text = f["content"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        for i, rec in enumerate(rows[1:], start=1):
            for name, value in zip(rows[0], rec):
                cells.append((f["path"], i, name, value if value != "" else None))
    return sorted(cells, key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_csv_scan_matches_python_csv(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = sorted((tuple(r) for r in exports.csv_scan(spark, base).collect()), key=repr)
    assert got == _python_cells(base)


def test_consolidate_counts_every_record(spark, odd_dir):
    report = {r["path"]: r for r in exports.csv_encoding_fallback(spark, odd_dir).collect()}
    table = exports.consolidate(spark, odd_dir)
    read_records = sum(r["records"] for r in report.values() if r["status"] == "read")
    assert table.table.count() == read_records
    assert {r["path"] for r in table.rejected.collect()} == {p for p, r in report.items() if r["status"] == "rejected"}
