"""Merged sources, filled gaps, temperature anomalies and reviews of predictions against brute force on made-up rows."""

import calendar
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from stratus import schema as S
from stratus.operators import merging
from stratus.operators.monitoring import temperature_anomalies
from stratus.plans import merged, preparation

START = datetime(2020, 2, 27)
OBSERVATION = "datetime timestamp_ntz, city string, country string, latitude double, longitude double, " + ", ".join(
    f"{m} double" for m in S.MEASURES) + ", weather_condition string"


def observation(rng, cities=("busy", "busy", "calm"), hours=6):
    return (START + timedelta(hours=rng.randrange(hours)), rng.choice(cities), "X", 1.0, 2.0,
            *[float(rng.randrange(2)) for _ in S.MEASURES], rng.choice(["clouds", "rain"]))


def test_repeated_records(spark):
    rng = random.Random(1)
    rows = [(rng.choice("abc"), i, *observation(rng, hours=1)) for i in range(150)]
    rows += [("a", 900, *[None] * 11), ("b", 901, *[None] * 11), ("a", 902, START, "alone", *[None] * 9), ("a", 903, START, "alone", *[None] * 9)]
    places = defaultdict(list)
    for path, line, *record in rows:
        places[tuple(record)].append((path, line))
    expected = {(*min(p), *r, len(p), tuple(sorted({f for f, _ in p}))) for r, p in places.items() if len({f for f, _ in p}) > 1}
    got = merging.repeated_records(spark.createDataFrame(rows, "path string, line_no int, " + OBSERVATION)).collect()
    assert len(got) == len(expected) and {(*r[:-1], tuple(r.paths)) for r in got} == expected


def test_merged_sources(spark):
    rng = random.Random(2)
    names = ["feed", "archive", "exports"]
    sources = {n: [observation(rng, hours=20) for _ in range(25)] for n in names}
    sources["exports"] += sources["feed"][:3] + [(START, "exports only", "X", 1.0, 2.0, *[0.0] * 5, "rain")] * 2
    found = defaultdict(list)
    for rank, name in enumerate(names):
        for row in sources[name]:
            found[row[:2]].append((rank, row[5:]))
    got = merging.merge_sources({n: spark.createDataFrame(r, OBSERVATION) for n, r in sources.items()}).collect()
    assert {(r.datetime, r.city) for r in got} == found.keys() and len(got) == len(found)
    for r in got:
        rows = found[r.datetime, r.city]
        assert (names.index(r.source), tuple(r)[5:11]) == min(rows)
        assert r.sources == [names[i] for i in sorted({i for i, _ in rows})]
        assert (r.source_rows, r.conflicting) == (len(rows), len({v for _, v in rows}) > 1)


def test_gaps_are_filled_from_the_nearest_readings(spark):
    rng = random.Random(3)
    columns = [*S.MEASURES, S.DESCRIPTION]

    def values(missing):
        return [rng.choice([None, float("nan")]) if rng.random() < missing else float(rng.randrange(90)) for _ in S.MEASURES] + [
            None if rng.random() < missing else rng.choice(["light rain", "few clouds", "", "smoke"])]

    rows = [(START + timedelta(minutes=30 * rng.randrange(80)), rng.choice(["busy", "busy", "calm", "silent"]), *values(0.3), "X", 1.0, 2.0)
            for _ in range(150)]
    times = {(rng.choice(["busy", "busy", "calm"]), START + timedelta(minutes=15 * rng.randrange(160))) for _ in range(80)}
    readings = [(*t, *values(0.4)) for t in sorted(times)]
    typed = ", ".join(f"{m} double" for m in S.MEASURES) + ", description string"
    got = merging.fill_gaps(
        spark.createDataFrame(rows, f"datetime timestamp_ntz, city string, {typed}, country string, latitude double, longitude double"),
        spark.createDataFrame(readings, f"station string, observed_at timestamp_ntz, {typed}")).collect()

    expected = Counter()
    for time, city, *row in rows:
        row, filled = row[:6], []
        for i, value in enumerate(row):
            if value is None or value != value:
                near = [(abs(r[1] - time), r[1], r[2 + i]) for r in readings
                        if r[0] == city and abs(r[1] - time) <= timedelta(hours=3) and r[2 + i] is not None and r[2 + i] == r[2 + i]]
                row[i] = min(near)[2] if near else None
                filled.append("weather_condition" if columns[i] == S.DESCRIPTION else columns[i])
        row[5] = {"light rain": "rainy", "few clouds": "cloudy"}.get(row[5])
        if None not in row:
            expected[time, city, *row, *filled] += 1
    assert any(len(k) > 8 for k in expected)
    assert Counter((r.datetime, r.city, *tuple(r)[5:11], *r.filled) for r in got) == expected


def test_temperature_anomalies(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["busy", "busy", "calm"]), datetime(rng.randint(2015, 2021), rng.choice([2, 3]), rng.randint(1, 28), rng.randrange(24)),
             rng.choice([None, float("nan"), *[round(rng.gauss(280, 9), 1) for _ in range(9)]])) for _ in range(400)]
    rows += [("busy", datetime(y, 2, 29, 5), 270.0 + y % 10) for y in (2016, 2020)] + [("once", datetime(2020, 2, 29), 1.0)]
    days = defaultdict(list)
    for station, time, value in rows:
        if value is not None and value == value:
            days[station, time.date()].append(value)
    mean = {k: sum(v) / len(v) for k, v in days.items()}
    for window in (0, 7):
        got = temperature_anomalies(spark.createDataFrame(rows, "station string, observed_at timestamp_ntz, temperature double"), window).collect()
        assert len(got) == len(days)
        for r in got:
            same = [date(y, r.day.month, min(r.day.day, calendar.monthrange(y, r.day.month)[1])) for y in range(2013, 2024) if y != r.day.year]
            normal = [m for (s, d), m in mean.items() if s == r.station and any(abs((d - t).days) <= window for t in same)]
            assert (r.readings, r.normal_days) == (len(days[r.station, r.day]), len(normal))
            assert r.temperature == pytest.approx(mean[r.station, r.day])
            assert r.normal == (pytest.approx(sum(normal) / len(normal)) if normal else None)
            assert r.anomaly == (pytest.approx(r.temperature - r.normal) if normal else None)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_keep_every_observation(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    archive = preparation.observations_once(spark, base_dir)
    filled = merged.fill_missing_measures(spark, base_dir)
    untouched = filled.where("size(filled) = 0").drop("filled")
    assert untouched.exceptAll(archive).isEmpty() and archive.exceptAll(untouched).isEmpty()
    table = merged.merge_observation_sources(spark, base_dir)
    assert table.count() == table.select("city", "datetime").distinct().count()
    assert archive.join(table, ["city", "datetime"], "left_anti").isEmpty()
    assert merged.export_duplicate_records(spark, base_dir).where("copies < size(paths) or first_path != paths[0]").isEmpty()
