"""Drift distances and outages against brute force, with one busy station cut into many ranges."""

import random
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.operators.monitoring import measure_drift, station_outages


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small tables would otherwise end in a single range."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def readings(rng: random.Random, n: int, shift: float) -> list[tuple]:
    """Made-up measures; half of all rows are of one station."""
    return [(rng.choice(["busy", "busy", "calm", None, f"s{rng.randint(0, 3)}"]),
             *[rng.choice([None, float("nan"), -0.0, 0.0, round(rng.gauss(shift, 3), 1)]) for _ in S.MEASURES]) for _ in range(n)]


def tables(spark, feed, training):
    columns = ", ".join(f"{m} double" for m in S.MEASURES)
    return spark.createDataFrame(feed, f"station string, {columns}"), spark.createDataFrame(training, f"city string, {columns}")


def test_drift_equals_the_distance_over_all_values(spark):
    rng = random.Random(3)
    feed, training = readings(rng, 900, 0), readings(rng, 700, 1) + [("only here", None, 1.0, 2.0, 3.0, 4.0)]
    values = defaultdict(lambda: ([], []))
    for side, rows in enumerate((feed, training)):
        for station, *row in rows:
            for measure, value in zip(S.MEASURES, row):
                values[station, measure][side].extend([value] if value is not None and value == value else [])
    got = {(r.station, r.measure): r for r in measure_drift(*tables(spark, feed, training)).collect()}
    assert got.keys() == values.keys()
    for key, (a, b) in values.items():
        a, b, r = sorted(a), sorted(b), got[key]
        assert (r.feed_values, r.training_values) == (len(a), len(b))
        assert r.feed_mean == (pytest.approx(sum(a) / len(a)) if a else None)
        distance = max(abs(bisect_right(a, v) / len(a) - bisect_right(b, v) / len(b)) for v in a + b) if a and b else None
        assert r.distance == (None if distance is None else pytest.approx(distance))
        assert r.drifted == (None if distance is None else distance > 1.95 * ((len(a) + len(b)) / len(a) / len(b)) ** 0.5)


def test_drift_is_symmetric_and_zero_for_equal_inputs(spark):
    rng = random.Random(4)
    a, b = readings(rng, 200, 0), readings(rng, 300, 2)
    there, back, same = ({(r.station, r.measure): (r.distance, r.drifted) for r in measure_drift(*tables(spark, x, y)).collect()}
                         for x, y in ((a, b), (b, a), (a, a)))
    assert there == back
    assert {d for d, _ in same.values()} == {0.0}


def test_outages_cross_range_borders(spark):
    rng = random.Random(5)
    start, rows = datetime(2020, 3, 28), []
    for station, n in (("busy", 2000), ("calm", 40), (None, 30), ("single", 1)):
        at = start
        for _ in range(n):
            at += timedelta(seconds=rng.choice([60, 60, 60, 61.5, 30_000 if rng.random() < 0.05 else 60]))
            rows += [(station, at)] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    df = spark.createDataFrame(rows + [("busy", None)], "station string, observed_at timestamp_ntz")
    by_station = defaultdict(set)
    for station, at in rows:
        by_station[station].add(at)
    newest, want = max(at for _, at in rows), set()
    for station, times in by_station.items():
        times = sorted(times)
        for one, two in zip(times, [*times[1:], None]):
            if len(times) > 1:
                seconds = ((two or newest) - one).total_seconds()
                if seconds > 5 * (times[-1] - times[0]).total_seconds() / (len(times) - 1):
                    want.add((station, one, two, seconds))
    assert {tuple(r) for r in station_outages(df).collect()} == want
    assert any(two is None for _, _, two, _ in want) and len(want) > 20
