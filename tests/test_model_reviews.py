"""Backtests, feature importance, station datasets and models, and the jobs that use a tuned model."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.operators import metrics as M
from stratus.operators import training as T
from stratus.plans import models, preparation, station_models
from stratus.sources import csv_io
from stratus.sources.tables import csv_table_path, read_table


def expected_metrics(pairs):
    """Accuracy, macro precision and recall of (actual, predicted) pairs."""
    names = {c for pair in pairs for c in pair}
    hits = {c: sum(a == p == c for a, p in pairs) for c in names}
    return (sum(hits.values()) / len(pairs), sum(hits[c] / max(1, sum(p == c for _, p in pairs)) for c in names) / len(names),
            sum(hits[c] / max(1, sum(a == c for a, _ in pairs)) for c in names) / len(names))


@pytest.fixture
def many_ranges(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def made_up_observations(spark, years=range(2018, 2022), per_year=60, seed=1, cities=("Lowen", "Ostrel")):
    """Rows whose class follows from the humidity."""
    rng, rows = random.Random(seed), []
    for year in years:
        for _ in range(per_year):
            humidity = round(rng.uniform(0, 100), 3)
            rows.append((datetime(year, 1, 1) + timedelta(hours=rng.randrange(8000)), rng.choice(cities), "X", 1.0, 2.0, 280.0 + rng.random(), humidity,
                         1000.0, 10.0, rng.random(), ["sunny", "cloudy", "rainy"][int(humidity // 34)]))
    return spark.createDataFrame(rows, S.OBSERVATION_SCHEMA)


def test_metrics_by_group(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice("abc"), rng.choice("abd")) for g in "xyz" for _ in range(50)] + [("one", "a", "b")]
    groups = defaultdict(list)
    for g, a, p in rows:
        groups[g].append((a, p))
    pairs = spark.createDataFrame([(*k, n) for k, n in Counter(rows).items()], "g string, actual string, predicted string, n long")
    for r in M.metrics_by(pairs, ["g"]).collect():
        assert (r.accuracy, r.macro_precision, r.macro_recall) == pytest.approx(expected_metrics(groups.pop(r.g)))
    assert not groups


def test_station_datasets_from_csv(spark, small_dir, tmp_path):
    for name in (*S.WIDE_TABLES, S.STATION_TABLE):
        csv_io.write_csv(read_table(spark, small_dir, name), csv_table_path(str(tmp_path / "csv"), name), options=csv_io.CSV_OPTIONS)
    rows = [Counter(map(tuple, station_models.prepare_stations(spark, folder, out_dir=str(tmp_path / out)).collect()))
            for folder, out in ((small_dir, "a"), (str(tmp_path / "csv"), "b"))]
    assert rows[0] == rows[1] and rows[0]
    alone = station_models.prepare_stations(spark, small_dir, ["Port Merrow", "St. Odran"], out_dir=str(tmp_path / "c"))
    assert Counter(map(tuple, alone.collect())) == Counter({r: n for r, n in rows[0].items() if r[1] in ("Port Merrow", "St. Odran")})
    observed = Counter(map(tuple, preparation.observations(spark, small_dir).collect()))
    assert not Counter(r[:-1] for r in rows[0].elements()) - observed
    # The smallest class of a station stays whole.
    classes = Counter((r[1], r[10]) for r in observed.elements())
    kept = Counter((r[1], r[10]) for r in rows[0].elements())
    for city in {c for c, _ in classes}:
        smallest = min(n for (c, _), n in classes.items() if c == city)
        assert all(kept[key] == n for key, n in classes.items() if key[0] == city and n == smallest)
    parts = [spark.read.parquet(str(tmp_path / "a" / p)).count() for p in ("training", "testing")]
    assert sum(parts) == sum(rows[0].values())
    for name in ("Nowhere", "Umberlee", "Vantor"):  # unknown; without columns; without attributes
        with pytest.raises(ValueError, match=name):
            station_models.prepare_stations(spark, small_dir, [name])


def test_every_station_has_a_model(spark, tmp_path):
    rows = made_up_observations(spark).withColumn("split", F.when(F.rand(3) < 0.7, "train").otherwise("test")).cache()
    # Stations with one class, with training rows only, and with testing rows only.
    extra = [rows.where("weather_condition = 'rainy'").limit(20).withColumn("city", F.lit("Single")),
             rows.limit(5).withColumn("city", F.lit("Untested")).withColumn("split", F.lit("train")),
             rows.limit(5).withColumn("city", F.lit("Untrained")).withColumn("split", F.lit("test"))]
    for part in extra:
        rows = rows.unionByName(part)
    rows = preparation.write_table(rows, str(tmp_path / "rows"))
    found = {r.city: r for r in station_models.train_stations(rows, str(tmp_path / "models")).collect()}
    assert set(found) == {"Lowen", "Ostrel", "Single", "Untested", "Untrained"}
    sizes = Counter((r.city, r.split) for r in rows.collect())
    assert all((r.rows_trained, r.rows_tested) == (sizes[c, "train"], sizes[c, "test"]) for c, r in found.items())
    assert found["Single"].accuracy == found["Single"].macro_recall == 1
    assert found["Untested"][3:] == (None, None, None)
    assert found["Untrained"].accuracy is None and found["Untrained"].network_accuracy >= 0.6
    assert found["Lowen"].accuracy > 0.7 and (tmp_path / "models" / "lowen").exists()


@pytest.fixture
def quick_search(spark, monkeypatch):
    """A grid of two forests, in a workspace of its own as tuned models are kept."""
    monkeypatch.setattr(T, "param_grid", lambda method, clf, *_: [(f"trees={n}", {clf.numTrees: n}) for n in (3, 6)])
    before = spark.conf.get("spark.stratus.workspace")
    spark.conf.set("spark.stratus.workspace", f"{before}-quick")
    yield
    spark.conf.set("spark.stratus.workspace", before)


def test_jobs_of_a_tuned_model(spark, mid_dir, quick_search):
    data = preparation.prepared_once(spark, mid_dir)
    scored = models.tuned_classifier(spark, mid_dir).collect()
    classes = {r[0] for r in data.training.select(S.WEATHER_CONDITION).distinct().collect()}
    assert Counter(tuple(r)[:11] for r in scored) == Counter(map(tuple, data.testing.select(*S.OBSERVATION_COLUMNS).collect()))
    assert {r[S.PREDICTED] for r in scored} <= classes

    row = models.train_and_evaluate(spark, mid_dir).first()
    want = expected_metrics([(r[S.WEATHER_CONDITION], r[S.PREDICTED]) for r in scored])
    assert (row.accuracy, row.macro_precision, row.macro_recall) == pytest.approx(want) and row.rows_scored == len(scored)
    assert row.accuracy >= 0.5

    reports = models.batch_score(spark, mid_dir).collect()
    usable = models.scorable_reports(spark, mid_dir).select("report_id", S.WEATHER_CONDITION).collect()
    assert sorted(r.report_id for r in reports) == sorted(r.report_id for r in usable)
    predicted = {r.report_id: r[S.PREDICTED] for r in reports}
    known = [r for r in usable if r[S.WEATHER_CONDITION]]
    assert sum(predicted[r.report_id] == r[S.WEATHER_CONDITION] for r in known) / len(known) >= 0.5

    folds = models.cv_fold_models(spark, mid_dir, k=3).collect()
    assert len(folds) == 2 * 3
    held_out = {r.fold: r.rows_scored for r in folds}
    assert sum(held_out.values()) == data.training.count() and all(r.rows_trained + r.rows_scored == data.training.count() for r in folds)
    means = [row.mean_accuracy for row in models.grid_search_cv(spark, mid_dir, k=3).collect()]
    for params, mean in zip(("trees=3", "trees=6"), means):
        assert sum(r.accuracy for r in folds if r.params == params) / 3 == pytest.approx(mean)
