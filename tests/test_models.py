"""Model invariants on the small tables: valid probabilities, decoded names, reload equality, quality."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.operators import features as E
from stratus.operators import training as T
from stratus.plans import models, preparation


@pytest.fixture(scope="module")
def data(spark, mid_dir):
    return preparation.prepared_once(spark, mid_dir, 42)


@pytest.mark.parametrize("method", list(T.METHODS))
def test_single_models_score_every_test_row(spark, data, method):
    encoder = E.fit_encoder(data.training, with_mean=(method == T.MLP))
    scored = T.score(T.fit_single(encoder, data.training, method), data.testing).collect()
    labels = set(E.class_labels(encoder))
    assert len(scored) == data.testing.count()
    right = 0
    for r in scored:
        assert r[S.PREDICTED] in labels
        assert abs(sum(r["probability"]) - 1.0) < 1e-6
        assert r["probability"][E.class_labels(encoder).index(r[S.PREDICTED])] == max(r["probability"])
        right += r[S.PREDICTED] == r[S.WEATHER_CONDITION]
    assert right / len(scored) >= 0.35


def test_unknown_method_rejected_before_work(spark, small_dir):
    with pytest.raises(ValueError):
        models.train_and_evaluate(spark, small_dir, "decision-tree")


def test_tuned_model_round_trip(spark, data, tmp_path):
    encoder = E.fit_encoder(data.training)
    small = T.tune(encoder, data.training, T.RANDOM_FOREST, k=3, seed=1, parallelism=4)
    assert len(small.model.avgMetrics) == 9
    means = [row[2] for row in small.grid_rows()]
    assert [row[3] for row in small.grid_rows()] == [i == means.index(max(means)) for i in range(9)]
    path = str(tmp_path / "m")
    small.model.write().overwrite().save(path)
    again = CrossValidatorModel.load(path)
    a = T.score(small.model.bestModel, data.testing).collect()
    b = T.score(again.bestModel, data.testing).collect()
    assert [(r[S.PREDICTED], r["probability"]) for r in a] == [(r[S.PREDICTED], r["probability"]) for r in b]


def test_deep_grid_forests_keep_the_place_of_rows(spark):
    """It saves time alone: the trees are those of a fit that walks every row down from the root."""
    rows = [(float(i % 3), Vectors.dense(i % 3 + (i * 7 % 11) / 5, (i * 5 % 13) / 4)) for i in range(300)]
    df = spark.createDataFrame(rows, [S.LABEL, S.FEATURES]).coalesce(1).cache()
    clf = T.make_classifier(T.RANDOM_FOREST, 2, 3)
    grid = dict(T.param_grid(T.RANDOM_FOREST, clf, 2, 3))
    assert [label for label, point in grid.items() if point[clf.cacheNodeIds]] == [f"depth=8,trees={n}" for n in (10, 50, 100)]
    point = grid["depth=8,trees=10"]
    kept, walked = (clf.fit(df, point | {clf.cacheNodeIds: on}).toDebugString.split("\n", 1)[1] for on in (True, False))
    assert kept == walked


def test_search_deals_its_rows_evenly(data, monkeypatch):
    """All tasks of a fit have work, not only the one or two with the rows that are no copies."""
    class Searched(Exception):
        pass

    def search(self, encoded):
        raise Searched([r["count"] for r in encoded.groupBy(F.spark_partition_id()).count().collect()])

    monkeypatch.setattr(T, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(T.CrossValidator, "fit", search)
    with pytest.raises(Searched) as found:
        T.tune(E.fit_encoder(data.training), data.training, T.RANDOM_FOREST)
    sizes, rows = found.value.args[0], data.training.count()
    assert sum(sizes) == rows and len(sizes) == T.fit_tasks(rows) and max(sizes) < 1.2 * rows / len(sizes)


def test_softmax_grid_shares_converged_fits(spark):
    rows = [(float(i % 3), Vectors.dense(i % 3 + (i * 7 % 11) / 5, (i * 5 % 13) / 4)) for i in range(90)]
    df = spark.createDataFrame(rows, [S.LABEL, S.FEATURES]).coalesce(1).cache()
    clf = T.make_classifier(T.SOFTMAX, 2, 3)
    points = [{clf.maxIter: n, clf.regParam: r} for n in (1000, 2, 100) for r in (0.0, 0.1)]
    found = dict(clf.fitMultiple(df, points))
    assert sorted(found) == list(range(len(points)))
    assert found[0] is found[4] and found[1] is found[5] and found[0] is not found[2]
    for i, point in enumerate(points):
        alone = clf.fit(df, point)
        assert np.allclose(found[i].coefficientMatrix.toArray(), alone.coefficientMatrix.toArray(), atol=1e-9)


def test_forest_grid_takes_shallow_forests_from_the_deepest_fit(spark, monkeypatch):
    rows = [(float(i % 3), Vectors.dense(i % 3 + (i * 7 % 11) / 5, (i * 5 % 13) / 4)) for i in range(300)]
    df = spark.createDataFrame(rows, [S.LABEL, S.FEATURES]).coalesce(1).cache()
    clf = T.make_classifier(T.RANDOM_FOREST, 2, 3)
    points = [{clf.maxDepth: depth, clf.numTrees: trees} for depth in (1, 3, 8) for trees in (3, 10)]
    fitted, fit = [], type(clf).fit
    monkeypatch.setattr(T, "ROWS_TO_SHARE", len(rows))
    monkeypatch.setattr(type(clf), "fit", lambda self, data, point=None: fitted.append(point) or fit(self, data, point))
    found = dict(clf.fitMultiple(df, points))
    assert sorted(found) == list(range(len(points)))
    assert sorted((p[clf.maxDepth], p[clf.numTrees]) for p in fitted) == [(8, 3), (8, 10)]
    for i, point in enumerate(points):
        alone = fit(clf, df, point)
        assert found[i].toDebugString.split("\n", 1)[1] == alone.toDebugString.split("\n", 1)[1]
        assert found[i].getMaxDepth() == point[clf.maxDepth]
        assert found[i].transform(df).select("probability").collect() == alone.transform(df).select("probability").collect()


def test_tasks_of_a_fit_grow_slower_than_its_rows():
    assert [T.fit_tasks(n) for n in (0, 20_000, 20_001, 180_000)] == [1, 1, 2, 9]
    assert T.fit_tasks(18_000_000) == 90
