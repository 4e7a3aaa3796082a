"""Balancing, splitting and fold laws: repeatable, layout-independent, complete and within bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratus.operators import profiling, sampling
from stratus.plans import preparation


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def observations(spark, mid_dir):
    return preparation.observations(spark, mid_dir).cache()


def test_balance_fractions_fixture(spark):
    counts = spark.createDataFrame([("sunny", 8), ("cloudy", 4), ("rainy", 2), ("snowy", 0),
                                    ("foggy", 0), ("thunderstorm", 0)], "weather_condition string, n long")
    got = {r[0]: r[1] for r in profiling.balance_fractions(counts).collect()}
    assert got == {"sunny": 0.25, "cloudy": 0.5, "rainy": 1.0}


def test_undersample_is_sub_multiset_and_layout_independent(observations):
    a = sampling.stratified_undersample(observations, 7)
    b = sampling.stratified_undersample(observations.repartition(13).orderBy(F.rand(3)), 7)
    ra, rb = _rows(a), _rows(b)
    assert ra == rb
    assert not (ra - _rows(observations))
    assert ra != _rows(sampling.stratified_undersample(observations, 8))


def test_undersample_bounds(observations):
    counts = {r[0]: r[1] for r in observations.groupBy("weather_condition").count().collect()}
    n_min = min(counts.values())
    smallest = min(counts, key=counts.get)
    kept = {r[0]: r[1] for r in sampling.stratified_undersample(observations, 42)
            .groupBy("weather_condition").count().collect()}
    assert kept[smallest] == counts[smallest]
    for c, k in kept.items():
        assert abs(k - n_min) <= 5 * math.sqrt(n_min)


def test_split_is_complete_disjoint_and_bounded(observations):
    split = sampling.train_test_split(observations, 42)
    n = observations.count()
    assert split.count() == n
    assert _rows(split.drop("split")) == _rows(observations)
    test_n = split.where("split = 'test'").count()
    assert abs(test_n - 0.2 * n) <= 5 * math.sqrt(0.16 * n)
    again = sampling.train_test_split(observations.repartition(5), 42)
    assert _rows(again) == _rows(split)


def test_folds_in_range_and_balanced(observations):
    folds = sampling.assign_folds(observations, 5, 42)
    n = observations.count()
    sizes = {r[0]: r[1] for r in folds.groupBy("fold").count().collect()}
    assert set(sizes) == set(range(5))
    assert all(abs(s - n / 5) <= 5 * math.sqrt(n / 5) for s in sizes.values())


def test_exact_copies_are_sampled_independently(spark):
    # 4000 identical rows: each copy gets its own draw, so about half survive a 0.5 fraction.
    df = spark.range(4000).select(F.lit("a").alias("weather_condition"), F.lit(1.0).alias("x"))
    fractions = spark.createDataFrame([("a", 0.5)], "weather_condition string, fraction double")
    kept = sampling.stratified_undersample(df.repartition(7), 1, fractions).count()
    assert abs(kept - 2000) <= 5 * math.sqrt(1000)


def test_prepare_writes_consistent_splits(spark, small_dir):
    data = preparation.prepare(spark, small_dir, 42)
    sampled = data.sampled.count()
    assert data.training.count() + data.testing.count() == sampled
    sizes = {r[0]: r[1] for r in data.sizes.collect()}
    assert sizes["train"] + sizes["test"] == sampled
    assert _rows(data.split_rows().drop("split")) == _rows(data.sampled)
    assert not (_rows(data.sampled) - _rows(data.dataset))
