import pytest
from pyspark.ml.functions import vector_to_array

from stratus.operators import features as E

ROWS = [("b", "u", 1.0, 5.0), ("a", "v", 2.0, 5.0), ("c", "u", 3.0, 5.0), ("c", "w", 6.0, 5.0)]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, "y string, g string, x double, z double")


def test_label_order_by_frequency_then_name(df):
    model = E.fit_encoder(df, numeric=["x"], target="y")
    assert E.class_labels(model) == ["c", "a", "b"]


def test_one_hot_has_slot_for_unseen(spark, df):
    indexer, encoder = E.category_vocabulary(df, ["g"])
    probe = spark.createDataFrame([("u",), ("v",), ("w",), ("zz",), (None,)], "g string")
    out = encoder.transform(indexer.transform(probe)).select(vector_to_array("g_indexed_encoded")).collect()
    assert [list(r[0]) for r in out] == [[1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0, 0, 0, 1]]


@pytest.mark.parametrize("with_std,with_mean,expected", [
    (True, False, [0.462910, 0.925820, 1.388730, 2.777460]),
    (True, True, [-0.925820, -0.462910, 0.0, 1.388730]),
    (False, True, [-2.0, -1.0, 0.0, 3.0]),
])
def test_scaling_modes(df, with_std, with_mean, expected):
    model = E.fit_encoder(df, numeric=["x", "z"], target="y", with_std=with_std, with_mean=with_mean)
    rows = E.encode(model, df).collect()
    assert [round(r["scaled_features"][0], 6) for r in rows] == pytest.approx(expected)
    assert all(r["scaled_features"][1] == 0.0 for r in rows)


def test_decode_round_trip_and_error(spark, df):
    labels = E.class_labels(E.fit_encoder(df, numeric=["x"], target="y"))
    out = E.decode_labels(labels, E.label_range(spark, 3)).collect()
    assert [r["weather_condition"] for r in out] == labels
    bad = spark.createDataFrame([(7.0,)], "label double")
    with pytest.raises(Exception):
        E.decode_labels(labels, bad).collect()


def test_null_numeric_is_an_error(spark):
    df = spark.createDataFrame([("a", None), ("b", 1.0)], "y string, x double")
    with pytest.raises(Exception):
        E.encode(E.fit_encoder(df, numeric=["x"], target="y"), df).collect()
