from fractions import Fraction

import pytest

from stratus.operators import metrics as M

# actual -> predicted counts; class c is never predicted and class d is never true.
PAIRS = [("a", "a")] * 3 + [("a", "b")] * 2 + [("b", "b"), ("b", "d"), ("c", "a")]


@pytest.fixture(scope="module")
def pairs(spark):
    return M.pair_counts(spark.createDataFrame(PAIRS, "actual string, predicted string"))


def test_macro_metrics(pairs):
    row = M.prediction_metrics(pairs).first()
    assert row["accuracy"] == pytest.approx(0.5)
    assert row["macro_precision"] == pytest.approx(float(Fraction(13, 48)))
    assert row["macro_recall"] == pytest.approx(float(Fraction(11, 40)))
    assert row["macro_f1"] == pytest.approx(float(Fraction(143, 524)))


def test_confusion_matrix_complete(pairs):
    m = {(r[0], r[1]): r[2] for r in M.confusion_matrix(pairs).collect()}
    assert len(m) == 16 and sum(m.values()) == 8
    assert m[("a", "b")] == 2 and m[("d", "d")] == 0


def test_confusion_normalized(pairs):
    rows = {(r[0], r[1]): r[2] for r in M.confusion_normalized(M.confusion_matrix(pairs)).collect()}
    assert [rows[("a", c)] for c in "abcd"] == [0.6, 0.4, 0.0, 0.0]
    assert all(rows[("d", c)] is None for c in "abcd")


def test_per_class_and_wide(pairs):
    per = {r[0]: r for r in M.per_class_metrics(pairs).collect()}
    assert per["c"]["precision"] == 0.0 and per["d"]["recall"] == 0.0
    wide = M.confusion_matrix_wide(M.confusion_matrix(pairs), ["a", "b", "c", "d"]).collect()
    assert [r["actual"] for r in wide] == ["a", "b", "c", "d"]
    assert tuple(wide[0])[1:] == (3, 2, 0, 0)
