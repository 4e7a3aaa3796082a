import pytest
from pyspark.sql import functions as F

from stratus.functions.conditions import classify, flag_columns
from stratus.functions.stations import column_form, column_form_py

CASES = [
    ("thunderstorm with light rain", "thunderstorm"),
    ("SQUALLS", "thunderstorm"),
    ("light rain and snow", "rainy"),
    ("freezing drizzle", "rainy"),
    ("snow grains", "rainy"),
    ("sleet and cloud", "snowy"),
    ("clouds and fog", "cloudy"),
    ("mist clearing", "foggy"),
    ("haze", "foggy"),
    ("Sky is Clear", "sunny"),
    ("sunshine", "sunny"),
    ("smoke", None),
    ("", None),
    (None, None),
    ("  Broken   Clouds ", "cloudy"),
]


def test_classification_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "d string")
    got = [r[0] for r in df.select(classify(F.col("d"))).collect()]
    assert got == [c for _, c in CASES]


def test_flags_show_overlaps(spark):
    df = spark.createDataFrame([("clouds and fog",), ("smoke",)], "d string")
    rows = df.select(*flag_columns(F.col("d"))).collect()
    assert rows[0].asDict() == {"is_thunderstorm": False, "is_rainy": False, "is_snowy": False,
                                "is_cloudy": True, "is_foggy": True, "is_sunny": False}
    assert not any(rows[1].asDict().values())


@pytest.mark.parametrize("name,form", [("St. Odran", "st_odran"), ("Mirewood-on-Sea", "mirewood_on_sea"),
                                       ("Port Merrow", "port_merrow"), ("  Ünder--Hill. ", "nder_hill")])
def test_column_form(spark, name, form):
    assert column_form_py(name) == form
    assert spark.createDataFrame([(name,)], "c string").select(column_form(F.col("c"))).first()[0] == form
