"""Long and ragged CSV records, very many copies of a row, incomplete station rows."""

from pyspark.sql import functions as F

from stratus.functions.random import COPY_NO, with_row_identity
from stratus.operators.observations import station_dimension
from stratus.operators.training import SOFTMAX, distinct_fits, make_classifier, param_grid
from stratus.sources import landing


def test_long_and_ragged_records(spark):
    # Made-up file: a field longer than the csv module's own limit, a short record and one with a surplus field.
    text = "a,b\n" + "x" * 200_000 + ",1\nshort\np,q,r\n"
    files = spark.createDataFrame([("f.csv", bytearray(text.encode()))], "path string, content binary")
    cells = landing.cells(landing.records(landing.parse_files(files)))
    got = {(r.line_no, r.column_name): len(r.value) for r in cells.collect()}
    assert got == {(1, "a"): 200_000, (1, "b"): 1, (2, "a"): 5, (3, "a"): 1, (3, "b"): 1, (3, "column_3"): 1}


def test_copies_of_one_row_come_from_many_tasks(spark):
    rows = spark.range(0, 40_000, numPartitions=16).select(F.lit(7).alias("v"))
    numbered = with_row_identity(rows).withColumn("task", F.spark_partition_id()).cache()
    assert numbered.select(COPY_NO).distinct().count() == 40_000
    assert numbered.groupBy("task").count().agg(F.max("count")).first()[0] <= 20_000


def test_complete_station_row_is_preferred(spark):
    rows = [("Aville", None, None, None), ("Aville", "X", 1.0, 2.0)]
    stations = spark.createDataFrame(rows, "City string, Country string, Latitude double, Longitude double")
    assert station_dimension(stations).select("latitude", "longitude").first()[:] == (1.0, 2.0)


def test_grid_points_without_regularisation_share_a_fit(spark):
    clf = make_classifier(SOFTMAX, 7, 6)
    maps = [m for _, m in param_grid(SOFTMAX, clf, 7, 6)]
    distinct, place = distinct_fits(clf, maps)
    assert len(maps) == 27 and len(distinct) == 21 and len(place) == 27
    assert all(distinct[i][clf.regParam] == m[clf.regParam] and distinct[i][clf.maxIter] == m[clf.maxIter]
               for i, m in zip(place, maps))
