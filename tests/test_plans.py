"""Physical-plan checks: core jobs stay JVM-side and scans read only the columns they need."""

import pytest
from pyspark.sql import functions as F

from stratus.operators import metrics as M
from stratus.plans import preparation, reports
from stratus.streaming import reports as streams


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [preparation.observations, preparation.class_balance_summary,
                                 preparation.stratified_undersample, preparation.measure_coverage,
                                 reports.latest_station_state, reports.feed_observations])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_metrics_plan_is_jvm_only(spark):
    pairs = M.pair_counts(spark.createDataFrame([("a", "b")], "actual string, predicted string"))
    assert "Python" not in _plan(M.prediction_metrics(pairs))


def test_series_scan_is_pruned(spark, small_dir):
    plan = _plan(preparation.station_series(spark, small_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0].split(",")[0:3]
    assert "struct<datetime:timestamp_ntz" in schema[0] and len(plan.split("ReadSchema: ")[1].split(">")[0].split(",")) == 2


def test_latest_per_key_is_partial_aggregation(spark, small_dir):
    plan = _plan(reports.latest_station_state(spark, small_dir))
    assert "Window" not in plan
    assert "partial_max_by" in plan


def test_streams_look_up_only_the_days_of_a_batch(spark, tmp_path):
    rows = spark.sql("""select id as report_id, timestamp_ntz'2024-01-01' + make_dt_interval(id) as received_at,
                        timestamp_ntz'2024-01-01' as observed_at from range(5)""")
    path = str(tmp_path / "stored")
    assert streams.store_new(rows, 0, path).count() == 5
    batch = rows.where("report_id in (1, 2)").withColumn(streams.ARRIVAL_DAY, F.to_date("received_at"))
    plan = _plan(streams.stored_ids(spark, path, batch))
    months, days = plan.split("PartitionFilters: ")[1].split("PushedFilters: ")
    assert "arrival_month" in months and "2024-01-02" in days.split("ReadSchema")[0]
    assert streams.stored_ids(spark, path, batch).count() == 2
    assert streams.store_new(rows.unionByName(rows.limit(1)), 1, path).count() == 0
