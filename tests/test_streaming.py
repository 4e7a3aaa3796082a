"""A stream stopped half-way and resumed from its checkpoint ends equal to the batch job."""

import datetime as dt


from stratus import schema as S
from stratus.operators import reports as R
from stratus.plans.reports import observation_log, observation_table
from stratus.streaming import reports as SR

D = dt.datetime

# Made-up feed: copies in different files, a correction, a report four days late, a rejected row.
FIRST = [
    (1, "A", D(2024, 1, 1, 10), D(2024, 1, 1, 10, 1), 1.0, 1.0, 1.0, 1.0, 1.0, "rain"),
    (1, "A", D(2024, 1, 1, 10), D(2024, 1, 1, 10, 1), 1.0, 1.0, 1.0, 1.0, 1.0, "rain"),
    (2, "B", None, D(2024, 1, 1, 10, 2), 1.0, 1.0, 1.0, 1.0, 1.0, "rain"),
]
SECOND = [
    (3, "A", D(2024, 1, 1, 10), D(2024, 1, 1, 12), 9.0, 9.0, 9.0, 9.0, 9.0, "clear sky"),
    (4, "B", D(2023, 12, 28, 8), D(2024, 1, 1, 13), 4.0, 4.0, 4.0, 4.0, 4.0, "snow"),
]


def _write(spark, rows, path):
    spark.createDataFrame(rows, S.REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def _run(spark, feed, start):
    for q in start(SR.report_stream(spark, f"{feed}/*", 1)):
        q.awaitTermination()


def test_restart_gives_batch_result(spark, tmp_path):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    table = observation_table(f"{work}/current")
    log = observation_log(f"{work}/current_log")

    def start(stream):
        return (SR.start_station_reports(stream, f"{work}/clean", f"{work}/q", f"{work}/cp",
                                         late_path=f"{work}/side")
                + SR.start_upsert_observations(stream, table, f"{work}/q2", f"{work}/cp2")
                + SR.start_upsert_observations(stream, log, f"{work}/q4", f"{work}/cp4")
                + [SR.start_late_reports(stream, f"{work}/late", f"{work}/cp3")])

    _write(spark, FIRST, f"{feed}/a")
    _run(spark, feed, start)
    _write(spark, SECOND, f"{feed}/b")
    _run(spark, feed, start)
    _run(spark, feed, start)  # nothing new: a third start must not change anything

    everything = spark.createDataFrame(FIRST + SECOND, S.REPORT_SCHEMA)
    clean = spark.read.parquet(f"{work}/clean")
    assert sorted(r[0] for r in clean.select("report_id").collect()) == [1, 3, 4]
    assert [r[0] for r in spark.read.parquet(f"{work}/q").select("report_id").collect()] == [2]
    expected = {tuple(r) for r in R.current_observations(everything).collect()}
    for t in (table, log):
        current = {tuple(r) for r in t.read(spark).select(*S.REPORT_COLUMNS, S.WEATHER_CONDITION).collect()}
        assert current == expected
    for folder in ("late", "side"):
        late = {r[0] for r in spark.read.parquet(f"{work}/{folder}").select("report_id").collect()}
        assert late == {3, 4}


def test_arrival_order_and_late_copies(spark, tmp_path):
    """Files in the wrong order, hours apart, with copies in later files, give what one batch gives."""
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    # Made-up reports: the second file holds one received two hours before the first file's, and a copy.
    def report(i, hour):
        return (i, "A", D(2024, 1, 1, hour), D(2024, 1, 1, hour, 5), 1.0, 1.0, 1.0, 1.0, 1.0, "rain")

    table = SR.condition_count_table(f"{work}/counts")
    for name, rows in (("a", [report(1, 12)]), ("b", [report(2, 10), report(3, 13), report(1, 12)]), ("c", [report(2, 10)])):
        _write(spark, rows, f"{feed}/{name}")
        _run(spark, feed, lambda s: SR.start_station_reports(s, f"{work}/clean", f"{work}/q", f"{work}/cp")
             + [SR.start_condition_counts(s, table, f"{work}/cp")])
    assert sorted(r.report_id for r in SR.read_stored(spark, f"{work}/clean").collect()) == [1, 2, 3]
    assert [r.n for r in table.read(spark).collect()] == [3]
