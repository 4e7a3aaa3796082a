import datetime as dt

from pyspark.sql import functions as F

from stratus import schema as S
from stratus.operators import reports as R
from stratus.plans.reports import merge_reports, observation_log, observation_table

D = dt.datetime


def _reports(spark, rows):
    return spark.createDataFrame(rows, S.REPORT_SCHEMA)


# Made-up feed rows: a redelivered copy, a correction, a late report and a row without a reading time.
ROWS = [
    (1, "A", D(2024, 1, 1, 10), D(2024, 1, 1, 10, 1), 1.0, 1.0, 1.0, 1.0, 1.0, "rain"),
    (1, "A", D(2024, 1, 1, 10), D(2024, 1, 1, 10, 1), 1.0, 1.0, 1.0, 1.0, 1.0, "rain"),
    (2, "A", D(2024, 1, 1, 10), D(2024, 1, 1, 12), 2.0, None, 2.0, 2.0, 2.0, "fog"),
    (3, "B", D(2024, 1, 31, 23), D(2024, 2, 3, 0), 3.0, 3.0, 3.0, 3.0, 3.0, "smoke"),
    (4, "B", None, D(2024, 2, 3, 1), 4.0, 4.0, 4.0, 4.0, 4.0, "clear"),
    (5, "A", D(2024, 1, 1, 9), D(2024, 1, 1, 12), 5.0, 5.0, 5.0, 5.0, 5.0, "clear"),
]


def test_ingest_and_quarantine_partition_ids(spark):
    feed = _reports(spark, ROWS)
    clean = {r["report_id"]: r for r in R.clean_reports(feed).collect()}
    rejected = [r["report_id"] for r in R.quarantine(feed).collect()]
    assert sorted(clean) == [1, 2, 3, 5] and rejected == [4]
    assert clean[2]["weather_condition"] == "foggy" and clean[3]["weather_condition"] is None


def test_current_observations_latest_wins_nulls_stay(spark):
    cur = {(r["station"], r["observed_at"]): r for r in R.current_observations(_reports(spark, ROWS)).collect()}
    winner = cur[("A", D(2024, 1, 1, 10))]
    assert winner["report_id"] == 2 and winner["humidity"] is None
    assert len(cur) == 3


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    feed = _reports(spark, ROWS)
    once = observation_table(str(tmp_path / "once"))
    merge_reports(once, feed)
    merge_reports(once, feed)
    batched = observation_table(str(tmp_path / "batched"))
    for ids in ([5, 3], [2], [1, 4]):
        merge_reports(batched, feed.where(F.col("report_id").isin(ids)))
    expected = {tuple(r) for r in R.current_observations(feed).collect()}
    for table in (once, batched):
        got = table.read(spark).select(*S.REPORT_COLUMNS, S.WEATHER_CONDITION)
        assert {tuple(r) for r in got.collect()} == expected
        assert got.count() == len(expected)


def test_latest_state_ignores_late_old_readings(spark):
    state = {r["station"]: r for r in R.latest_station_state(R.current_observations(_reports(spark, ROWS))).collect()}
    assert state["A"]["observed_at"] == D(2024, 1, 1, 10)
    assert state["A"]["report_id"] == 2


def test_lateness_and_volume(spark):
    clean = R.clean_reports(_reports(spark, ROWS))
    late = {r["report_id"]: r["delay_seconds"] for r in R.late_reports(clean).collect()}
    assert late == {2: 7200.0, 3: 176400.0, 5: 10800.0}
    vol = {r["station"]: (r["reports"], r["rank"]) for r in R.station_report_volume(clean).collect()}
    assert vol == {"A": (3, 1), "B": (1, 2)}


def test_log_append_replay_and_compaction(spark, tmp_path):
    feed = _reports(spark, ROWS).where(F.col("observed_at").isNotNull()).withColumn(
        S.WEATHER_CONDITION, F.lit(None).cast("string"))
    log = observation_log(str(tmp_path / "log"))
    log.append(feed.where(F.col("report_id").isin([2, 5])), 0)
    log.append(feed.where(F.col("report_id").isin([1, 3])), 1)
    log.append(feed.where(F.col("report_id").isin([1, 3])), 1)  # a replayed batch
    expected = {(r["station"], r["observed_at"], r["report_id"]) for r in R.latest_per_key(feed).collect()}

    def keys():
        return {(r["station"], r["observed_at"], r["report_id"]) for r in log.read(spark).collect()}

    assert keys() == expected and log.read(spark).count() == len(expected)
    log.compact(spark)
    assert keys() == expected
    log.append(feed.where(F.col("report_id") == 1), 2)  # an old version arriving after compaction
    assert keys() == expected


def test_delay_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(D(2024, 3, 10, 1, 30), D(2024, 3, 10, 3, 30, 0, 250000))],
                               "observed_at timestamp_ntz, received_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks jump at 02:00
        assert df.select(R.delay_seconds()).first()[0] == 7200.25
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_scorable_needs_measures_and_coordinates(spark):
    clean = R.clean_reports(_reports(spark, ROWS))
    # Made-up dimension: station B has no coordinates.
    stations = spark.createDataFrame([("A", "X", 1.0, 2.0), ("B", "X", None, None)],
                                     "City string, Country string, Latitude double, Longitude double")
    ids = sorted(r["report_id"] for r in R.scorable(clean, stations).collect())
    assert ids == [1, 5]  # report 2 lacks humidity; report 3 belongs to B
