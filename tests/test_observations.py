import datetime as dt


from stratus import schema as S
from stratus.operators import observations as obs

T1, T2, T3, T4 = (dt.datetime(2020, 1, 1, h) for h in range(4))


def _wide(spark, keys, value):
    return spark.createDataFrame([(k, value) for k in keys], "datetime timestamp_ntz, st double")


def test_alignment_multiplies_repeats_and_drops_missing(spark):
    a = [T1, T2, T2, T3]
    b = [T1, T2, T2, T4]
    wide = {m: _wide(spark, a if m == S.TEMPERATURE else b, 1.0) for m in S.MEASURES}
    wide[S.DESCRIPTION_TABLE] = spark.createDataFrame([(k, "rain") for k in b],
                                                      "datetime timestamp_ntz, st string")
    aligned = obs.align_measures(wide)
    counts = {r[0]: r[1] for r in aligned.groupBy("datetime").count().collect()}
    # t1 once; t2 appears 2 x 2 x 2 x 2 x 2 x 2 times over the six tables.
    assert counts == {T1: 1, T2: 64}


def test_attach_station_picks_one_row_per_station(spark):
    aligned = spark.createDataFrame(
        [(T1, "lowen", 1.0, 1.0, 1.0, 1.0, 1.0, "rain"), (T1, "vantor", 1.0, 1.0, 1.0, 1.0, 1.0, "rain")],
        "datetime timestamp_ntz, city string, temperature double, humidity double, pressure double, "
        "wind_direction double, wind_speed double, description string")
    # Made-up dimension rows: a duplicated station with two positions, an identical repeat.
    stations = spark.createDataFrame(
        [("Lowen", "A", 2.0, 3.0), ("Lowen", "A", 1.0, 9.0), ("Istvale", "B", 0.0, 0.0),
         ("Istvale", "B", 0.0, 0.0)], "City string, Country string, Latitude double, Longitude double")
    rows = obs.attach_station(aligned, stations).collect()
    assert len(rows) == 1
    assert (rows[0]["city"], rows[0]["latitude"], rows[0]["longitude"]) == ("Lowen", 1.0, 9.0)


def test_drop_incomplete_drops_nan_and_null(spark):
    attached = spark.createDataFrame(
        [(T1, "X", 1.0, 1.0, 1.0, 1.0, 1.0, "", "C", 1.0, 1.0),
         (T1, "X", float("nan"), 1.0, 1.0, 1.0, 1.0, "rain", "C", 1.0, 1.0),
         (T1, "X", 1.0, 1.0, 1.0, 1.0, 1.0, "rain", None, 1.0, 1.0)],
        "datetime timestamp_ntz, city string, temperature double, humidity double, pressure double, "
        "wind_direction double, wind_speed double, description string, country string, latitude double, "
        "longitude double")
    out = obs.drop_incomplete(attached).collect()
    assert [r[S.WEATHER_CONDITION] for r in out] == [""]


def test_station_series_rejects_unknown_station(spark):
    t = spark.createDataFrame([(T1, 1.0)], "datetime timestamp_ntz, st double")
    try:
        obs.station_series(t, "temperature", "nowhere")
    except ValueError:
        return
    raise AssertionError("unknown station accepted")


def test_preview_takes_earliest(spark):
    t = spark.createDataFrame([(T4, 4.0), (T1, 1.0), (T3, 3.0), (T2, 2.0)], "datetime timestamp_ntz, st double")
    rows = obs.preview(obs.station_series(t, "temperature", "st"), 2).collect()
    assert [r["temperature"] for r in rows] == [1.0, 2.0]
    assert obs.preview(obs.station_series(t, "temperature", "st"), 2).columns == ["datetime", "temperature"]
