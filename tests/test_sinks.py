"""Written outputs: CSV sink read back as text, encoder stage report, feed rows appended to a dataset."""

import datetime as dt

from stratus import schema as S
from stratus.operators import profiling, sampling
from stratus.operators import reports as R
from stratus.plans import encoding, preparation
from stratus.plans.reports import append_to_observations
from stratus.sources import csv_io


def test_csv_sink_reads_back_text(spark, small_dir):
    text = preparation.csv_sink(spark, small_dir)
    assert text.columns == S.OBSERVATION_COLUMNS
    assert all(f.dataType.typeName() == "string" for f in text.schema.fields)
    typed = text.select(*[text[c].cast(f.dataType).alias(c) for c, f in
                          zip(S.OBSERVATION_COLUMNS, S.OBSERVATION_SCHEMA.fields)])
    assert sorted(map(tuple, typed.collect())) == sorted(
        map(tuple, preparation.observations(spark, small_dir).collect()))


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up text values with commas, quotes, accents, padding and line breaks.
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 0, 123456), 'a, "b"', " São ", 0.1, 1e-7, 1.0, 2.0, 3.0, 4.0, 5.0, ""),
            (dt.datetime(2024, 1, 2), "c\nd\r\n e", None, -0.5, 2.5e300, None, 2.0, 3.0, 4.0, 5.0, "x"),
            (None, "\\N", "\\\\N", 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, "\\n"), (None, "\\", None, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 5.0, "\\\\\\N")]
    df = spark.createDataFrame(rows, S.OBSERVATION_SCHEMA)
    path = str(tmp_path / "csv")
    csv_io.write_observations_csv(df, path)
    csv_io.write_observations_csv(df, path)
    assert sorted(map(str, csv_io.read_observations_csv(spark, path).collect())) == sorted(map(str, df.collect()))


def test_preparation_writes_its_reports(spark, small_dir, tmp_path):
    data = preparation.prepare(spark, small_dir, out_dir=str(tmp_path), stations=["port_merrow"])
    stored = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("class_summary", "dataset_profile", "sampled_profile", "sizes")}
    assert data.dataset.select(S.CITY).distinct().count() == 1
    assert stored["sizes"].collect() == sampling.split_sizes(data.split_rows()).collect()
    assert sorted(map(str, stored["class_summary"].collect())) == sorted(
        map(str, profiling.class_balance_summary(profiling.class_counts(data.dataset)).collect()))
    assert stored["dataset_profile"].count() == stored["sampled_profile"].count() > 0


def test_built_observations_have_a_written_profile(spark, small_dir, tmp_path):
    built = preparation.build_and_write_observations(spark, small_dir, str(tmp_path))
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/dataset_profile").collect())) == sorted(
        map(str, profiling.column_profile(built.observations).collect()))


def test_encoder_stage_report(spark, small_dir):
    stages = {r["kind"]: r for r in encoding.encode_pipeline(spark, small_dir).collect()}
    assert stages["StringIndexerModel"]["sizes"] == [6]
    assert stages["VectorAssembler"]["inputs"] == S.NUMERIC_FEATURES
    assert stages["StandardScalerModel"]["sizes"] == [7]


def test_feed_rows_append_to_dataset(spark, small_dir, tmp_path):
    path = str(tmp_path / "dataset")
    preparation.observations(spark, small_dir).write.parquet(path)
    before = spark.read.parquet(path).count()
    feed = R.feed_observations(R.current_observations(
        spark.read.parquet(f"{small_dir}/station_reports.parquet")),
        spark.read.parquet(f"{small_dir}/city_attributes.parquet"))
    added = feed.count()
    append_to_observations(feed, path)
    assert spark.read.parquet(path).count() == before + added
