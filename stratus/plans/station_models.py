"""Datasets and classifiers for single stations, beside one classifier for the whole network."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.functions.random import identity_columns, uniform, with_row_identity
from stratus.functions.stations import column_form_py
from stratus.operators import features as E
from stratus.operators import metrics as M
from stratus.operators import profiling, sampling
from stratus.operators import training as T
from stratus.operators.joins import broadcast_if_small
from stratus.plans.models import parallel_fits
from stratus.plans.preparation import DEFAULT_SEED, observations, write_table
from stratus.session import new_work_dir
from stratus.sources.tables import read_stations, read_wide_tables

FITTED = "city string, actual string, predicted string, n long"


def station_form_names(spark: SparkSession, base_dir: str, stations: list[str]) -> list[str]:
    """The wide-table columns of the named stations. One without attributes or without a column in any table is an error."""
    wide = read_wide_tables(spark, base_dir)
    known = {r[0] for r in read_stations(spark, base_dir).where(F.col("City").isin(stations)).select("City").distinct().collect()}
    for name in stations:
        lacking = [t for t, table in wide.items() if column_form_py(name) not in table.columns]
        if name not in known or lacking:
            raise ValueError(f"station {name!r} has no " + (f"column in {', '.join(lacking)}" if lacking else "row of attributes"))
    return [column_form_py(name) for name in stations]


def prepare_stations(spark: SparkSession, base_dir: str, stations: list[str] | None = None, seed: int = DEFAULT_SEED,
                     out_dir: str | None = None) -> DataFrame:
    """A balanced sample of every station on its own, with its train/test split.

    ``base_dir`` holds the tables as Parquet or CSV. Written below ``out_dir``, each
    in one folder per station: ``dataset``, ``sampled`` (with the split),
    ``training``, ``testing``, and the ``class_counts`` with the share of rows kept.

    A row's draws depend on its own values and the seed, so a station gets the same
    rows whatever other stations are asked for.
    """
    out_dir = out_dir or new_work_dir(spark, "stations")
    columns = None if stations is None else station_form_names(spark, base_dir, stations)

    def by_station(rows: DataFrame, name: str) -> DataFrame:
        rows.withColumn("station", F.col(S.CITY)).write.partitionBy("station").mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}").drop("station")

    dataset = by_station(observations(spark, base_dir, columns), "dataset")
    counts = write_table(profiling.station_class_counts(dataset), f"{out_dir}/class_counts")
    shares = broadcast_if_small(counts.where("n > 0").select(S.CITY, S.WEATHER_CONDITION, "fraction"))
    kept = (with_row_identity(dataset).join(shares, [S.CITY, S.WEATHER_CONDITION])
            .where(uniform(sampling.SAMPLE, seed, *identity_columns()) < F.col("fraction"))
            .select(*S.OBSERVATION_COLUMNS, sampling.split_column(seed).alias("split")))
    sampled = by_station(kept, "sampled")
    for name, part in (("training", "train"), ("testing", "test")):
        by_station(sampled.where(F.col("split") == part).drop("split"), name)
    return sampled


def train_stations(prepared: DataFrame, models_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One forest per station and one for the network, all tested on every station's testing rows.

    ``prepared`` is what ``prepare_stations`` returns. One row per station: rows_trained, rows_tested,
    accuracy and macro_recall of its own forest, and network_accuracy. Every station's
    model is saved below ``models_dir``, in a folder of the station's column name.

    The rows are encoded once. Small fits leave most of a cluster idle, so several
    stations are trained at a time; each fit and each test is a Spark job.
    """
    spark = prepared.sparkSession
    training, testing = (prepared.where(F.col("split") == p).drop("split") for p in ("train", "test"))
    sizes = prepared.groupBy(S.CITY).agg(F.count_if(F.col("split") == "train").alias("rows_trained"),
                                         F.count_if(F.col("split") == "test").alias("rows_tested")).collect()
    if not any(r.rows_trained for r in sizes):
        raise ValueError("there are no training rows")
    encoder = E.fit_encoder(training)
    labels = E.class_labels(encoder)
    forest = T.make_classifier(T.RANDOM_FOREST, len(S.NUMERIC_FEATURES), len(labels), seed=seed)
    encoded = encoder.transform(training).select(S.CITY, S.LABEL, S.FEATURES).persist()

    def unit(rows: DataFrame, name: str) -> PipelineModel:
        model = PipelineModel(stages=[encoder, forest.fit(rows), E.label_decoder(labels)])
        model.write().overwrite().save(f"{models_dir}/{name}")
        return model

    def tested(model: PipelineModel, rows: DataFrame) -> DataFrame:
        return T.score(model, rows).groupBy(S.CITY, F.col(S.WEATHER_CONDITION).alias(M.ACTUAL), F.col(S.PREDICTED).alias(M.PREDICTED)).agg(
            F.count(F.lit(1)).alias("n"))

    def own(row) -> list:
        if not row.rows_trained:
            return []
        tasks = max(1, -(-row.rows_trained // T.ROWS_PER_TASK))
        model = unit(encoded.where(F.col(S.CITY) == row.city).coalesce(tasks), column_form_py(row.city))
        return tested(model, testing.where(F.col(S.CITY) == row.city)).collect()  # at most classes x classes counts

    try:
        with ThreadPool(parallel_fits(spark)) as pool:
            counts = [r for rows in pool.map(own, sizes) for r in rows]
        network = M.metrics_by(tested(unit(encoded, "_network"), testing), [S.CITY])
        network = write_table(network.select(S.CITY, F.col("accuracy").alias("network_accuracy")), f"{models_dir}/_network_accuracy")
    finally:
        encoded.unpersist()
    stations = spark.createDataFrame(sizes, "city string, rows_trained long, rows_tested long")
    alone = M.metrics_by(spark.createDataFrame(counts, FITTED), [S.CITY]).select(S.CITY, "accuracy", "macro_recall")
    return stations.join(alone, S.CITY, "left").join(network, S.CITY, "left")


def train_station_models(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A classifier for every station compared with one for all of them."""
    work = new_work_dir(spark, "station-models")
    return train_stations(prepare_stations(spark, base_dir, seed=seed, out_dir=f"{work}/data"), f"{work}/models", seed)
