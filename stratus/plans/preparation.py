"""Jobs over the wide weather tables: observations, labels, profiles, balancing and splits.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that persist results write below the session's shared
checkpoint folder and return the written table, which also cuts lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.functions.stations import column_form
from stratus.operators import labeling, observations as obs, profiling, sampling
from stratus.session import new_work_dir
from stratus.sources import csv_io
from stratus.sources.tables import read_reports, read_stations, read_table, read_wide_tables

DEFAULT_SEED = 42


# -- observations ---------------------------------------------------------------------------

def observations(spark: SparkSession, base_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Classified, complete observations of the named stations, or of every station with measurements and attributes (lazy)."""
    return obs.build_observations(read_wide_tables(spark, base_dir), read_stations(spark, base_dir), stations)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing ``path``) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class BuiltObservations:
    observations: DataFrame
    profile: DataFrame
    path: str


def build_and_write_observations(spark: SparkSession, base_dir: str,
                                 out_dir: str | None = None) -> BuiltObservations:
    """Write the observation dataset as a table, and its column profile as the table ``dataset_profile`` beside it."""
    folder = out_dir or new_work_dir(spark, "observations")
    written = write_table(observations(spark, base_dir), f"{folder}/dataset")
    profile = write_table(profiling.column_profile(written), f"{folder}/dataset_profile")
    return BuiltObservations(written, profile, f"{folder}/dataset")


def build_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The observation dataset, written as a table; returns the written rows."""
    return build_and_write_observations(spark, base_dir).observations


def station_series(spark: SparkSession, base_dir: str, measure: str = S.TEMPERATURE,
                   station: str = "port_merrow") -> DataFrame:
    """One station's column of a wide measure table as (datetime, <measure>); an unknown station is an error."""
    return obs.station_series(read_table(spark, base_dir, measure), measure, station)


def preview(spark: SparkSession, base_dir: str, measure: str = S.TEMPERATURE,
            station: str = "port_merrow", n: int = 5) -> DataFrame:
    """The first readings of a station series by reading time (a top-k report)."""
    return obs.preview(station_series(spark, base_dir, measure, station), n)


def unpivot_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """All six wide tables as long (measure, datetime, station, value, text) rows, nulls and NaN kept."""
    return obs.unpivot_measures(read_wide_tables(spark, base_dir))


def station_lookup(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> DataFrame:
    """Requested stations' attribute rows; by default every City with a temperature column."""
    stations = read_stations(spark, base_dir)
    if names is None:
        columns = obs.station_columns(read_table(spark, base_dir, S.TEMPERATURE))
        return (stations.where(column_form(F.col("City")).isin(columns))
                .select(F.col("City").alias(S.CITY), F.col("Country").alias(S.COUNTRY),
                        F.col("Latitude").cast("double").alias(S.LATITUDE),
                        F.col("Longitude").cast("double").alias(S.LONGITUDE)))
    return obs.station_lookup(stations, names)


def align_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and reading time, every combination of the six tables' rows (repeats multiply)."""
    return obs.align_measures(read_wide_tables(spark, base_dir))


def attach_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aligned rows with the station's City, country and coordinates; stations without attributes drop out."""
    return obs.attach_station(align_measures(spark, base_dir), read_stations(spark, base_dir))


def observation_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aligned station rows in the eleven observation columns, before any row is dropped."""
    return obs.observation_projection(attach_station(spark, base_dir))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aligned rows in the eleven observation columns with every null or NaN row removed."""
    return obs.drop_incomplete(attach_station(spark, base_dir))


def drop_unclassified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete rows whose description has a weather class, the class in place of the text."""
    return obs.drop_unclassified(drop_incomplete(spark, base_dir))


def measure_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wide table and station: rows, null, NaN and blank cells, distinct and repeated reading times."""
    return profiling.measure_coverage(read_wide_tables(spark, base_dir))


def duplicate_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading times repeated within a wide table, with whether the repeated rows agree."""
    return profiling.duplicate_timestamps(read_wide_tables(spark, base_dir))


# -- labels -----------------------------------------------------------------------------------

def _all_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = labeling.description_cells(read_table(spark, base_dir, S.DESCRIPTION_TABLE))
    return labeling.distinct_texts(cells, read_reports(spark, base_dir))


def classify_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct description text with its weather class (or null)."""
    return labeling.classify_texts(_all_texts(spark, base_dir))


def condition_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct description text with one keyword flag per weather class."""
    return labeling.flag_texts(_all_texts(spark, base_dir))


def unmatched_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description texts no rule matches, with their cell and station counts, for rule upkeep."""
    cells = labeling.description_cells(read_table(spark, base_dir, S.DESCRIPTION_TABLE))
    return labeling.unmatched_descriptions(cells)


def ambiguous_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description texts matching several classes, with the winning class and cell count."""
    cells = labeling.description_cells(read_table(spark, base_dir, S.DESCRIPTION_TABLE))
    return labeling.ambiguous_descriptions(cells)


# -- profiles and counts ----------------------------------------------------------------------

def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every observation column."""
    return profiling.column_profile(observations(spark, base_dir))


def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations per weather class, all six classes listed."""
    return profiling.class_counts(observations(spark, base_dir))


def balance_fractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep fraction per non-empty class that undersamples to the smallest class."""
    return profiling.balance_fractions(class_counts(spark, base_dir))


def class_balance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many complete observations fall in each class, and the share a balanced sample keeps."""
    return profiling.class_balance_summary(class_counts(spark, base_dir))


def station_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations per station and class with per-station keep fractions."""
    return profiling.station_class_counts(observations(spark, base_dir))


def profile_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each measure within each weather class."""
    return profiling.grouped_profile(observations(spark, base_dir), S.WEATHER_CONDITION)


def city_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each measure within each station."""
    return profiling.grouped_profile(observations(spark, base_dir), S.CITY)


def approx_measure_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 5/25/50/75/95th percentiles of each measure per station (rank error 1e-4)."""
    return profiling.approx_quantiles(observations(spark, base_dir), S.CITY)


# -- sampling and splits ----------------------------------------------------------------------

def stratified_undersample(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Observations kept per class with its keep fraction, repeatably for a seed."""
    return sampling.stratified_undersample(observations_once(spark, base_dir), seed)


def train_test_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every observation with its repeatable 'train' or 'test' part (about 80/20)."""
    return sampling.train_test_split(observations_once(spark, base_dir), seed)


def cv_fold_assignment(spark: SparkSession, base_dir: str, k: int = 5,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Every observation with a repeatable fold 0..k-1, independent of sample and split draws."""
    return sampling.assign_folds(observations_once(spark, base_dir), k, seed)


@dataclass
class PreparedDataset:
    """The four written datasets and the reports of one preparation run."""
    dataset: DataFrame
    sampled: DataFrame
    training: DataFrame
    testing: DataFrame
    class_summary: DataFrame
    dataset_profile: DataFrame
    sampled_profile: DataFrame
    sizes: DataFrame
    out_dir: str

    def split_rows(self) -> DataFrame:
        """Kept rows with their ``split`` column, as written."""
        return (self.training.withColumn("split", F.lit("train"))
                .unionByName(self.testing.withColumn("split", F.lit("test"))))


def prepare(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
            out_dir: str | None = None, weights=(0.8, 0.2), stations: list[str] | None = None) -> PreparedDataset:
    """Observations -> balanced sample -> train/test split, each written as a table.

    The reports are written beside them: ``class_summary``, ``dataset_profile``,
    ``sampled_profile`` and ``sizes``. ``stations`` names the stations to use.

    The full dataset is written first and every later step reads it back, so
    the wide-table joins run once. The sample and split draws are per-row
    hashes, so the written training and testing sets partition the written
    sample exactly, whatever the cluster layout.
    """
    out_dir = out_dir or new_work_dir(spark, "prepared")
    dataset = write_table(observations(spark, base_dir, stations), f"{out_dir}/dataset")
    summary = write_table(profiling.class_balance_summary(profiling.class_counts(dataset)), f"{out_dir}/class_summary")
    split = sampling.prepare_split(dataset, seed, weights)
    sampled_with_split = write_table(split, f"{out_dir}/sampled_split")
    sampled = write_table(sampling.drop_identity(sampled_with_split).drop("split"), f"{out_dir}/sampled")
    training = write_table(sampled_with_split.where(F.col("split") == "train").drop("split"),
                           f"{out_dir}/training")
    testing = write_table(sampled_with_split.where(F.col("split") == "test").drop("split"),
                          f"{out_dir}/testing")
    sizes = write_table(sampling.split_sizes(sampled_with_split), f"{out_dir}/sizes")
    return PreparedDataset(dataset, sampled, training.drop("_row_hash", "_copy_no"),
                           testing.drop("_row_hash", "_copy_no"), summary,
                           write_table(profiling.column_profile(dataset), f"{out_dir}/dataset_profile"),
                           write_table(profiling.column_profile(sampled), f"{out_dir}/sampled_profile"),
                           sizes, out_dir)


def prepare_dataset(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The balanced sample with its train/test split, after writing all four datasets."""
    return prepare(spark, base_dir, seed).split_rows()


def split_sizes(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training and testing sizes of the prepared datasets (prepared once per input version and seed)."""
    return sampling.split_sizes(prepared_once(spark, base_dir, seed).split_rows())


def split_class_balance(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows per part and weather class of the prepared training and testing sets."""
    return sampling.split_class_balance(prepared_once(spark, base_dir, seed).split_rows())


# -- CSV sink ---------------------------------------------------------------------------------

def csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the observation dataset as a headered CSV folder (replacing it) and read it back as text."""
    path = new_work_dir(spark, "csv_sink") + "/observations_csv"
    csv_io.write_observations_csv(observations(spark, base_dir), path)
    return csv_io.read_csv(spark, path)


def csv_sink_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the observation dataset as a headered CSV folder (twice, replacing) and read it back."""
    path = new_work_dir(spark, "csv_sink") + "/observations_csv"
    data = observations(spark, base_dir)
    csv_io.write_observations_csv(data, path)
    csv_io.write_observations_csv(data, path)
    return csv_io.read_observations_csv(spark, path)




def _input_paths(base_dir: str) -> list[str]:
    from stratus.sources.tables import table_path
    return [table_path(base_dir, t) for t in S.WIDE_TABLES + [S.STATION_TABLE]]


def _once(spark: SparkSession, base_dir: str, purpose: str, build) -> str:
    """Run ``build(out_dir)`` once per input version (code and input files); return its folder."""
    from stratus.session import completed_attempt, fingerprint, mark_complete, new_attempt, stable_work_dir
    folder = stable_work_dir(spark, f"{purpose}/{fingerprint(spark, _input_paths(base_dir))}")
    out_dir = completed_attempt(spark, folder)
    if out_dir is None:
        # Each run writes its own attempt folder; the marker naming it is written last.
        name, out_dir = new_attempt(folder)
        build(out_dir)
        mark_complete(spark, folder, name)
    return out_dir


def observations_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The observation dataset written once per input version, read back as a table."""
    out_dir = _once(spark, base_dir, "observations",
                    lambda d: observations(spark, base_dir).write.mode("overwrite").parquet(f"{d}/dataset"))
    return spark.read.parquet(f"{out_dir}/dataset")


def prepared_once(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> PreparedDataset:
    """``prepare`` run once per input version and seed; later calls read the written datasets.

    The datasets live below the shared checkpoint folder under a digest of the
    input files (paths, sizes, modification times) and the seed, so a changed
    input or another seed prepares afresh.
    """
    out_dir = _once(spark, base_dir, f"prepared-{seed}", lambda d: prepare(spark, base_dir, seed, d))
    read = spark.read.parquet
    return PreparedDataset(
        read(f"{out_dir}/dataset"), read(f"{out_dir}/sampled"), read(f"{out_dir}/training").drop("_row_hash", "_copy_no"),
        read(f"{out_dir}/testing").drop("_row_hash", "_copy_no"), read(f"{out_dir}/class_summary"),
        read(f"{out_dir}/dataset_profile"), read(f"{out_dir}/sampled_profile"), read(f"{out_dir}/sizes"), out_dir)
