"""Feature-encoding jobs: vocabularies, vectors, scaling and the fitted encoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus import schema as S
from stratus.operators import features as E
from stratus.plans.preparation import observations_once
from stratus.session import new_work_dir
from stratus.sources.tables import read_stations


def label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each class present with its label (by falling frequency, ties alphabetical) and row count."""
    return E.label_index(observations_once(spark, base_dir))


def category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station dimension pairs with their city and country indices (unseen or null: the extra index)."""
    return E.category_index(observations_once(spark, base_dir), read_stations(spark, base_dir))


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station dimension pairs with their city and country indicator vectors (last slot: unseen or null)."""
    return E.one_hot(observations_once(spark, base_dir), read_stations(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations with the model's feature vector in model order."""
    return E.assemble_features(observations_once(spark, base_dir))


def standard_scale(spark: SparkSession, base_dir: str, with_std: bool = True,
                   with_mean: bool = False) -> DataFrame:
    """Observations with features and their standard-scaled copy."""
    return E.standard_scale(assemble_features(spark, base_dir), with_std, with_mean)


def encoder_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample stddev, min and max of each feature slot of the default encoder."""
    obs = observations_once(spark, base_dir)
    return E.encoder_statistics(E.fit_encoder(obs), obs)


def decode_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every label index of the fitted vocabulary decoded back to its class name."""
    labels = list(E.label_indexer().fit(observations_once(spark, base_dir)).labels)
    return E.decode_labels(labels, E.label_range(spark, len(labels))).select(S.LABEL, S.WEATHER_CONDITION)


def fit_encoder(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the default encoder, save it for reuse, and return every row encoded."""
    obs = observations_once(spark, base_dir)
    model = E.fit_encoder(obs)
    model.write().overwrite().save(model_dir or new_work_dir(spark, "encoder") + "/model")
    return E.encode(model, obs).select(*S.OBSERVATION_COLUMNS, S.LABEL, S.FEATURES, S.SCALED_FEATURES)


def encode_pipeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default encoder fitted on the observations, one row per stage with what it learned."""
    return E.pipeline_stages(spark, E.fit_encoder(observations_once(spark, base_dir)))
