"""Feature encoding with stock Spark ML stages.

The encoder is one ``Pipeline``:

1. the target class -> ``label`` 0..K-1 by falling frequency, ties alphabetical
   (an unseen or null class is an error);
2. each categorical column -> an index by the same order, unseen and null
   values sharing the extra index m (``handleInvalid="keep"``);
3. indices -> indicator vectors of length m + 1, the last slot for unseen/null;
4. one-hot blocks first, then the numeric features in model order -> ``features``
   (a null numeric value is an error);
5. every slot scaled by its sample standard deviation, optionally centred ->
   ``scaled_features`` (a constant slot becomes 0).

Fitting runs one distributed aggregation per indexer and one for the scaler;
only vocabularies and per-slot statistics reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (IndexToString, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schema as S


def label_indexer(target: str = S.WEATHER_CONDITION, label: str = S.LABEL) -> StringIndexer:
    """Target class -> label by falling frequency, ties alphabetical; unseen or null is an error."""
    return StringIndexer(inputCol=target, outputCol=label, stringOrderType="frequencyDesc",
                         handleInvalid="error")


def category_indexer(columns: list[str]) -> StringIndexer:
    """Categorical columns -> indices by falling frequency; unseen and null share the extra index."""
    return StringIndexer(inputCols=columns, outputCols=[f"{c}_indexed" for c in columns],
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def one_hot_encoder(columns: list[str]) -> OneHotEncoder:
    """Category indices -> indicator vectors with a last slot for unseen or null values."""
    return OneHotEncoder(inputCols=[f"{c}_indexed" for c in columns],
                         outputCols=[f"{c}_indexed_encoded" for c in columns], handleInvalid="keep")


def encoder_pipeline(numeric: list[str] | None = None, categorical: list[str] | None = None,
                     target: str = S.WEATHER_CONDITION, with_std: bool = True,
                     with_mean: bool = False) -> Pipeline:
    """The unfitted encoder: label index, category indices and one-hot, assembly, scaling."""
    numeric = list(numeric if numeric is not None else S.NUMERIC_FEATURES)
    categorical = list(categorical or [])
    stages = [label_indexer(target)]
    if categorical:
        stages += [category_indexer(categorical), one_hot_encoder(categorical)]
    inputs = [f"{c}_indexed_encoded" for c in categorical] + numeric
    stages += [VectorAssembler(inputCols=inputs, outputCol=S.FEATURES, handleInvalid="error"),
               StandardScaler(inputCol=S.FEATURES, outputCol=S.SCALED_FEATURES,
                              withStd=with_std, withMean=with_mean)]
    return Pipeline(stages=stages)


def fit_encoder(df: DataFrame, numeric: list[str] | None = None, categorical: list[str] | None = None,
                target: str = S.WEATHER_CONDITION, with_std: bool = True,
                with_mean: bool = False) -> PipelineModel:
    """The encoder fitted on ``df``."""
    return encoder_pipeline(numeric, categorical, target, with_std, with_mean).fit(df)


def class_labels(model: PipelineModel) -> list[str]:
    """The label vocabulary (index order) of a fitted encoder."""
    return list(model.stages[0].labels)


def encode(model: PipelineModel, df: DataFrame, as_arrays: bool = True) -> DataFrame:
    """Rows with label, features and scaled_features (as ARRAY<DOUBLE> when ``as_arrays``)."""
    out = model.transform(df)
    drop = [c for c in out.columns if c.endswith("_indexed") or c.endswith("_indexed_encoded")]
    out = out.drop(*drop)
    if as_arrays:
        out = (out.withColumn(S.FEATURES, vector_to_array(S.FEATURES))
               .withColumn(S.SCALED_FEATURES, vector_to_array(S.SCALED_FEATURES)))
    return out


def label_index(df: DataFrame, model: PipelineModel | None = None,
                target: str = S.WEATHER_CONDITION) -> DataFrame:
    """(class, label, n): the label of each class present, by falling row count, ties alphabetical."""
    labels = class_labels(model) if model is not None else list(label_indexer(target).fit(df).labels)
    spark = df.sparkSession
    vocab = spark.createDataFrame([(c, float(i)) for i, c in enumerate(labels)], f"{target} string, label double")
    counts = df.groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    return vocab.join(counts, target, "inner").select(target, "label", "n")


def decode_labels(labels: list[str], indices: DataFrame, input_col: str = S.LABEL,
                  output_col: str = S.WEATHER_CONDITION) -> DataFrame:
    """Label indices back to class names; an index outside 0..K-1 is an error."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=labels).transform(indices)


def label_decoder(labels: list[str], input_col: str = "prediction",
                  output_col: str = S.PREDICTED) -> IndexToString:
    """Prediction index -> class name with the given vocabulary."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=labels)


def category_vocabulary(observations: DataFrame, columns: list[str]):
    """Fitted indexer and one-hot encoder for categorical columns of the observations."""
    indexer = category_indexer(columns).fit(observations)
    encoder = one_hot_encoder(columns).fit(indexer.transform(observations))
    return indexer, encoder


def dimension_pairs(stations: DataFrame) -> DataFrame:
    """Distinct (City, Country) pairs of the station dimension, as (city, country)."""
    return stations.select(F.col("City").alias(S.CITY), F.col("Country").alias(S.COUNTRY)).distinct()


def category_index(observations: DataFrame, stations: DataFrame,
                   columns=(S.CITY, S.COUNTRY)) -> DataFrame:
    """Station dimension pairs indexed with vocabularies fitted on the observations."""
    indexer = category_indexer(list(columns)).fit(observations)
    out = indexer.transform(dimension_pairs(stations))
    return out.select(S.CITY, S.COUNTRY, *[F.col(f"{c}_indexed").alias(f"{c}_index") for c in columns])


def one_hot(observations: DataFrame, stations: DataFrame, columns=(S.CITY, S.COUNTRY)) -> DataFrame:
    """Station dimension pairs one-hot encoded with vocabularies fitted on the observations."""
    indexer, encoder = category_vocabulary(observations, list(columns))
    out = encoder.transform(indexer.transform(dimension_pairs(stations)))
    return out.select(S.CITY, S.COUNTRY,
                      *[vector_to_array(f"{c}_indexed_encoded").alias(f"{c}_vector") for c in columns])


def assemble_features(df: DataFrame, numeric: list[str] | None = None,
                      categorical: list[str] | None = None) -> DataFrame:
    """Each row with ``features``: one-hot blocks, then numeric values, as ARRAY<DOUBLE>."""
    numeric = list(numeric if numeric is not None else S.NUMERIC_FEATURES)
    categorical = list(categorical or [])
    stages = []
    if categorical:
        stages += [category_indexer(categorical), one_hot_encoder(categorical)]
    stages.append(VectorAssembler(inputCols=[f"{c}_indexed_encoded" for c in categorical] + numeric,
                                  outputCol=S.FEATURES, handleInvalid="error"))
    out = Pipeline(stages=stages).fit(df).transform(df)
    return out.select(*df.columns, vector_to_array(S.FEATURES).alias(S.FEATURES))


def standard_scale(df: DataFrame, with_std: bool = True, with_mean: bool = False,
                   features: str = S.FEATURES) -> DataFrame:
    """Scale an ARRAY<DOUBLE> features column slot by slot with Spark's StandardScaler."""
    from pyspark.ml.functions import array_to_vector
    vec = df.withColumn("_fv", array_to_vector(features))
    model = StandardScaler(inputCol="_fv", outputCol="_sv", withStd=with_std, withMean=with_mean).fit(vec)
    return model.transform(vec).select(*df.columns, vector_to_array("_sv").alias(S.SCALED_FEATURES))


def encoder_statistics(model: PipelineModel, df: DataFrame, numeric: list[str] | None = None) -> DataFrame:
    """Per feature slot: mean, sample stddev, min, max of the assembled features (one pass)."""
    numeric = list(numeric if numeric is not None else S.NUMERIC_FEATURES)
    encoded = model.transform(df)
    stats = encoded.select(Summarizer.metrics("mean", "std", "min", "max").summary(F.col(S.FEATURES))
                           .alias("s"))
    arrays = stats.select(vector_to_array("s.mean").alias("mean"), vector_to_array("s.std").alias("std"),
                          vector_to_array("s.min").alias("min"), vector_to_array("s.max").alias("max"))
    names = F.array(*[F.lit(n) for n in numeric])
    zipped = arrays.select(F.posexplode(F.arrays_zip(names.alias("feature"), "mean", "std", "min", "max")))
    return zipped.select(F.col("pos").cast("int").alias("slot"), F.col("col.feature").alias("feature"),
                         F.col("col.mean").alias("mean"), F.col("col.std").alias("stddev"),
                         F.col("col.min").alias("min"), F.col("col.max").alias("max"))


def label_range(spark: SparkSession, k: int) -> DataFrame:
    """Label values 0..k-1 as a one-column DataFrame."""
    return spark.range(k).select(F.col("id").cast("double").alias(S.LABEL))


def pipeline_stages(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per fitted stage: kind, input and output columns, and the size it learned.

    Size is the vocabulary length of an indexer, the vector width of the
    assembler, one-hot encoder (per input) or scaler.
    """
    rows = []
    for i, stage in enumerate(model.stages):
        params = {p.name: stage.getOrDefault(p) for p in stage.params if stage.isDefined(p)}
        inputs = list(params.get("inputCols") or [params.get("inputCol")])
        outputs = list(params.get("outputCols") or [params.get("outputCol")])
        if hasattr(stage, "labelsArray"):
            size = [len(v) for v in stage.labelsArray]
        elif hasattr(stage, "categorySizes"):
            size = list(stage.categorySizes)
        elif hasattr(stage, "mean"):
            size = [stage.mean.size]
        else:
            size = [len(inputs)]
        rows.append((i, type(stage).__name__, inputs, outputs, size))
    return spark.createDataFrame(
        rows, "stage int, kind string, inputs array<string>, outputs array<string>, sizes array<int>")
