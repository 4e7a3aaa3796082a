"""Classifier training, grid search by k-fold cross-validation, and scoring.

Three methods share one interface:

* ``random-forest``           ``RandomForestClassifier`` (20 trees, depth 5, Gini, 32 bins, bootstrap)
* ``softmax-classification``  multinomial ``LogisticRegression`` with elastic net, intercept and
                              standardisation inside the fit (tolerance 1e-6)
* ``mlp``                     ``MultilayerPerceptronClassifier`` on standard-scaled features

Tuning uses ``CrossValidator`` with an explicit fold column assigned by a
per-row hash (``stratus.operators.sampling.assign_folds``), so the folds, and
the chosen grid point, do not depend on partitioning. Grid points are fitted
in parallel (``parallelism``); each fit is itself a distributed Spark job.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       MultilayerPerceptronClassifier, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.operators.features import class_labels, label_decoder
from stratus.operators.sampling import assign_folds
from stratus.session import new_work_dir

RANDOM_FOREST = "random-forest"
SOFTMAX = "softmax-classification"
MLP = "mlp"
METHODS = (RANDOM_FOREST, SOFTMAX, MLP)

FOLD = "fold"
#: Training rows that one task of a fit handles; more of them on large tables (see ``fit_tasks``).
ROWS_PER_TASK = 20_000


def fit_tasks(rows: int) -> int:
    """Tasks that a fit on ``rows`` rows is dealt to.

    Each task of a forest fit sends statistics of all nodes of a level, however few rows
    it has, so on large tables both the tasks and the rows of each grow with the root of the rows.
    """
    shares = rows / ROWS_PER_TASK
    return max(1, math.ceil(min(shares, 3 * math.sqrt(shares))))


class SoftmaxSearch(LogisticRegression):
    """Logistic regression whose grid points share a fit that converged before its iteration limit.

    Every limit the fit did not reach gives the same model, so each group of
    points that differ in the limit alone fits upwards until it converges.
    """

    def fitMultiple(self, dataset: DataFrame, paramMaps: list[dict]) -> Iterator[tuple[int, LogisticRegressionModel]]:
        limits = [point.get(self.maxIter, self.getMaxIter()) for point in paramMaps]
        groups = [tuple(sorted((p.name, str(v)) for p, v in point.items() if p.name != "maxIter")) for point in paramMaps]
        return _SharedFits(self, dataset, paramMaps, limits, groups)


class _SharedFits:
    """(index, model) of every grid point, by rising iteration limit; several threads may take from it."""

    def __init__(self, estimator: LogisticRegression, dataset: DataFrame, points: list[dict], limits: list[int], groups: list[tuple]):
        self.estimator, self.dataset, self.points, self.limits, self.groups = estimator, dataset, points, limits, groups
        self.waiting = iter(sorted(range(len(points)), key=lambda i: limits[i]))
        self.taking, self.fitting = Lock(), defaultdict(Lock)
        self.converged: dict[tuple, tuple[int, LogisticRegressionModel]] = {}

    def __iter__(self) -> _SharedFits:
        return self

    def __next__(self) -> tuple[int, LogisticRegressionModel]:
        with self.taking:
            index = next(self.waiting)
            group = self.groups[index]
            one_at_a_time = self.fitting[group]
        with one_at_a_time:
            needed, model = self.converged.get(group, (None, None))
            if model is None or self.limits[index] < needed:
                model = self.estimator.fit(self.dataset, self.points[index])
                steps = len(model.summary.objectiveHistory)
                if steps <= self.limits[index]:
                    self.converged[group] = steps, model
        return index, model


#: From so many training rows on, growing a shallow forest takes longer than cutting it out of a deep one.
ROWS_TO_SHARE = 100_000


class ForestSearch(RandomForestClassifier):
    """Random forest whose grid points share a fit if they differ in depth alone.

    Trees grow level by level with the same draws whatever their final depth, so the
    shallower forests are the upper levels of the deepest one, node for node. Few
    rows (``ROWS_TO_SHARE``) are fitted point by point, which gives the same forests sooner.
    """

    def fitMultiple(self, dataset: DataFrame, paramMaps: list[dict]) -> Iterator[tuple[int, RandomForestClassificationModel]]:
        return _SharedForests(self, dataset, paramMaps) if dataset.count() >= ROWS_TO_SHARE else super().fitMultiple(dataset, paramMaps)


class _SharedForests:
    """(index, model) of every grid point, the deepest first; several threads may take from it."""

    def __init__(self, estimator: RandomForestClassifier, dataset: DataFrame, points: list[dict]):
        self.estimator, self.dataset, self.points = estimator, dataset, points
        self.depths = [point.get(estimator.maxDepth, estimator.getMaxDepth()) for point in points]
        # Keeping each row's place in the trees changes how long a fit takes, not what it grows.
        self.groups = [tuple(sorted((p.name, str(v)) for p, v in point.items() if p.name not in ("maxDepth", "cacheNodeIds")))
                       for point in points]
        trees = [point.get(estimator.numTrees, estimator.getNumTrees()) for point in points]
        self.waiting = iter(sorted(range(len(points)), key=lambda i: (-self.depths[i], -trees[i])))
        self.taking, self.fitting = Lock(), defaultdict(Lock)
        self.grown: dict[tuple, tuple[int, RandomForestClassificationModel, str]] = {}

    def __iter__(self) -> _SharedForests:
        return self

    def __next__(self) -> tuple[int, RandomForestClassificationModel]:
        with self.taking:
            index = next(self.waiting)
            group, depth = self.groups[index], self.depths[index]
            one_at_a_time = self.fitting[group]
        with one_at_a_time:
            if group not in self.grown:
                model = self.estimator.fit(self.dataset, self.points[index])
                path = new_work_dir(self.dataset.sparkSession, "forests")
                if any(g == group and d < depth for g, d in zip(self.groups, self.depths)):
                    model.save(path)
                self.grown[group] = depth, model, path
        deepest, model, path = self.grown[group]
        if depth < deepest:
            model = upper_levels(self.dataset.sparkSession, path, depth)
            for param, value in self.points[index].items():
                model.set(model.getParam(param.name), value)
        return index, model


def upper_levels(spark: SparkSession, path: str, depth: int) -> RandomForestClassificationModel:
    """The forest saved at ``path`` as it was when its trees had ``depth`` levels below the root."""
    saved = spark.read.parquet(f"{path}/data").orderBy("treeID", "nodeData.id").toArrow().combine_chunks()
    tree, node = saved["treeID"].to_numpy(), saved["nodeData"].combine_chunks()
    own, prediction, left, right = (node.field(c).to_numpy() for c in ("id", "prediction", "leftChild", "rightChild"))
    start = np.arange(len(tree)) - own  # where the node's tree begins
    leaf = left < 0
    levels = [np.flatnonzero(own == 0)]
    while len(levels[-1]) and len(levels) <= depth:
        inner = levels[-1][~leaf[levels[-1]]]
        levels.append(np.concatenate([start[inner] + left[inner], start[inner] + right[inner]]))
    if len(levels) > depth:
        leaf[levels[depth]] = True
    # Like every fitted tree, these do not tell two leaves apart that predict the same.
    for level in reversed(levels[:depth]):
        inner = level[~leaf[level]]
        a, b = start[inner] + left[inner], start[inner] + right[inner]
        leaf[inner[leaf[a] & leaf[b] & (prediction[a] == prediction[b])]] = True
    kept = np.zeros(len(tree), bool)
    kept[levels[0]] = True
    for level in levels[:depth]:
        inner = level[kept[level] & ~leaf[level]]
        kept[start[inner] + left[inner]] = kept[start[inner] + right[inner]] = True
    place = np.cumsum(kept) - 1
    number = (place - place[start]).astype(np.int32)
    changed = {"id": number, "leftChild": np.where(leaf, -1, number[np.where(leaf, 0, start + left)]).astype(np.int32),
               "rightChild": np.where(leaf, -1, number[np.where(leaf, 0, start + right)]).astype(np.int32)}
    fields = [pa.array(changed[f.name]) if f.name in changed else node.field(f.name) for f in node.type]
    nodes = pa.table({"treeID": saved["treeID"], "nodeData": pa.StructArray.from_arrays(fields, [f.name for f in node.type])})
    cut = new_work_dir(spark, "forests")
    spark.createDataFrame(nodes.filter(pa.array(kept))).coalesce(1).write.parquet(f"{cut}/data")
    spark.read.parquet(f"{path}/treesMetadata").coalesce(1).write.parquet(f"{cut}/treesMetadata")
    spark.read.text(f"{path}/metadata").coalesce(1).write.text(f"{cut}/metadata")
    return RandomForestClassificationModel.load(cut)


def in_fixed_order(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out and sorted by their content, so that equal rows always train the same forest.

    A forest draws its samples by partition and place.
    """
    key = F.xxhash64(*rows.columns)
    return rows.repartition(fit_tasks(rows.count()), key).sortWithinPartitions(key)


def dealt_evenly(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` in ``tasks`` partitions of one size.

    Merging partitions as they are would not do: most of those that rows with an
    identity come in are nearly empty, so one or two tasks would hold all rows.
    """
    return rows.coalesce(1) if tasks == 1 else rows.repartition(tasks)


def feature_width(encoder: PipelineModel, df: DataFrame) -> int:
    """Length of the assembled feature vector (encodes one row)."""
    return encoder.transform(df.limit(1)).select(S.FEATURES).first()[0].size


def check_method(method: str) -> str:
    """Reject an unknown method name before any work starts."""
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; expected one of {', '.join(METHODS)}")
    return method


def default_features_col(method: str) -> str:
    """The network trains on scaled features; the other methods on the raw assembled vector."""
    return S.SCALED_FEATURES if method == MLP else S.FEATURES


def make_classifier(method: str, num_features: int, num_classes: int,
                    features_col: str | None = None, seed: int = 42):
    """An untrained classifier of ``method`` with its default settings."""
    check_method(method)
    features_col = features_col or default_features_col(method)
    if method == RANDOM_FOREST:
        return ForestSearch(featuresCol=features_col, labelCol=S.LABEL, numTrees=20, maxDepth=5,
                            impurity="gini", maxBins=32, bootstrap=True, seed=seed)
    if method == SOFTMAX:
        return SoftmaxSearch(featuresCol=features_col, labelCol=S.LABEL, family="multinomial",
                             regParam=0.0, elasticNetParam=0.0, maxIter=1000, tol=1e-6,
                             fitIntercept=True, standardization=True)
    return MultilayerPerceptronClassifier(featuresCol=features_col, labelCol=S.LABEL,
                                          layers=[num_features, 16, num_classes], maxIter=200,
                                          seed=seed)


def _fmt(v) -> str:
    if isinstance(v, float):
        return f"{v:g}"
    if isinstance(v, (list, tuple)):
        return "-".join(str(x) for x in v)
    return str(v)


def param_grid(method: str, clf, num_features: int, num_classes: int) -> list[tuple[str, dict]]:
    """(label, param map) per grid point, in grid order; labels list parameter names sorted."""
    points: list[tuple[dict, dict]] = []
    if method == RANDOM_FOREST:
        for depth in (3, 5, 8):
            for trees in (10, 50, 100):
                # Deep trees grow faster when each row's place in them is kept; the forest is the same.
                points.append(({"depth": depth, "trees": trees},
                               {clf.maxDepth: depth, clf.numTrees: trees, clf.cacheNodeIds: depth > 5}))
    elif method == SOFTMAX:
        for it in (10, 100, 1000):
            for reg in (0.0, 0.05, 0.1):
                for mix in (0.0, 0.5, 1.0):
                    points.append(({"iterations": it, "regularisation": reg, "mix": mix},
                                   {clf.maxIter: it, clf.regParam: reg, clf.elasticNetParam: mix}))
    else:
        for hidden in (8, 16):
            for it in (100, 300):
                points.append(({"hidden": hidden, "iterations": it},
                               {clf.layers: [num_features, hidden, num_classes], clf.maxIter: it}))
    return [(",".join(f"{k}={_fmt(v)}" for k, v in sorted(named.items())), pm) for named, pm in points]


def distinct_fits(clf, maps: list[dict]) -> tuple[list[dict], list[int]]:
    """The grid points that need a fit of their own, and for every point the fit it shares.

    Without regularisation the elastic-net mix has no effect, so points that differ in it alone share a fit.
    """
    fits: dict[tuple, int] = {}
    distinct, place = [], []
    for point in maps:
        key = tuple(sorted((p.name, str(v)) for p, v in point.items()
                           if p.name != "elasticNetParam" or point.get(clf.regParam)))
        if key not in fits:
            fits[key] = len(distinct)
            distinct.append(point)
        place.append(fits[key])
    return distinct, place


def accuracy_evaluator() -> MulticlassClassificationEvaluator:
    """Accuracy of the label index prediction, the tuning objective."""
    return MulticlassClassificationEvaluator(labelCol=S.LABEL, predictionCol="prediction",
                                             metricName="accuracy")


@dataclass
class TunedModel:
    method: str
    model: CrossValidatorModel
    params: list[str]
    labels: list[str]

    @property
    def best_index(self) -> int:
        metrics = list(self.model.avgMetrics)
        return max(range(len(metrics)), key=lambda i: (metrics[i], -i))

    def grid_rows(self) -> list[tuple]:
        best = self.best_index
        return [(self.method, p, float(m), i == best)
                for i, (p, m) in enumerate(zip(self.params, self.model.avgMetrics))]


def tune(encoder: PipelineModel, train: DataFrame, method: str, k: int = 5, seed: int = 42,
         features_col: str | None = None, parallelism: int = 4,
         collect_sub_models: bool = False) -> TunedModel:
    """Cross-validate the method's grid and return encoder + best classifier + decoder as one unit.

    The encoder is already fitted on all training rows; the rows are encoded
    once (with their fold) and kept, so each grid point's fit reads ready
    feature vectors. The best grid point is refitted on all training rows and
    wrapped with the encoder and the label decoder into one ``PipelineModel``,
    held as the ``bestModel`` of a ``CrossValidatorModel`` with the grid's
    mean (and spread of) fold accuracies. Fold models, when collected, are
    the classifiers alone and read encoded rows.
    """
    check_method(method)
    labels = class_labels(encoder)
    num_features = feature_width(encoder, train)
    clf = make_classifier(method, num_features, len(labels), features_col, seed)
    grid = param_grid(method, clf, num_features, len(labels))
    folded = assign_folds(train, k, seed, FOLD)
    # Encode once and keep the rows (memory, then disk) while the search filters them per fold.
    # Few partitions: each iteration of a fit is a job, and more tasks only add waiting.
    encoded = dealt_evenly(encoder.transform(folded).select(S.LABEL, clf.getFeaturesCol(), FOLD), fit_tasks(train.count())).persist()
    distinct, place = distinct_fits(clf, [pm for _, pm in grid])
    maps = distinct
    cv = CrossValidator(estimator=clf, estimatorParamMaps=maps, evaluator=accuracy_evaluator(),
                        foldCol=FOLD, numFolds=k, seed=seed, parallelism=parallelism,
                        collectSubModels=collect_sub_models)
    try:
        searched = cv.fit(encoded)
    finally:
        encoded.unpersist()
    unit = PipelineModel(stages=[encoder, searched.bestModel, label_decoder(labels)])
    subs = searched.subModels and [[models[i] for i in place] for models in searched.subModels]
    model = CrossValidatorModel(bestModel=unit, avgMetrics=[searched.avgMetrics[i] for i in place],
                                subModels=subs, stdMetrics=[searched.stdMetrics[i] for i in place])
    searched._copyValues(model)
    return TunedModel(method, model, [p for p, _ in grid], labels)


def fit_single(encoder: PipelineModel, train: DataFrame, method: str, seed: int = 42,
               features_col: str | None = None) -> PipelineModel:
    """Encoder + one classifier with default settings + decoder, fitted on ``train``."""
    labels = class_labels(encoder)
    clf = make_classifier(method, feature_width(encoder, train), len(labels), features_col, seed)
    return Pipeline(stages=[encoder, clf, label_decoder(labels)]).fit(train)


def score(model, df: DataFrame, target: str | None = S.WEATHER_CONDITION) -> DataFrame:
    """Apply a fitted pipeline; adds predicted_weather_condition and probability (ARRAY<DOUBLE>).

    The target column, when present, is set aside during the transform (the
    label indexer needs no target at scoring time) and restored after.
    """
    keep = df.columns
    aside = f"_{target}" if target and target in keep else None
    src = df.withColumnRenamed(target, aside) if aside else df
    out = model.transform(src)
    cols = [F.col(aside).alias(target) if (aside and c == target) else F.col(c) for c in keep]
    return out.select(*cols, F.col(S.PREDICTED), vector_to_array("probability").alias("probability"))
