"""Model jobs: train, tune, score, evaluate, persist and compare classifiers.

Training data is the balanced, split dataset of ``preparation.prepared_once``.
Tuned models are saved below the shared checkpoint folder under a digest of
their inputs and settings; scoring jobs load a saved model and train one only
when none exists for those inputs.
"""

from __future__ import annotations

from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schema as S
from stratus.operators import features as E
from stratus.operators import metrics as M
from stratus.operators import reports as R
from stratus.operators import training as T
from stratus.plans.preparation import DEFAULT_SEED, PreparedDataset, prepared_once
from stratus.session import completed_attempt, mark_complete, new_attempt, new_work_dir, stable_work_dir
from stratus.sources.tables import read_reports, read_stations

SCORED_COLUMNS = S.OBSERVATION_COLUMNS + [S.PREDICTED, "probability"]

# Feature modes compared for the forest: raw features, stddev-scaled, centred and scaled.
SCALING_MODES = {
    "raw": dict(features_col=S.FEATURES, with_std=True, with_mean=False),
    "std": dict(features_col=S.SCALED_FEATURES, with_std=True, with_mean=False),
    "std_mean": dict(features_col=S.SCALED_FEATURES, with_std=True, with_mean=True),
}


def parallel_fits(spark: SparkSession) -> int:
    """Grid points fitted at once: fits of small folds leave cores idle between their jobs,
    so twice the default parallelism (at most 16) keeps the cluster busy."""
    return max(1, min(16, 2 * spark.sparkContext.defaultParallelism))


def _single(spark: SparkSession, base_dir: str, method: str, seed: int) -> DataFrame:
    data = prepared_once(spark, base_dir, seed)
    # The network needs centred inputs; the other methods use the default encoder.
    encoder = E.fit_encoder(data.training, with_mean=(method == T.MLP))
    model = T.fit_single(encoder, data.training, method, seed)
    return T.score(model, data.testing).select(*SCORED_COLUMNS)


def random_forest(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A 20-tree, depth-5 forest trained on the training rows; every testing row scored."""
    return _single(spark, base_dir, T.RANDOM_FOREST, seed)


def softmax_regression(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Multinomial logistic regression trained on the training rows; every testing row scored."""
    return _single(spark, base_dir, T.SOFTMAX, seed)


def mlp(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A feed-forward network on scaled features; every testing row scored."""
    return _single(spark, base_dir, T.MLP, seed)


def tuned(spark: SparkSession, data: PreparedDataset, method: str = T.RANDOM_FOREST,
          seed: int = DEFAULT_SEED, k: int = 5, features_col: str | None = None,
          with_std: bool = True, with_mean: bool = False,
          collect_sub_models: bool = False) -> T.TunedModel:
    """Fit the encoder on all training rows and cross-validate the method's grid."""
    T.check_method(method)
    encoder = E.fit_encoder(data.training, with_std=with_std, with_mean=with_mean)
    return T.tune(encoder, data.training, method, k, seed, features_col, parallel_fits(spark),
                  collect_sub_models)


def _model_dir(spark: SparkSession, data: PreparedDataset, method: str, seed: int, mode: str) -> str:
    tag = "-".join(data.out_dir.rstrip("/").rsplit("/", 2)[-2:])
    return stable_work_dir(spark, f"models/{tag}/{method}-{mode}-{seed}")


def saved_tuned(spark: SparkSession, base_dir: str, method: str = T.RANDOM_FOREST,
                seed: int = DEFAULT_SEED, mode: str = "raw") -> tuple[T.TunedModel, str]:
    """The tuned model for these inputs, loaded when saved before, else tuned and saved."""
    data = prepared_once(spark, base_dir, seed)
    folder = _model_dir(spark, data, method, seed, mode)
    settings = SCALING_MODES[mode] if method != T.MLP else SCALING_MODES["std_mean"]
    path = completed_attempt(spark, folder)
    if path is not None:
        model = CrossValidatorModel.load(f"{path}/model")
        encoder = model.bestModel.stages[0]
        clf = model.bestModel.stages[1]
        labels = E.class_labels(encoder)
        grid = T.param_grid(method, T.make_classifier(method, clf.numFeatures, len(labels),
                                                      settings["features_col"], seed),
                            clf.numFeatures, len(labels))
        return T.TunedModel(method, model, [p for p, _ in grid], labels), path
    result = tuned(spark, data, method, seed, features_col=settings["features_col"],
                   with_std=settings["with_std"], with_mean=settings["with_mean"])
    name, path = new_attempt(folder)
    result.model.write().overwrite().save(f"{path}/model")
    mark_complete(spark, folder, name)
    return result, path


def load_tuned(spark: SparkSession, base_dir: str, method: str = T.RANDOM_FOREST,
               seed: int = DEFAULT_SEED) -> CrossValidatorModel:
    """The saved tuned unit for these inputs, read from its folder (tuned and saved first if missing)."""
    _, path = saved_tuned(spark, base_dir, method, seed)
    return CrossValidatorModel.load(f"{path}/model")


def grid_search_cv(spark: SparkSession, base_dir: str, method: str = T.RANDOM_FOREST,
                   seed: int = DEFAULT_SEED, k: int = 5) -> DataFrame:
    """Mean k-fold accuracy per grid point, the best one flagged (and refitted on all training rows)."""
    result = (saved_tuned(spark, base_dir, method, seed)[0] if k == 5
              else tuned(spark, prepared_once(spark, base_dir, seed), method, seed, k))
    return spark.createDataFrame(result.grid_rows(),
                                 "method string, params string, mean_accuracy double, best boolean")


def cv_fold_models(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, k: int = 5,
                   save_dir: str | None = None) -> DataFrame:
    """Every fold model of the forest grid search with its training and held-out sizes and accuracy."""
    data = prepared_once(spark, base_dir, seed)
    result = tuned(spark, data, T.RANDOM_FOREST, seed, k, collect_sub_models=True)
    if save_dir:
        result.model.write().option("persistSubModels", "true").overwrite().save(save_dir)
    from stratus.operators.sampling import assign_folds
    # Fold models are the classifiers alone: score them on encoded rows.
    encoder = result.model.bestModel.stages[0]
    folded = encoder.transform(assign_folds(data.training, k, seed, T.FOLD)).cache()
    sizes = {r[T.FOLD]: r["n"] for r in folded.groupBy(T.FOLD).count().withColumnRenamed("count", "n").collect()}
    total = sum(sizes.values())
    evaluator = T.accuracy_evaluator()
    rows = []
    for fold, models in enumerate(result.model.subModels):
        held_out = folded.where(F.col(T.FOLD) == fold)
        for params, model in zip(result.params, models):
            acc = evaluator.evaluate(model.transform(held_out))
            rows.append((params, fold, total - sizes.get(fold, 0), sizes.get(fold, 0), float(acc)))
    folded.unpersist()
    return spark.createDataFrame(
        rows, "params string, fold int, rows_trained bigint, rows_scored bigint, accuracy double")


def tuned_classifier(spark: SparkSession, base_dir: str, method: str = T.RANDOM_FOREST,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Testing rows scored by the tuned encoder + classifier + decoder unit (saved for reuse)."""
    data = prepared_once(spark, base_dir, seed)
    result, _ = saved_tuned(spark, base_dir, method, seed)
    return T.score(result.model.bestModel, data.testing).select(*SCORED_COLUMNS)


def evaluate(scored: DataFrame) -> DataFrame:
    """Accuracy and macro precision, recall and F1 of scored rows (actual class vs prediction)."""
    pairs = M.pair_counts(scored, S.WEATHER_CONDITION, S.PREDICTED)
    return M.prediction_metrics(pairs)


def train_and_evaluate(spark: SparkSession, base_dir: str, method: str = T.RANDOM_FOREST,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Tune ``method`` by 5-fold CV on the training rows, score the testing rows, report four metrics."""
    T.check_method(method)
    data = prepared_once(spark, base_dir, seed)
    result, _ = saved_tuned(spark, base_dir, method, seed)
    scored = T.score(result.model.bestModel, data.testing)
    # One pass over the scored rows: (actual, predicted) counts, at most K x K rows.
    pairs = M.pair_counts(scored, S.WEATHER_CONDITION, S.PREDICTED).cache()
    row = M.prediction_metrics(pairs).first()
    rows_scored = pairs.agg(F.sum("n")).first()[0] or 0
    pairs.unpersist()
    return spark.createDataFrame(
        [(method, row["accuracy"], row["macro_precision"], row["macro_recall"], row["macro_f1"],
          int(rows_scored))],
        "method string, accuracy double, macro_precision double, macro_recall double, "
        "macro_f1 double, rows_scored bigint")


def model_comparison(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """train_and_evaluate for every method on the same split."""
    out = None
    for method in T.METHODS:
        row = train_and_evaluate(spark, base_dir, method, seed)
        out = row if out is None else out.unionByName(row)
    return out


def scaling_mode_comparison(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The forest tuned on raw, stddev-scaled and centred-scaled features: CV and hold-out accuracy."""
    data = prepared_once(spark, base_dir, seed)
    rows = []
    for mode in SCALING_MODES:
        result, _ = saved_tuned(spark, base_dir, T.RANDOM_FOREST, seed, mode)
        scored = T.score(result.model.bestModel, data.testing)
        acc = evaluate(scored).first()["accuracy"]
        best = result.best_index
        rows.append((mode, result.params[best], float(result.model.avgMetrics[best]), float(acc)))
    return spark.createDataFrame(
        rows, "mode string, best_params string, best_cv_accuracy double, test_accuracy double")


def scorable_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean reports with all five measures and station coordinates, ready for scoring."""
    return R.scorable(R.clean_reports(read_reports(spark, base_dir)), read_stations(spark, base_dir))


def scored_reports(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Clean station reports, all their columns, with the class that the saved tuned forest predicts."""
    model = load_tuned(spark, base_dir, T.RANDOM_FOREST, seed)
    return T.score(model.bestModel, scorable_reports(spark, base_dir))


def batch_score(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Clean station reports scored by the saved tuned forest (no target needed)."""
    return scored_reports(spark, base_dir, seed).select("report_id", "station", "observed_at", S.PREDICTED, "probability")


def model_save_load(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Save the tuned forest (overwriting), load it back, and compare predictions report by report."""
    result, _ = saved_tuned(spark, base_dir, T.RANDOM_FOREST, seed)
    path = new_work_dir(spark, "saved_model") + "/model"
    result.model.write().overwrite().save(path)
    reloaded = CrossValidatorModel.load(path)
    reports = scorable_reports(spark, base_dir)
    before = T.score(result.model.bestModel, reports).select(
        "report_id", F.col(S.PREDICTED).alias("predicted_before"), F.col("probability").alias("_pb"))
    after = T.score(reloaded.bestModel, reports).select(
        "report_id", F.col(S.PREDICTED).alias("predicted_after"), F.col("probability").alias("_pa"))
    joined = before.join(after, "report_id")
    same = (F.col("predicted_before") == F.col("predicted_after")) & (F.col("_pb") == F.col("_pa"))
    return joined.select("report_id", "predicted_before", "predicted_after", same.alias("same"))
