"""Jobs that split, preprocess, train, evaluate and score churn models.

Every job starts from the customer table with its seeded stratified split,
written once under the run's folder so that the fitting passes (medians,
moments, category counts, solver iterations) read a stored table instead of
recomputing the joins and the ranking.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import as_double, col
from churnlens.operators import evaluation, models, split
from churnlens.operators.features import (
    FittedFeatures,
    category_dictionary,
    category_positions,
    exact_medians,
    fit_features,
    fit_numeric,
    indicators,
    preprocessing_stages,
    scaled_numeric,
    training_modes,
)
from churnlens.operators.profile import feature_columns, mode_of_counts
from churnlens.plans.customer import customer_table
from churnlens.session import checkpoint_root, run_folder
from churnlens.sources import files
from churnlens.spec import DEFAULT_SPEC, DatasetSpec


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def split_table(
    spark: SparkSession,
    data_dir: str,
    test_size: float | None = None,
    seed: int | None = None,
    spec: DatasetSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The customer table with ``split`` ('train' / 'test'), stored."""
    return split.stratified_split(customer_table(spark, data_dir, spec), spec, test_size, seed)


def _train(table: DataFrame) -> DataFrame:
    """Training rows, without the split label (it is not a feature)."""
    return table.where(F.col("split") == "train").drop("split")


def _test(table: DataFrame) -> DataFrame:
    return table.where(F.col("split") == "test").drop("split")


@dataclass
class TrainedBaseline:
    table: DataFrame
    fitted: FittedFeatures
    model: PipelineModel
    test_scores: DataFrame  # label, prediction, score and the key


def train_logistic(
    table: DataFrame, spec: DatasetSpec = DEFAULT_SPEC, train: DataFrame | None = None, start: dict[str, float] | None = None
):
    """Fit preprocessing and the weighted logistic model on the training rows.

    ``start`` holds coefficients of a similar model by term, to begin with.
    """
    train = _train(table) if train is None else train
    fitted = fit_features(train, spec)
    weight = split.weight_column(train, spec.target)
    weight_sum = float(train.count())  # balanced weights sum to the training row count
    model = models.churn_pipeline(train, fitted, weight, weight_sum, spec.target, start)
    return fitted, model


def _scored(model: PipelineModel, rows: DataFrame, spec: DatasetSpec = DEFAULT_SPEC, *more: str) -> DataFrame:
    out = models.score_rows(model, rows)
    return out.select(col(spec.key), col(spec.target).cast("int").alias("label"), "score", "prediction", *more)


def baseline(spark: SparkSession, data_dir: str, test_size=None, seed=None, spec=DEFAULT_SPEC) -> TrainedBaseline:
    table = split_table(spark, data_dir, test_size, seed, spec)
    fitted, model = train_logistic(table, spec)
    return TrainedBaseline(table, fitted, model, _scored(model, _test(table), spec))


# --- queries over the split and the fitted preprocessing -------------------


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.stratified_split(customer_table(spark, data_dir).select("customerid", "target"))


def stratified_cv_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return split.stratified_folds(customer_table(spark, data_dir).select("customerid", "target"), k=k)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.balanced_weights(_train(split_table(spark, data_dir)))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(split_table(spark, data_dir))
    rows = list(exact_medians(train, feature_columns(train)[0]).items())
    return spark.createDataFrame(rows, "column_name string, median double")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = [(c, mean, std, scale) for c, _, mean, std, scale in fit_numeric(_train(split_table(spark, data_dir)))]
    return spark.createDataFrame(rows, "column_name string, mean double, std_pop double, scale double")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(split_table(spark, data_dir))
    _, categorical = feature_columns(train)
    return training_modes(train, categorical)


CATALOG = "position int, feature_name string, source_column string, category string"


def catalog_frame(spark: SparkSession, fitted: FittedFeatures) -> DataFrame:
    return spark.createDataFrame(fitted.catalog(), CATALOG)


def dictionary_catalog(numeric: list[str], dictionary: DataFrame) -> DataFrame:
    """The ordered names of all encoded features: numeric ones, then the dictionary's categories."""
    spark = dictionary.sparkSession
    first = spark.createDataFrame([(i, f"numeric__{c}", c, None) for i, c in enumerate(numeric, 1)], CATALOG)
    category = F.concat(F.lit("categorical__"), "column_name", F.lit("_"), "value")
    return first.union(dictionary.select((F.col("position") + len(numeric)).cast("int"), category, "column_name", "value"))


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _train(split_table(spark, data_dir))
    numeric, categorical = feature_columns(train)
    types = dict((f.name, f.dataType) for f in train.schema.fields)
    held = train.agg(*(F.count(as_double(c, types[c])).alias(c) for c in numeric)).first().asDict() if numeric else {}
    return dictionary_catalog([c for c in numeric if held[c]], category_dictionary(train, categorical))


def feature_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encoded features of every customer-table row with its split, written
    as a table, with the feature catalog written beside it as JSON.

    Categories are encoded by joins with a dictionary table, which is written
    too, so a column may have any number of them.
    """
    folder = out_dir or run_folder(spark, "feature_table")
    # Row numbers are written, so that every later read sees the same ones.
    table = store(split_table(spark, data_dir).withColumn("__row", F.monotonically_increasing_id()), folder + "/rows")
    train = _train(table).drop("__row")
    numeric, (_, categorical) = fit_numeric(train), feature_columns(train)
    dictionary = store(category_dictionary(train, categorical), folder + "/dictionary")
    dictionary_catalog([c for c, *_ in numeric], dictionary).orderBy("position").write.mode("overwrite").json(folder + "/feature_catalog")
    modes = {r["column_name"]: r["mode"] for r in mode_of_counts(dictionary).collect()}
    positions = category_positions(table, "__row", dictionary, modes, train.count())
    features = F.concat(scaled_numeric(numeric), indicators(F.coalesce("positions", F.array().cast("array<bigint>")), dictionary.count()))
    encoded = table.join(positions, "__row", "left").select("customerid", "split", F.col("target").cast("int").alias("target"), features.alias("features"))
    return store(encoded, folder + "/features")


# --- models ---------------------------------------------------------------


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    table = split_table(spark, data_dir)
    fitted, model = train_logistic(table)
    rows = models.coefficients(model, fitted.catalog())
    return spark.createDataFrame(rows, "position int, term string, coefficient double")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    table = split_table(spark, data_dir)
    majority = models.majority_class(_train(table))
    metrics = evaluation.classification_metrics(models.majority_scores(_test(table), majority))
    return metrics.select(
        F.lit(majority).cast("int").alias("majority_class"),
        F.col("n").alias("n_test"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
    )


MODEL_NAMES = ("dummy_classifier", "logistic_regression")


def compare_baselines(
    spark: SparkSession, data_dir: str, model: str = "all", test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Test metrics of the majority-class and logistic baselines on one split.

    Each model's result row is also appended to the runs table.
    """
    names = MODEL_NAMES if model == "all" else (model,)
    unknown = set(names) - set(MODEL_NAMES)
    if unknown:
        raise ValueError(f"unknown model {sorted(unknown)}; choose from {MODEL_NAMES} or 'all'")
    table = split_table(spark, data_dir, test_size, seed)
    out_dir = run_folder(spark, "compare_baselines")
    parts = []
    for name in names:
        if name == "dummy_classifier":
            scored = models.majority_scores(_test(table), models.majority_class(_train(table)))
        else:
            _, fitted_model = train_logistic(table)
            scored = _scored(fitted_model, _test(table))
        run = record_run(spark, data_dir, name, store(scored, f"{out_dir}/scores-{name}"), table, out_dir, test_size, seed)
        parts.append(run.select("model_name", "accuracy", "precision", "recall", "f1", "roc_auc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and records the logistic baseline; its test confusion matrix, as written beside the result row."""
    out_dir = run_folder(spark, "baseline_confusion_matrix")
    baseline_training_run(spark, data_dir, out_dir)
    return spark.read.parquet(out_dir + "/confusion_matrix_table")


# Folds whose models are fitted at the same time; most steps are too small to keep a cluster busy alone.
FOLDS_AT_ONCE = 2


def score_folds(folds: DataFrame, k: int, use: Callable[[int, DataFrame], object], spec: DatasetSpec = DEFAULT_SPEC, *more: str) -> list:
    """What ``use`` makes of each fold's number and rows, scored by a model fitted on the other folds, preprocessing included.

    ``more`` names table columns to keep beside key, label, score and
    prediction. Models of different folds are much alike, so the first one
    gives the others their start.
    """

    def one(fold: int, start: dict[str, float] | None = None) -> tuple[object, dict[str, float]]:
        train, held = folds.where(F.col("fold") != fold).drop("fold"), folds.where(F.col("fold") == fold).drop("fold")
        fitted, model = train_logistic(folds, spec, train, start)
        found = {term: value for _, term, value in models.coefficients(model, fitted.catalog())}
        return use(fold, _scored(model, held, spec, *more)), found

    first, start = one(1)
    other = inheritable_thread_target(folds.sparkSession)(lambda fold: one(fold, start)[0])
    with ThreadPool(FOLDS_AT_ONCE) as pool:
        return [first, *pool.map(other, range(2, k + 1), chunksize=1)]


def cross_validated_logistic(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per fold: refit everything on the other folds, score the fold."""
    folder = run_folder(spark, "cv_folds")
    folds = store(split.stratified_folds(customer_table(spark, data_dir), k=k), folder + "/folds")

    def judged(fold: int, scored: DataFrame) -> tuple:
        scored = store(scored, f"{folder}/scores-{fold}")
        m = evaluation.classification_metrics(scored).collect()[0]
        ap = evaluation.pr_auc(scored).collect()[0].pr_auc
        return fold, m.n, m.accuracy, m.precision, m.recall, m.f1, m.roc_auc, ap

    schema = (
        "fold int, n_rows bigint, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double, pr_auc double"
    )
    return spark.createDataFrame(score_folds(folds, k, judged), schema)


# --- tracked training run, saved model and scoring -------------------------

PREPROCESSOR = "median_numeric_most_frequent_categorical_onehot"
N_EXAMPLE_ROWS = 5


def save_model(model: PipelineModel, train: DataFrame, path: str, spec: DatasetSpec = DEFAULT_SPEC) -> None:
    """Save the fitted pipeline under ``path/model`` and, under
    ``path/input_example``, the five training rows with the smallest key
    restricted to the raw feature columns."""
    model.write().overwrite().save(path + "/model")
    numeric, categorical = feature_columns(train, spec)
    raw = [c for c in train.columns if c in set(numeric) | set(categorical)]
    example = train.orderBy(col(spec.key)).limit(N_EXAMPLE_ROWS).select(*(col(c) for c in raw))
    example.coalesce(1).write.mode("overwrite").parquet(path + "/input_example")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path + "/model")


def write_run_artifacts(
    spark: SparkSession,
    data_dir: str,
    fitted: FittedFeatures,
    scores: DataFrame,
    out_dir: str,
    spec: DatasetSpec = DEFAULT_SPEC,
) -> None:
    """Write what explains a run beside its result: the dataset manifest, the
    ordered feature names and the test confusion matrix."""
    files.write_manifest(files.manifest(spark, data_dir, spec), out_dir + "/manifest")
    catalog_frame(spark, fitted).coalesce(1).write.mode("overwrite").json(out_dir + "/feature_names")
    matrix = store(evaluation.confusion_matrix(scores), out_dir + "/confusion_matrix_table")
    matrix.coalesce(1).write.mode("overwrite").json(out_dir + "/confusion_matrix")


def runs_table(spark: SparkSession) -> str:
    """Where every training run appends its result row.

    It lies directly in the configured folder, which later sessions share.
    """
    return spark.conf.get("spark.checkpoint.dir", checkpoint_root(spark)).rstrip("/") + "/baseline_runs"


def record_run(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    scores: DataFrame,
    table: DataFrame,
    out_dir: str,
    test_size: float = DEFAULT_SPEC.test_size,
    seed: int = DEFAULT_SPEC.seed,
    spec: DatasetSpec = DEFAULT_SPEC,
) -> DataFrame:
    """One result row for a trained model: settings, data version and test metrics.

    The row is written under ``out_dir`` and appended to the runs table.
    """
    info = files.manifest(spark, data_dir, spec).select(
        "dataset_name", "dataset_version", F.array_join(F.transform("files", lambda f: f["name"]), ",").alias("names")
    ).collect()[0]
    numeric, categorical = feature_columns(table.drop("split"), spec)
    row = evaluation.classification_metrics(scores).select(
        F.lit(model_name).alias("model_name"),
        F.lit(seed).cast("int").alias("random_seed"),
        F.lit(test_size).cast("double").alias("test_size"),
        F.lit(spec.target).alias("target_column"),
        F.lit(table.count()).cast("bigint").alias("n_rows"),
        F.lit(len(numeric) + len(categorical)).cast("int").alias("n_features"),
        F.lit(",".join(spec.leakage_columns)).alias("leakage_columns_removed"),
        F.lit(PREPROCESSOR).alias("preprocessor"),
        F.lit(info.dataset_name).alias("dataset_name"),
        F.lit(info.dataset_version).alias("dataset_version"),
        F.lit(info.names).alias("source_files"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
    )
    row = store(row, f"{out_dir}/result-{model_name}")
    row.write.mode("append").parquet(runs_table(spark))
    return row


def baseline_training_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and evaluate the weighted logistic baseline and record the run.

    Writes, under ``out_dir``: the dataset manifest (JSON), the ordered
    feature names (JSON), the test confusion matrix (JSON), the saved model
    with its five example rows; then appends the result row to the runs
    table and returns it.
    """
    out_dir = out_dir or run_folder(spark, "baseline_training_run")
    spec = DEFAULT_SPEC
    table = split_table(spark, data_dir)
    train = _train(table)
    fitted, model = train_logistic(table, spec)

    scores = store(_scored(model, _test(table), spec), out_dir + "/test_scores")
    write_run_artifacts(spark, data_dir, fitted, scores, out_dir, spec)
    save_model(model, train, out_dir, spec)

    return record_run(spark, data_dir, "logistic_regression", scores, table, out_dir, spec=spec)


def daily_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    out_table: str | None = None,
    score_date: date | None = None,
) -> DataFrame:
    """Score every customer-table row with the saved baseline and write the
    day's scores into a table partitioned by ``score_date``; a rerun for the
    same day replaces that day's partition only.

    Without ``model_dir`` a training run is made first. Scoring is one map
    over the table: the model's state ships to every task with the plan.
    """
    if model_dir is None:
        model_dir = run_folder(spark, "baseline_training_run")
        baseline_training_run(spark, data_dir, model_dir)
    out_table = out_table or run_folder(spark, "daily_scores")
    score_date = score_date or datetime.now(timezone.utc).date()
    model = load_model(model_dir)
    scored = models.score_rows(model, customer_table(spark, data_dir).select(col(DEFAULT_SPEC.key), *_feature_cols(spark, data_dir)))
    day = scored.select(col(DEFAULT_SPEC.key), "score", "prediction", F.lit(score_date).alias("score_date"))
    (
        day.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("score_date")
        .parquet(out_table)
    )
    written = spark.read.parquet(out_table).where(F.col("score_date") == F.lit(score_date))
    return written.select(col(DEFAULT_SPEC.key), "score", F.col("prediction").cast("int").alias("prediction"))


def _feature_cols(spark: SparkSession, data_dir: str) -> list:
    numeric, categorical = feature_columns(customer_table(spark, data_dir))
    return [col(c) for c in numeric + categorical]


def model_save_reload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the test rows with the fitted model and with its copy reloaded
    from storage; both scores side by side."""
    out_dir = out_dir or run_folder(spark, "model_save_reload")
    table = split_table(spark, data_dir)
    train, test = _train(table), _test(table)
    _, model = train_logistic(table)
    save_model(model, train, out_dir)
    reloaded = load_model(out_dir)
    first = models.score_rows(model, test).select(*(col(c) for c in test.columns), F.col("score").alias("score_saved"))
    both = models.score_rows(reloaded, first)
    return both.select(col(DEFAULT_SPEC.key), "score_saved", F.col("score").alias("score_reloaded"))


# --- challenger and champion ----------------------------------------------

VALIDATION_SIZE = 0.1


def train_mlp(table: DataFrame, spec: DatasetSpec = DEFAULT_SPEC):
    """Fit preprocessing on the training rows, set aside a stratified
    validation part of them for early stopping, and train the MLP."""
    train = _train(table)
    fitted = fit_features(train, spec)
    parts = split.stratified_split(train, spec, VALIDATION_SIZE, spec.seed + 1, split_col="__part")
    prep = PipelineModel(stages=preprocessing_stages(train, fitted))
    encoded = prep.transform(parts)
    fit_rows = encoded.where(F.col("__part") == "train")
    valid_rows = encoded.where(F.col("__part") == "test")
    mlp, history = models.fit_mlp_early_stopping(fit_rows, valid_rows, len(fitted.catalog()), spec.seed)
    return PipelineModel(stages=prep.stages + [mlp]), history


def mlp_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the MLP challenger, with its early-stopping record."""
    table = split_table(spark, data_dir)
    model, history = train_mlp(table)
    scored = _scored(model, _test(table))
    best = min(history, key=lambda h: h[2])
    m = evaluation.classification_metrics(scored)
    ap = evaluation.pr_auc(scored).select("pr_auc")
    return m.crossJoin(ap).select(
        F.lit("mlp").alias("model_name"),
        F.lit(len(history)).cast("int").alias("rounds_run"),
        F.lit(best[1]).cast("int").alias("best_iterations"),
        F.lit(best[2]).alias("best_valid_log_loss"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "pr_auc",
    )


def champion_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority class, logistic baseline and MLP challenger on one test split,
    ranked by PR-AUC then F1; the first is the champion."""
    table = split_table(spark, data_dir)
    test = _test(table)
    candidates = {
        "dummy_classifier": models.majority_scores(test, models.majority_class(_train(table))),
        "logistic_regression": _scored(train_logistic(table)[1], test),
        "mlp": _scored(train_mlp(table)[0], test),
    }
    rows = []
    for name, scored in candidates.items():
        m = evaluation.classification_metrics(scored).collect()[0]
        ap = evaluation.pr_auc(scored).collect()[0].pr_auc
        rows.append((name, ap, m.f1, m.roc_auc, m.accuracy, m.precision, m.recall))
    ranked = sorted(rows, key=lambda r: (-(r[1] if r[1] is not None else -1.0), -r[2], r[0]))
    out = [(i + 1, *r, i == 0) for i, r in enumerate(ranked)]
    schema = (
        "rank int, model_name string, pr_auc double, f1 double, roc_auc double, accuracy double, "
        "precision double, recall double, is_champion boolean"
    )
    return spark.createDataFrame(out, schema)
