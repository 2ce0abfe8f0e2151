"""Training both baselines as complete saved models, with a lasting record of every run.

A saved model holds its preprocessing, so it takes raw feature columns. The
figures recorded are those of the model read back from storage, which is the
one that later jobs score with.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import col
from churnlens.operators import evaluation, models
from churnlens.operators.features import FittedFeatures, fit_features, preprocessing_stages
from churnlens.operators.profile import feature_columns
from churnlens.operators.split import weight_column
from churnlens.plans.modeling import MODEL_NAMES, load_model, save_model, split_table, store, write_run_artifacts
from churnlens.session import checkpoint_root, run_folder
from churnlens.sources import files
from churnlens.spec import DEFAULT_SPEC, DatasetSpec

RUN_COLUMNS = (
    "run_name string, model_name string, random_seed int, test_size double, n_rows bigint, n_features int, "
    "dataset_version string, accuracy double, precision double, recall double, f1 double, roc_auc double"
)


def recorded_runs_table(spark: SparkSession) -> str:
    """Where every recorded run appends its row.

    It lies directly in the configured folder, which later sessions share.
    """
    return spark.conf.get("spark.checkpoint.dir", checkpoint_root(spark)).rstrip("/") + "/recorded_baseline_runs"


def fit_baseline(train: DataFrame, fitted: FittedFeatures, name: str, spec: DatasetSpec = DEFAULT_SPEC) -> PipelineModel:
    """The named baseline fitted on the training rows, preprocessing included."""
    if name == "dummy_classifier":
        majority = models.MajorityClassifier(labelCol=spec.target).fit(train)
        return PipelineModel(stages=[*preprocessing_stages(train, fitted), majority])
    if name == "logistic_regression":
        return models.churn_pipeline(train, fitted, weight_column(train, spec.target), float(train.count()), spec.target)
    raise ValueError(f"unknown model {name!r}; choose from {MODEL_NAMES}")


def model_parameters(model: PipelineModel) -> dict[str, str]:
    """The classifier's settings by name, as text."""
    classifier = model.stages[-1]
    values = {param.name: classifier.getOrDefault(param) for param in classifier.params if classifier.isDefined(param)}
    return {"class": type(classifier).__name__} | {name: str(value) for name, value in sorted(values.items())}


def record_baselines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs_path: str | None = None,
    test_size: float = DEFAULT_SPEC.test_size,
    seed: int = DEFAULT_SPEC.seed,
    spec: DatasetSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train, save, reload and evaluate both baselines; append and return their two rows.

    Each run has a folder of its own under ``out_dir``: the saved model with
    five example rows, the dataset manifest, feature names and confusion
    matrix. The runs table also keeps that folder's path and the model's
    parameters. Rows of earlier runs are never touched.
    """
    out_dir = out_dir or run_folder(spark, "recorded_baseline_runs")
    runs_path = runs_path or recorded_runs_table(spark)
    table = split_table(spark, data_dir, test_size, seed, spec)
    train, test = (table.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    fitted = fit_features(train, spec)
    version = files.dataset_version(spark, data_dir, spec).first()["dataset_version"]
    n_rows, n_features = table.count(), sum(map(len, feature_columns(train, spec)))
    rows = []
    for name in MODEL_NAMES:
        folder = f"{out_dir}/{name}"
        save_model(fit_baseline(train, fitted, name, spec), train, folder, spec)
        model = load_model(folder)
        scored = models.score_rows(model, test).select(col(spec.key), col(spec.target).cast("int").alias("label"), "score", "prediction")
        scores = store(scored, folder + "/test_scores")
        write_run_artifacts(spark, data_dir, fitted, scores, folder, spec)
        m = evaluation.classification_metrics(scores).first()
        settings = (f"baseline-{name}", name, seed, test_size, n_rows, n_features, version)
        rows.append((*settings, m.accuracy, m.precision, m.recall, m.f1, m.roc_auc, model_parameters(model), folder))
    # One file with both rows, so that a run is recorded whole or not at all.
    recorded = spark.createDataFrame(rows, RUN_COLUMNS + ", parameters map<string,string>, run_folder string").coalesce(1)
    recorded = recorded.withColumn("recorded_at", F.current_timestamp())
    recorded.write.mode("append").parquet(runs_path)
    return recorded.drop("parameters", "run_folder", "recorded_at")


def recorded_baseline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_baselines(spark, data_dir)
