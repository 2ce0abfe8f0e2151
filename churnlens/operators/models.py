"""Baseline classifiers on the encoded features, and scoring with them.

The logistic baseline minimises 0.5 * ||beta||^2 + sum(weight * log-loss)
with an unpenalised intercept. Spark ML's ``LogisticRegression`` minimises
(1 / sum(weight)) * sum(weight * log-loss) + regParam / 2 * ||beta||^2, so
the same optimum is reached with regParam = 1 / sum(weight) and no feature
standardisation inside the solver (the features arrive scaled). Newton's
method finds that optimum in few passes where the curvature of the features
fits on the driver; with more features, Spark ML's own solver finds it.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasProbabilityCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import col
from churnlens.operators import newton
from churnlens.operators.features import FittedFeatures, preprocessing_stages

DECISION_THRESHOLD = 0.5
INTERCEPT = "intercept"


def fit_logistic(
    encoded_train: DataFrame,
    weight_sum: float,
    features_col: str = "features_vec",
    label_col: str = "target",
    weight_col: str = "weight",
    max_iter: int = 2000,
    tol: float = 1e-12,
    optimum: tuple[np.ndarray, float] | None = None,
) -> LogisticRegressionModel:
    """The fitted model; ``optimum`` gives its coefficients and intercept where they are known."""
    lr = LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        weightCol=weight_col,
        regParam=1.0 / weight_sum,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    if optimum:
        # Bounds that meet leave the solver no other point, whatever the rows;
        # these two give every feature both values.
        coefficients, intercept = Matrices.dense(1, len(optimum[0]), optimum[0]), Vectors.dense([optimum[1]])
        lr.setLowerBoundsOnCoefficients(coefficients).setUpperBoundsOnCoefficients(coefficients)
        lr.setLowerBoundsOnIntercepts(intercept).setUpperBoundsOnIntercepts(intercept)
        ends = [(float(i), Vectors.dense([float(i)] * len(optimum[0])), 1.0) for i in range(2)]
        encoded_train = encoded_train.sparkSession.createDataFrame(ends, [label_col, features_col, weight_col])
    return lr.fit(encoded_train)


def logistic_optimum(
    encoded_train: DataFrame, fitted: FittedFeatures, label_col: str = "target", start: dict[str, float] | None = None
) -> tuple[np.ndarray, float] | None:
    """Coefficients and intercept at the optimum of the rows with their ``weight``.

    ``start`` holds coefficients of a similar model by term, to begin with.

    None if the features are too many for their curvature to fit on the
    driver, or if there is one class only and so no finite optimum.
    """
    # The intercept stands behind the numeric features, as a number that is always 1.
    # Columns with most categories come last, where the curvature has few cells.
    n, size = len(fitted.numeric), len(fitted.catalog()) + 1
    columns = sorted(fitted.categorical, key=lambda c: len(c[-1]))
    ends = np.cumsum([n + 1, *(len(categories) for *_, categories in columns)])
    full = int(ends[sum(len(categories) <= newton.FEW for *_, categories in columns)])
    if full * size > newton.MAX_CELLS or encoded_train.select(label_col).distinct().count() < 2:
        return None
    numbers = [col(f"__num_{c}") for c, *_ in fitted.numeric] + [F.lit(1.0)]
    places = [(col(f"__ix_{c}") + int(first)).cast("long") for (c, *_), first in zip(columns, ends)]
    sign = F.when(col(label_col) == 1, 1.0).otherwise(-1.0)
    rows = encoded_train.select(F.array(*numbers).alias("numbers"), F.array(*places).cast("array<bigint>").alias("places"), sign.alias("sign"), F.col("weight"))
    # Where each feature of the catalog stands among the sorted ones.
    first = {c: int(end) for (c, *_), end in zip(columns, ends)}
    order = np.array([*range(n), *(first[c] + i for c, *_, categories in fitted.categorical for i in range(len(categories)))], dtype=int)
    near = np.zeros(size)
    near[order] = [(start or {}).get(term, 0.0) for _, term, *_ in fitted.catalog()]
    near[n] = (start or {}).get(INTERCEPT, 0.0)
    last = int(ends[-2]) if full < size else size
    theta = newton.minimise(rows, size, n, near, full, last)
    return theta[order], float(theta[n])


def churn_pipeline(
    train: DataFrame,
    fitted: FittedFeatures,
    weight: Column,
    weight_sum: float,
    label_col: str = "target",
    start: dict[str, float] | None = None,
) -> PipelineModel:
    """Preprocessing plus the fitted logistic model, as one saveable pipeline."""
    stages = preprocessing_stages(train, fitted)
    prep = PipelineModel(stages=stages)
    encoded = prep.transform(train).withColumn("weight", weight)
    model = fit_logistic(encoded, weight_sum, label_col=label_col, optimum=logistic_optimum(encoded, fitted, label_col, start))
    return PipelineModel(stages=stages + [model])


def class1_score(probability_col: str = "probability") -> Column:
    return vector_to_array(F.col(probability_col), "float64")[1]


def score_rows(model: PipelineModel, rows: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """``rows`` with ``score`` (class-1 probability) and ``prediction`` (score > threshold)."""
    out = model.transform(rows)
    keep = [F.col(c) for c in rows.columns]
    scored = out.select(*keep, class1_score().alias("score"))
    return scored.withColumn("prediction", (F.col("score") > F.lit(threshold)).cast("int"))


def coefficients(model: PipelineModel, catalog: list[tuple[int, str, str, str | None]]) -> list[tuple]:
    """(position, term, coefficient) with the intercept at position 0."""
    lr: LogisticRegressionModel = model.stages[-1]
    coefs = lr.coefficients.toArray()
    rows = [(0, INTERCEPT, float(lr.intercept))]
    rows += [(pos, name, float(coefs[pos - 1])) for pos, name, _, _ in catalog]
    return rows


def majority_class(train: DataFrame, target: str = "target") -> int:
    """The most frequent training class (ties: 0)."""
    counts = {int(r[0]): int(r[1]) for r in train.groupBy(target).count().collect()}
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    return 1 if n1 > n0 else 0


def majority_scores(rows: DataFrame, majority: int, target: str = "target") -> DataFrame:
    """label, prediction and score of the majority-class baseline."""
    return rows.select(
        F.col(target).cast("int").alias("label"),
        F.lit(majority).cast("int").alias("prediction"),
        F.lit(float(majority)).alias("score"),
    )


class _ConstantParams(HasPredictionCol, HasProbabilityCol):
    """Columns that a constant classifier adds: ``prediction`` and ``probability``."""


class ConstantClassifierModel(Model, _ConstantParams, DefaultParamsReadable, DefaultParamsWritable):
    """Gives every row the same class, 0 or 1, with full probability.

    A pipeline stage like any fitted classifier: it saves and loads within a
    ``PipelineModel`` and needs no input columns.
    """

    constantClass = Param(Params._dummy(), "constantClass", "class given to every row", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, constantClass: int = 0):
        super().__init__()
        self._setDefault(predictionCol="prediction", probabilityCol="probability", constantClass=0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = float(self.getOrDefault(self.constantClass))
        return dataset.withColumns(
            {
                self.getProbabilityCol(): array_to_vector(F.array(F.lit(1.0 - value), F.lit(value))),
                self.getPredictionCol(): F.lit(value),
            }
        )


class MajorityClassifier(Estimator, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a constant classifier to the most frequent training class (ties: 0)."""

    @keyword_only
    def __init__(self, *, labelCol: str = "target"):
        super().__init__()
        self._setDefault(labelCol="target")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ConstantClassifierModel:
        return ConstantClassifierModel(constantClass=majority_class(dataset, self.getLabelCol()))


# --- rule used when the model cannot score -----------------------------------

# Base churn risk per contract type; a contract not listed (or missing) takes
# the default. Short commitments churn most.
RULE_CONTRACT_RISK = (("Month-to-Month", 0.6), ("One Year", 0.25), ("Two Year", 0.1))
RULE_DEFAULT_RISK = 0.4
# (tenure in months at most, factor): new customers are the most likely to
# leave; tenure past the last bound (or missing) takes the last factor.
RULE_TENURE_FACTOR = ((6, 1.0), (12, 0.85), (24, 0.65))
RULE_LONG_TENURE_FACTOR = 0.45


def rule_score(contract: Column, tenure: Column) -> Column:
    """Churn risk in [0, 1] from contract type and tenure alone."""
    base = F.lit(RULE_DEFAULT_RISK)
    for value, risk in reversed(RULE_CONTRACT_RISK):
        base = F.when(contract == value, F.lit(risk)).otherwise(base)
    factor = F.lit(RULE_LONG_TENURE_FACTOR)
    for bound, f in reversed(RULE_TENURE_FACTOR):
        factor = F.when(tenure <= bound, F.lit(f)).otherwise(factor)
    return (base * factor).cast("double")


def rule_scores(rows: DataFrame, contract: str = "contract", tenure: str = "tenureinmonths") -> DataFrame:
    """``rows`` with ``score`` from the rule and ``prediction`` (score > 0.5)."""
    scored = rows.withColumn("score", rule_score(F.col(contract), F.col(tenure)))
    return scored.withColumn("prediction", (F.col("score") > F.lit(DECISION_THRESHOLD)).cast("int"))


# --- multilayer-perceptron challenger ----------------------------------------

# Hidden layer sizes; the input size is the encoded feature count, the output
# two classes.
MLP_HIDDEN = (32, 16)
MLP_ITERATIONS_PER_ROUND = 10
MLP_MAX_ROUNDS = 30
MLP_PATIENCE = 3


def log_loss(scored: DataFrame, eps: float = 1e-15) -> float:
    """Mean binary log-loss of ``score`` against ``label`` (one aggregation)."""
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return float(scored.agg(F.avg(loss)).collect()[0][0])


def fit_mlp_early_stopping(
    encoded_train: DataFrame,
    encoded_valid: DataFrame,
    n_features: int,
    seed: int,
    features_col: str = "features_vec",
    label_col: str = "target",
    hidden: tuple[int, ...] = MLP_HIDDEN,
    step: int = MLP_ITERATIONS_PER_ROUND,
    max_rounds: int = MLP_MAX_ROUNDS,
    patience: int = MLP_PATIENCE,
):
    """Train in rounds of ``step`` solver iterations, each round starting from
    the previous weights, and keep the weights with the lowest validation
    log-loss; stop after ``patience`` rounds without improvement.

    Returns (model, history) with one (round, iterations, valid_log_loss) per
    round. Each round is a distributed fit; only the weight vector returns
    to the driver between rounds.
    """
    layers = [n_features, *hidden, 2]
    train = encoded_train.select(features_col, F.col(label_col).cast("double").alias("label"))
    valid = encoded_valid.select(features_col, F.col(label_col).cast("int").alias("label"))
    best, best_loss, weights, since, history = None, float("inf"), None, 0, []
    for r in range(1, max_rounds + 1):
        mlp = MultilayerPerceptronClassifier(
            featuresCol=features_col, labelCol="label", layers=layers, maxIter=step, seed=seed, solver="l-bfgs"
        )
        if weights is not None:
            mlp.setInitialWeights(weights)
        model = mlp.fit(train)
        weights = model.weights
        scored = model.transform(valid).select("label", class1_score().alias("score"))
        loss = log_loss(scored)
        history.append((r, r * step, loss))
        if loss < best_loss - 1e-9:
            best, best_loss, since = model, loss, 0
        else:
            since += 1
            if since >= patience:
                break
    return best, history
