"""Candidate classifiers for the risk score and their training settings."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrate.models.encoding import Encoder, vector_length
from roadrate.models.folds import fit_without
from roadrate.models.forests import node_table
from roadrate.models.logistic import fit_logistic
from roadrate.models.pipelines import CLASS_PROBABILITIES, build_sql_model
from roadrate.operators.evaluation import OBJECTIVES, ErrorCosts


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 300
    depth: int = 12
    min_leaf_size: int = 10


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 400
    depth: int = 6
    learning_rate: float = 0.08
    row_share: float = 0.9
    feature_share: float = 0.9
    min_leaf_size: int = 10


@dataclass(frozen=True)
class ModelSettings:
    """Settings for candidate classifiers, training, calibration and threshold selection."""

    candidates: tuple[str, ...] = ("logistic", "forest", "boosted")
    max_features: int | None = 30
    folds: int = 5
    seed: int = 42
    calibration: str | None = "isotonic"
    objective: str = "f1"
    costs: ErrorCosts = ErrorCosts()
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self):
        if self.calibration not in ("isotonic", "sigmoid", None):
            raise ValueError(f"Unknown calibration method {self.calibration!r}.")
        if self.objective not in OBJECTIVES:
            raise ValueError(f"The objective must be one of {OBJECTIVES}.")
        if not self.candidates or not set(self.candidates) <= CLASSIFIERS.keys():
            raise ValueError(
                f"The candidates must be one or more of {list(CLASSIFIERS)}."
            )
        if self.folds < 2:
            raise ValueError("At least two folds are needed.")


class _ClassCounts(NamedTuple):
    """Total and positive example counts for a training set."""

    n_rows: int
    n_positive: int

    def label_weights(self) -> tuple[float, float]:
        """Return balanced class weights for labels 0 and 1, giving both classes the same total weight."""
        return (
            self.n_rows / 2 / (self.n_rows - self.n_positive),
            self.n_rows / 2 / self.n_positive,
        )

    def balancing_weight(self) -> Column:
        negative_weight, positive_weight = self.label_weights()
        return F.when(F.col("label") == 1, positive_weight).otherwise(negative_weight)

    def constant_model(self) -> PipelineModel | None:
        """Return a model that always predicts the only class present, or None if both are present."""
        return (
            build_sql_model("1D" if self.n_positive else "0D")
            if self.n_positive in (0, self.n_rows)
            else None
        )


def fit_classifier(
    kind: str, examples: DataFrame, settings: ModelSettings
) -> PipelineModel:
    """Fit one of `CLASSIFIERS`. If the training data has only one class, the model always predicts it."""
    classes = _ClassCounts(
        *examples.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    )
    return classes.constant_model() or PipelineModel(
        CLASSIFIERS[kind](examples, classes, settings)
    )


def fit_classifiers(
    kind: str,
    examples: DataFrame,
    held_out_folds: Sequence[tuple[int, ...]],
    settings: ModelSettings,
) -> dict[tuple, PipelineModel]:
    """For each set of held-out folds, fit a model on the remaining folds as `fit_classifier` would.

    Logistic regression models are trained together to share passes over the data.
    """
    if kind != "logistic":
        return fit_without(
            partial(fit_classifier, kind, settings=settings), examples, held_out_folds
        )
    counts = np.zeros((settings.folds, 2), int)
    for fold, *fold_counts in (
        examples.groupBy("fold")
        .agg(F.count("*"), F.count_if(F.col("label") == 1))
        .collect()
    ):
        counts[fold] = fold_counts
    models, fold_weights = {}, {}
    for folds in held_out_folds:
        train_mask = ~np.isin(range(settings.folds), folds)
        classes = _ClassCounts(*counts[train_mask].sum(axis=0))
        models[folds] = classes.constant_model()
        if models[folds] is None:
            fold_weights[folds] = np.outer(train_mask, classes.label_weights())
    fitted_stages = (
        fit_logistic(examples, np.array(list(fold_weights.values())))
        if fold_weights
        else []
    )
    return models | dict(zip(fold_weights, map(PipelineModel, fitted_stages)))


def fit_regressor(
    stages: list[Estimator | Transformer], examples: DataFrame, fallback: float | None
) -> PipelineModel:
    """Fit a regression pipeline. If the training data is empty, the model always predicts `fallback`."""
    if examples.isEmpty():
        return build_sql_model(
            "double(NULL)" if fallback is None else f"{float(fallback)!r}D"
        )
    return Pipeline(stages=stages).fit(examples)


def feature_importances(
    spark: SparkSession, model: PipelineModel, encoder: Encoder
) -> list[tuple[str, float]]:
    """Return feature names with their normalized split gain or absolute coefficient, highest first."""
    importances = np.zeros(len(encoder.features))
    if ensemble := next(
        (stage for stage in model.stages if hasattr(type(stage), "featureImportances")),
        None,
    ):
        gains = _split_gains(spark, ensemble)
        importances[list(gains)] = np.divide(list(gains.values()), sum(gains.values()))
    elif hasattr(type(model.stages[-1]), "coefficients"):
        importances = np.abs(model.stages[-1].coefficients.toArray())
    return sorted(
        zip(encoder.names, importances.tolist()), key=lambda pair: (-pair[1], pair[0])
    )


def _split_gains(spark: SparkSession, ensemble: Transformer) -> dict[int, float]:
    """Sum the impurity decrease per feature index, weighted by the total sample weight at each split.

    Spark's `featureImportances` normalizes every tree in a forest to the same total, however little it
    explains, so the gains are summed from the saved model's node table instead.
    """
    # Classification nodes store per-class weights; regression nodes store the total weight first.
    impurity_stats = F.col("impurityStats")
    is_classifier = isinstance(ensemble, RandomForestClassificationModel)
    node_weight = (
        impurity_stats[0] + impurity_stats[1] if is_classifier else impurity_stats[0]
    )
    with node_table(spark, ensemble) as nodes:
        splits = nodes.filter("leftChild >= 0")
        return dict(
            splits.groupBy("split.featureIndex")
            .agg(F.sum(F.col("gain") * node_weight))
            .collect()
        )


def _fit_logistic(
    examples: DataFrame, classes: _ClassCounts, settings: ModelSettings
) -> list[Transformer]:
    """Fit L2-regularized logistic regression with balanced class weights."""
    return fit_logistic(
        examples.withColumn("fold", F.lit(0)), np.array([[classes.label_weights()]])
    )[0]


def _fit_forest(
    examples: DataFrame, classes: _ClassCounts, settings: ModelSettings
) -> list[Transformer]:
    estimator = RandomForestClassifier(
        weightCol="weight",
        probabilityCol=CLASS_PROBABILITIES,
        numTrees=settings.forest.trees,
        maxDepth=settings.forest.depth,
        minInstancesPerNode=settings.forest.min_leaf_size,
        cacheNodeIds=True,
        seed=settings.seed,
    )
    return [estimator.fit(examples.withColumn("weight", classes.balancing_weight()))]


def _fit_boosted(
    examples: DataFrame, classes: _ClassCounts, settings: ModelSettings
) -> list[Transformer]:
    """Fit gradient-boosted trees with log loss. Each tree fits the residuals of the preceding trees."""
    boosting = settings.boosting
    estimator = GBTClassifier(
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        stepSize=boosting.learning_rate,
        subsamplingRate=boosting.row_share,
        featureSubsetStrategy=str(float(boosting.feature_share)),
        minInstancesPerNode=boosting.min_leaf_size,
        seed=settings.seed,
    )
    return [estimator.setProbabilityCol(CLASS_PROBABILITIES).fit(examples)]


def _fit_monotone(
    examples: DataFrame, classes: _ClassCounts, settings: ModelSettings
) -> list[Transformer]:
    """Fit logistic regression with non-negative coefficients, so increasing a feature never lowers the risk."""
    n_features = vector_length(examples)
    estimator = LogisticRegression(
        probabilityCol=CLASS_PROBABILITIES,
        regParam=1 / classes.n_rows,
        lowerBoundsOnCoefficients=Matrices.dense(1, n_features, [0.0] * n_features),
    )
    return [estimator.fit(examples)]


CLASSIFIERS = {
    "logistic": _fit_logistic,
    "forest": _fit_forest,
    "boosted": _fit_boosted,
    "monotone": _fit_monotone,
}
