"""Train, calibrate and compare risk classifiers."""

import itertools
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate.functions.numbers import flag
from roadrate.models.calibration import fit_calibration
from roadrate.models.encoding import Encoder, select_features
from roadrate.models.folds import predict_by_fold, with_stratified_folds
from roadrate.models.learners import ModelSettings, fit_classifiers
from roadrate.models.pipelines import estimate, prepare_examples
from roadrate.models.predictor import Predictor
from roadrate.operators.cleaning import CleaningFit
from roadrate.operators.evaluation import (
    DEFAULT_THRESHOLD,
    binary_metrics,
    rank_models,
    tune_thresholds,
)
from roadrate.operators.features import TEXT_FEATURES, FeatureSettings
from roadrate.operators.scores import with_score_bands
from roadrate.operators.targets import (
    BEHAVIOR_TARGET_INPUTS,
    Target,
    TargetSettings,
    select_target,
    get_training_rows,
)
from roadrate.session import run_concurrently, materialize


@dataclass(frozen=True)
class TrainingSet:
    """Labelled train/test drivers, the encoder fitted on the training split, and the fitted cleaning statistics."""

    target: Target
    encoder: Encoder
    cleaning: CleaningFit

    @classmethod
    def build(
        cls,
        drivers: DataFrame,
        feature_settings: FeatureSettings,
        settings: TargetSettings,
        cleaning: CleaningFit,
        has_behavior: bool,
    ) -> "TrainingSet":
        """Select the target and fit the encoder for drivers with features, claim history and a train/test split.

        Columns used to derive the label are excluded from the features to prevent target leakage.
        """
        target, encoder = run_concurrently(
            drivers.sparkSession,
            lambda: select_target(drivers, settings, has_behavior),
            lambda: Encoder.fit(
                get_training_rows(drivers),
                feature_settings.numeric_features(),
                TEXT_FEATURES,
            ),
        )
        excluded_cols = (
            BEHAVIOR_TARGET_INPUTS if target.source == "behavioral_synthetic" else ()
        )
        selected_features = tuple(
            feature
            for feature in encoder.features
            if feature.column not in excluded_cols
        )
        return cls(target, Encoder(selected_features), cleaning)

    @property
    def drivers(self) -> DataFrame:
        return self.target.drivers

    @property
    def train(self) -> DataFrame:
        return get_training_rows(self.drivers)

    def narrowed(self, max_features: int | None) -> "TrainingSet":
        return replace(
            self, encoder=select_features(self.train, self.encoder, max_features)
        )


@dataclass(frozen=True)
class RiskModel:
    """A calibrated classifier and its decision threshold for classifying a driver as high risk."""

    name: str
    predictor: Predictor
    threshold: float

    def score(self, drivers: DataFrame) -> DataFrame:
        """Add the probability, 0-100 score, category, tier and binary prediction to drivers with features."""
        scored = with_score_bands(self.predictor.predict(drivers, "risk_probability"))
        return scored.withColumn(
            "risk_prediction", flag(F.col("risk_probability") >= self.threshold)
        )


def prepare_cv_examples(
    train_df: DataFrame, encoder: Encoder, key: str, settings: ModelSettings
) -> DataFrame:
    pruned_df = train_df.drop(
        *[
            name
            for name in encoder.unused(train_df.columns)
            if name not in (key, "label")
        ]
    )
    return prepare_examples(
        with_stratified_folds(pruned_df, key, settings.folds, settings.seed),
        encoder,
        key,
        "fold",
    )


def fit_calibrated(
    model_type: str, examples: DataFrame, encoder: Encoder, settings: ModelSettings
) -> tuple[Predictor, DataFrame]:
    """Fit a classifier on all folds and calibrate it on out-of-fold predictions.

    Returns the predictor and the out-of-fold predictions, calibrated if calibration is enabled.
    """
    folds = range(settings.folds)
    models = fit_classifiers(model_type, examples, [(), *zip(folds)], settings)
    oof_predictions = materialize(
        predict_by_fold(examples, {fold: models[fold,] for fold in folds})
    )
    if settings.calibration is None:
        return Predictor(encoder, models[()]), oof_predictions
    calibrator = fit_calibration(oof_predictions, settings.calibration)
    return Predictor(encoder, models[()], calibrator), estimate(
        calibrator, oof_predictions, "p"
    )


def select_best_threshold(predictions: DataFrame, settings: ModelSettings) -> float:
    best_row = tune_thresholds(
        predictions, objectives=[settings.objective], costs=settings.costs
    ).first()
    return best_row["threshold"] if best_row else DEFAULT_THRESHOLD


def train_candidates(
    training_set: TrainingSet, settings: ModelSettings = ModelSettings()
) -> tuple[list[RiskModel], DataFrame]:
    """Train each candidate classifier and return the models with their combined test predictions.

    Fitting, calibration and threshold tuning use only the training split. Each candidate scores the
    test split as soon as it is ready, while slower candidates are still training.
    """
    spark = training_set.drivers.sparkSession
    encoder = training_set.narrowed(settings.max_features).encoder
    examples = prepare_cv_examples(training_set.train, encoder, "user_id", settings)

    def train_candidate(model_type: str) -> tuple[RiskModel, DataFrame]:
        predictor, oof_predictions = fit_calibrated(
            model_type, examples, encoder, settings
        )
        threshold, test_predictions = run_concurrently(
            spark,
            lambda: select_best_threshold(oof_predictions, settings),
            lambda: materialize(
                predictor.predict(training_set.drivers.filter("is_test"), "p").select(
                    "p", "label"
                )
            ),
        )
        metadata_cols = {"model_name": F.lit(model_type), "threshold": F.lit(threshold)}
        return RiskModel(
            model_type, predictor, threshold
        ), test_predictions.withColumns(metadata_cols)

    models, test_predictions = zip(
        *run_concurrently(
            spark,
            *[
                partial(train_candidate, model_type)
                for model_type in settings.candidates
            ]
        )
    )
    return list(models), reduce(DataFrame.union, test_predictions)


def compare_candidates(test_predictions: DataFrame) -> DataFrame:
    """Compute each model's test metrics at its own threshold and rank the models by ROC-AUC."""
    return rank_models(
        binary_metrics(
            test_predictions, ["model_name", "threshold"], F.col("threshold")
        )
    )


def select_best_candidate(models: list[RiskModel], comparison: DataFrame) -> RiskModel:
    """Return the model with the best test ROC-AUC, or the first model if ROC-AUC is undefined."""
    best_row = comparison.filter((F.col("place") == 1) & F.isnotnull("roc_auc")).first()
    return next(
        model
        for model in models
        if best_row is None or model.name == best_row["model_name"]
    )


def predict_nested_cv(
    model_type: str, examples: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Add out-of-fold predictions `p`, holding each fold out from both its classifier and its calibrator.

    Each outer fold's calibrator is fitted on predictions for the inner folds, made by models that exclude
    both the inner and the outer fold. Each pair of folds shares one such model, which halves the inner fits.
    """
    folds = range(settings.folds)
    fold_pairs = list(itertools.combinations(folds, 2)) if settings.calibration else []
    models = fit_classifiers(model_type, examples, [*zip(folds), *fold_pairs], settings)
    uncalibrated = predict_by_fold(examples, {fold: models[fold,] for fold in folds})
    if not fold_pairs:
        return uncalibrated

    def fit_fold_calibrator(outer: int):
        inner_models = {
            inner: models[min(outer, inner), max(outer, inner)]
            for inner in folds
            if inner != outer
        }
        return fit_calibration(
            predict_by_fold(examples, inner_models), settings.calibration
        )

    calibrators = run_concurrently(
        examples.sparkSession, *[partial(fit_fold_calibrator, fold) for fold in folds]
    )
    return predict_by_fold(materialize(uncalibrated), dict(zip(folds, calibrators)))
