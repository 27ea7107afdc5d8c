"""Queries that fit a risk model and return its results. Jobs that also save a model are in `roadrate.jobs`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrate.models import risk
from roadrate.models.encoding import Encoder
from roadrate.models.learners import ModelSettings, feature_importances, fit_classifier
from roadrate.models.pipelines import prepare_examples
from roadrate.models.predictor import Predictor
from roadrate.operators import targets
from roadrate.operators.claims import with_claim_history
from roadrate.operators.rollups import COUNTED_EVENTS
from roadrate.operators.targets import ForecastWindow, TargetSettings
from roadrate.plans.telemetry import driver_behavior_features
from roadrate.plans.training import split_drivers, temporal_window_target, training_set
from roadrate.session import run_concurrently, create_local_df, materialize
from roadrate.sources.tables import read_table

MONOTONE_FEATURES = tuple(f"{event}_mean" for event in COUNTED_EVENTS)


def logistic_risk_model(
    spark: SparkSession, data_dir: str, model: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each driver's uncalibrated probability with class-balanced logistic regression."""
    return _predict_uncalibrated("logistic", spark, data_dir, model)


def forest_risk_model(
    spark: SparkSession, data_dir: str, model: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each driver's uncalibrated probability with a class-balanced random forest."""
    return _predict_uncalibrated("forest", spark, data_dir, model)


def boosted_risk_model(
    spark: SparkSession, data_dir: str, model: ModelSettings = ModelSettings()
) -> DataFrame:
    """Predict each driver's uncalibrated probability with gradient-boosted trees."""
    return _predict_uncalibrated("boosted", spark, data_dir, model)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    places: int = 10,
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return each risk model's top features by importance. Speeding and hard events should rank high."""
    dataset = training_set(spark, data_dir).narrowed(model.max_features)
    examples = prepare_examples(dataset.train, dataset.encoder, "user_id")

    def compute_top_features(kind: str) -> list[tuple[str, float]]:
        return feature_importances(
            spark, fit_classifier(kind, examples, model), dataset.encoder
        )[:places]

    rankings = run_concurrently(
        spark, *[partial(compute_top_features, kind) for kind in model.candidates]
    )
    rows = [
        (kind, rank, *feature)
        for kind, ranking in zip(model.candidates, rankings)
        for rank, feature in enumerate(ranking, start=1)
    ]
    return create_local_df(
        spark, rows, "model_name string, place int, feature string, importance double"
    )


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, model: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return calibrated out-of-fold probabilities for the training drivers, with the tuned threshold."""
    dataset = training_set(spark, data_dir).narrowed(model.max_features)
    examples = risk.prepare_cv_examples(
        dataset.train, dataset.encoder, "user_id", model
    )
    predictions = materialize(
        risk.predict_nested_cv(model.candidates[0], examples, model)
    )
    threshold = F.lit(risk.select_best_threshold(predictions, model)).alias(
        "tuned_threshold"
    )
    return predictions.select(
        "user_id", "label", "fold", F.col("p").alias("oof_probability"), threshold
    )


def forward_claim_model(
    spark: SparkSession,
    data_dir: str,
    window: ForecastWindow = ForecastWindow(),
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Predict each driver's calibrated probability of a post-cutoff claim from pre-cutoff driving.

    Counts are log-transformed because exposure has a multiplicative effect on risk, and a fleet's
    counts would otherwise dominate the feature scale.
    """
    log_counts = {name: F.log(name) for name in ("n_points", "n_trips")}
    drivers = materialize(
        targets.with_split(temporal_window_target(spark, data_dir, window)).withColumns(
            log_counts
        )
    )
    train_df = targets.get_training_rows(drivers)
    encoder = Encoder.fit(train_df, targets.LOOK_BACK_FEATURES)
    examples = risk.prepare_cv_examples(train_df, encoder, "user_id", model)
    predictor, _ = risk.fit_calibrated(model.candidates[0], examples, encoder, model)
    return predictor.predict(drivers, "probability").select(
        "user_id", "is_test", "label", "probability"
    )


def monotone_risk_model(
    spark: SparkSession, data_dir: str, target: TargetSettings = TargetSettings()
) -> DataFrame:
    """Predict risk that is non-decreasing in speeding and hard events, for regulatory acceptance."""
    history = with_claim_history(
        driver_behavior_features(spark, data_dir),
        read_table(spark, data_dir, "trip_labels"),
    )
    model_input = history.select(
        "user_id", "n_trips", "claim_rate", "severity_per_trip", *MONOTONE_FEATURES
    )
    drivers = targets.build_claims_target(
        split_drivers(model_input, target), target
    ).drivers
    predictions = _fit_and_predict(
        "monotone",
        drivers,
        Encoder.fit(targets.get_training_rows(drivers), MONOTONE_FEATURES),
    )
    return predictions.select(
        "user_id", "is_test", "label", *MONOTONE_FEATURES, "probability"
    )


def _predict_uncalibrated(
    kind: str, spark: SparkSession, data_dir: str, model: ModelSettings
) -> DataFrame:
    dataset = training_set(spark, data_dir).narrowed(model.max_features)
    predictions = _fit_and_predict(kind, dataset.drivers, dataset.encoder, model)
    return predictions.select("user_id", "is_test", "label", "probability")


def _fit_and_predict(
    kind: str,
    drivers: DataFrame,
    encoder: Encoder,
    model: ModelSettings = ModelSettings(),
) -> DataFrame:
    classifier = fit_classifier(
        kind,
        prepare_examples(targets.get_training_rows(drivers), encoder, "user_id"),
        model,
    )
    return Predictor(encoder, classifier).predict(drivers, "probability")
