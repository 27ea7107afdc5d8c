"""Queries that prepare and validate driver training data: splits, labels and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from roadrate.models.encoding import rank_features
from roadrate.models.learners import ModelSettings
from roadrate.models.risk import TrainingSet
from roadrate.operators import targets
from roadrate.operators.claims import with_claim_history
from roadrate.operators.cleaning import CleaningFit, filter_valid_points
from roadrate.operators.features import FeatureSettings
from roadrate.operators.monitoring import compute_split_drift
from roadrate.operators.targets import ForecastWindow, TargetSettings
from roadrate.plans.drivers import driver_claims, driver_features
from roadrate.plans.telemetry import driver_behavior_features
from roadrate.session import create_local_df, materialize
from roadrate.sources.tables import read_optional, read_table


def split_drivers(
    drivers: DataFrame,
    target: TargetSettings,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Filter to drivers with enough trips, assign the train/test split and materialize the result for reuse."""
    return materialize(
        targets.with_split(drivers.filter(features.has_enough_trips()), target)
    )


def learning_table(
    spark: SparkSession,
    data_dir: str,
    features: FeatureSettings = FeatureSettings(),
    target: TargetSettings = TargetSettings(),
    cleaning_fit: CleaningFit | None = None,
) -> DataFrame:
    """Return drivers with their features, claim history and train/test assignment."""
    drivers = driver_features(spark, data_dir, features, cleaning_fit)
    labels = read_optional(spark, data_dir, "trip_labels")
    return split_drivers(with_claim_history(drivers, labels), target, features)


def training_set(
    spark: SparkSession,
    data_dir: str,
    features: FeatureSettings = FeatureSettings(),
    target: TargetSettings = TargetSettings(),
) -> TrainingSet:
    cleaning_fit = CleaningFit()
    has_behavior = targets.has_behavior_columns(read_table(spark, data_dir, "trips"))
    drivers = learning_table(spark, data_dir, features, target, cleaning_fit)
    return TrainingSet.build(drivers, features, target, cleaning_fit, has_behavior)


def claims_target(
    spark: SparkSession, data_dir: str, target: TargetSettings = TargetSettings()
) -> DataFrame:
    """Split drivers into train and test sets and assign label 1 to those with the highest claims-based risk."""
    return targets.build_claims_target(
        split_drivers(driver_claims(spark, data_dir), target), target
    ).table()


def behavior_target(
    spark: SparkSession, data_dir: str, target: TargetSettings = TargetSettings()
) -> DataFrame:
    """Split drivers and label them by behaviour, as a fallback when claims are missing or yield a single class."""
    return targets.build_behavior_target(
        split_drivers(driver_behavior_features(spark, data_dir), target), target
    ).table()


def temporal_window_target(
    spark: SparkSession, data_dir: str, window: ForecastWindow = ForecastWindow()
) -> DataFrame:
    """Build a forecasting dataset from each driver's behaviour before a strict cutoff and claims after it."""
    trips = read_table(spark, data_dir, "trips")
    labels = read_table(spark, data_dir, "trip_labels")
    return targets.build_forecast_target(trips, labels, window)


def split_hygiene_report(
    spark: SparkSession, data_dir: str, target: TargetSettings = TargetSettings()
) -> DataFrame:
    """Report the class balance of the train and test sets, and any driver or trip leakage between them."""
    points = filter_valid_points(read_table(spark, data_dir, "trips"))
    return targets.audit_split(claims_target(spark, data_dir, target), points)


def feature_selection(
    spark: SparkSession, data_dir: str, limit: int = ModelSettings.max_features
) -> DataFrame:
    """Rank all features by F-score on the training set and flag the top `limit` as selected."""
    dataset = training_set(spark, data_dir)
    ranked = enumerate(rank_features(dataset.train, dataset.encoder), start=1)
    has_drivers = dataset.target.threshold is not None
    return create_local_df(
        spark,
        [
            (feature.name, f_score, rank, rank <= limit)
            for rank, (feature, f_score) in ranked
            if has_drivers
        ],
        "feature string, f_score double, feature_rank int, selected boolean",
    )


def feature_drift_psi(
    spark: SparkSession, data_dir: str, target: TargetSettings = TargetSettings()
) -> DataFrame:
    """Compute each behaviour feature's population stability index (PSI) between the train and test sets."""
    drivers = split_drivers(driver_behavior_features(spark, data_dir), target)
    return compute_split_drift(
        drivers,
        [
            field.name
            for field in drivers.schema
            if isinstance(field.dataType, DoubleType)
        ],
    )
