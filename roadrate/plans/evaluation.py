"""Queries that evaluate model predictions from the score feeds against observed claims."""

from pyspark.sql import DataFrame, SparkSession

from roadrate.functions.periods import utc_month
from roadrate.models import calibration
from roadrate.operators import evaluation
from roadrate.operators.dashboard import driving_metrics
from roadrate.operators.evaluation import ErrorCosts
from roadrate.operators.scores import get_latest_scores
from roadrate.sources.tables import read_table


def delivered_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary classification metrics for each driver model in the score feed, ranked by ROC-AUC."""
    metrics = evaluation.binary_metrics(
        _load_driver_cases(spark, data_dir), ["model_name"]
    )
    return evaluation.rank_models(metrics.drop("mean_predicted"))


def threshold_tuning(
    spark: SparkSession, data_dir: str, costs: ErrorCosts = ErrorCosts()
) -> DataFrame:
    """Tune each driver model's decision threshold for best F1, best Youden index and lowest error cost."""
    return evaluation.tune_thresholds(
        _load_driver_cases(spark, data_dir), ["model_name"], costs=costs
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each driver model's probabilities with a sigmoid fitted to observed claims."""
    calibrated = calibration.with_sigmoid_calibration(
        _load_driver_cases(spark, data_dir), "model_name"
    )
    return calibrated.withColumnRenamed("p", "raw_p")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from the trip score feed's probabilities to observed claim rates."""
    return calibration.isotonic_table(
        _load_trip_cases(spark, data_dir)
    ).withColumnRenamed("p", "p_claim")


def calibration_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare predicted and observed trip claim rates by probability bin."""
    return evaluation.calibration_curve(_load_trip_cases(spark, data_dir), bins)


def lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of claims captured by each decile of trips, highest risk first."""
    return evaluation.lift_deciles(_load_trip_cases(spark, data_dir))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip model's ranking and calibration metrics by scoring month."""
    predictions = _load_trip_cases(spark, data_dir, "scored_at").withColumn(
        "month_start", utc_month("scored_at")
    )
    metrics = evaluation.binary_metrics(predictions, ["month_start"])
    return metrics.select(
        "month_start", "n_cases", "n_positive", "mean_predicted", "brier", "roc_auc"
    )


def severity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the feed's severity predictions on trips with a claim."""
    feed = read_table(spark, data_dir, "trip_score_feed")
    labels = read_table(spark, data_dir, "trip_labels")
    return evaluation.regression_metrics(evaluation.severity_cases(feed, labels))


def monotone_risk_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether predicted risk increases monotonically with excess speed and with events per 100 km."""
    scores = get_latest_scores(read_table(spark, data_dir, "score_feed"))
    drivers = driving_metrics(read_table(spark, data_dir, "trips")).join(
        scores, "driver_id"
    )
    return evaluation.check_monotonicity(
        drivers, ["pct_excess_speed", "events_per_100km"]
    )


def _load_driver_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "score_feed")
    labels = read_table(spark, data_dir, "trip_labels")
    return evaluation.driver_cases(feed, labels)


def _load_trip_cases(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    feed = read_table(spark, data_dir, "trip_score_feed")
    labels = read_table(spark, data_dir, "trip_labels")
    return evaluation.trip_cases(feed, labels, *extra_columns)
