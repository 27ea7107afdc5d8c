"""Queries that monitor telemetry ingestion, claims and programme KPIs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrate.functions.events import STANDARD_EVENT_THRESHOLDS, EventThresholds
from roadrate.operators import claims, monitoring, service_levels
from roadrate.session import materialize
from roadrate.sources.tables import read_nonempty, read_optional, read_table

log = logging.getLogger(__name__)


def data_quality_gates(
    spark: SparkSession,
    data_dir: str,
    max_null_share: float = monitoring.MAX_NULL_SHARE,
    min_drivers: int = monitoring.MIN_DRIVERS,
) -> DataFrame:
    """Check each month's telemetry for nulls, value ranges and ID counts. Failures log a warning but drop no rows."""
    checks = materialize(
        monitoring.run_quality_checks(
            read_nonempty(spark, data_dir, "trips"), max_null_share, min_drivers
        )
    )
    for check in checks.filter(~F.col("passed")).toLocalIterator():
        log.warning(
            "Telemetry of %s fails %s: observed %g.",
            check.month_start,
            check.check_name,
            check.observed,
        )
    return checks


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of drivers, trips and map cells, per month and overall, in a single pass."""
    return monitoring.estimate_cardinalities(read_table(spark, data_dir, "trips"))


def monthly_telemetry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in raw speed and acceleration, using the first month as the baseline."""
    return monitoring.compute_monthly_drift(read_table(spark, data_dir, "trips"))


def monthly_program_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active drivers, trips per driver, retention and the trend in hard events."""
    return monitoring.compute_program_kpis(read_table(spark, data_dir, "trips"))


def trip_capture_rate(
    spark: SparkSession,
    data_dir: str,
    target: float = service_levels.TARGET_CAPTURE_RATE,
) -> DataFrame:
    """Compute the monthly share of known trips, and of their samples, received by the gateway."""
    trips = read_table(spark, data_dir, "trips")
    labels = read_optional(spark, data_dir, "trip_labels")
    return service_levels.compute_capture_rates(trips, labels, target)


def score_freshness(
    spark: SparkSession,
    data_dir: str,
    target_hours: float = service_levels.TARGET_LATENCY_HOURS,
) -> DataFrame:
    """Report how many trips per month were scored within `target_hours` of their last point's arrival."""
    trips = read_table(spark, data_dir, "trips")
    feed = read_optional(spark, data_dir, "trip_score_feed")
    return service_levels.compute_score_freshness(trips, feed, target_hours)


def claim_evidence(
    spark: SparkSession,
    data_dir: str,
    thresholds: EventThresholds = STANDARD_EVENT_THRESHOLDS,
) -> DataFrame:
    """Join each claim to its trip's telemetry to identify claims that need review."""
    labels = read_table(spark, data_dir, "trip_labels")
    trips = read_table(spark, data_dir, "trips")
    return claims.claim_evidence(labels, trips, thresholds)
