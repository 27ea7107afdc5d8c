"""Queries for the customer dashboard and the driver list.

Chart queries include all drivers by default, or filter to the IDs in `drivers`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrate.operators import dashboard
from roadrate.operators.dashboard import IndicativeRates
from roadrate.operators.scores import RISK_COLUMNS, current_scores
from roadrate.session import materialize
from roadrate.sources.scores import read_scores
from roadrate.sources.tables import (
    read_nonempty,
    read_optional,
    read_policy_tables,
    read_table,
)


def dashboard_driver_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behaviour, distance and claim metrics per driver from raw telemetry."""
    trips = read_table(spark, data_dir, "trips")
    return dashboard.driver_metrics(
        trips, read_optional(spark, data_dir, "trip_labels")
    )


def synthetic_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's fallback risk by ranking a weighted behaviour score across the portfolio."""
    ranked = dashboard.fallback_risk(
        dashboard.driving_metrics(read_table(spark, data_dir, "trips"))
    )
    return ranked.select("driver_id", "behavior_score", *RISK_COLUMNS)


def dashboard_run(
    spark: SparkSession,
    data_dir: str,
    rates: IndicativeRates = IndicativeRates(),
    score_sources: Sequence[str] = (),
) -> DataFrame:
    """Build the dashboard's driver table with behaviour, name, vehicle, risk and indicative premium.

    Scores are read from the first existing source in `score_sources`, falling back to the score feed in `data_dir`.
    Only telemetry is required; drivers without a score get the fallback risk.
    """
    trips = read_nonempty(spark, data_dir, "trips")
    labels = read_optional(spark, data_dir, "trip_labels")
    profiles, assignments, vehicles = read_policy_tables(spark, data_dir)
    scores = current_scores(read_scores(spark, data_dir, score_sources))
    drivers = dashboard.with_risk(dashboard.driver_metrics(trips, labels), scores)
    return dashboard.driver_table(
        dashboard.with_names(drivers, profiles), assignments, vehicles, rates
    )


def whatif_premiums(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[Sequence[int]] = dashboard.SCENARIOS,
    rates: IndicativeRates = IndicativeRates(),
    score_sources: Sequence[str] = (),
) -> DataFrame:
    """Simulate each driver's premium with reduced speeding, night driving and bad-weather driving."""
    metrics = dashboard.driving_metrics(read_table(spark, data_dir, "trips"))
    drivers = dashboard.with_risk(
        metrics, current_scores(read_scores(spark, data_dir, score_sources))
    )
    return dashboard.simulate_premium_scenarios(drivers, scenarios, rates)


def driver_leaderboards(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 10,
    rates: IndicativeRates = IndicativeRates(),
    score_sources: Sequence[str] = (),
) -> DataFrame:
    """Return the top drivers by lowest risk and by best behaviour."""
    scores = current_scores(read_scores(spark, data_dir, score_sources))
    drivers = dashboard.with_risk(dashboard_driver_metrics(spark, data_dir), scores)
    drivers_with_names = dashboard.with_names(
        drivers, read_optional(spark, data_dir, "driver_profile")
    )
    return dashboard.leaderboards(materialize(drivers_with_names), top_n, rates)


def driver_risk_view(
    spark: SparkSession, data_dir: str, score_sources: Sequence[str] = ()
) -> DataFrame:
    """Return the name, gender, risk metrics and trip count of each scored driver."""
    return dashboard.risk_list(
        current_scores(read_scores(spark, data_dir, score_sources)),
        read_optional(spark, data_dir, "driver_profile"),
        read_optional(spark, data_dir, "trips"),
    )


def driver_event_rates(
    spark: SparkSession, data_dir: str, drivers: Sequence[str] = ()
) -> DataFrame:
    """Compute six event rates per driver, as percentages, for the event chart."""
    return dashboard.event_rates(
        dashboard.driving_metrics(_read_driver_points(spark, data_dir, drivers))
    )


def recent_points(
    spark: SparkSession, data_dir: str, limit: int = 50, drivers: Sequence[str] = ()
) -> DataFrame:
    """Return each driver's most recent points in order, for the trip list and the speed chart."""
    return dashboard.recent_points(_read_driver_points(spark, data_dir, drivers), limit)


def driver_map_sample(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2000,
    seed: int = 42,
    drivers: Sequence[str] = (),
) -> DataFrame:
    """Return a reproducible random sample of each driver's positions for the map."""
    return dashboard.map_sample(
        _read_driver_points(spark, data_dir, drivers), limit, seed
    )


def speed_histogram(
    spark: SparkSession, data_dir: str, bins: int = 35, drivers: Sequence[str] = ()
) -> DataFrame:
    """Compute each driver's speed distribution."""
    return dashboard.speed_histogram(
        _read_driver_points(spark, data_dir, drivers), bins
    )


def hour_histogram(
    spark: SparkSession, data_dir: str, drivers: Sequence[str] = ()
) -> DataFrame:
    """Compute each driver's distribution of driving activity by local hour."""
    return dashboard.hour_histogram(_read_driver_points(spark, data_dir, drivers))


def _read_driver_points(
    spark: SparkSession, data_dir: str, drivers: Sequence[str]
) -> DataFrame:
    trips = read_table(spark, data_dir, "trips")
    return trips.filter(F.trim("user_id").isin(*drivers)) if drivers else trips
