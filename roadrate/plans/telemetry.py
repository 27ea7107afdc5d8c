"""Queries for telemetry points and their trip-level and driver-level aggregates."""

from pyspark.sql import DataFrame, SparkSession

from roadrate.functions.events import STANDARD_EVENT_THRESHOLDS, EventThresholds
from roadrate.operators import cleaning, rollups, telemetry
from roadrate.operators.trip_facts import get_valid_trip_points
from roadrate.sources.tables import read_table


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw telemetry, drop invalid points, and cap speed and acceleration spikes."""
    return cleaning.clean_points(read_table(spark, data_dir, "trips"))


def approx_cleaning_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the speed and acceleration caps for cleaning, using a sketch."""
    return cleaning.estimate_spike_caps(read_table(spark, data_dir, "trips"))


def point_event_flags(
    spark: SparkSession,
    data_dir: str,
    thresholds: EventThresholds = STANDARD_EVENT_THRESHOLDS,
) -> DataFrame:
    """Add speeding, hard-event, night, rush-hour and weather flags to each raw point."""
    return telemetry.flag_events(read_table(spark, data_dir, "trips"), thresholds)


def derived_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive acceleration and braking from consecutive speed readings, for devices without an accelerometer."""
    return telemetry.derive_acceleration(read_table(spark, data_dir, "trips"))


def haversine_trip_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's haversine distance from consecutive positions."""
    return telemetry.trip_distances(read_table(spark, data_dir, "trips"))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance, speed, event and context metrics per trip."""
    return rollups.roll_up_trips(
        get_valid_trip_points(read_table(spark, data_dir, "trips"))
    )


def driver_behavior_features(
    spark: SparkSession,
    data_dir: str,
    thresholds: EventThresholds = STANDARD_EVENT_THRESHOLDS,
    check_position: bool = True,
) -> DataFrame:
    """Aggregate cleaned points into speed, acceleration, event and context features per driver."""
    points = cleaning.clean_points(
        read_table(spark, data_dir, "trips"), rollups.BEHAVIOR_INPUTS, check_position
    )
    return rollups.aggregate_driver_features(points, thresholds)
