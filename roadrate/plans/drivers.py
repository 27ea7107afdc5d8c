"""Queries for driver profiles, vehicles, claims, features and households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrate.functions.periods import RATING_YEAR
from roadrate.functions.policy_rates import AGE_CATEGORY, EXPERIENCE_LEVEL
from roadrate.models import encoding
from roadrate.operators import cleaning, features, households
from roadrate.operators.claims import with_claim_history
from roadrate.operators.cleaning import CleaningFit
from roadrate.operators.features import FeatureSettings
from roadrate.operators.rollups import compute_driving_patterns
from roadrate.operators.scores import get_latest_scores
from roadrate.session import materialize
from roadrate.sources.tables import (
    read_nonempty,
    read_optional,
    read_policy_tables,
    read_table,
)


def clean_driver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean driver profiles: impute missing age and mileage, drop invalid ages and cap mileage."""
    return cleaning.clean_profiles(read_table(spark, data_dir, "driver_profile"))


def clean_vehicle_info(
    spark: SparkSession, data_dir: str, rating_year: int = RATING_YEAR
) -> DataFrame:
    """Clean the vehicle catalogue and add vehicle age and a safety feature total."""
    return cleaning.clean_vehicles(
        read_table(spark, data_dir, "vehicle_info"), rating_year
    )


def driver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's claim frequency and cost, in total and per trip."""
    points = cleaning.filter_valid_points(read_table(spark, data_dir, "trips"))
    drivers = points.groupBy("user_id").agg(
        F.count_distinct("trip_id").alias("n_trips")
    )
    return with_claim_history(drivers, read_optional(spark, data_dir, "trip_labels"))


def driver_features(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = FeatureSettings(),
    cleaning_fit: CleaningFit | None = None,
) -> DataFrame:
    """Build behaviour, profile, vehicle and area features for all drivers, regardless of trip count."""
    return features.driver_features(
        read_nonempty(spark, data_dir, "trips"),
        *read_policy_tables(spark, data_dir),
        read_optional(spark, data_dir, "area_context", *settings.extra_area_indexes),
        settings,
        cleaning_fit,
    )


def extra_driver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build optional driver features: speed variation, hour-of-day dispersion, and age and experience bands."""
    points = cleaning.clean_points(
        read_table(spark, data_dir, "trips"), ("speed", "accel", "hour_of_day")
    )
    bands = read_optional(spark, data_dir, "driver_profile").select(
        "user_id",
        AGE_CATEGORY.of("age").alias("age_category"),
        EXPERIENCE_LEVEL.of("years_licensed").alias("experience_level"),
    )
    return compute_driving_patterns(points).join(bands.distinct(), "user_id", "left")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode low-cardinality categorical driver attributes as integers."""
    profiles, assignments, vehicles = read_policy_tables(spark, data_dir)
    primary_vehicles = cleaning.primary_vehicles(
        assignments,
        vehicles.select("vehicle_id", *cleaning.VEHICLE_TEXT_COLUMNS).distinct(),
    )
    drivers = (
        profiles.select("user_id", *cleaning.PROFILE_TEXT_COLUMNS)
        .distinct()
        .join(primary_vehicles, "user_id", "left")
    )
    return encoding.category_codes(
        materialize(drivers), "user_id", features.TEXT_FEATURES
    )


def household_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score households (drivers who share policies or vehicles) for bundling and family discounts."""
    return households.compute_household_risk(
        read_table(spark, data_dir, "driver_profile"),
        read_optional(spark, data_dir, "vehicle_assignments"),
        get_latest_scores(read_optional(spark, data_dir, "score_feed")),
    )
