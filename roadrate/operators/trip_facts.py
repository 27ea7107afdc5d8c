"""Enrich aggregated trips with driver, vehicle and area attributes, scores and outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate.functions.numbers import (
    finite_or_null,
    flag,
    or_zero,
    round_for_comparison,
)
from roadrate.functions.usage_rates import AREA_LIMITS, proxy_loss, proxy_score
from roadrate.operators import cleaning
from roadrate.operators.areas import roll_up_with_area_means
from roadrate.operators.claims import claim_losses
from roadrate.operators.cleaning import CleaningFit
from roadrate.operators.quantiles import fill_with_medians
from roadrate.operators.rollups import TRIP_INPUTS, roll_up_trips
from roadrate.operators.scores import NEUTRAL_SCORE, get_trip_scores
from roadrate.operators.skew import get_latest_per_key, join_lookup
from roadrate.session import run_concurrently, materialize

DRIVER_ATTRIBUTES = ("age", "prior_claims_count", "tickets_count", "dui_flag")
VEHICLE_ATTRIBUTES = ("vehicle_age", "safety_score")
AREA_ATTRIBUTES = tuple(AREA_LIMITS)


def get_valid_trip_points(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid, deduplicated points used for trip aggregation."""
    return cleaning.deduplicate_points(
        cleaning.usable_points(trips), *TRIP_INPUTS, *extra_columns
    )


def get_rated_vehicles(
    assignments: DataFrame, vehicles: DataFrame, fitted: CleaningFit | None = None
) -> DataFrame:
    """Return the `vehicle_id` and `VEHICLE_ATTRIBUTES` of each driver's primary vehicle."""
    cleaned_vehicles = cleaning.clean_vehicles(vehicles, fitted=fitted)
    attributes = cleaned_vehicles.withColumnRenamed(
        "total_safety_features", "safety_score"
    ).select("vehicle_id", *VEHICLE_ATTRIBUTES)
    return cleaning.primary_vehicles(assignments, attributes)


def build_enriched_trips(
    trips: DataFrame,
    profiles: DataFrame,
    assignments: DataFrame,
    vehicles: DataFrame,
    areas: DataFrame,
    fitted: CleaningFit | None = None,
) -> DataFrame:
    """Aggregate raw points to one row per trip with its metrics and its driver, vehicle and area attributes."""
    area_lookup = areas.select("lat", "lon", *AREA_ATTRIBUTES)
    trip_metrics, driver_lookup, vehicle_lookup = run_concurrently(
        trips.sparkSession,
        lambda: roll_up_with_area_means(
            get_valid_trip_points(trips, "lat", "lon"),
            "trip_id",
            roll_up_trips,
            area_lookup,
        ),
        lambda: cleaning.clean_profiles(profiles, fitted).select(
            "user_id", *DRIVER_ATTRIBUTES
        ),
        lambda: get_rated_vehicles(assignments, vehicles, fitted),
    )
    rounded_metrics = trip_metrics.withColumns(
        {name: round_for_comparison(name) for name in AREA_ATTRIBUTES}
    )
    return join_lookup(
        rounded_metrics,
        driver_lookup.join(vehicle_lookup, "user_id", "full"),
        "user_id",
    )


def with_trip_score(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Add `risk_score_trip` from the score feed, defaulting to `NEUTRAL_SCORE`."""
    scored_df = trips.join(get_trip_scores(feed, "risk_score_trip"), "trip_id", "left")
    return scored_df.fillna(NEUTRAL_SCORE, "risk_score_trip")


def with_claims(trips: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `claim` (1 if the trip has any claim) and `claim_loss` (the total claim cost)."""
    outcomes = {
        "claim": flag(F.col("n_claims") > 0),
        "claim_loss": or_zero("claim_loss"),
    }
    return (
        trips.join(claim_losses(labels, "trip_id"), "trip_id", "left")
        .withColumns(outcomes)
        .drop("n_claims")
    )


def get_latest_charges(ledger: DataFrame) -> DataFrame:
    """Return each billed trip's latest `charge_id` and `charged_premium` (null for cancellations or missing amounts)."""
    amount = F.when(F.col("premium") > 0, finite_or_null("premium")).alias(
        "charged_premium"
    )
    return get_latest_per_key(ledger, ["trip_id"], ["charged_at", "charge_id"]).select(
        "trip_id", "charge_id", amount
    )


def with_expected_loss(trips: DataFrame, losses: DataFrame) -> DataFrame:
    """Add `expected_loss`, imputing missing values with the median. The join result is materialized."""
    joined_df = materialize(
        trips.join(losses.select("trip_id", "expected_loss"), "trip_id", "left")
    )
    return fill_with_medians(joined_df, "expected_loss")


def with_proxies(trips: DataFrame) -> DataFrame:
    """Add proxy values for `risk_score_trip` and `expected_loss`, for use when no trip has a model score."""
    return trips.withColumns(
        {"risk_score_trip": proxy_score(), "expected_loss": proxy_loss()}
    )
