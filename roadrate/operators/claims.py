"""Claim outcomes per trip and per driver.

Exact duplicate labels count once; labels that differ in any column are separate reports.
Labels are always aggregated before joining to telemetry, so join fan-out never counts a claim once per point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.functions.events import STANDARD_EVENT_THRESHOLDS, EventThresholds
from roadrate.functions.numbers import flag, total
from roadrate.operators.cleaning import select_finite
from roadrate.operators.skew import join_lookup, semi_join


def is_claim() -> Column:
    return F.col("claim") > 0


def distinct_labels(labels: DataFrame) -> DataFrame:
    return select_finite(labels.distinct(), *labels.columns)


def claim_outcomes(labels: DataFrame, key: str) -> DataFrame:
    """Return one row per labelled trip or driver, with `label` set to 1 if it has any claim and 0 otherwise."""
    return labels.groupBy(key).agg(F.max(flag(is_claim())).alias("label"))


def claim_losses(labels: DataFrame, *keys: str) -> DataFrame:
    """Compute the claim count and total cost for each trip or driver with claims."""
    claims = distinct_labels(labels.filter(is_claim()))
    return claims.groupBy(*keys).agg(
        F.count("*").alias("n_claims"), total("severity").alias("claim_loss")
    )


def mean_claim_severity(labels: DataFrame, fallback: float) -> float:
    """Return the mean severity of single-claim labels with a positive cost, or `fallback` if there are none."""
    claims_with_cost = distinct_labels(labels.filter(F.col("claim") == 1)).filter(
        F.col("severity") > 0
    )
    return claims_with_cost.agg(F.coalesce(F.avg("severity"), F.lit(fallback))).first()[
        0
    ]


def with_claim_history(drivers: DataFrame, labels: DataFrame) -> DataFrame:
    """Add total and per-trip claim counts and costs. `drivers` must have an `n_trips` column."""
    totals = (
        distinct_labels(labels.filter(is_claim() | (F.col("severity") != 0)))
        .groupBy("user_id")
        .agg(
            F.count_if(is_claim()).alias("total_claims"),
            F.sum("severity").alias("total_severity"),
        )
    )
    return (
        drivers.join(totals, "user_id", "left")
        .fillna(0, ["total_claims", "total_severity"])
        .withColumns(
            {
                "claim_rate": F.col("total_claims") / F.col("n_trips"),
                "severity_per_trip": F.col("total_severity") / F.col("n_trips"),
                "has_any_claim": flag(F.col("total_claims") > 0),
            }
        )
    )


def claim_evidence(
    labels: DataFrame,
    trips: DataFrame,
    thresholds: EventThresholds = STANDARD_EVENT_THRESHOLDS,
) -> DataFrame:
    """Summarize the telemetry for each claimed trip and claimant, and classify it in a `finding` column.

    Readings are not capped, because a collision looks like the sensor spikes that cleaning clips.
    Points with a null driver ID count as evidence, but don't indicate a different driver.
    """
    keys = ["trip_id", "user_id"]
    points = semi_join(trips, labels.filter(is_claim()), "trip_id").withColumn(
        "user_id", F.trim("user_id")
    )
    trip_driver_stats = (
        select_finite(points, *keys, "speed", "accel")
        .groupBy(keys)
        .agg(
            F.max("speed").alias("speed"),
            F.min("accel").alias("accel"),
            F.bool_or(thresholds.hard_event()).alias("hard"),
        )
    )
    trip_stats = trip_driver_stats.groupBy("trip_id").agg(
        F.count("user_id").alias("n_drivers"),
        F.max("speed").alias("top_speed"),
        F.min("accel").alias("lowest_accel"),
        F.bool_or("hard").alias("hard"),
    )
    claims = claim_losses(labels, *keys).join(
        trip_driver_stats.select(*keys, F.lit(True).alias("drove")), keys, "left"
    )
    finding = (
        F.when(F.isnull("n_drivers"), "no_telemetry")
        .when(F.isnull("drove") & (F.col("n_drivers") > 0), "other_driver")
        .when(F.isnull("hard"), "no_accelerometer")
        .when(F.col("hard"), "hard_event")
        .otherwise("calm_driving")
    )
    return join_lookup(claims, trip_stats, "trip_id").select(
        *keys,
        "n_claims",
        "claim_loss",
        "top_speed",
        "lowest_accel",
        finding.alias("finding")
    )
