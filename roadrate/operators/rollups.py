"""Aggregate deduplicated telemetry points to trip and driver level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate.functions.events import (
    SAMPLE_SECONDS,
    STANDARD_EVENT_THRESHOLDS,
    EventThresholds,
    has_valid_hour,
)
from roadrate.functions.identity import sort_prefix_hash
from roadrate.functions.moments import partial_moments, pooled_mean, pooled_std
from roadrate.functions.numbers import sum_columns, flag, or_zero
from roadrate.functions.periods import HOUR

TRIP_INPUTS = ("ts", "speed", "accel", "speed_limit", "is_brake", "hour_of_day", "rain")
TRIP_METRICS = (
    "n_points",
    "duration_sec",
    "miles",
    "mean_speed",
    "std_speed",
    "mean_accel",
    "std_accel",
    "over_limit",
    "harsh_brakes",
    "night",
    "rain",
)

BEHAVIOR_INPUTS = ("speed", "accel", "speed_limit", "hour_of_day", "rain")
COUNTED_EVENTS = ("speed_over_limit", "excessive_speed", "hard_accel", "hard_brake")
CONDITIONS = ("night_driving", "rush_hour", "bad_weather")
BEHAVIOR_FEATURES = (
    "speed_mean",
    "speed_std",
    "speed_max",
    "accel_mean",
    "accel_std",
    *[
        f"{event}_{measure}"
        for event in COUNTED_EVENTS
        for measure in ("sum", "mean", "rate")
    ],
    *[f"{condition}_mean" for condition in CONDITIONS],
    "events_per_trip",
)


def roll_up_trips(points: DataFrame, averaged: Sequence[str] = ()) -> DataFrame:
    """Return one row per trip with its first driver, its `TRIP_METRICS` and the means of the `averaged` columns.

    Aggregating a string column would force a sort-based aggregation of all points. They are therefore
    pre-aggregated, usually to one row per trip and driver, and the driver is selected from those rows.
    """
    thresholds = STANDARD_EVENT_THRESHOLDS
    conditions = {
        "over_limit": thresholds.over_limit(),
        "harsh_brakes": thresholds.braking(),
        "night": thresholds.night() & has_valid_hour(),
    }
    # Points are ordered by (ts, point_id). With the id's upper 32 bits fixed, that sort key fits in one bigint.
    upper_id = F.shiftright("point_id", 32)
    lower_id = F.col("point_id").bitwiseAND(2**32 - 1)
    partial_aggregates = points.groupBy(
        "trip_id", "user_id", upper_id.alias("upper_id")
    ).agg(
        F.count("*").alias("n_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(F.col("ts") * 2**32 + lower_id).alias("first_point"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
        *[
            moment
            for name in ("speed", "accel", "rain", *averaged)
            for moment in partial_moments(name)
        ],
    )

    n_points = F.sum("n_points")
    duration = SAMPLE_SECONDS * (F.max("last_ts").cast("bigint") + 1)
    trips = partial_aggregates.groupBy(
        sort_prefix_hash("trip_id").alias("hash"), "trip_id"
    ).agg(
        F.min_by("user_id", F.struct("first_ts", "upper_id", "first_point")).alias(
            "user_id"
        ),
        n_points.alias("n_points"),
        duration.alias("duration_sec"),
        (pooled_mean("speed") * duration / HOUR).alias("miles"),
        pooled_mean("speed").alias("mean_speed"),
        or_zero(pooled_std("speed")).alias("std_speed"),
        pooled_mean("accel").alias("mean_accel"),
        or_zero(pooled_std("accel")).alias("std_accel"),
        *[(F.sum(name) / n_points).alias(name) for name in conditions],
        or_zero(pooled_mean("rain")).alias("rain"),
        *[pooled_mean(name).alias(name) for name in averaged],
    )
    return trips.drop("hash")


def aggregate_driver_features(
    points: DataFrame,
    thresholds: EventThresholds = STANDARD_EVENT_THRESHOLDS,
    averaged: Sequence[str] = (),
) -> DataFrame:
    """Aggregate cleaned points to one row per driver with `BEHAVIOR_FEATURES` and the means of the `averaged` columns.

    Each counted event yields a point count (`_sum`), a share of all points (`_mean`)
    and a count per trip (`_rate`).
    """
    conditions = thresholds.by_name()
    drivers = points.groupBy("user_id").agg(
        F.count_distinct("trip_id").alias("n_trips"),
        F.count("*").alias("n_points"),
        F.avg("speed").alias("speed_mean"),
        F.stddev_samp("speed").alias("speed_std"),
        F.max("speed").alias("speed_max"),
        F.avg("accel").alias("accel_mean"),
        F.stddev_samp("accel").alias("accel_std"),
        *[
            F.count_if(conditions[name]).alias(f"{name}_sum")
            for name in COUNTED_EVENTS + CONDITIONS
        ],
        *[F.avg(name).alias(name) for name in averaged],
    )
    n_points = F.col("n_points")
    n_trips = F.col("n_trips")
    derived_features = {
        **{
            f"{name}_mean": F.col(f"{name}_sum") / n_points
            for name in COUNTED_EVENTS + CONDITIONS
        },
        **{f"{name}_rate": F.col(f"{name}_sum") / n_trips for name in COUNTED_EVENTS},
        "events_per_trip": sum_columns(f"{name}_sum" for name in COUNTED_EVENTS)
        / n_trips,
    }
    return drivers.withColumns(derived_features).select(
        "user_id", "n_trips", *BEHAVIOR_FEATURES, *averaged
    )


def compute_driving_patterns(points: DataFrame) -> DataFrame:
    """Compute each driver's speed coefficient of variation and hour-of-day distribution from cleaned points."""
    hour = F.col("hour_of_day")
    drivers = points.groupBy("user_id").agg(
        F.try_divide(F.stddev_samp("speed"), F.avg("speed")).alias("speed_cv"),
        F.array([F.sum(flag(hour == clock_hour)) for clock_hour in range(24)]).alias(
            "per_hour"
        ),
        F.sum(flag(has_valid_hour())).alias("n_timed"),
    )
    shares = F.transform(
        "per_hour", lambda count: count / F.greatest("n_timed", F.lit(1))
    )
    return drivers.select("user_id", "speed_cv", shares.alias("hour_shares"))
