"""Mergeable partial aggregates (tallies) of telemetry points, and the lifetime driver features derived from them.

Streaming jobs merge each batch's aggregates into stored state, and the offline feature store accumulates
them over time. Both derive their features here, which keeps online and offline features consistent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrate.functions.events import STANDARD_EVENT_THRESHOLDS, EventThresholds
from roadrate.functions.moments import partial_moments, pooled_moments
from roadrate.functions.numbers import ColumnOrName, or_zero
from roadrate.functions.periods import HOUR, period_number
from roadrate.operators.cleaning import deduplicate_points, select_finite, usable_points
from roadrate.operators.skew import join_lookup

READINGS = ("speed", "speed_limit", "accel", "hour_of_day", "rain")
LIFETIME_EVENTS = ("over_limit", "excess", "hard_accel", "hard_brake", "night")

_EVENTS = (*LIFETIME_EVENTS, "hard_event", "adverse")
_COUNT_COLUMNS = ("n_points", "n_trips", *[f"{event}_points" for event in _EVENTS])
_MAX_COLUMNS = ("speed_max", "last_event_time")


def tally_points(
    points: DataFrame,
    keys: Sequence[ColumnOrName],
    events: EventThresholds = STANDARD_EVENT_THRESHOLDS,
) -> DataFrame:
    """Compute partial aggregates of deduplicated points per key. `n_trips` is 0, as trips are counted separately."""
    conditions = {
        "over_limit": events.over_limit(),
        "excess": events.excess_speed(),
        "hard_accel": events.hard_accel(),
        "hard_brake": events.hard_brake(),
        "night": events.night(),
        "hard_event": events.hard_event(),
        "adverse": events.bad_weather(),
    }
    return points.groupBy(*keys).agg(
        F.count("*").alias("n_points"),
        F.lit(0).cast("bigint").alias("n_trips"),
        *[F.count_if(conditions[event]).alias(f"{event}_points") for event in _EVENTS],
        F.max("speed").alias("speed_max"),
        F.max("event_time").alias("last_event_time"),
        *partial_moments("speed"),
    )


def add_trip_counts(aggregates: DataFrame, trips: DataFrame) -> DataFrame:
    """Append a row with `n_trips` = 1 for each new trip. `trips` must contain only the grouping keys."""
    return aggregates.unionByName(
        trips.withColumn("n_trips", F.lit(1)), allowMissingColumns=True
    )


def build_merge_aggregates(
    apply_window: Callable[[Column], Column] = lambda agg: agg,
) -> list[Column]:
    """Build the expressions that merge partial aggregates. Pass `apply_window` to evaluate them over a window."""
    return [
        *[apply_window(F.sum(name)).alias(name) for name in _COUNT_COLUMNS],
        *[apply_window(F.max(name)).alias(name) for name in _MAX_COLUMNS],
        *pooled_moments("speed", apply_window),
    ]


def event_shares(*events: str) -> list[Column]:
    return [
        F.try_divide(f"{event}_points", "n_points").alias(f"{event}_share")
        for event in events
    ]


def mean_speed() -> Column:
    return F.try_divide("speed_total", "speed_n")


def lifetime_features() -> list[Column]:
    """Derive a driver's features from their aggregates. With no aggregates, counts are 0 and the rest are null."""
    n_speeds = F.col("speed_n")
    return [
        or_zero("n_points").alias("n_points"),
        or_zero("n_trips").alias("n_trips"),
        mean_speed().alias("speed_mean"),
        F.sqrt(F.try_divide(n_speeds * F.col("speed_var"), n_speeds - 1)).alias(
            "speed_std"
        ),
        F.col("speed_max"),
        *event_shares(*LIFETIME_EVENTS),
        F.col("last_event_time"),
    ]


def with_features_as_of(
    requests: DataFrame,
    as_of_col: str,
    trips: DataFrame,
    events: EventThresholds = STANDARD_EVENT_THRESHOLDS,
) -> DataFrame:
    """Add point-in-time `lifetime_features` for each row's `user_id`, from points received at or before `as_of_col`.

    Points are aggregated per driver and hour, then accumulated in order, so the window size is bounded by
    elapsed hours. Only the requested hours are then processed per arrival time, so a fleet's points are
    never sorted in full or joined directly to its requests.
    """
    keys = ["user_id", "received_at"]
    valid_points = usable_points(trips).filter(F.isnotnull("received_at"))
    hour = period_number("received_at", HOUR)
    hour_keys = ["user_id", "hour"]
    point_columns = ("received_at", "event_time", *READINGS)
    first_arrivals = (
        valid_points.groupBy("user_id", "trip_id")
        .agg(F.min("received_at").alias("received_at"))
        .select(keys)
    )
    request_times = (
        requests.select("user_id", as_of_col)
        .toDF(*keys)
        .dropna()
        .distinct()
        .withColumn("asked", F.lit(True))
    )
    request_hours = request_times.withColumn("hour", hour).select(hour_keys).distinct()

    def filter_to_request_hours(df: DataFrame) -> DataFrame:
        return join_lookup(
            df.withColumn("hour", hour), request_hours, hour_keys, "left_semi"
        ).drop("hour")

    hourly_partials = tally_points(
        deduplicate_points(valid_points, *point_columns).withColumn("hour", hour),
        hour_keys,
        events,
    )
    hourly_totals = (
        add_trip_counts(
            hourly_partials, first_arrivals.withColumn("hour", hour).select(hour_keys)
        )
        .unionByName(
            request_hours.withColumn("asked", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(hour_keys)
        .agg(F.max("asked").alias("asked"), *build_merge_aggregates())
    )
    prior_hours_window = (
        Window.partitionBy("user_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = hourly_totals.select(
        "asked",
        *hour_keys,
        *build_merge_aggregates(lambda agg: agg.over(prior_hours_window)),
    )

    points = filter_to_request_hours(
        select_finite(valid_points, "point_id", "user_id", "trip_id", *point_columns)
    ).distinct()
    arrival_partials = add_trip_counts(
        tally_points(points, keys, events), filter_to_request_hours(first_arrivals)
    )
    timeline = arrival_partials.unionByName(
        request_times, allowMissingColumns=True
    ).withColumn("hour", hour)
    seeded_timeline = timeline.unionByName(
        prior_totals.filter("asked").drop("asked"), allowMissingColumns=True
    )

    running_window = Window.partitionBy("user_id", "hour").orderBy(
        F.asc_nulls_first("received_at")
    )
    as_of_totals = seeded_timeline.select(
        "asked", *keys, *build_merge_aggregates(lambda agg: agg.over(running_window))
    ).filter("asked")
    features = as_of_totals.select(
        "user_id", F.col("received_at").alias(as_of_col), *lifetime_features()
    )
    return join_lookup(requests, features, ["user_id", as_of_col]).fillna(
        0, ["n_points", "n_trips"]
    )
