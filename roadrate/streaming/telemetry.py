"""Streaming jobs for live telemetry points.

Each job takes a stream of points and an output directory and returns a writer; the caller sets the
trigger and starts the query. Every point is either processed or rejected with a reason exactly once,
even if it arrives late, duplicated or out of order.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadrate.functions.events import STANDARD_EVENT_THRESHOLDS, EventThresholds
from roadrate.functions.identity import trip_start_seconds
from roadrate.functions.periods import HOUR, hours_between, period_number
from roadrate.operators import tallies
from roadrate.operators.cleaning import deduplicate_points, select_finite, usable_points
from roadrate.operators.skew import join_lookup, semi_join
from roadrate.session import run_concurrently
from roadrate.sources.incremental import (
    append,
    read_appended,
    read_upserted,
    upsert,
    read_upserted_snapshot,
)
from roadrate.sources.runs import Run
from roadrate.streaming.runtime import (
    build_exactly_once_writer,
    first_arrivals,
    driver_bucket_filter,
    with_bucket,
)

MAX_CLOCK_GAP_HOURS = 24

_POINT_SCHEMA = """
    point_id bigint, user_id string, trip_id string, ts int, event_time timestamp, speed double, speed_limit double"""


def rejection_reason() -> Column:
    """Return a point's rejection reason, or null if it is valid. The result is independent of batching."""
    delay_hours = hours_between("event_time", "received_at")
    return (
        F.when(F.isnull("user_id"), "no_driver")
        .when(F.isnull("event_time"), "no_event_time")
        .when(delay_hours > MAX_CLOCK_GAP_HOURS, "too_late")
        .when(delay_hours < -MAX_CLOCK_GAP_HOURS, "clock_ahead")
    )


def build_valid_points_writer(
    points: DataFrame, output: str, write_valid: Callable[[Run, DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that deduplicates points, passes valid ones to `write_valid` and stores the rejects."""

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        with _deduplicate_points(
            run, batch_df.withColumn("user_id", F.trim("user_id"))
        ) as new_points:
            classified_df = new_points.withColumn("reason", rejection_reason())
            run_concurrently(
                run.spark,
                lambda: write_valid(
                    run, classified_df.filter(F.isnull("reason")).drop("reason")
                ),
                lambda: append(
                    run, "rejected", classified_df.filter(F.isnotnull("reason"))
                ),
            )

    return build_exactly_once_writer(points, output, process_batch)


def read_rejected_points(spark: SparkSession, output: str) -> DataFrame:
    """Read the points rejected by a job built with `build_valid_points_writer`."""
    return read_appended(
        spark,
        output,
        "rejected",
        f"{_POINT_SCHEMA}, received_at timestamp, reason string",
    )


def ingest_points(
    points: DataFrame, output: str, profiles: DataFrame
) -> DataStreamWriter:
    """Append each valid point exactly once, enriched with its driver's policy attributes."""
    policy_df = profiles.select("user_id", "policy_id", "primary_use", "age")

    def write_batch(run: Run, valid_df: DataFrame) -> None:
        append(
            run,
            "points",
            join_lookup(
                valid_df,
                semi_join(policy_df, valid_df, "user_id").distinct(),
                "user_id",
            ),
        )

    return build_valid_points_writer(points, output, write_batch)


def read_ingested_points(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(
        spark,
        output,
        "points",
        f"{_POINT_SCHEMA}, policy_id string, primary_use string, age int",
    )


def hourly_events(
    points: DataFrame, output: str, events: EventThresholds = STANDARD_EVENT_THRESHOLDS
) -> DataStreamWriter:
    """Maintain speeding and hard-event counts per driver and UTC hour, including hours still in progress."""
    return _aggregate_windows(points, output, "1 hour", "1 hour", events)


def read_hourly_events(spark: SparkSession, output: str) -> DataFrame:
    count_cols = [
        f"{event}_points"
        for event in ("over_limit", "excess", "hard_accel", "hard_brake")
    ]
    speed_cols = [
        tallies.mean_speed().alias("mean_speed"),
        F.col("speed_max").alias("max_speed"),
    ]
    return read_upserted(spark, output).select(
        "user_id", "window_start", "n_points", *speed_cols, *count_cols
    )


def weekly_event_rates(
    points: DataFrame, output: str, events: EventThresholds = STANDARD_EVENT_THRESHOLDS
) -> DataStreamWriter:
    """Maintain per-driver event aggregates over seven-day sliding windows starting at each UTC midnight."""
    return _aggregate_windows(points, output, "7 days", "1 day", events)


def read_weekly_event_rates(spark: SparkSession, output: str) -> DataFrame:
    rate_cols = tallies.event_shares("excess", "hard_event", "night", "adverse")
    return read_upserted(spark, output).select(
        "user_id", "window_start", "n_points", *rate_cols
    )


def online_features(
    points: DataFrame, output: str, events: EventThresholds = STANDARD_EVENT_THRESHOLDS
) -> DataStreamWriter:
    """Maintain lifetime aggregates per driver, counting each usable point once even if late or duplicated."""
    trip_keys = ["user_id", "trip_id"]
    departure_hour = F.floor(trip_start_seconds() / HOUR)

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        with (
            _deduplicate_points(run, usable_points(batch_df)) as new_points,
            first_arrivals(
                run, new_points.select(trip_keys), trip_keys, departure_hour
            ) as new_trips,
        ):
            agg_df = tallies.add_trip_counts(
                tallies.tally_points(new_points, ["user_id"], events),
                new_trips.select("user_id"),
            )
            bucket_filter = driver_bucket_filter(new_points, "user_id")
            _upsert_aggregates(
                run,
                with_bucket(agg_df, "user_id"),
                ["bucket", "user_id"],
                new_points,
                bucket_filter,
            )

    return build_exactly_once_writer(points, output, write_batch)


def read_online_features(spark: SparkSession, output: str) -> DataFrame:
    return read_upserted(spark, output).select("user_id", *tallies.lifetime_features())


def compute_batch_features(
    trips: DataFrame, events: EventThresholds = STANDARD_EVENT_THRESHOLDS
) -> DataFrame:
    """Compute lifetime features from stored telemetry in a single batch."""
    points = deduplicate_points(usable_points(trips), "event_time", *tallies.READINGS)
    per_trip_df = tallies.tally_points(
        points, ["user_id", "trip_id"], events
    ).withColumn("n_trips", F.lit(1))
    return (
        per_trip_df.groupBy("user_id")
        .agg(*tallies.build_merge_aggregates())
        .select("user_id", *tallies.lifetime_features())
    )


def find_feature_mismatches(
    online_df: DataFrame, batch_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return drivers whose online and batch features differ, with the names of the mismatched features."""

    def feature_matches(name: str, dtype: str) -> Column:
        online_col = F.col(f"online.{name}")
        batch_col = F.col(f"batch.{name}")
        is_close = (
            F.abs(online_col - batch_col) <= tolerance * (1 + F.abs(batch_col))
            if dtype == "double"
            else F.lit(False)
        )
        return online_col.eqNullSafe(batch_col) | is_close.eqNullSafe(True)

    mismatches = [
        F.when(~feature_matches(name, dtype), name)
        for name, dtype in batch_df.dtypes
        if name != "user_id"
    ]
    return (
        online_df.alias("online")
        .join(batch_df.alias("batch"), "user_id", "full")
        .select("user_id", F.array_compact(F.array(mismatches)).alias("features"))
        .filter(F.size("features") > 0)
    )


def _deduplicate_points(
    run: Run, batch_df: DataFrame
) -> AbstractContextManager[DataFrame]:
    columns = (
        "point_id",
        "user_id",
        "trip_id",
        "ts",
        "event_time",
        "received_at",
        *tallies.READINGS,
    )
    return first_arrivals(
        run,
        select_finite(batch_df, *columns),
        ["point_id"],
        period_number("received_at", HOUR),
    )


def _aggregate_windows(
    points: DataFrame, output: str, duration: str, slide: str, events: EventThresholds
) -> DataStreamWriter:
    """Maintain aggregates per driver and window. Points are pre-aggregated per slide, then merged into windows."""

    def write_batch(run: Run, valid_df: DataFrame) -> None:
        slide_start = F.window("event_time", slide)["start"].alias("window_start")
        agg_df = tallies.tally_points(
            valid_df.select("*", slide_start), ["user_id", "window_start"], events
        )
        if duration != slide:
            agg_df = agg_df.withColumn(
                "window_start", F.window("window_start", duration, slide)["start"]
            )
        cutoff_micros = valid_df.agg(
            F.unix_micros(F.min("event_time") - F.expr(f"INTERVAL {duration}"))
        ).first()[0]
        is_recent = F.col("window_start") > F.timestamp_micros(
            F.lit(cutoff_micros).cast("bigint")
        )
        _upsert_aggregates(
            run, agg_df, ["window_start", "user_id"], valid_df, is_recent
        )

    return build_valid_points_writer(points, output, write_batch)


def _upsert_aggregates(
    run: Run,
    agg_df: DataFrame,
    keys: Sequence[str],
    points: DataFrame,
    state_filter: Column,
) -> None:
    """Merge new aggregates with stored state and upsert only the keys present in `agg_df`.

    Stored state is pruned to rows that match `state_filter` and belong to drivers in `points`.
    """
    agg_df = agg_df.withColumn("is_new", F.lit(True))
    if run.previous:
        stored_df = semi_join(
            read_upserted_snapshot(run.previous).filter(state_filter), points, "user_id"
        )
        agg_df = agg_df.unionByName(stored_df, allowMissingColumns=True)
    merged_df = agg_df.groupBy(*keys).agg(
        *tallies.build_merge_aggregates(), F.bool_or("is_new").alias("is_new")
    )
    upsert(run, merged_df.filter("is_new").drop("is_new"), keys)
