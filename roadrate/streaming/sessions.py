"""Sessionize streaming telemetry points into driving sessions.

Spark's `session_window` emits a session only after the watermark has passed it, and drops points that
arrive later. This job uses the stored sessions as its state instead: each micro-batch is merged with its
drivers' recent sessions, and a session is visible as soon as its first point arrives.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadrate.functions.events import STANDARD_EVENT_THRESHOLDS, EventThresholds
from roadrate.functions.numbers import flag
from roadrate.functions.periods import period_number
from roadrate.operators.skew import semi_join
from roadrate.session import create_empty_df
from roadrate.sources.incremental import read_upserted, upsert, read_upserted_snapshot
from roadrate.sources.runs import Run
from roadrate.streaming.runtime import staged
from roadrate.streaming.telemetry import build_valid_points_writer

SESSION_GAP_SECONDS = 300

_KEYS = ["user_id", "session_end"]


def driving_sessions(
    points: DataFrame, output: str, events: EventThresholds = STANDARD_EVENT_THRESHOLDS
) -> DataStreamWriter:
    """Maintain a table of each driver's sessions, split on inactivity gaps. A late point may merge two sessions."""

    def write_batch(run: Run, valid_points_df: DataFrame) -> None:
        with staged(run.spark, _build_spans(valid_points_df, events)) as spans_df:
            existing_df = _read_candidate_sessions(run, spans_df)
            previous_counts_df = existing_df.select(
                *_KEYS, F.col("n_points").alias("n_before")
            )
            joined_df = _merge_spans(existing_df.union(spans_df)).join(
                previous_counts_df, _KEYS, "full"
            )
            changes_df = joined_df.filter(
                ~F.col("n_points").eqNullSafe(F.col("n_before"))
            ).select(spans_df.columns)
            upsert(run, changes_df, _KEYS, deleted=F.isnull("n_points"))

    return build_valid_points_writer(points, output, write_batch)


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    mean_speed = F.try_divide("speed_sum", "n_speeds").alias("mean_speed")
    sessions_df = read_upserted(spark, output)
    return sessions_df.select(
        "user_id", "session_start", "session_end", "n_points", mean_speed, "hard_events"
    )


def _session_gap() -> Column:
    return F.make_dt_interval(secs=F.lit(SESSION_GAP_SECONDS))


def _build_spans(points: DataFrame, events: EventThresholds) -> DataFrame:
    """Aggregate points into one span per driver and time slot.

    Each slot is as long as the session gap, so it can't contain points from two sessions.
    """
    grouped_by_slot = points.groupBy(
        "user_id", period_number("event_time", SESSION_GAP_SECONDS).alias("slot")
    )
    return grouped_by_slot.agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("n_points"),
        F.count("speed").alias("n_speeds"),
        F.sum("speed").alias("speed_sum"),
        F.count_if(events.hard_event()).alias("hard_events"),
    ).drop("slot")


def _read_candidate_sessions(run: Run, spans_df: DataFrame) -> DataFrame:
    """Read the stored sessions of the drivers in `spans_df` that end at most one session gap before the earliest span."""
    if run.previous is None:
        return create_empty_df(run.spark, spans_df.schema)
    cutoff_micros = spans_df.agg(
        F.unix_micros(F.min("session_start") - _session_gap())
    ).first()[0]
    is_recent = F.col("session_end") >= F.timestamp_micros(
        F.lit(cutoff_micros).cast("bigint")
    )
    return semi_join(
        read_upserted_snapshot(run.previous).filter(is_recent), spans_df, "user_id"
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each driver's spans that overlap or are within the session gap of each other.

    A driver has at most two spans per time slot, so the size of a window partition is bounded by
    the time range, regardless of how many points the driver sends.
    """
    driver_window = Window.partitionBy("user_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_points", "n_speeds", "speed_sum", "hard_events")
    ]
    return (
        spans_df.withColumn(
            "opens", flag(F.col("session_start") > max_previous_end + _session_gap())
        )
        .withColumn("session", F.sum("opens").over(driver_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_exprs
        )
    )
