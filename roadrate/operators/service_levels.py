"""Service-level metrics: trip capture rate and score freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate.functions.identity import trip_start_seconds
from roadrate.functions.numbers import share
from roadrate.functions.periods import hours_between, utc_month
from roadrate.operators.scores import get_trip_scores

TARGET_CAPTURE_RATE = 0.95
TARGET_LATENCY_HOURS = 24.0


def compute_capture_rates(
    trips: DataFrame, labels: DataFrame, target_rate: float = TARGET_CAPTURE_RATE
) -> DataFrame:
    """Compute the share of known trips with telemetry, and their mean sample completeness, by trip start month.

    A trip is known if it appears in telemetry or in a claim report. Samples are numbered from 0, so a gap in
    the sequence is a lost sample. Trips whose id encodes no start time are grouped under a null month.
    """
    sample_index = F.when(F.col("ts") >= 0, F.col("ts")).alias("ts")
    records = trips.select("trip_id", sample_index).unionByName(
        labels.select("trip_id"), allowMissingColumns=True
    )
    # Count distinct samples with a bitmap to avoid shuffling every sample.
    sample_counts = (
        records.filter(F.isnotnull("trip_id"))
        .groupBy("trip_id", F.floor(F.col("ts") / 64))
        .agg(
            F.bit_or(F.expr("shiftleft(1L, ts % 64)")).alias("seen"),
            F.max("ts").alias("ts"),
        )
        .groupBy("trip_id")
        .agg(
            F.sum(F.bit_count("seen")).alias("n_received"),
            (F.max("ts").cast("bigint") + 1).alias("n_taken"),
        )
    )
    is_captured = F.col("n_received") > 0
    return sample_counts.groupBy(
        utc_month(F.timestamp_seconds(trip_start_seconds())).alias("month_start")
    ).agg(
        F.count("*").alias("n_trips"),
        F.count_if(is_captured).alias("n_captured"),
        share(is_captured).alias("capture_rate"),
        F.avg(F.col("n_received") / F.col("n_taken")).alias("sample_rate"),
        (share(is_captured) > target_rate).alias("target_met"),
    )


def compute_score_freshness(
    trips: DataFrame, feed: DataFrame, target_hours: float = TARGET_LATENCY_HOURS
) -> DataFrame:
    """Count trips scored within the latency target, by the arrival month of each trip's last point.

    A score is stale if points arrived after it, and late if it lags the last point by more than `target_hours`.
    """
    arrivals = (
        trips.filter(F.isnotnull("trip_id"))
        .groupBy("trip_id")
        .agg(F.max("received_at").alias("arrived_at"))
    )
    latency_hours = hours_between("arrived_at", "scored_at")
    is_fresh = latency_hours.between(0, target_hours)
    return (
        arrivals.join(get_trip_scores(feed, "scored_at"), "trip_id", "left")
        .groupBy(utc_month("arrived_at").alias("month_start"))
        .agg(
            F.count("*").alias("n_trips"),
            F.count_if(is_fresh).alias("n_fresh"),
            F.count_if(latency_hours > target_hours).alias("n_late"),
            F.count_if(latency_hours < 0).alias("n_stale"),
            F.count_if(latency_hours.isNull()).alias("n_unscored"),
            share(is_fresh).alias("fresh_share"),
            F.avg(F.when(latency_hours >= 0, latency_hours)).alias("mean_wait_hours"),
        )
    )
