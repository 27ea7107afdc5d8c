"""Normalize risk score feeds and assign score bands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrate.functions.bands import (
    PROBABILITY_CATEGORY,
    SCORE_BAND_NUMBER,
    SCORE_CATEGORY,
    SCORE_TIER,
)
from roadrate.functions.numbers import clamp, finite_or_null
from roadrate.operators.cleaning import select_finite
from roadrate.operators.skew import get_latest_per_key

NEUTRAL_SCORE = 50.0
RISK_COLUMNS = ("risk_probability", "risk_score", "risk_category")
SCORE_VERSION = ("scored_at", "score_id")


def fill_missing_scores(feed: DataFrame) -> DataFrame:
    """Derive a missing probability or score from the other, dropping records that have neither."""
    probability = finite_or_null("risk_probability")
    score = finite_or_null("risk_score")
    return feed.filter(probability.isNotNull() | score.isNotNull()).select(
        F.trim("driver_id").alias("driver_id"),
        *SCORE_VERSION,
        F.coalesce(probability, score / 100).alias("risk_probability"),
        F.coalesce(score, F.bround(clamp(100 * probability, 0.0, 100.0), 2)).alias(
            "risk_score"
        ),
    )


def get_latest_scores(feed: DataFrame) -> DataFrame:
    """Return each driver's latest score by scoring time, regardless of arrival order."""
    return get_latest_per_key(fill_missing_scores(feed), ["driver_id"], SCORE_VERSION)


def current_scores(feed: DataFrame) -> DataFrame:
    """Return each driver's latest score with its customer-facing category."""
    category = PROBABILITY_CATEGORY.of("risk_probability").alias("risk_category")
    return get_latest_scores(feed).select(
        "driver_id", "score_id", "risk_probability", "risk_score", category
    )


def get_trip_scores(feed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per scored trip with the given columns."""
    return select_finite(feed, "trip_id", *columns).distinct()


def get_trip_probabilities(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the scored trips whose `p_claim` is between 0 and 1."""
    return get_trip_scores(
        feed.filter(F.col("p_claim").between(0, 1)), "p_claim", *columns
    )


def with_score_bands(drivers: DataFrame) -> DataFrame:
    """Add the 0-100 score, category and tier derived from a model's `risk_probability`."""
    percent = 100 * F.col("risk_probability")
    return drivers.withColumn("risk_score", F.bround(percent, 2)).withColumns(
        {
            "risk_category": SCORE_CATEGORY.of(percent),
            "pricing_tier": SCORE_TIER.of("risk_score"),
        }
    )


def compute_band_distribution(scores: DataFrame) -> DataFrame:
    """Count drivers per score band. Bands 1-5 always appear; band 0 only if some scores are out of range."""
    band_counts = scores.groupBy(
        SCORE_BAND_NUMBER.of("risk_score").alias("band_no")
    ).count()
    zero_counts = scores.sparkSession.range(1, 6, 1, 1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    bands = (
        band_counts.union(zero_counts)
        .groupBy("band_no")
        .agg(F.sum("count").alias("n_drivers"))
    )
    return bands.select(
        "band_no",
        F.get(F.lit(list(SCORE_CATEGORY.values)), "band_no").alias("risk_category"),
        F.get(F.lit(list(SCORE_TIER.values)), "band_no").alias("pricing_tier"),
        "n_drivers",
        F.try_divide("n_drivers", F.sum("n_drivers").over(Window.partitionBy())).alias(
            "driver_share"
        ),
    )
