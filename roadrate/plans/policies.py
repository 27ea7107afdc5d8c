"""Queries for the driver score feed and the annual quotes derived from it."""

from pyspark.sql import DataFrame, SparkSession

from roadrate.functions.policy_rates import PolicyRates
from roadrate.operators import policies, portfolio, scores
from roadrate.session import materialize
from roadrate.sources.tables import read_optional, read_policy_tables, read_table


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's latest score from the feed, with probability, score and category all populated."""
    return scores.current_scores(read_table(spark, data_dir, "score_feed"))


def risk_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drivers in each of the five risk categories and their tiers."""
    return scores.compute_band_distribution(current_scores(spark, data_dir))


def pricing_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored driver's rating attributes, using the standard defaults for missing values."""
    driver_scores = current_scores(spark, data_dir).select("driver_id", "risk_score")
    return policies.with_rating_facts(
        driver_scores, *read_policy_tables(spark, data_dir)
    )


def policy_quotes(
    spark: SparkSession, data_dir: str, rates: PolicyRates = PolicyRates()
) -> DataFrame:
    """Build a quote for each scored driver, with rating attributes, factors, premium and tier."""
    return policies.price_policies(pricing_input(spark, data_dir), rates)


def quote_breakdown(
    spark: SparkSession, data_dir: str, rates: PolicyRates = PolicyRates()
) -> DataFrame:
    """Break down each quote into rating bands, factors and their contributions to the premium."""
    return policy_quotes(spark, data_dir, rates).select(
        "driver_id", *policies.BREAKDOWN_COLUMNS
    )


def premium_summary(
    spark: SparkSession, data_dir: str, rates: PolicyRates = PolicyRates()
) -> DataFrame:
    """Summarize quoted premiums, risk scores and their correlation, overall and by tier."""
    quotes = policy_quotes(spark, data_dir, rates).select(
        "pricing_tier", "premium", "risk_score"
    )
    return portfolio.premium_summary(materialize(quotes))


def extreme_premiums(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 5,
    rates: PolicyRates = PolicyRates(),
) -> DataFrame:
    """Return the quotes with the highest and lowest premiums for review."""
    quotes = policy_quotes(spark, data_dir, rates).select(
        "driver_id", "risk_score", "premium", *policies.PRICE_COLUMNS
    )
    return portfolio.extreme_premiums(materialize(quotes), top_n)


def renewal_premium_cap(
    spark: SparkSession, data_dir: str, rates: PolicyRates = PolicyRates()
) -> DataFrame:
    """Price each quote as a renewal, capping the change from the current premium."""
    profiles = read_optional(spark, data_dir, "driver_profile")
    return policies.cap_renewals(policy_quotes(spark, data_dir, rates), profiles, rates)


def loss_ratio_by_score_band(
    spark: SparkSession, data_dir: str, rates: PolicyRates = PolicyRates()
) -> DataFrame:
    """Compute the loss ratio from actual claims and premiums for each 20-point score band."""
    labels = read_table(spark, data_dir, "trip_labels")
    return portfolio.loss_ratio_by_band(policy_quotes(spark, data_dir, rates), labels)


def fairness_by_group(
    spark: SparkSession, data_dir: str, rates: PolicyRates = PolicyRates()
) -> DataFrame:
    """Audit scores, premiums and error rates by gender and by age band."""
    return portfolio.fairness_audit(
        policy_quotes(spark, data_dir, rates),
        read_optional(spark, data_dir, "driver_profile"),
        read_table(spark, data_dir, "trip_labels"),
    )


def capped_rate_calibration(
    spark: SparkSession, data_dir: str, rates: PolicyRates = PolicyRates()
) -> DataFrame:
    """Calibrate the overall rate level to the target loss ratio, keeping each quoted premium within its bounds."""
    labels = read_table(spark, data_dir, "trip_labels")
    return policies.calibrate_within_bounds(
        policy_quotes(spark, data_dir, rates), labels, rates
    )
