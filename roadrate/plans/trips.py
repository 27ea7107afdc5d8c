"""Queries for trip-level rating and pricing."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrate.functions.usage_rates import (
    LEGACY_TARIFF,
    UsageTariff,
    proxy_loss,
    proxy_score,
)
from roadrate.models.predictor import Predictor
from roadrate.models.prices import (
    PriceModelSettings,
    TreeRegressor,
    fit_price_model,
    with_price_features,
)
from roadrate.operators import tiers, trip_facts, usage
from roadrate.operators.cleaning import CleaningFit
from roadrate.operators.rollups import TRIP_METRICS
from roadrate.operators.skew import join_lookup
from roadrate.operators.tiers import TierRates
from roadrate.plans.telemetry import trip_features
from roadrate.session import run_concurrently, materialize
from roadrate.sources import files
from roadrate.sources.runs import Run, get_current_run
from roadrate.sources.tables import (
    conform_to_schema,
    find_table,
    read_optional,
    read_policy_tables,
    read_table,
)

log = logging.getLogger(__name__)

FOREST_PRICER = PriceModelSettings(
    candidates=(TreeRegressor("forest", trees=200, depth=12, min_leaf_size=2),)
)
COST_MODEL = "cost_model"


def trips_in_context(
    spark: SparkSession, data_dir: str, cleaning_fit: CleaningFit | None = None
) -> DataFrame:
    """Return trip metrics enriched with driver, vehicle and area attributes."""
    return trip_facts.build_enriched_trips(
        read_table(spark, data_dir, "trips"),
        *read_policy_tables(spark, data_dir),
        read_optional(spark, data_dir, "area_context"),
        cleaning_fit,
    )


def trip_rating_input(
    spark: SparkSession, data_dir: str, cleaning_fit: CleaningFit | None = None
) -> DataFrame:
    """Build the trip pricing input: enriched trips with their score, expected loss and claim outcome.

    Falls back to proxies for score and expected loss if `data_dir` has no trip score feed.
    """
    labels = read_optional(spark, data_dir, "trip_labels")
    if find_table(spark, data_dir, "trip_score_feed"):
        feed = read_table(spark, data_dir, "trip_score_feed")
        trips, losses = run_concurrently(
            spark,
            lambda: trips_in_context(spark, data_dir, cleaning_fit),
            lambda: tiers.expected_losses(feed, labels),
        )
        scored_trips = trip_facts.with_trip_score(
            trip_facts.with_claims(trips, labels), feed
        )
        rated_trips = trip_facts.with_expected_loss(scored_trips, losses)
    else:
        log.warning(
            "There are no trip scores in %s; pricing from proxy scores.", data_dir
        )
        trips = trip_facts.with_claims(
            trips_in_context(spark, data_dir, cleaning_fit), labels
        )
        rated_trips = materialize(trip_facts.with_proxies(trips))
    return rated_trips.select(
        "trip_id",
        "user_id",
        "vehicle_id",
        *TRIP_METRICS,
        *trip_facts.DRIVER_ATTRIBUTES,
        *trip_facts.VEHICLE_ATTRIBUTES,
        *trip_facts.AREA_ATTRIBUTES,
        "risk_score_trip",
        "expected_loss",
        "claim",
        "claim_loss",
    )


def trip_usage_factors(
    spark: SparkSession, data_dir: str, tariff: UsageTariff = UsageTariff()
) -> DataFrame:
    """Compute each trip's premium factors for risk quintile, usage and driving behaviour."""
    feed = read_optional(spark, data_dir, "trip_score_feed")
    trips = materialize(
        trip_facts.with_trip_score(trip_features(spark, data_dir).drop("user_id"), feed)
    )
    factors = usage.usage_factors(trips, tariff)
    return trips.withColumns(factors).select("trip_id", *factors)


def trip_policy_factors(
    spark: SparkSession, data_dir: str, tariff: UsageTariff = UsageTariff()
) -> DataFrame:
    """Compute each trip's premium factors for driver history, vehicle and area context."""
    factors = usage.policy_factors(tariff)
    return (
        trips_in_context(spark, data_dir)
        .withColumns(factors)
        .select("trip_id", *factors)
    )


def fallback_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a proxy safety score and expected loss per trip, for pricing when no model scores exist."""
    vehicles = trip_facts.get_rated_vehicles(
        read_optional(spark, data_dir, "vehicle_assignments"),
        read_optional(spark, data_dir, "vehicle_info"),
    )
    return join_lookup(trip_features(spark, data_dir), vehicles, "user_id").select(
        "trip_id", proxy_score().alias("proxy_score"), proxy_loss().alias("proxy_loss")
    )


def usage_premiums(
    spark: SparkSession,
    data_dir: str,
    tariff: UsageTariff = UsageTariff(),
    cleaning_fit: CleaningFit | None = None,
) -> DataFrame:
    """Compute each trip's rule-based premium, its breakdown, and the premium calibrated to the target loss ratio."""
    priced_trips = usage.price_by_rules(
        trip_rating_input(spark, data_dir, cleaning_fit), tariff
    )
    return usage.calibrate_to_loss_ratio(priced_trips, tariff.target_loss_ratio)


def legacy_usage_premiums(
    spark: SparkSession, data_dir: str, tariff: UsageTariff = LEGACY_TARIFF
) -> DataFrame:
    """Price enriched trips under the legacy tariff, which does not require claims data."""
    feed = read_optional(spark, data_dir, "trip_score_feed")
    return usage.price_by_rules(
        trip_facts.with_trip_score(trips_in_context(spark, data_dir), feed), tariff
    )


def score_quintile_segments(
    spark: SparkSession, data_dir: str, tariff: UsageTariff = UsageTariff()
) -> DataFrame:
    """Compare trip premiums with actual claims by score quintile."""
    return usage.quintile_segments(usage_premiums(spark, data_dir, tariff))


def score_band_segments(
    spark: SparkSession, data_dir: str, tariff: UsageTariff = LEGACY_TARIFF
) -> DataFrame:
    """Compare legacy premiums with actual claims across the tariff's five fixed 20-point score bands."""
    labels = read_table(spark, data_dir, "trip_labels")
    priced_trips = trip_facts.with_claims(
        legacy_usage_premiums(spark, data_dir, tariff), labels
    )
    return usage.fixed_segments(priced_trips, "rule_premium").drop("pricer")


def cumulative_premium_loss(
    spark: SparkSession, data_dir: str, tariff: UsageTariff = UsageTariff()
) -> DataFrame:
    """Compute cumulative shares of trips, premium and loss, ordered from highest to lowest risk."""
    return usage.cumulative_shares(usage_premiums(spark, data_dir, tariff))


def rule_vs_model_premiums(
    spark: SparkSession,
    data_dir: str,
    tariff: UsageTariff = LEGACY_TARIFF,
    model: PriceModelSettings = FOREST_PRICER,
) -> DataFrame:
    """Compare the spread and savings of rule-based premiums with those of a random forest trained on them."""
    trips = materialize(
        with_price_features(legacy_usage_premiums(spark, data_dir, tariff), model)
    )
    predictor, _ = fit_price_model(trips, "rule_premium", tariff.base_premium, model)
    premium_columns = {"rule": "rule_premium", "model": "ml_premium"}
    return usage.premium_spread(
        predictor.predict(trips, "ml_premium"), premium_columns, tariff.base_premium
    )


def trip_prices(
    spark: SparkSession,
    data_dir: str,
    rates: TierRates = TierRates(),
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the expected loss, tier and suggested premium for each trip that has a claim probability.

    Probability and cost come from the models saved in `model_dir` if given, otherwise from the trip score feed.
    """
    if model_dir:
        trips = materialize(
            _score_with_saved_models(get_current_run(spark, model_dir), data_dir)
        )
        feed = conform_to_schema(trips, "trip_score_feed")
    else:
        feed = read_table(spark, data_dir, "trip_score_feed")
        trips = trip_features(spark, data_dir)
    losses = tiers.expected_losses(
        feed, read_optional(spark, data_dir, "trip_labels"), rates
    )
    return tiers.price_trips(
        losses, trips, read_optional(spark, data_dir, "vehicle_assignments"), rates
    )


def exposure_weighted_pricing(
    spark: SparkSession, data_dir: str, rates: TierRates = TierRates()
) -> DataFrame:
    """Aggregate trip prices by driver and by vehicle, weighted by trip mileage."""
    return tiers.weight_by_exposure(trip_prices(spark, data_dir, rates))


def custom_tier_pricing(
    spark: SparkSession, data_dir: str, rates: TierRates = TierRates()
) -> DataFrame:
    """Price every scored trip under each custom tier plan. Invalid plans fall back to the default tiers."""
    plans = tiers.parse_tier_plans(read_table(spark, data_dir, "tier_plans"))
    for (plan_name,) in (
        plans.filter(F.isnull("tiers")).select("plan_name").toLocalIterator()
    ):
        log.warning("The tier plan %r is unusable; the default tiers apply.", plan_name)
    return tiers.price_under_plans(
        read_table(spark, data_dir, "trip_score_feed"), plans, rates
    )


def _score_with_saved_models(run: Run, data_dir: str) -> DataFrame:
    """Predict `p_claim` for each trip, plus `log_severity` if the run has a readable claim cost model."""
    spark = run.spark
    output_columns = ["trip_id", "user_id", "miles", "p_claim"]
    trips = trips_in_context(spark, data_dir, CleaningFit.load(run))
    scored_trips = Predictor.load(spark, run.path("model")).predict(trips, "p_claim")
    if not files.exists(spark, run.path(COST_MODEL)):
        return scored_trips.select(output_columns)
    try:
        cost_model = Predictor.load(spark, run.path(COST_MODEL))
    except (Py4JJavaError, PySparkException, ValueError, KeyError, TypeError) as error:
        log.warning(
            "The cost model in %s is unreadable; the usual severity applies. %s",
            run.path(""),
            error,
        )
        return scored_trips.select(output_columns)
    return cost_model.predict(scored_trips, "log_severity").select(
        *output_columns, "log_severity"
    )
