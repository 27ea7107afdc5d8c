"""Build the customer dashboard tables and chart data from raw telemetry."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadrate.functions.bands import PROBABILITY_CATEGORY
from roadrate.functions.events import (
    DASHBOARD_EVENT_THRESHOLDS,
    EventThresholds,
    has_valid_hour,
)
from roadrate.functions.identity import full_name, random_sort_key, sort_prefix_hash
from roadrate.functions.numbers import (
    sum_columns,
    clamp,
    finite_or_null,
    or_zero,
    round_for_comparison,
    share,
    total,
)
from roadrate.operators.claims import is_claim
from roadrate.operators.cleaning import (
    filter_points_with_driver,
    primary_vehicles,
    safety_total,
    select_finite,
)
from roadrate.operators.ordering import add_running_totals, rank_top_n
from roadrate.operators.scores import RISK_COLUMNS
from roadrate.operators.skew import join_lookup, apply_per_key, get_top_n_per_key
from roadrate.session import materialize

# Driver metric weights for the fallback risk score and the best-behaviour leaderboard.
FALLBACK_RISK_WEIGHTS = {
    "pct_excess_speed": 1.5,
    "pct_over_limit": 0.5,
    "hard_accel_rate": 1.0,
    "hard_brake_rate": 1.0,
    "brake_frequency": 0.3,
    "night_frac": 0.2,
    "adverse_frac": 0.2,
    "events_per_100km": 1 / 50,
}
LEADERBOARD_WEIGHTS = {
    "pct_excess_speed": 1.5,
    "hard_accel_rate": 1.0,
    "hard_brake_rate": 1.0,
    "events_per_100km": 1 / 50,
}

# Maps each bar label in the event chart to its driver metric.
EVENT_CHART = {
    "Over limit": "pct_over_limit",
    "Excess speed": "pct_excess_speed",
    "Hard accel": "hard_accel_rate",
    "Hard brake": "hard_brake_rate",
    "Night": "night_frac",
    "Adverse": "adverse_frac",
}

# What-if scenarios: percentage reductions in excess speed, night driving and bad-weather driving.
SCENARIO_CUTS = ("excess_cut", "night_cut", "adverse_cut")
SCENARIOS = tuple(itertools.product((0, 10, 50), (0, 50), (0, 50)))


@dataclass(frozen=True)
class IndicativeRates:
    """Rating parameters for the dashboard premium: a base premium plus a capped, weighted risk uplift."""

    base_premium: float = 600.0
    risk_weight: float = 0.8
    excess_weight: float = 0.4
    night_weight: float = 0.2
    adverse_weight: float = 0.2
    max_uplift: float = 0.5

    def premium(
        self,
        excess_cut: Column | float = 0,
        night_cut: Column | float = 0,
        adverse_cut: Column | float = 0,
    ) -> Column:
        """Return the unrounded premium after reducing the three behaviour metrics by the given percentages."""
        uplift = (
            self.risk_weight * F.col("risk_probability")
            + self.excess_weight * F.col("pct_excess_speed") * (1 - excess_cut / 100)
            + self.night_weight * F.col("night_frac") * (1 - night_cut / 100)
            + self.adverse_weight * F.col("adverse_frac") * (1 - adverse_cut / 100)
        )
        return self.base_premium * (1 + clamp(uplift, 0.0, self.max_uplift))


def driver_points(trips: DataFrame, *columns: str) -> DataFrame:
    """Select `driver_id` and the given columns from all raw points that have a driver."""
    return select_finite(
        filter_points_with_driver(trips).withColumnRenamed("user_id", "driver_id"),
        "driver_id",
        *columns,
    )


def driving_metrics(
    trips: DataFrame, thresholds: EventThresholds = DASHBOARD_EVENT_THRESHOLDS
) -> DataFrame:
    """Aggregate speed, event and distance metrics per driver, without cleaning or deduplicating the points."""
    input_cols = (
        "speed",
        "speed_limit",
        "accel",
        "is_brake",
        "hour_of_day",
        "rain",
        "distance_km",
    )
    drivers = (
        driver_points(trips, *input_cols)
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
            F.var_samp("speed").alias("speed_var"),
            share(thresholds.over_limit()).alias("pct_over_limit"),
            share(thresholds.excess_speed()).alias("pct_excess_speed"),
            share(thresholds.hard_accel()).alias("hard_accel_rate"),
            share(thresholds.hard_brake()).alias("hard_brake_rate"),
            share(thresholds.braking()).alias("brake_frequency"),
            share(thresholds.night()).alias("night_frac"),
            share(thresholds.rush_hour()).alias("rush_frac"),
            share(thresholds.bad_weather()).alias("adverse_frac"),
            total("distance_km").alias("km_total"),
        )
    )
    km = F.col("km_total")
    per_100km = (
        100
        * F.col("n_rows")
        * sum_columns(["pct_excess_speed", "hard_accel_rate", "hard_brake_rate"])
        / km
    )
    return drivers.withColumn(
        "events_per_100km", F.when(km > 0, per_100km).otherwise(0.0)
    )


def driver_metrics(
    trips: DataFrame,
    labels: DataFrame,
    thresholds: EventThresholds = DASHBOARD_EVENT_THRESHOLDS,
) -> DataFrame:
    """Return `driving_metrics` with each driver's trip count and the fraction of trips with a claim."""
    driver_trips = (
        driver_points(trips, "trip_id").filter(F.col("trip_id").isNotNull()).distinct()
    )
    claim_trips = (
        labels.filter(is_claim())
        .select("trip_id", F.lit(True).alias("claimed"))
        .distinct()
    )
    claim_history = (
        join_lookup(driver_trips, claim_trips, "trip_id")
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("n_trips"),
            share(F.col("claimed")).alias("driver_claim_rate"),
        )
    )
    metrics = driving_metrics(trips, thresholds)
    return (
        metrics.join(claim_history, "driver_id", "left")
        .fillna(0, ["n_trips", "driver_claim_rate"])
        .select(
            "driver_id", "n_rows", "n_trips", *metrics.columns[2:], "driver_claim_rate"
        )
    )


def fallback_risk(metrics: DataFrame) -> DataFrame:
    """Add a heuristic risk: the behaviour score's percentile rank in the portfolio, using average ranks for ties."""
    drivers = materialize(
        metrics.withColumn("behavior_score", _weighted_sum(FALLBACK_RISK_WEIGHTS))
    )
    keyed_drivers = drivers.withColumn("level", round_for_comparison("behavior_score"))
    score_counts = add_running_totals(
        keyed_drivers.groupBy("level").count(), ["level"], ["count"]
    )
    avg_rank = F.col("cum_count") - (F.col("count") + 1) / 2
    probability = avg_rank / F.greatest(F.col("total_count") - 1, F.lit(1))
    return join_lookup(
        keyed_drivers,
        score_counts.select("level", probability.alias("risk_probability")),
        "level",
    ).select(
        *drivers.columns,
        "risk_probability",
        (100 * F.col("risk_probability")).alias("risk_score"),
        PROBABILITY_CATEGORY.of("risk_probability").alias("risk_category"),
    )


def with_risk(metrics: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each driver's model risk, or the fallback risk where no model has scored the driver."""
    model_scores = scores.select("driver_id", F.struct(*RISK_COLUMNS).alias("model"))
    has_model = F.col("model").isNotNull()
    risk_exprs = {
        name: F.when(has_model, F.col("model")[name]).otherwise(F.col(name))
        for name in RISK_COLUMNS
    }
    return (
        fallback_risk(metrics)
        .join(model_scores, "driver_id", "left")
        .withColumns(
            {
                **risk_exprs,
                "risk_source": F.when(has_model, "model").otherwise("synthetic"),
            }
        )
        .drop("model")
    )


def with_names(drivers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `driver_name` and `gender`."""
    names = profiles.select(
        F.col("user_id").alias("driver_id"), full_name().alias("driver_name"), "gender"
    )
    return drivers.join(names.distinct(), "driver_id", "left")


def driver_table(
    drivers: DataFrame,
    assignments: DataFrame,
    vehicles: DataFrame,
    rates: IndicativeRates = IndicativeRates(),
) -> DataFrame:
    """Build the main dashboard table from driver metrics already enriched with risk and names."""
    safety_scores = vehicles.select(
        "vehicle_id", safety_total().cast("bigint").alias("safety_score")
    ).distinct()
    driver_vehicles = primary_vehicles(assignments, safety_scores).withColumnRenamed(
        "user_id", "driver_id"
    )
    return drivers.join(driver_vehicles, "driver_id", "left").select(
        "driver_id",
        "driver_name",
        "gender",
        "vehicle_id",
        or_zero("safety_score").alias("safety_score"),
        "n_trips",
        "km_total",
        "pct_excess_speed",
        "night_frac",
        "adverse_frac",
        sum_columns(["hard_accel_rate", "hard_brake_rate"]).alias("hard_event_rate"),
        "driver_claim_rate",
        "risk_source",
        *RISK_COLUMNS,
        F.round(rates.premium(), 2).alias("predicted_premium"),
    )


def simulate_premium_scenarios(
    drivers: DataFrame,
    scenarios: Sequence[Sequence[int]] = SCENARIOS,
    rates: IndicativeRates = IndicativeRates(),
) -> DataFrame:
    """Return each driver's current and simulated premium for each scenario of `SCENARIO_CUTS` values."""
    structs = [
        F.struct([F.lit(pct).alias(name) for name, pct in zip(SCENARIO_CUTS, scenario)])
        for scenario in scenarios
    ]
    return drivers.select("*", F.inline(F.array(structs))).select(
        "driver_id",
        *SCENARIO_CUTS,
        rates.premium().alias("predicted_premium"),
        rates.premium(*map(F.col, SCENARIO_CUTS)).alias("simulated_premium"),
    )


def leaderboards(
    drivers: DataFrame, top_n: int = 10, rates: IndicativeRates = IndicativeRates()
) -> DataFrame:
    """Return the top drivers on the lowest-risk and best-behaviour leaderboards."""

    def build_board(name: str, metric: Column) -> DataFrame:
        leaders = rank_top_n(
            drivers.withColumn("board_value", metric),
            [round_for_comparison("board_value"), "driver_id"],
            top_n,
        )
        return leaders.select(
            F.lit(name).alias("board"),
            "place",
            "driver_id",
            "driver_name",
            "board_value",
            "n_trips",
            "km_total",
            F.round(rates.premium(), 2).alias("predicted_premium"),
        )

    return build_board("lowest_risk", F.col("risk_probability")).union(
        build_board("best_behavior", _weighted_sum(LEADERBOARD_WEIGHTS))
    )


def risk_list(scores: DataFrame, profiles: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the name, risk and trip count of every scored driver, with nulls where a source has no match."""
    trip_counts = (
        driver_points(trips, "trip_id")
        .groupBy("driver_id")
        .agg(F.count_distinct("trip_id").alias("n_trips"))
    )
    return (
        with_names(scores, profiles)
        .join(trip_counts, "driver_id", "left")
        .select("driver_id", "driver_name", "gender", *RISK_COLUMNS, "n_trips")
    )


def event_rates(metrics: DataFrame) -> DataFrame:
    """Unpivot the event chart metrics into one percentage per driver and event type."""
    rate_cols = [
        (100 * F.col(metric)).alias(label) for label, metric in EVENT_CHART.items()
    ]
    return metrics.unpivot("driver_id", rate_cols, "metric", "rate_pct")


def recent_points(trips: DataFrame, limit: int = 50) -> DataFrame:
    """Return each driver's latest points by device event time, numbered from 0 in `seq`, oldest first."""
    output_cols = (
        "point_id",
        "trip_id",
        "ts",
        "event_time",
        "speed",
        "speed_limit",
        "accel",
    )
    points = driver_points(trips.filter(F.col("event_time").isNotNull()), *output_cols)
    latest_points = get_top_n_per_key(
        points, "driver_id", [F.desc("event_time"), F.desc("point_id")], limit
    )
    row_number = F.row_number().over(_driver_window().orderBy("event_time", "point_id"))
    return latest_points.select(
        "driver_id", (row_number - 1).alias("seq"), *output_cols
    )


def map_sample(trips: DataFrame, limit: int = 2000, seed: int = 42) -> DataFrame:
    """Return a deterministic uniform sample of at most `limit` positions per driver."""
    geolocated = trips.filter(
        finite_or_null("lat").isNotNull() & finite_or_null("lon").isNotNull()
    )
    points = driver_points(geolocated, "point_id", "lat", "lon")
    sampled = get_top_n_per_key(
        points,
        "driver_id",
        [random_sort_key("point_id", seed), F.col("point_id")],
        limit,
    )
    return sampled.select("point_id", "driver_id", "lat", "lon")


def speed_histogram(trips: DataFrame, bins: int = 35) -> DataFrame:
    """Build a speed histogram per driver, with equal-width bins between that driver's minimum and maximum speed."""
    speed = F.col("speed")
    low = F.col("low")
    high = F.col("high")
    bin_no = F.when(
        high > low,
        F.least(F.floor(bins * (speed - low) / (high - low)), F.lit(bins - 1)),
    ).otherwise(0)

    def aggregate_bins(df: DataFrame) -> DataFrame:
        return df.groupBy("driver_id", bin_no.cast("int").alias("bin_no")).agg(
            F.count("*").alias("n_points"), F.avg(speed).alias("mean_speed")
        )

    def bin_with_window(df: DataFrame) -> DataFrame:
        window = _driver_window()
        return aggregate_bins(
            df.withColumns(
                {"low": F.min(speed).over(window), "high": F.max(speed).over(window)}
            )
        )

    def bin_with_join(df: DataFrame) -> DataFrame:
        ranges = materialize(
            df.groupBy("driver_id").agg(
                F.min(speed).alias("low"), F.max(speed).alias("high")
            )
        )
        return aggregate_bins(
            join_lookup(df, ranges, "driver_id", "inner", max_rows=ranges.count())
        )

    return apply_per_key(
        driver_points(trips, "speed").filter(speed.isNotNull()),
        "driver_id",
        bin_with_window,
        bin_with_join,
    )


def hour_histogram(trips: DataFrame) -> DataFrame:
    """Count points per driver and local hour, with each hour's share of the driver's total."""
    points = driver_points(trips.filter(has_valid_hour()), "hour_of_day")
    hourly_counts = points.groupBy("driver_id", "hour_of_day").agg(
        F.count("*").alias("n_points")
    )
    return hourly_counts.withColumn(
        "point_share", F.col("n_points") / F.sum("n_points").over(_driver_window())
    )


def _driver_window() -> WindowSpec:
    return Window.partitionBy(sort_prefix_hash("driver_id"), "driver_id")


def _weighted_sum(weights: dict[str, float]) -> Column:
    return sum_columns(weight * F.col(name) for name, weight in weights.items())
