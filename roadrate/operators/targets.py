"""Build labels without data leakage: split drivers first, then fit all scaling and thresholds on the training set."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.functions.events import STANDARD_EVENT_THRESHOLDS
from roadrate.functions.identity import in_test_split
from roadrate.functions.numbers import (
    sum_columns,
    flag,
    or_zero,
    round_for_comparison,
    share,
    is_non_constant,
)
from roadrate.operators.claims import claim_losses
from roadrate.operators.cleaning import deduplicate_points, usable_points
from roadrate.operators.ordering import shuffle_within_strata
from roadrate.operators.quantiles import compute_column_quantiles
from roadrate.operators.rollups import BEHAVIOR_INPUTS, CONDITIONS, COUNTED_EVENTS
from roadrate.operators.skew import join_lookup
from roadrate.sources.tables import has_source_columns

CLAIM_FREQUENCY_WEIGHT = 0.7
CLAIM_COST_WEIGHT = 0.3

EVENT_RATES = tuple(f"{event}_rate" for event in COUNTED_EVENTS)
BEHAVIOR_TARGET_INPUTS = (*EVENT_RATES, "speed_over_limit_mean", "excessive_speed_mean")
COMPOSITE_INPUTS = (
    *EVENT_RATES,
    *[f"{name}_mean" for name in CONDITIONS],
    "speed_mean",
    "speed_max",
    "speed_std",
)
LOOK_BACK_FEATURES = (
    "n_points",
    "n_trips",
    "mean_speed",
    "over_limit_share",
    "excess_share",
    "hard_event_share",
    "night_share",
)


@dataclass(frozen=True)
class TargetSettings:
    """Settings for the train/test split and the share of drivers labelled high risk.

    If `positive_share` leaves a class with fewer than `min_class_size` training drivers, which can
    happen with many tied scores, the `other_shares` are tried in order.
    """

    test_share: float = 0.25
    seed: int = 42
    positive_share: float = 0.3
    other_shares: tuple[float, ...] = (0.35, 0.25, 0.2, 0.15, 0.1, 0.4, 0.5)
    min_class_size: int = 5

    def __post_init__(self):
        if not all(
            0 <= share <= 1
            for share in (self.test_share, self.positive_share, *self.other_shares)
        ):
            raise ValueError("Shares must lie between 0 and 1.")


@dataclass(frozen=True)
class ForecastWindow:
    """A look-back window for behaviour features before the cutoff, and a claims outcome window starting at it."""

    cutoff: datetime = datetime(2025, 4, 1, tzinfo=UTC)
    look_back_days: int = 90
    outcome_days: int = 180


@dataclass(frozen=True)
class Target:
    """Drivers with `target_score` and `label`, plus the label source and the positive-class threshold."""

    drivers: DataFrame
    source: str
    threshold: float | None

    def has_both_labels(self) -> bool:
        return bool(self.drivers.agg(is_non_constant("label")).first()[0])

    def table(self) -> DataFrame:
        threshold = F.lit(self.threshold).cast("double").alias("threshold")
        return self.drivers.select(
            "user_id", "is_test", "target_score", threshold, "label"
        )


def with_split(df: DataFrame, settings: TargetSettings = TargetSettings()) -> DataFrame:
    """Add `is_test`, assigning all rows of a driver to the same split."""
    return df.withColumn(
        "is_test", in_test_split("user_id", settings.test_share, settings.seed)
    )


def with_stratified_split(
    drivers: DataFrame, settings: TargetSettings = TargetSettings()
) -> DataFrame:
    """Add `is_test`, stratified by label so each class has the same test share, to within one driver."""
    is_test = F.col("position") < F.round(F.col("stratum_size") * settings.test_share)
    return shuffle_within_strata(drivers, "label", "user_id", settings.seed).select(
        *drivers.columns, is_test.alias("is_test")
    )


def get_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_test"))


def min_max_scale(fit_df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Min-max scale the columns using their range in `fit_df`. Nulls count as 0, and constant columns scale to 0."""
    values = [or_zero(name) for name in columns]
    ranges = fit_df.agg(
        *[F.struct(F.min(value), F.max(value)) for value in values]
    ).first()
    return [
        F.lit(0.0) if low == high else (value - low) / (high - low)
        for value, (low, high) in zip(values, ranges)
    ]


def select_label_threshold(
    train_df: DataFrame, settings: TargetSettings
) -> float | None:
    """Return the first candidate `target_score` quantile where both classes meet `min_class_size`, else the median."""
    shares = (settings.positive_share, *settings.other_shares)
    *thresholds, median = compute_column_quantiles(
        train_df, "target_score", [*[1 - share for share in shares], 0.5]
    )
    n_drivers, *positive_counts = train_df.agg(
        F.count("*"), *[F.count_if(_meets_threshold(t)) for t in thresholds]
    ).first()
    valid_thresholds = (
        t
        for t, n in zip(thresholds, positive_counts)
        if min(n, n_drivers - n) >= settings.min_class_size
    )
    return next(valid_thresholds, median)


def build_claims_target(
    drivers: DataFrame, settings: TargetSettings = TargetSettings()
) -> Target:
    """Label already split drivers by a weighted sum of claim frequency and scaled claim cost per trip."""
    (scaled_cost,) = min_max_scale(get_training_rows(drivers), ["severity_per_trip"])
    score = (
        CLAIM_FREQUENCY_WEIGHT * F.col("claim_rate") + CLAIM_COST_WEIGHT * scaled_cost
    )
    scored_df = drivers.withColumn("target_score", score)
    return _label_by_threshold(
        scored_df,
        "claims",
        select_label_threshold(get_training_rows(scored_df), settings),
    )


def build_behavior_target(
    drivers: DataFrame, settings: TargetSettings = TargetSettings()
) -> Target:
    """Label already split drivers using only speeding, hard acceleration and hard braking."""
    scored_df = drivers.withColumn(
        "target_score",
        _mean_of_scaled_columns(get_training_rows(drivers), BEHAVIOR_TARGET_INPUTS),
    )
    return _label_by_threshold(
        scored_df,
        "behavioral_synthetic",
        select_label_threshold(get_training_rows(scored_df), settings),
    )


def has_behavior_columns(trips: DataFrame) -> bool:
    """Check whether the telemetry has the columns for at least one of the `BEHAVIOR_TARGET_INPUTS`."""
    return has_source_columns(trips, "speed", "speed_limit") or has_source_columns(
        trips, "accel"
    )


def select_target(
    drivers: DataFrame,
    settings: TargetSettings = TargetSettings(),
    has_behavior: bool = True,
) -> Target:
    """Use the claims target if it yields both classes, otherwise fall back to the behaviour target.

    Without behaviour columns, the fallback label is `has_any_claim`, or 0 if that is the same for all drivers.
    """
    claims_target = build_claims_target(drivers, settings)
    if claims_target.has_both_labels():
        return claims_target
    if has_behavior:
        return build_behavior_target(drivers, settings)
    scored_df = claims_target.drivers.withColumn(
        "target_score", F.col("has_any_claim").cast("double")
    )
    any_claim_target = _label_by_threshold(scored_df, "claims_any", 0.5)
    if any_claim_target.has_both_labels():
        return any_claim_target
    return _label_by_threshold(
        scored_df.withColumn("target_score", F.lit(0.0)), "none", 0.5
    )


def build_composite_target(
    drivers: DataFrame, settings: TargetSettings = TargetSettings()
) -> Target:
    """Build the legacy target: label the top share of all drivers by ten behaviour features, before any split."""
    scored_df = drivers.withColumn(
        "target_score", _mean_of_scaled_columns(drivers, COMPOSITE_INPUTS)
    )
    return _label_by_threshold(
        scored_df,
        "composite",
        *compute_column_quantiles(
            scored_df, "target_score", [1 - settings.positive_share]
        ),
    )


def build_forecast_target(
    trips: DataFrame, labels: DataFrame, window: ForecastWindow = ForecastWindow()
) -> DataFrame:
    """Return each driver's `LOOK_BACK_FEATURES` from points received before the cutoff, and outcome-window claims."""

    def in_time_range(time_col: str, start: datetime, end: datetime) -> Column:
        return (F.col(time_col) >= start) & (F.col(time_col) < end)

    cutoff = window.cutoff
    thresholds = STANDARD_EVENT_THRESHOLDS
    look_back_points = trips.filter(
        in_time_range("event_time", cutoff - timedelta(window.look_back_days), cutoff)
        & (F.col("received_at") < cutoff)
    )
    features = (
        deduplicate_points(usable_points(look_back_points), *BEHAVIOR_INPUTS)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_points"),
            F.count_distinct("trip_id").alias("n_trips"),
            F.avg("speed").alias("mean_speed"),
            share(thresholds.over_limit()).alias("over_limit_share"),
            share(thresholds.excess_speed()).alias("excess_share"),
            share(thresholds.hard_event()).alias("hard_event_share"),
            share(thresholds.night()).alias("night_share"),
        )
    )
    outcome_labels = labels.filter(
        in_time_range("reported_at", cutoff, cutoff + timedelta(window.outcome_days))
    )
    return features.join(
        claim_losses(outcome_labels, "user_id"), "user_id", "left"
    ).select(
        *features.columns,
        or_zero("n_claims").alias("future_claims"),
        or_zero("claim_loss").alias("future_severity"),
        flag(F.col("n_claims") > 0).alias("label"),
    )


def audit_split(drivers: DataFrame, points: DataFrame) -> DataFrame:
    """Report class balance for the train and test sets, and the driver and trip overlap between them."""
    driver_trips = join_lookup(
        points.select("user_id", "trip_id").distinct(), drivers, "user_id", "inner"
    )
    is_test = F.col("is_test")
    is_driver = F.col("is_driver")
    membership = (
        drivers.select(
            F.lit(True).alias("is_driver"),
            F.col("user_id").alias("member"),
            is_test,
            "label",
        )
        .union(driver_trips.select(F.lit(False), "trip_id", is_test, F.lit(0)))
        .groupBy("is_driver", "member")
        .agg(
            F.bool_or(~is_test).alias("train"),
            F.bool_or(is_test).alias("test"),
            F.max("label").alias("label"),
        )
    )
    in_both_splits = F.col("train") & F.col("test")

    def summarize_cohort(cohort: str) -> Column:
        in_cohort = F.col(cohort)
        n_drivers = F.count_if(in_cohort & is_driver)
        n_positive = F.count_if(in_cohort & (F.col("label") == 1))
        return F.struct(
            F.lit(cohort).alias("cohort"),
            n_drivers.alias("n_drivers"),
            n_positive.alias("n_positive"),
            F.try_divide(n_positive, n_drivers).alias("positive_share"),
            ((n_positive == 0) | (n_positive == n_drivers)).alias("single_class"),
            F.count_if(in_both_splits & is_driver).alias("shared_drivers"),
            F.count_if(in_cohort & ~is_driver).alias("n_trips"),
            F.count_if(in_both_splits & ~is_driver).alias("shared_trips"),
        )

    return membership.agg(
        F.array(summarize_cohort("train"), summarize_cohort("test")).alias("sides")
    ).select(F.inline("sides"))


def _mean_of_scaled_columns(fit_df: DataFrame, columns: Sequence[str]) -> Column:
    return sum_columns(min_max_scale(fit_df, columns)) / len(columns)


def _meets_threshold(threshold: float | None) -> Column:
    return round_for_comparison("target_score") >= round_for_comparison(threshold)


def _label_by_threshold(
    scored_df: DataFrame, source: str, threshold: float | None
) -> Target:
    """Label scores at or above `threshold` as positive. A None threshold (no data to fit on) yields no rows."""
    labelled_df = scored_df.filter(F.lit(threshold is not None)).withColumn(
        "label", flag(_meets_threshold(threshold))
    )
    return Target(labelled_df, source, threshold)
