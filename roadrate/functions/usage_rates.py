"""Tariffs for usage-based trip pricing. Higher trip scores mean safer driving."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrate.functions.bands import Bands
from roadrate.functions.numbers import sum_columns, clamp, flag, or_zero

QUINTILES = (0.2, 0.4, 0.6, 0.8)
FIXED_SCORE_CUTS = (20.0, 40.0, 60.0, 80.0)

# The typical number of safety features per vehicle, and the area index thresholds above which surcharges apply.
BASELINE_SAFETY_FEATURES = 5
AREA_LIMITS = {"crime_index": 70, "accident_index": 130, "repair_cost_index": 1.2}


@dataclass(frozen=True)
class UsageTariff:
    """Six multiplicative rating factors, market loadings, and guardrails as multiples of the base premium.

    If `score_cuts` is unset, the five risk bands are the portfolio's score quintiles. If
    `event_caps` is set, speeding and braking are charged by capped event count instead of event rate.
    """

    base_premium: float = 1200.0

    risk_weight: float = 0.4
    score_cuts: tuple[float, ...] | None = None
    risk_multipliers: tuple[float, ...] = (1.5, 1.2, 1.0, 0.85, 0.75)

    usage_weight: float = 0.25
    annual_miles: Bands = Bands(
        (5000, 10000, 15000, 20000, 30000), (0.88, 0.96, 1.0, 1.08, 1.18, 1.35)
    )
    long_trip_charge: float = 0.05
    short_trip_credit: float = 0.03

    behavior_weight: float = 0.2
    speeding_charge: float = 0.18
    braking_charge: float = 0.12
    event_caps: tuple[int, int] | None = None
    night_charge: float = 0.05
    dry_weather_credit: float = 0.03

    driver_weight: float = 0.15
    driver_age: Bands = Bands(
        (18, 25, 35, 50, 65), (1.0, 1.4, 1.1, 0.95, 1.0, 1.15), upper_included=False
    )
    claim_charge: float = 0.05
    ticket_charge: float = 0.05
    dui_charge: float = 0.5

    vehicle_weight: float = 0.1
    vehicle_age: Bands = Bands(
        (0, 3, 7, 12, 20, 100),
        (1.0, 0.92, 1.0, 1.08, 1.18, 1.28, 1.0),
        upper_included=False,
    )
    safety_credit: float = 0.02

    area_surcharges: tuple[float, float, float] = (0.006, 0.0075, 0.0024)

    competition: float = 0.97
    inflation: float = 1.03
    regulation: float = 1.02
    guardrails: tuple[float, float] = (0.55, 2.1)
    target_loss_ratio: float = 0.75

    def risk_factor(self, cut_points: Sequence[float]) -> Column:
        return 1 + self.risk_weight * (
            Bands(tuple(cut_points), self.risk_multipliers).of("risk_score_trip") - 1
        )

    def usage_factor(self) -> Column:
        """Return the mileage and duration factor. A trip's miles are annualized as one month of driving."""
        duration = F.col("duration_sec")
        adjustment = self.long_trip_charge * flag(
            duration > 3600
        ) - self.short_trip_credit * flag(duration < 900)
        return 1 + self.usage_weight * (
            self.annual_miles.of(F.col("miles") * 365 / 30, missing=1.0)
            - 1
            + adjustment
        )

    def behavior_factor(self) -> Column:
        speeding, braking = F.col("over_limit"), F.col("harsh_brakes")
        if self.event_caps:
            speeding, braking = (
                F.least(event_rate * F.col("n_points"), F.lit(cap))
                for event_rate, cap in zip((speeding, braking), self.event_caps)
            )
        return 1 + self.behavior_weight * (
            self.speeding_charge * speeding
            + self.braking_charge * braking
            + self.night_charge * flag(F.col("night") > 0.2)
            - self.dry_weather_credit * flag(F.col("rain") < 0.1)
        )

    def driver_factor(self) -> Column:
        return 1 + self.driver_weight * (
            (self.driver_age.of("age", missing=1.0) - 1)
            + self.claim_charge * clamp(or_zero("prior_claims_count"), 0, 3)
            + self.ticket_charge * clamp(or_zero("tickets_count"), 0, 2)
            + self.dui_charge * flag(F.col("dui_flag") == 1)
        )

    def vehicle_factor(self) -> Column:
        age_adjustment = self.vehicle_age.of("vehicle_age", missing=1.0) - 1
        extra_safety_features = F.greatest(
            F.col("safety_score") - BASELINE_SAFETY_FEATURES, F.lit(0)
        )
        return (
            1
            + self.vehicle_weight * age_adjustment
            - self.safety_credit * extra_safety_features
        )

    def area_factor(self) -> Column:
        return 1 + sum_columns(
            surcharge * flag(F.col(index_col) > threshold)
            for (index_col, threshold), surcharge in zip(
                AREA_LIMITS.items(), self.area_surcharges
            )
        )

    def market_premium(self, rated_premium: Column) -> Column:
        lower, upper = (
            round(self.base_premium * multiple, 9) for multiple in self.guardrails
        )
        return clamp(
            rated_premium
            * math.prod([self.competition, self.inflation, self.regulation]),
            lower,
            upper,
        )


LEGACY_TARIFF = UsageTariff(
    score_cuts=FIXED_SCORE_CUTS,
    annual_miles=Bands(
        (5000, 10000, 15000, 20000, 25000), (0.85, 0.95, 1.0, 1.1, 1.25, 1.5)
    ),
    speeding_charge=0.015,
    braking_charge=0.02,
    event_caps=(10, 5),
    dry_weather_credit=0.05,
    vehicle_age=Bands(
        (0, 3, 7, 12, 20), (1.0, 0.9, 1.0, 1.1, 1.25, 1.0), upper_included=False
    ),
    area_surcharges=(0.0075, 0.01, 0.003),
    competition=0.95,
    regulation=1.05,
    guardrails=(0.6, 2.0),
)


def proxy_score() -> Column:
    """Approximate a trip's model score from its event rates and the vehicle's safety score."""
    safety = F.coalesce("safety_score", F.lit(BASELINE_SAFETY_FEATURES))
    bonus = clamp(
        (safety - BASELINE_SAFETY_FEATURES) / BASELINE_SAFETY_FEATURES, -1.0, 1.0
    )
    penalties = {"over_limit": 40, "harsh_brakes": 35, "night": 15, "rain": 10}
    return clamp(
        100
        - sum_columns(
            weight * _clamp_to_unit_interval(col_name)
            for col_name, weight in penalties.items()
        )
        + 8 * bonus,
        0.0,
        100.0,
    )


def proxy_loss() -> Column:
    """Approximate a trip's expected loss as claim frequency times claim severity."""
    speeding = _clamp_to_unit_interval("over_limit")
    braking = _clamp_to_unit_interval("harsh_brakes")
    return (0.08 + 0.6 * speeding + 0.5 * braking) * (
        1500 + 2500 * speeding + 2000 * braking
    )


def _clamp_to_unit_interval(col_name: str) -> Column:
    return clamp(col_name, 0.0, 1.0)
