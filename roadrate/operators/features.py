"""Build the driver feature table: behaviour, profile, vehicle and area features, one row per driver."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.functions.events import STANDARD_EVENT_THRESHOLDS, EventThresholds
from roadrate.functions.geo import CELL_DEGREES
from roadrate.functions.periods import RATING_YEAR
from roadrate.operators import cleaning
from roadrate.operators.areas import (
    AREA_INDEXES,
    area_index_columns,
    point_cells,
    roll_up_with_area_means,
)
from roadrate.operators.rollups import (
    BEHAVIOR_FEATURES,
    BEHAVIOR_INPUTS,
    aggregate_driver_features,
)
from roadrate.session import run_concurrently

VEHICLE_NUMERIC_COLUMNS = (
    "vehicle_year",
    *cleaning.SAFETY_EQUIPMENT,
    "vehicle_age",
    "total_safety_features",
)
NUMERIC_FEATURES = (
    *BEHAVIOR_FEATURES,
    *cleaning.PROFILE_NUMERIC_COLUMNS,
    *VEHICLE_NUMERIC_COLUMNS,
    *AREA_INDEXES,
)
TEXT_FEATURES = (*cleaning.PROFILE_TEXT_COLUMNS, *cleaning.VEHICLE_TEXT_COLUMNS)


@dataclass(frozen=True)
class FeatureSettings:
    """Driver feature settings. Drivers with fewer than `min_trips` trips are excluded from training.

    `extra_area_indexes` lists additional numeric columns of the area table, such as flood risk, to use as features.
    """

    events: EventThresholds = STANDARD_EVENT_THRESHOLDS
    min_trips: int = 5
    rating_year: int = RATING_YEAR
    cell_degrees: float = CELL_DEGREES
    extra_area_indexes: tuple[str, ...] = ()

    def numeric_features(self) -> tuple[str, ...]:
        return (*NUMERIC_FEATURES, *self.extra_area_indexes)

    def has_enough_trips(self) -> Column:
        return F.col("n_trips") >= self.min_trips


def driver_features(
    trips: DataFrame,
    profiles: DataFrame,
    assignments: DataFrame,
    vehicles: DataFrame,
    areas: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    fitted: cleaning.CleaningFit | None = None,
) -> DataFrame:
    """Build one feature row per driver with clean points, regardless of trip count. Missing values stay null."""
    required_cols = (
        "user_id",
        "trip_id",
        *BEHAVIOR_INPUTS,
        *point_cells(settings.cell_degrees),
    )
    points, cleaned_profiles, cleaned_vehicles = run_concurrently(
        trips.sparkSession,
        lambda: cleaning.clean_points(
            trips, (*BEHAVIOR_INPUTS, "lat", "lon"), fitted=fitted, only=required_cols
        ),
        lambda: cleaning.clean_profiles(profiles, fitted),
        lambda: cleaning.clean_vehicles(vehicles, settings.rating_year, fitted),
    )

    def aggregate_points(df: DataFrame, avg_cols: Sequence[str]) -> DataFrame:
        return aggregate_driver_features(df, settings.events, avg_cols)

    area_cols = area_index_columns(areas)
    behavior = roll_up_with_area_means(
        points, "user_id", aggregate_points, areas, settings.cell_degrees
    )
    drivers = (
        behavior.join(cleaned_profiles, "user_id", "left")
        .join(
            cleaning.primary_vehicles(assignments, cleaned_vehicles), "user_id", "left"
        )
        .fillna(0, ["total_safety_features"])
    )
    return drivers.select(*drivers.drop(*area_cols).columns, *area_cols)
