"""Clean telemetry points, driver profiles and the vehicle catalogue."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from roadrate.functions.geo import has_valid_coordinates
from roadrate.functions.numbers import (
    ColumnOrName,
    sum_columns,
    clamp,
    finite_or_null,
    or_zero,
)
from roadrate.functions.periods import RATING_YEAR
from roadrate.operators.quantiles import exact_quantiles, fill_nulls, compute_medians
from roadrate.operators.skew import join_lookup, apply_per_key
from roadrate.session import materialize, release_materialized
from roadrate.sources.runs import Run
from roadrate.sources.tables import has_source_columns

# Plausibility bounds for sensor readings (as quantiles), driver age, declared annual mileage and model year.
LOW_QUANTILE, HIGH_QUANTILE = 0.01, 0.99
YOUNGEST_DRIVER, OLDEST_DRIVER = 16, 100
MAX_ANNUAL_MILEAGE = 100_000.0
EARLIEST_MODEL_YEAR = 1990

POINT_COLUMNS = (
    "ts",
    "speed",
    "accel",
    "speed_limit",
    "is_brake",
    "lat",
    "lon",
    "hour_of_day",
    "rain",
)
PROFILE_TEXT_COLUMNS = ("gender", "primary_use")
PROFILE_NUMERIC_COLUMNS = (
    "age",
    "annual_mileage_declared",
    "height_cm",
    "num_drivers",
    "prior_claims_count",
    "tickets_count",
    "dui_flag",
)
VEHICLE_TEXT_COLUMNS = ("make", "model_name", "variant_name")
SAFETY_EQUIPMENT = ("airbags", "sensors", "safety_features_count")

# This resolution yields a few thousand bins to collect and usually needs just one more pass over the value counts.
_SENSOR_RESOLUTION = 1024


class CleaningFit(dict):
    """Cleaning statistics (outlier caps and imputation medians) fitted on the data, keyed by name.

    Missing statistics are computed and cached on first use; existing ones are reused. Saving them with a model
    ensures that new data is cleaned the same way as the training data, regardless of the other rows in the batch.
    """

    def value(self, name: str, compute_fn: Callable[[], dict]) -> dict:
        if name not in self:
            self[name] = compute_fn()
        return self[name]

    def filled(self, name: str, df: DataFrame, *columns: str) -> DataFrame:
        """Impute nulls in `columns` with the medians stored under `name`, computing them if needed."""
        return fill_nulls(df, self.value(name, lambda: compute_medians(df, *columns)))

    def save(self, run: Run) -> None:
        run.write_json("cleaning", self)

    @classmethod
    def load(cls, run: Run) -> "CleaningFit":
        return cls(run.read_json("cleaning"))


def select_finite(df: DataFrame, *names: str) -> DataFrame:
    """Select columns, replacing NaN and infinite values with null."""
    double_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    }
    return df.select(
        [
            finite_or_null(name).alias(name) if name in double_cols else name
            for name in names
        ]
    )


def has_speed() -> Column:
    return (F.col("speed") >= 0) & (F.col("speed") < math.inf)


def filter_points_with_driver(trips: DataFrame) -> DataFrame:
    """Keep points with a non-null driver ID and trim the ID."""
    return trips.filter(F.col("user_id").isNotNull()).withColumn(
        "user_id", F.trim("user_id")
    )


def filter_points_with_keys(trips: DataFrame) -> DataFrame:
    """Keep points with non-null driver and trip IDs."""
    return filter_points_with_driver(trips).filter(F.col("trip_id").isNotNull())


def usable_points(trips: DataFrame) -> DataFrame:
    """Keep points with a driver ID, a trip ID and a valid speed."""
    points = filter_points_with_keys(trips)
    return points.filter(has_speed()) if has_source_columns(trips, "speed") else points


def filter_valid_points(trips: DataFrame) -> DataFrame:
    """Keep usable points with valid coordinates: the rows that pass cleaning, before deduplication."""
    points = usable_points(trips)
    return (
        points.filter(has_valid_coordinates())
        if has_source_columns(trips, "lat", "lon")
        else points
    )


def deduplicate_points(points: DataFrame, *names: str) -> DataFrame:
    """Select the IDs and named columns of keyed points, partition them by trip, and drop duplicates.

    Deduplication is the only step that must shuffle every point. Partitioning by trip avoids skew from
    fleet accounts and lets downstream aggregations reduce the data before the next shuffle.
    """
    projected_df = select_finite(points, "point_id", "user_id", "trip_id", *names)
    return apply_per_key(projected_df, "trip_id", lambda df: df.distinct())


def spike_caps(points: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Compute sensor spike caps from deduplicated points: p99 for speed, and p1 and p99 for accel."""
    sensors = ("speed", "accel")
    value_counts = materialize(
        points.select(F.posexplode(F.array(*sensors))).groupBy("pos", "col").count()
    )
    sensor_cols = {
        name: F.when(F.col("pos") == index, F.col("col"))
        for index, name in enumerate(sensors)
    }
    quantiles = exact_quantiles(
        value_counts,
        sensor_cols,
        [LOW_QUANTILE, HIGH_QUANTILE],
        _SENSOR_RESOLUTION,
        repeats="count",
    )
    release_materialized(value_counts)
    return {"speed": (None, quantiles["speed"][1]), "accel": tuple(quantiles["accel"])}


def estimate_spike_caps(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the spike caps using approximate percentiles, with a relative rank error of at most 1/`accuracy`."""
    levels_by_sensor = {
        "speed": [HIGH_QUANTILE],
        "accel": [LOW_QUANTILE, HIGH_QUANTILE],
    }
    readings = select_finite(
        usable_points(trips), "point_id", "speed", "accel"
    ).distinct()
    approx_quantiles = readings.agg(
        *[F.count(name).alias(f"n_{name}") for name in levels_by_sensor],
        *[
            F.percentile_approx(name, levels, accuracy).alias(name)
            for name, levels in levels_by_sensor.items()
        ],
    )
    caps = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(level).alias("quantile_level"),
            F.col(f"n_{name}").alias("n_values"),
            F.col(name)[index].alias("cap_value"),
        )
        for name, levels in levels_by_sensor.items()
        for index, level in enumerate(levels)
    ]
    return approx_quantiles.select(F.inline(F.array(caps)))


def clean_points(
    trips: DataFrame,
    names: Sequence[str] = POINT_COLUMNS,
    check_coordinates: bool = True,
    fitted: CleaningFit | None = None,
    only: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Filter and deduplicate points, then cap speed and acceleration spikes.

    `names` lists the columns to keep in addition to the IDs and must include speed and accel. If the caps
    are not in `fitted`, they are computed from all usable points, regardless of coordinates. In that case the
    deduplicated points are materialized, so the telemetry is read and shuffled only once. To materialize less
    data, pass the columns needed after deduplication as `only`, which must also include speed and accel.
    """
    fitted = CleaningFit() if fitted is None else fitted
    coordinate_cols = (
        ("lat", "lon")
        if check_coordinates and has_source_columns(trips, "lat", "lon")
        else ()
    )
    points = deduplicate_points(
        usable_points(trips), *dict.fromkeys([*names, *coordinate_cols])
    )
    is_valid_location = has_valid_coordinates() if coordinate_cols else F.lit(True)
    points = points.select(
        *(only or ("point_id", "user_id", "trip_id", *names)),
        is_valid_location.alias("is_located"),
    )
    if "spike_caps" not in fitted:
        points = materialize(points)
    caps = fitted.value("spike_caps", lambda: spike_caps(points))
    valid_points = points.filter("is_located").drop("is_located")
    return valid_points.withColumns(
        {name: clamp(name, low, high) for name, (low, high) in caps.items()}
    )


def clean_profiles(profiles: DataFrame, fitted: CleaningFit | None = None) -> DataFrame:
    """Deduplicate profiles, impute age and mileage with medians, drop implausible ages and cap mileage."""
    fitted = CleaningFit() if fitted is None else fitted
    drivers = profiles.select(
        "user_id", "policy_id", *PROFILE_TEXT_COLUMNS, *PROFILE_NUMERIC_COLUMNS
    ).distinct()
    drivers = fitted.filled("age_median", drivers, "age")
    if has_source_columns(profiles, "age"):
        drivers = drivers.filter(F.col("age").between(YOUNGEST_DRIVER, OLDEST_DRIVER))
    mileage_col = "annual_mileage_declared"
    drivers = fitted.filled("mileage_median", drivers, mileage_col)
    return drivers.withColumn(mileage_col, clamp(mileage_col, None, MAX_ANNUAL_MILEAGE))


def clean_vehicles(
    vehicles: DataFrame,
    rating_year: int = RATING_YEAR,
    fitted: CleaningFit | None = None,
) -> DataFrame:
    """Deduplicate vehicles, impute nulls, drop implausible model years, and add age and total safety features."""
    fitted = CleaningFit() if fitted is None else fitted
    numeric_cols = ("vehicle_year", *SAFETY_EQUIPMENT)
    distinct_vehicles = vehicles.select(
        "vehicle_id", *VEHICLE_TEXT_COLUMNS, *numeric_cols
    ).distinct()
    catalogue = fitted.filled("vehicle_medians", distinct_vehicles, *numeric_cols)
    if has_source_columns(vehicles, "vehicle_year"):
        catalogue = catalogue.filter(
            F.col("vehicle_year").between(EARLIEST_MODEL_YEAR, rating_year + 1)
        )
    return catalogue.withColumns(
        {
            "vehicle_age": rating_year - F.col("vehicle_year"),
            "total_safety_features": safety_total(),
        }
    )


def safety_total() -> Column:
    return sum_columns(or_zero(F.col(name).cast("double")) for name in SAFETY_EQUIPMENT)


def primary_vehicles(
    assignments: DataFrame, vehicles: DataFrame | None = None
) -> DataFrame:
    """Select the vehicle each driver is rated on (the smallest ID), joined to `vehicles` if provided."""
    primary_ids = assignments.groupBy("user_id").agg(
        F.min("vehicle_id").alias("vehicle_id")
    )
    return (
        primary_ids
        if vehicles is None
        else join_lookup(primary_ids, vehicles, "vehicle_id")
    )
