"""Assign trip points to grid cells and enrich them with external area risk indexes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.functions.geo import (
    CELL_KEYS,
    CELL_DEGREES,
    cell_columns,
    has_valid_coordinates,
)
from roadrate.functions.numbers import finite_or_null, round_for_comparison, total
from roadrate.operators.cleaning import deduplicate_points, filter_points_with_keys
from roadrate.operators.skew import can_broadcast, join_lookup
from roadrate.session import materialize

AREA_INDEXES = (
    "crime_index",
    "accident_index",
    "repair_cost_index",
    "parts_availability_index",
)
HOTSPOT_ACCIDENT_INDEX = 130


def area_index_columns(areas: DataFrame) -> list[str]:
    """Return the risk index columns of an area table, including any not listed in `AREA_INDEXES`."""
    return [name for name in areas.columns if name not in ("segment_key", "lat", "lon")]


def cell_risk(areas: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Aggregate area rows per grid cell into a row count and the mean of each index's finite values."""
    return (
        areas.filter(
            finite_or_null("lat").isNotNull() & finite_or_null("lon").isNotNull()
        )
        .groupBy(cell_columns(cell_degrees))
        .agg(
            F.count("*").alias("n_area_rows"),
            *[
                F.avg(finite_or_null(name)).alias(name)
                for name in area_index_columns(areas)
            ],
        )
    )


def point_cells(cell_degrees: float = CELL_DEGREES) -> list[Column]:
    """Return a point's cell key columns, which are null for invalid coordinates."""
    return [
        F.when(has_valid_coordinates(), column).alias(name)
        for name, column in zip(CELL_KEYS, cell_columns(cell_degrees))
    ]


def roll_up_with_area_means(
    points: DataFrame,
    key: str,
    aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    areas: DataFrame,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Aggregate points to one row per key, adding the mean of each area index over the points that have a value.

    `aggregate_fn` takes points and the names of extra columns to average. A small cell lookup is broadcast.
    For a large one, points are pre-aggregated to counts per key and cell so the join doesn't shuffle every point.
    Points may have precomputed `point_cells` columns instead of coordinates.
    """
    cells = cell_risk(areas, cell_degrees)
    index_cols = area_index_columns(areas)
    n_areas = areas.count()
    binned_points = (
        points
        if set(CELL_KEYS) <= set(points.columns)
        else _with_cells(points, cell_degrees)
    )
    if can_broadcast(cells, n_areas):
        return aggregate_fn(
            join_lookup(binned_points, cells, CELL_KEYS, max_rows=n_areas), index_cols
        )
    means = (
        join_lookup(binned_points.groupBy(key, *CELL_KEYS).count(), cells, CELL_KEYS)
        .groupBy(key)
        .agg(*map(_count_weighted_mean, index_cols))
    )
    return aggregate_fn(points, ()).join(means, key, "left")


def area_exposure(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute each driver's total and matched point counts and mean area indexes, ignoring nulls.

    `points` must already be deduplicated.
    """
    cell_counts = _with_cells(points).groupBy("user_id", "trip_id", *CELL_KEYS).count()
    return (
        join_lookup(cell_counts, cell_risk(areas), CELL_KEYS, max_rows=areas.count())
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_points"),
            total(F.when(F.isnotnull("n_area_rows"), F.col("count"))).alias(
                "n_matched"
            ),
            *map(_count_weighted_mean, area_index_columns(areas)),
        )
    )


def traffic_grid(
    trips: DataFrame, areas: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Count distinct points, trips and drivers per visited cell, and flag the cells that have area data."""
    cells = (
        trips.filter(has_valid_coordinates())
        .groupBy(cell_columns(cell_degrees))
        .agg(
            F.count_distinct("point_id").alias("n_points"),
            F.count_distinct("trip_id").alias("n_trips"),
            F.count_distinct(F.trim("user_id")).alias("n_drivers"),
        )
    )
    return cells.join(cell_risk(areas, cell_degrees), list(CELL_KEYS), "left").select(
        *cells.columns, F.col("n_area_rows").isNotNull().alias("has_context")
    )


def hotspot_exposure(
    trips: DataFrame, areas: DataFrame, threshold: float = HOTSPOT_ACCIDENT_INDEX
) -> DataFrame:
    """Count each driver's points, trips and cells in hotspots, where the accident index exceeds `threshold`."""
    points = deduplicate_points(
        filter_points_with_keys(trips).filter(has_valid_coordinates()), "lat", "lon"
    )
    is_hotspot = round_for_comparison("accident_index") > threshold
    hotspots = materialize(
        cell_risk(areas).filter(is_hotspot).select(*CELL_KEYS, F.lit(True).alias("hot"))
    )
    cell_counts = _with_cells(points).groupBy("user_id", "trip_id", *CELL_KEYS).count()
    # Trip and cell keys aren't needed outside hotspots. Nulling them collapses those rows to one per driver.
    hotspot_keys = [
        F.when(F.col("hot"), F.col(name)).alias(name)
        for name in ("trip_id", *CELL_KEYS)
    ]
    flagged_counts = join_lookup(
        cell_counts, hotspots, CELL_KEYS, max_rows=hotspots.count()
    )
    exposure_counts = flagged_counts.groupBy("user_id", "hot", *hotspot_keys).agg(
        F.sum("count").alias("count")
    )
    n_points = F.sum("count")
    hotspot_points = total(F.when(F.col("hot"), F.col("count")))
    return exposure_counts.groupBy("user_id").agg(
        n_points.alias("n_points"),
        hotspot_points.alias("hotspot_points"),
        (hotspot_points / n_points).alias("hotspot_share"),
        F.count_distinct("trip_id").alias("hotspot_trips"),
        F.count_distinct(*CELL_KEYS).alias("hotspot_cells"),
    )


def _with_cells(points: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    return points.withColumns(dict(zip(CELL_KEYS, point_cells(cell_degrees))))


def _count_weighted_mean(name: str) -> Column:
    """Return an aggregate expression for the mean of an index, weighted by each cell's point `count`."""
    weight = F.when(F.isnotnull(name), F.col("count"))
    return F.try_divide(F.sum(weight * F.col(name)), F.sum(weight)).alias(name)
