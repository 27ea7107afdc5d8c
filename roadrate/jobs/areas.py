"""Jobs that list the grid cells visited by trips, for use as join keys with external risk layers."""

from pyspark.sql import DataFrame, SparkSession

from roadrate.functions.geo import CELL_DEGREES
from roadrate.operators.areas import traffic_grid
from roadrate.operators.hexagons import RESOLUTION, get_distinct_h3_cells
from roadrate.sources.runs import publish
from roadrate.sources.tables import read_optional, read_table


def area_grid_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Publish the square grid cells visited by trips, with their traffic and `area_context` coverage."""
    trips = read_table(spark, data_dir, "trips")
    areas = read_optional(spark, data_dir, "area_context")
    with publish(spark, output) as run:
        run.write_json("metadata", {"cell_degrees": cell_degrees})
        return run.write("cells", traffic_grid(trips, areas, cell_degrees))


def area_hex_cells(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Publish the ids of the distinct H3 cells visited by trips."""
    trips = read_table(spark, data_dir, "trips")
    with publish(spark, output) as run:
        run.write_json("metadata", {"resolution": resolution})
        return run.write("cells", get_distinct_h3_cells(trips, resolution))
