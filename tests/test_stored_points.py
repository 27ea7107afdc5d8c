"""Test that points materialized to compute spike caps keep only the columns needed for driver features."""

from roadrate.operators import cleaning
from roadrate.plans.drivers import driver_features
from roadrate.session import materialize
from tests.support import approx_rows, point, rows, write_tables


def test_materialized_points_replace_id_and_coordinates_with_grid_cell(
    spark, monkeypatch, tmp_path
):
    materialized_columns = set()

    def materialize_spy(df):
        materialized_columns.update(df.columns)
        return materialize(df)

    monkeypatch.setattr(cleaning, "materialize", materialize_spy)
    area_coords = {"lat": 10.0, "lon": 20.0}
    in_area = [point(speed=10.0, **area_coords) for _ in range(2)]
    out_of_area = point(speed=40.0, lat=11.0, lon=20.0)
    invalid_point = point(speed=90.0, lat=95.0)
    area = {"segment_key": "a", "crime_index": 120.0, **area_coords}
    input_dir = write_tables(
        tmp_path,
        trips=[*in_area, *in_area, out_of_area, invalid_point],
        area_context=[area],
    )
    assert rows(
        driver_features(spark, input_dir), "speed_mean", "speed_max", "crime_index"
    ) == approx_rows((20, 40, 120))
    assert "cell_lat" in materialized_columns
    assert not materialized_columns & {"point_id", "lat", "lon"}
