"""Compare sampling and approximate queries with exact results."""

import math

import numpy as np
import pytest

from roadrate.operators.dashboard import map_sample
from roadrate.plans import dashboard, monitoring, telemetry
from roadrate.statements import build_statement
from tests.support import NAN, expected, create_df, point, rows, run_sql, write_tables


def test_approx_caps_are_within_rank_error_bound(spark, folder):
    points = expected(folder, "usable_points")
    caps = rows(telemetry.approx_cleaning_caps(spark, folder))
    assert [cap[:2] for cap in caps] == [
        ("accel", 0.01),
        ("accel", 0.99),
        ("speed", 0.99),
    ]
    for feature, quantile, n_values, cap in caps:
        values = np.sort(points[feature].dropna())
        rank_bounds = [
            math.floor((quantile - 0.001) * n_values),
            math.ceil((quantile + 0.001) * n_values) + 1,
        ]
        lower, upper = values[np.clip(rank_bounds, 1, n_values) - 1]
        assert n_values == len(values)
        assert lower <= cap <= upper


def test_approx_cardinalities_are_within_five_percent(spark, folder):
    points_sql = f"""
        SELECT unnest([strftime(received_at, '%Y-%m'), 'all']) AS period_name, user_id, trip_id,
            if(abs(lat) <= 90 AND abs(lon) <= 180, [floor(100 * lat + 0.5), floor(100 * lon + 0.5)], NULL) AS cell
        FROM ({build_statement("raw_points")})"""
    count_sql = f"""SELECT period_name, count(*), count(DISTINCT user_id), count(DISTINCT trip_id), count(DISTINCT cell)
        FROM ({points_sql}) GROUP BY ALL ORDER BY ALL"""
    exact_counts = [
        tuple(row.values()) for row in run_sql(folder, count_sql).to_pylist()
    ]
    approx_counts = rows(monitoring.approx_cardinalities(spark, folder))
    assert [row[:2] for row in approx_counts] == [row[:2] for row in exact_counts]
    assert [row[2:] for row in approx_counts] == [
        pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_counts
    ]


def test_approx_queries_handle_empty_input(spark, tmp_path):
    input_dir = write_tables(tmp_path, trips=[])
    assert set(
        rows(telemetry.approx_cleaning_caps(spark, input_dir), "n_values", "cap_value")
    ) == {(0, None)}
    assert rows(monitoring.approx_cardinalities(spark, input_dir)) == [
        ("all", 0, 0, 0, 0)
    ]


def test_map_sample_keeps_all_points_up_to_per_driver_limit(spark, folder):
    points = expected(folder, "unique_points").dropna(subset=["user_id", "lat", "lon"])
    sample = (
        dashboard.driver_map_sample(spark, folder)
        .toPandas()
        .rename(columns={"driver_id": "user_id"})
    )
    assert (
        len(sample.merge(points, on=list(sample)))
        == len(sample)
        == sample.point_id.nunique()
    )
    assert (
        sample.groupby("user_id").size().to_dict()
        == points.groupby("user_id").size().clip(upper=2000).to_dict()
    )


def test_map_sample_is_uniform_and_deterministic(spark, either_route):
    points = [point(point_id=point_id) for point_id in range(9000)]
    trips_df = create_df(
        spark, "trips", [*points, *points[:3000], point(point_id=-1, lat=NAN)]
    )
    sampled_ids = [point_id for (point_id,) in rows(map_sample(trips_df), "point_id")]
    assert len(set(sampled_ids)) == 2000
    assert all(
        350 < count < 450
        for count in np.histogram(sampled_ids, bins=5, range=(0, 9000))[0]
    )
    assert rows(
        map_sample(create_df(spark, "trips", reversed(points))), "point_id"
    ) == list(zip(sampled_ids))
    assert rows(map_sample(trips_df, seed=1), "point_id") != list(zip(sampled_ids))
