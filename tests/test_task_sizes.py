"""Test that task count, not task size, scales with the input and only relevant points are processed individually."""

import re

import pytest
from roadrate.operators import tallies
from roadrate.plans import dashboard, monitoring
from roadrate.session import materialize
from tests.support import at, data_dir, create_df, point, record_plans, rows


@pytest.mark.parametrize(
    "query",
    [
        monitoring.monthly_program_kpis,
        dashboard.driver_map_sample,
    ],
)
def test_partition_count_scales_with_point_count(spark, options, monkeypatch, query):
    input_dir = data_dir("sf0.001")
    n_points = spark.read.parquet(f"{input_dir}/trips.parquet").count()
    options(
        {
            "spark.roadrate.taskRows": str(n_points // 20),
            "spark.roadrate.hotKeyRows": str(n_points // 2),
        }
    )
    plans = record_plans(monkeypatch, spark)
    materialize(query(spark, input_dir))
    partition_counts = re.findall(
        r"hashpartitioning\((?:trip|driver)_id#\d+, (\d+)\), REPARTITION",
        "\n".join(plans),
    )
    assert partition_counts
    assert all(16 <= int(n_partitions) <= 24 for n_partitions in partition_counts)


def test_only_requested_hours_are_aggregated_by_arrival_time(spark, monkeypatch):
    tally_points = tallies.tally_points
    arrival_counts = []

    def tally_points_spy(points, keys, events):
        result = tally_points(points, keys, events)
        if "received_at" in keys:
            arrival_counts.append(result.count())
        return result

    monkeypatch.setattr(tallies, "tally_points", tally_points_spy)
    points = [
        point(trip_id=str(n // 4), speed=float(n), received_at=at(minutes=10 * n))
        for n in range(60)
    ]
    request = {
        "request_id": 1,
        "user_id": "ann",
        "requested_at": at(hours=5, minutes=20),
    }
    requests = create_df(spark, "quote_requests", [request]).select(*request)
    result = tallies.with_features_as_of(
        requests, "requested_at", create_df(spark, "trips", points * 2)
    )
    assert rows(result, "n_points", "n_trips", "speed_mean") == [(33, 9, 16.0)]
    assert arrival_counts == [6]
