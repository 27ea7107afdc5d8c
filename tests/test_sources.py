import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadrate.errors import MissingInputError
from roadrate.plans import dashboard, telemetry
from roadrate.session import create_local_df
from roadrate.sources import files, incremental
from roadrate.sources.deliveries import split_by_arrival
from roadrate.sources.partitioned import PartitionedTable
from roadrate.sources.runs import get_current_run, publish
from roadrate.sources.tables import read_nonempty, read_optional, read_table
from tests.support import at, create_df, point, rows, write_tables

# Synthetic device export with a duplicate row and non-numeric values in numeric columns.
EXPORT_CSV = """User_ID,trip_id,ts,speed,accel, LIMIT ,hour,firmware
007,007_1741003200,0,30.5,0.1,35,22.0,a
007,007_1741003200,0,30.5,0.1,35,22.0,a
007,007_1741003200,1,41,n/a,35,22.0,a
007,007_1741003200,2,fast,0.1,35,,a
"""


@pytest.fixture
def export_dir(tmp_path) -> str:
    (tmp_path / "trips.csv").write_text(EXPORT_CSV)
    return str(tmp_path)


def test_csv_export_is_read_with_declared_schema(spark, export_dir):
    trips = read_table(spark, export_dir, "trips")
    assert trips.dtypes == create_df(spark, "trips").dtypes
    assert rows(
        trips.distinct(),
        "user_id",
        "ts",
        "speed",
        "accel",
        "speed_limit",
        "hour_of_day",
        "event_time",
    ) == [
        ("007", 0, 30.5, 0.1, 35.0, 22, at()),
        ("007", 1, 41.0, None, 35.0, 22, at(seconds=30)),
        ("007", 2, None, 0.1, 35.0, None, at(seconds=60)),
    ]


def test_cleaning_keeps_points_when_source_column_is_missing(spark, export_dir):
    assert rows(telemetry.clean_points(spark, export_dir), "ts", "lat") == [
        (0, None),
        (1, None),
    ]


def test_distance_is_imputed_only_when_column_is_missing(spark, export_dir, tmp_path):
    assert rows(dashboard.dashboard_run(spark, export_dir), "km_total") == [
        (pytest.approx(1.2),)
    ]
    null_distance_dir = write_tables(
        tmp_path / "parquet", trips=[point(distance_km=None)]
    )
    assert rows(dashboard.dashboard_run(spark, null_distance_dir), "km_total") == [
        (0.0,)
    ]


def test_struct_fields_are_matched_by_name(spark, tmp_path):
    requests = pa.table(
        {
            "request_id": [1, 2],
            "applicant": [{"Good_Student": True, "age": 19.0, "pet": "cat"}, None],
        }
    )
    pq.write_table(requests, tmp_path / "quote_requests.parquet")
    result = read_table(spark, str(tmp_path), "quote_requests")
    assert rows(
        result,
        "request_id",
        "applicant.age",
        "applicant.good_student",
        "applicant.dui_flag",
    ) == [
        (1, 19, True, None),
        (2, None, None, None),
    ]


def test_missing_and_empty_tables(spark, tmp_path):
    input_dir = write_tables(tmp_path, trips=[])
    assert read_optional(spark, input_dir, "trip_labels").count() == 0
    with pytest.raises(MissingInputError, match="missing"):
        read_table(spark, input_dir, "trip_labels")
    with pytest.raises(MissingInputError, match="empty"):
        read_nonempty(spark, input_dir, "trips")


def test_interrupted_run_keeps_previous_run_current(spark, tmp_path):
    output = str(tmp_path)

    def write_range(run, *bounds: int) -> None:
        incremental.append(run, "all", run.write("numbers", spark.range(*bounds)))

    with publish(spark, output) as run:
        write_range(run, 1)
    with pytest.raises(InterruptedError), publish(spark, output) as run:
        write_range(run, 10, 20)
        raise InterruptedError
    assert rows(get_current_run(spark, output).read("numbers")) == [(0,)]

    with publish(spark, output) as run:
        write_range(run, 5, 6)
    assert rows(get_current_run(spark, output).read("numbers")) == [(5,)]
    assert rows(incremental.read_appended(spark, output, "all", "id bigint")) == [
        (0,),
        (5,),
    ]


def test_appended_rows_are_compacted_and_period_reads_prune_layers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "FAN_IN", 2)
    for period in range(6):
        with publish(spark, str(tmp_path)) as run:
            incremental.append(
                run,
                "ids",
                create_local_df(spark, [(period, period)], "id int, _period int"),
                [period],
            )

    def get_input_layers(df) -> set[str]:
        return {path.split("/")[-2] for path in df.inputFiles()}

    all_df = incremental.read_appended(spark, str(tmp_path), "ids", "id int")
    assert (rows(all_df), get_input_layers(all_df)) == (
        list(zip(range(6))),
        {"ids-4", "ids-2"},
    )
    recent_df = incremental.read_appended_periods(run, "ids", [-7, 5, 9])
    assert (rows(recent_df, "id"), get_input_layers(recent_df)) == ([(5,)], {"ids-2"})


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), F.floor(F.col("k") / 10))
    for batch in ([-1, 11], [12, 25], []):
        table.merge(
            create_local_df(spark, list(zip(batch)), "k int"),
            lambda existing, new: existing.union(new),
        )
    assert rows(table.read()) == [(-1,), (11,), (12,), (25,)]
    assert table.superseded_paths() == [f"{tmp_path}/run-00000001/rows/part=1"]


def test_upserts_and_deletes_match_dict_semantics_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "FAN_IN", 2)
    rng, output, expected = random.Random(1), str(tmp_path), {}
    for version in range(9):
        changes = {
            key: rng.choice([version, version, None]) for key in rng.sample(range(8), 4)
        }
        expected |= changes
        with publish(spark, output) as run:
            incremental.upsert(
                run,
                create_local_df(spark, list(changes.items()), "k int, v int"),
                ["k"],
                F.isnull("v"),
            )
        actual = dict(rows(incremental.read_upserted(spark, output)))
        assert actual == {k: v for k, v in expected.items() if v is not None}
    assert [
        run.name[-1] for run in incremental.list_superseded_runs(spark, output)
    ] == list("1234567")


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), files.temporary_folder(spark, str(tmp_path)):
        pass
    assert tmp_path.exists()


def test_chart_queries_can_be_filtered_by_driver(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        trips=[point(user_id=driver) for driver in ("007", " 007", "7", "ann", None)],
    )
    histogram = dashboard.hour_histogram(spark, input_dir, drivers=["007", "ann"])
    assert rows(histogram, "driver_id", "n_points") == [("007", 2), ("ann", 1)]


@pytest.mark.parametrize("hours", [[], [0], [0, 0], [0, 1, 2, 3, None, 3, 900]])
def test_split_by_arrival_emits_each_row_once_in_order(spark, hours):
    history = create_df(
        spark,
        "trips",
        [point(received_at=None if hour is None else at(hours=hour)) for hour in hours],
    )
    batches = split_by_arrival(history, "received_at", 4)
    delivered = [
        row for batch in batches for row in rows(batch, "received_at", "point_id")
    ]
    assert sorted(point_id for _, point_id in delivered) == [
        point_id for (point_id,) in rows(history, "point_id")
    ]
    arrival_times = [received_at for received_at, _ in delivered if received_at]
    assert arrival_times == sorted(arrival_times)
