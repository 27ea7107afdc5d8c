import re

import pytest

from roadrate.errors import MissingInputError
from roadrate.jobs import ingest
from roadrate.plans.monitoring import data_quality_gates
from roadrate.plans.telemetry import trip_features
from roadrate.sources.tables import read_table
from roadrate.statements import build_statement
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    point,
    record_plans,
    rows,
    run_sql,
    stopping_before_publication,
    write_tables,
)


def make_upload(upload_id: int, csv_text: str | None) -> dict:
    return {
        "upload_id": upload_id,
        "file_name": f"{upload_id}.csv",
        "received_at": at(),
        "csv_text": csv_text,
    }


# Synthetic uploads with deliberately invalid lines.
FIRST_UPLOAD = make_upload(1, "user_id,trip_id,speed\n007,t1,30\n007,t1\n,t1,31\n")
SECOND_UPLOAD = make_upload(2, "speed,trip_id,user_id\n44,t2,ann\n")


def test_invalid_lines_are_quarantined_with_raw_text_and_reason(spark, tmp_path):
    output = f"{tmp_path}/out"
    ingest.ingest_trip_files(
        spark, write_tables(tmp_path, trip_uploads=[FIRST_UPLOAD, FIRST_UPLOAD]), output
    )
    assert rows(ingest.read_uploaded_telemetry(spark, output), "user_id", "speed") == [
        ("007", 30.0)
    ]
    assert rows(
        ingest.read_quarantine(spark, output), "line_no", "status", "raw_line"
    ) == [
        (3, "malformed", "007,t1"),
        (4, "no_key", ",t1,31"),
    ]


def test_uploads_are_ingested_exactly_once_across_reruns_and_failures(spark, tmp_path):
    output = f"{tmp_path}/out"
    input_dir = write_tables(
        tmp_path / "later", trip_uploads=[FIRST_UPLOAD, SECOND_UPLOAD]
    )
    ingest.ingest_trip_files(
        spark, write_tables(tmp_path / "early", trip_uploads=[FIRST_UPLOAD]), output
    )
    with stopping_before_publication(), pytest.raises(InterruptedError):
        ingest.ingest_trip_files(spark, input_dir, output)
    for _ in range(2):
        ingested_df = ingest.ingest_trip_files(spark, input_dir, output)
        assert rows(ingested_df, "upload_id", "line_no") == [
            (1, 2),
            (1, 3),
            (1, 4),
            (2, 2),
        ]


def test_redelivered_files_in_upload_dir_are_deduplicated(spark, tmp_path):
    for day, upload in [
        ("monday", FIRST_UPLOAD),
        ("tuesday", FIRST_UPLOAD),
        ("wednesday", SECOND_UPLOAD),
    ]:
        (tmp_path / "in" / day).mkdir(parents=True)
        (tmp_path / "in" / day / upload["file_name"]).write_text(
            upload["csv_text"], encoding="utf-8-sig"
        )
        ingest.ingest_trip_files(
            spark, str(tmp_path), f"{tmp_path}/out", upload_dir=f"{tmp_path}/in"
        )
    ingested_df = ingest.read_uploaded_telemetry(spark, f"{tmp_path}/out")
    assert rows(ingested_df, "user_id", "speed") == [("007", 30.0), ("ann", 44.0)]


def test_uploads_without_data_lines_are_rejected(spark, tmp_path):
    empty_uploads = [
        make_upload(i, csv_text)
        for i, csv_text in enumerate([None, "", "a,b", "a,b\r\n\r\n\n"])
    ]
    with pytest.raises(MissingInputError, match="data line"):
        ingest.ingest_trip_files(
            spark, write_tables(tmp_path, trip_uploads=empty_uploads)
        )


def test_upsert_is_idempotent_and_independent_of_batching_and_order(
    spark, odd_dir, tmp_path
):
    table = ingest.telemetry_table(spark, str(tmp_path))
    trips_df = read_table(spark, odd_dir, "trips")
    for remainder in (2, 0, 2, 1):
        ingest.merge_delivery(table, trips_df.filter(f"point_id % 3 = {remainder}"))
    assert_same_rows(
        table.read().toArrow(),
        run_sql(odd_dir, build_statement("telemetry_table_upsert")),
    )


def test_small_upsert_rewrites_one_partition_and_shuffles_only_affected_trips(
    spark, tmp_path, monkeypatch
):
    table = ingest.telemetry_table(spark, str(tmp_path))
    days = range(1741003200, 1741003200 + 3 * 86_400, 86_400)
    existing_points = [
        point(trip_id=f"{driver}_{start}") for driver in ("ann", "bo") for start in days
    ]
    ingest.merge_delivery(table, create_df(spark, "trips", existing_points))
    plans = record_plans(monkeypatch, spark)
    ingest.merge_delivery(table, create_df(spark, "trips", [point(ts=1)]))
    assert (table.read().count(), len(table.superseded_paths())) == (7, 1)
    passthrough_plan = plans[-1][: plans[-1].index("FileScan")]
    assert re.search("BroadcastHashJoin.*LeftAnti", passthrough_plan)
    assert "Exchange" not in passthrough_plan


def test_upserted_table_is_readable_by_downstream_jobs(spark, tmp_path):
    original = point(speed=10.0)
    raw_dir = write_tables(
        tmp_path / "raw",
        trips=[original, original, point(speed=20.0, received_at=at(days=1))],
    )
    ingest.telemetry_table_upsert(spark, raw_dir, f"{tmp_path}/lake/trips")
    assert rows(trip_features(spark, f"{tmp_path}/lake"), "n_points", "mean_speed") == [
        (1, 20.0)
    ]


def test_interrupted_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = ingest.telemetry_table(spark, str(tmp_path))
    ingest.merge_delivery(
        table,
        create_df(spark, "trips", [point(ts=0, speed=1.0), point(ts=1, speed=2.0)]),
    )
    updates_df = create_df(
        spark,
        "trips",
        [point(ts=1, speed=None, received_at=at(days=9)), point(ts=2, speed=3.0)],
    )
    with stopping_before_publication(), pytest.raises(InterruptedError):
        ingest.merge_delivery(table, updates_df)
    assert rows(table.read(), "ts", "speed") == [(0, 1.0), (1, 2.0)]
    ingest.merge_delivery(table, updates_df)
    assert rows(table.read(), "ts", "speed") == [(0, 1.0), (1, None), (2, 3.0)]


def test_quality_gates_warn_about_every_failed_check(spark, tmp_path, caplog):
    checks = data_quality_gates(
        spark,
        write_tables(
            tmp_path, trips=[point(speed=-1.0, rain=None), point(trip_id="b")]
        ),
    )
    expected_failures = ["distinct_drivers", "null_rain", "speed_negative"]
    assert rows(checks.filter("NOT passed"), "check_name") == list(
        zip(expected_failures)
    )
    assert (
        sorted(
            record.args[1] for record in caplog.records if record.levelname == "WARNING"
        )
        == expected_failures
    )


def test_quality_gates_reject_empty_input(spark, tmp_path):
    with pytest.raises(MissingInputError):
        data_quality_gates(spark, write_tables(tmp_path, trips=[]))
