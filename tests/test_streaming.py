import json
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadrate.jobs import streams
from roadrate.session import new_scratch_path
from roadrate.sources import files
from roadrate.sources.runs import get_current_run
from roadrate.statements import build_statement
from roadrate.streaming import quotes, sessions, telemetry
from roadrate.streaming.feeds import Feed, decode_messages, read_stream
from roadrate.streaming.runtime import read_undecoded
from tests.support import (
    NAN,
    create_arrow_table,
    assert_same_rows,
    at,
    create_df,
    point,
    rows,
    run_sql,
    stopping_after_publication,
    stopping_before_publication,
    write_tables,
)


class StreamingJobHarness:
    """Run a streaming job on an input directory, restarting from its checkpoint for each delivered batch."""

    def __init__(self, spark, base_dir, table, job, *inputs):
        self.spark = spark
        self.table = table
        self.numbers = count()
        self.inbox = base_dir / "inbox"
        self.output = f"{base_dir}/out"
        self.inbox.mkdir()
        self.writer = job(
            read_stream(spark, str(self.inbox), table), self.output, *inputs
        ).trigger(availableNow=True)

    def deliver(self, *records: dict):
        pq.write_table(
            create_arrow_table(self.table, records),
            self.inbox / f"{next(self.numbers)}.parquet",
        )
        query = self.writer.start()
        query.awaitTermination()
        return query.lastProgress

    def deliver_and_stop(self, stop, *records: dict) -> None:
        with stop(), pytest.raises(StreamingQueryException, match="InterruptedError"):
            self.deliver(*records)


@pytest.fixture
def feed(spark, tmp_path, options):
    options({"spark.sql.shuffle.partitions": "2"})
    return lambda table, job, *inputs: StreamingJobHarness(
        spark, tmp_path, table, job, *inputs
    )


@pytest.fixture(params=[stopping_before_publication, stopping_after_publication])
def stop(request):
    return request.param


def make_timestamps(delay_hours: float = 0, **offset: float) -> dict:
    return {
        "event_time": at(**offset),
        "received_at": at(**offset) + (at(hours=delay_hours) - at()),
    }


def test_ingest_is_exactly_once_across_restart_and_quarantines_invalid_points(
    spark, feed, stop
):
    profiles = create_df(
        spark, "driver_profile", [{"user_id": "ann", "policy_id": "p1"}] * 2
    )
    job = feed("trips", telemetry.ingest_points, profiles)
    first = point(ts=1, user_id=" ann")
    second = point(ts=2, **make_timestamps(24))
    late = point(ts=3, **make_timestamps(24.01))
    job.deliver(first, first, late)
    job.deliver_and_stop(stop, first, second, point(ts=4, user_id=None))
    job.deliver(
        second,
        late,
        point(ts=5, event_time=None),
        point(ts=6, **make_timestamps(-25)),
        point(ts=7, user_id="bo"),
    )
    ingested = telemetry.read_ingested_points(spark, job.output)
    assert rows(ingested, "ts", "policy_id") == [(1, "p1"), (2, "p1"), (7, None)]
    assert not list(Path(new_scratch_path(spark, "batch")).parent.glob("batch-*"))
    assert rows(telemetry.read_rejected_points(spark, job.output), "ts", "reason") == [
        (3, "too_late"),
        (4, "no_driver"),
        (5, "no_event_time"),
        (6, "clock_ahead"),
    ]


def test_clock_skew_does_not_drop_on_time_points_from_hourly_window(spark, feed, stop):
    job = feed("trips", telemetry.hourly_events)
    first = point(speed=50.0, **make_timestamps())
    job.deliver(first, point(user_id="bo", **make_timestamps(-24, hours=48)))
    job.deliver_and_stop(stop, point(speed=NAN, **make_timestamps(24, minutes=1)))
    job.deliver(
        first,
        point(speed=30.0, **make_timestamps(24, minutes=59)),
        point(**make_timestamps(25, minutes=2)),
    )
    hourly_df = telemetry.read_hourly_events(spark, job.output)
    assert rows(
        hourly_df, "user_id", "window_start", "n_points", "mean_speed", "excess_points"
    ) == [
        ("ann", at(), 3, 40.0, 1),
        ("bo", at(hours=48), 1, 30.0, 0),
    ]


@pytest.mark.parametrize(
    ("writer", "read", "counted"),
    [
        (telemetry.ingest_points, telemetry.read_ingested_points, "count(*)"),
        (telemetry.hourly_events, telemetry.read_hourly_events, "sum(n_points)"),
        (
            telemetry.weekly_event_rates,
            telemetry.read_weekly_event_rates,
            "sum(n_points) / 7",
        ),
        (sessions.driving_sessions, sessions.read_sessions, "sum(n_points)"),
    ],
)
def test_far_future_arrivals_and_old_backlog_cause_no_data_loss(
    spark, feed, writer, read, counted
):
    job = feed(
        "trips",
        writer,
        *[create_df(spark, "driver_profile")] * (writer is telemetry.ingest_points),
    )
    first = point(**make_timestamps())
    future_arrival = point(received_at=at(days=3650))
    job.deliver(first, future_arrival, point(**make_timestamps(days=3650)))
    job.deliver(point(**make_timestamps(days=31)))
    progress = job.deliver(
        first,
        future_arrival,
        point(**make_timestamps(seconds=30)),
        point(**make_timestamps(25)),
    )
    assert not progress.stateOperators
    assert read(spark, job.output).selectExpr(counted).first()[0] == 4
    assert (
        rows(telemetry.read_rejected_points(spark, job.output), "reason")
        == [("too_late",)] * 2
    )


def test_running_job_does_not_list_previous_runs_per_batch(spark, tmp_path, options):
    options({"spark.sql.shuffle.partitions": "2"})
    for batch_id in range(4):
        write_tables(tmp_path / "inbox" / str(batch_id), trips=[point()])
    rate_limited_feed = Feed(f"{tmp_path}/inbox", max_files_per_batch=1)
    with mock.patch.object(
        files, "list_names", wraps=files.list_names
    ) as list_names_spy:
        rate_limited_feed.run(
            spark, "", "trips", telemetry.hourly_events, f"{tmp_path}/out"
        )
    assert list_names_spy.call_count == 2
    assert get_current_run(spark, f"{tmp_path}/out").name.endswith("4")
    assert rows(telemetry.read_hourly_events(spark, f"{tmp_path}/out"), "n_points") == [
        (4,)
    ]


def test_late_point_merges_sessions_across_partition_boundary(spark, feed, stop):
    job = feed("trips", sessions.driving_sessions)
    midnight = {"days": 2, "hours": 12}
    job.deliver(
        *[
            point(**make_timestamps(**midnight, seconds=second))
            for second in (-601, -300, 300)
        ]
    )
    assert sessions.read_sessions(spark, job.output).count() == 3
    job.deliver_and_stop(
        stop, point(accel=-4.0, speed=60.0, **make_timestamps(5, **midnight))
    )
    job.deliver()
    assert rows(sessions.read_sessions(spark, job.output).drop("user_id")) == [
        (at(**midnight, seconds=-601), at(**midnight, seconds=-601), 1, 30.0, 0),
        (at(**midnight, seconds=-300), at(**midnight, seconds=300), 3, 40.0, 1),
    ]


def test_online_features_count_points_once_regardless_of_lateness(spark, feed, stop):
    job = feed("trips", telemetry.online_features)
    old = point(speed=10.0)
    new = point(trip_id="b", **make_timestamps(days=300))
    oldest = point(speed=50.0, **make_timestamps(days=-300))
    job.deliver(old, new)
    job.deliver_and_stop(stop, old, oldest, point(user_id="bo"))
    assert not job.deliver(oldest, point(speed=-1.0)).stateOperators
    online = telemetry.read_online_features(spark, job.output)
    assert rows(online, "user_id", "n_points", "n_trips", "speed_std") == [
        ("ann", 3, 2, 20.0),
        ("bo", 1, 1, None),
    ]

    batch = telemetry.compute_batch_features(spark.read.parquet(str(job.inbox)))
    assert telemetry.find_feature_mismatches(online, batch).isEmpty()
    drifted = online.filter("user_id = 'ann'").withColumn(
        "speed_mean", F.col("speed_mean") + 1e-6
    )
    mismatches = dict(rows(telemetry.find_feature_mismatches(drifted, batch)))
    assert mismatches["ann"] == ["speed_mean"]
    assert "n_points" in mismatches["bo"]


def score(score_id: int, day: int, value: float | None, driver: str = "ann") -> dict:
    return {
        "score_id": score_id,
        "driver_id": driver,
        "scored_at": at(days=day),
        "risk_score": value,
    }


def test_each_request_is_quoted_once_with_point_in_time_score(spark, feed, stop):
    scores = create_df(spark, "score_feed", [score(1, 0, 10.0), score(2, 5, 90.0)])
    job = feed("quote_requests", quotes.quote_on_request, scores)
    requests = [
        {"request_id": day, "user_id": "ann", "requested_at": at(days=day)}
        for day in (400, 5, 4, -1)
    ]
    job.deliver(*requests[:2])
    job.deliver_and_stop(stop, *requests[1:3])
    job.deliver(*requests)
    history = quotes.read_quote_history(spark, job.output).select(
        "request_id", "score_id", "risk_score"
    )
    assert rows(history) == [(-1, None, 50), (4, 1, 10), (5, 2, 90), (400, 2, 90)]


def test_only_newer_score_reprices_driver(spark, feed, stop):
    empty_lookups = [
        create_df(spark, table)
        for table in ("driver_profile", "vehicle_assignments", "vehicle_info")
    ]
    job = feed("score_feed", quotes.reprice_on_scores, *empty_lookups)
    job.deliver(score(1, 5, 10.0), score(2, 5, 10.0, "bo"))
    job.deliver_and_stop(stop, score(3, 5, 50.0))
    job.deliver(score(4, 1, 99.0), score(5, 9, None), score(1, 5, 10.0))
    current_quotes = quotes.read_current_quotes(spark, job.output)
    assert rows(current_quotes, "driver_id", "score_id", "annual_premium") == [
        ("ann", 3, 1212.0),
        ("bo", 2, 1058.4),
    ]


def test_batch_without_on_time_points_leaves_sessions_unchanged(spark, feed):
    job = feed("trips", sessions.driving_sessions)
    job.deliver(point())
    job.deliver(point(**make_timestamps(delay_hours=30)))
    assert rows(sessions.read_sessions(spark, job.output), "n_points") == [(1,)]


def test_interrupted_replay_can_rerun_with_different_batch_count(
    spark, odd_dir, tmp_path, options
):
    options({"spark.sql.shuffle.partitions": "2"})
    with stopping_after_publication(), pytest.raises(StreamingQueryException):
        streams.stream_driver_hourly(spark, odd_dir, str(tmp_path), Feed(deliveries=2))
    hourly_df = streams.stream_driver_hourly(
        spark, odd_dir, str(tmp_path), Feed(deliveries=9)
    )
    assert_same_rows(
        hourly_df.toArrow(), run_sql(odd_dir, build_statement("stream_driver_hourly"))
    )


def test_job_processes_new_files_and_reports_batch_parity_mismatches(
    spark, tmp_path, options, caplog
):
    options({"spark.sql.shuffle.partitions": "2"})
    points = [point(), point(user_id="bo")]
    output = f"{tmp_path}/out"
    input_dir = write_tables(tmp_path, trips=points)
    for day, expected_mismatches in enumerate([[("bo",)], []]):
        write_tables(tmp_path / "inbox" / f"day{day}", trips=[points[day]])
        online = streams.stream_online_features(
            spark, input_dir, output, Feed(f"{tmp_path}/inbox")
        )
        assert online.count() == day + 1
        assert (
            rows(
                get_current_run(spark, f"{output}/parity").read("differences"),
                "user_id",
            )
            == expected_mismatches
        )
    assert [
        record.args[0] for record in caplog.records if record.levelname == "WARNING"
    ] == [1]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_messages_are_decoded_with_declared_schema_or_quarantined(spark, tmp_path):
    record = point(user_id="007")
    output = f"{tmp_path}/out"
    # The last three messages are synthetic invalid payloads.
    payloads = [
        json.dumps(record, default=lambda ts: ts.isoformat()).encode(),
        b"{broken",
        b"{}",
        None,
    ]
    spark.createDataFrame(zip(payloads), "value binary").write.parquet(
        f"{tmp_path}/topic"
    )
    decoded = decode_messages(spark.read.parquet(f"{tmp_path}/topic"), "trips").filter(
        "undecoded IS NULL"
    )
    assert rows(decoded.drop("undecoded")) == rows(create_df(spark, "trips", [record]))

    points = decode_messages(
        spark.readStream.schema("value binary").parquet(f"{tmp_path}/topic"), "trips"
    )
    telemetry.hourly_events(points, output).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert rows(telemetry.read_hourly_events(spark, output), "user_id", "n_points") == [
        ("007", 1)
    ]
    assert rows(read_undecoded(spark, output)) == [
        (b"{broken", "not_a_json_object"),
        (b"{}", "no_received_at"),
        (None, "not_a_json_object"),
    ]
