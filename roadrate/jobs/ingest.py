"""Jobs that ingest telemetry from uploaded CSV files and gateway deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrate.errors import MissingInputError
from roadrate.functions.identity import (
    hash_bucket,
    sort_prefix_hash,
    trip_start_seconds,
)
from roadrate.functions.periods import DAY
from roadrate.operators import uploads
from roadrate.operators.skew import get_latest_per_key, join_lookup
from roadrate.operators.telemetry import SAMPLE_KEY, SAMPLE_VERSION
from roadrate.session import (
    run_concurrently,
    materialize,
    release_materialized,
    new_scratch_path,
)
from roadrate.sources.deliveries import DELIVERIES, split_by_arrival
from roadrate.sources.incremental import append, read_appended
from roadrate.sources.partitioned import PartitionedTable
from roadrate.sources.runs import publish
from roadrate.sources.tables import read_table, read_upload_files

PARTITION_DAYS = 1

_LINE_SCHEMA = ", ".join(
    [
        "upload_id bigint, line_no int, status string",
        *[f"{name} string" for name in uploads.ID_FIELDS],
        *[f"{name} double" for name in uploads.NUMBER_FIELDS],
    ]
)
_UNDATED_PARTITIONS = 16


def ingest_trip_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    upload_dir: str | None = None,
) -> DataFrame:
    """Ingest each uploaded CSV file once, and return all lines ingested so far with their status.

    Files are read from `upload_dir` if given, otherwise from the `trip_uploads` table. Each run appends the
    valid lines of new uploads to the telemetry table, rejected lines to the quarantine, and upload ids to
    the ledger. All three are published together, so reruns are idempotent.
    """
    output = output or new_scratch_path(spark, "uploads")
    source_df = (
        read_upload_files(spark, upload_dir)
        if upload_dir
        else read_table(spark, data_dir, "trip_uploads")
    )
    uploads_df = source_df.select("upload_id", "csv_text")
    if uploads_df.filter(uploads.has_data_line()).isEmpty():
        raise MissingInputError(
            f"No uploaded file in {upload_dir or data_dir} holds a data line."
        )

    new_uploads_df = uploads_df.join(
        read_appended(spark, output, "ledger", "upload_id bigint"),
        "upload_id",
        "left_anti",
    )
    lines_df = materialize(
        uploads.parse_uploads(new_uploads_df.dropDuplicates(["upload_id"]))
    )
    is_valid = F.col("status") == uploads.OK
    with publish(spark, output) as run:
        run_concurrently(
            spark,
            lambda: append(
                run, "telemetry", lines_df.filter(is_valid).drop("raw_line")
            ),
            lambda: append(run, "quarantine", lines_df.filter(~is_valid)),
            lambda: append(
                run, "ledger", new_uploads_df.select("upload_id").distinct()
            ),
        )
    release_materialized(lines_df)
    return read_uploaded_telemetry(spark, output).union(
        read_quarantine(spark, output).drop("raw_line")
    )


def read_uploaded_telemetry(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, "telemetry", _LINE_SCHEMA)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined lines, with the rejection reason in `status` and the original text in `raw_line`."""
    return read_appended(
        spark, output, "quarantine", f"{_LINE_SCHEMA}, raw_line string"
    )


def telemetry_table(
    spark: SparkSession, table_path: str, partition_days: int = PARTITION_DAYS
) -> PartitionedTable:
    """Return the telemetry table, partitioned by the start time encoded in the trip id.

    This colocates all versions of a sample in one partition, and a delivery only affects recent partitions.
    Ids without a start time are hash-bucketed into negative partition numbers.
    """
    period = F.floor(trip_start_seconds() / (partition_days * DAY))
    return PartitionedTable(
        spark,
        table_path,
        F.coalesce(period, -1 - hash_bucket(_UNDATED_PARTITIONS, "trip_id")),
    )


def merge_delivery(table: PartitionedTable, delivery_df: DataFrame) -> None:
    """Upsert a delivery's samples into the table. The merge is idempotent and independent of delivery order.

    Only existing rows for the delivered trips are shuffled. Other rows in the same partitions are copied
    without a shuffle, provided the delivery's trip ids are small enough to broadcast.
    """
    samples_df = delivery_df.filter(F.isnotnull("trip_id")).select(
        *SAMPLE_KEY, *delivery_df.drop(*SAMPLE_KEY).columns
    )
    trip_ids_df = materialize(samples_df.select("trip_id").distinct())
    n_trips = trip_ids_df.count()

    def upsert_samples(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        matched_df, unmatched_df = (
            join_lookup(existing_df, trip_ids_df, "trip_id", how, max_rows=n_trips)
            for how in ("left_semi", "left_anti")
        )
        versions_df = matched_df.union(updates_df).withColumn(
            "hash", sort_prefix_hash("trip_id")
        )
        latest_df = get_latest_per_key(
            versions_df, ["hash", *SAMPLE_KEY], SAMPLE_VERSION
        ).drop("hash")
        return unmatched_df.union(table.gathered(latest_df))

    table.merge(samples_df, upsert_samples)
    release_materialized(trip_ids_df)


def telemetry_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
    partition_days: int = PARTITION_DAYS,
) -> DataFrame:
    """Upsert the input telemetry into the telemetry table one delivery at a time, and return the table.

    Set `output` to `<dir>/trips` so that other jobs can read the table as that directory's telemetry.
    """
    table = telemetry_table(
        spark, output or new_scratch_path(spark, "telemetry"), partition_days
    )
    for delivery_df in split_by_arrival(
        read_table(spark, data_dir, "trips"), "received_at", deliveries
    ):
        merge_delivery(table, delivery_df)
    return table.read()
