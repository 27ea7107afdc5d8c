"""Shared streaming utilities for deduplication and exactly-once micro-batch writes.

An offline device may send its backlog weeks later, and any message may be redelivered at any time. A
watermark would drop such rows, and state without one would grow unbounded. The jobs therefore use their
stored tables as state instead of the state store, and each batch reads only the periods that it affects.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadrate.functions.identity import hash_bucket
from roadrate.session import new_scratch_path
from roadrate.sources import files
from roadrate.sources.incremental import (
    PERIOD,
    append,
    read_appended_periods,
    isin_integers,
    read_appended,
)
from roadrate.sources.runs import Run, find_current_run, publish

# Dead-letter column (and table) for messages that couldn't be decoded.
UNDECODED = "undecoded"

_DRIVER_BUCKETS = 16_384


def build_exactly_once_writer(
    stream_df: DataFrame, output: str, write_batch: Callable[[Run, DataFrame], None]
) -> DataStreamWriter:
    """Return an unstarted writer that calls `write_batch` on each micro-batch and publishes it as one run.

    Each run records its batch ID, so a batch that Spark replays after a restart isn't written twice. The
    checkpoint is stored alongside the runs to keep offsets and output in sync across restarts. The output
    folder is listed only for the first batch and after a failure.
    """
    spark, last_published_run = stream_df.sparkSession, None

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal last_published_run
        cached_run, last_published_run = last_published_run, None
        previous_run = cached_run or find_current_run(spark, output)
        if previous_run and batch_id <= previous_run.read_json("batch")["number"]:
            return
        with publish(spark, output, after=cached_run) as run:
            if UNDECODED in batch.columns:
                append(
                    run,
                    UNDECODED,
                    batch.filter(F.isnotnull(UNDECODED)).select(f"{UNDECODED}.*"),
                )
                batch = batch.filter(F.isnull(UNDECODED)).drop(UNDECODED)
            write_batch(run, batch)
            run.write_json("batch", {"number": batch_id})
        last_published_run = run

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output}/_stream"
    )


def read_undecoded(spark: SparkSession, output: str) -> DataFrame:
    """Read a job's dead-letter table of messages that `decode_messages` couldn't decode."""
    return read_appended(spark, output, UNDECODED, "message binary, reason string")


@contextmanager
def first_arrivals(
    run: Run, rows: DataFrame, keys: Sequence[str], period: Column
) -> Iterator[DataFrame]:
    """Deduplicate `rows` within the batch and against earlier runs, yield them `staged`, then record their keys.

    Rows with the same key must be exact duplicates. `period` is an integer time period derived from the
    row, such as its arrival hour, so the duplicate lookup only has to read that period.
    """
    seen_keys_table = "seen-" + "-".join(keys)
    with_period_df = rows.withColumn(PERIOD, F.coalesce(period, F.lit(0)))
    periods = sorted(
        with_period_df.select(PERIOD).distinct().toArrow()[PERIOD].to_pylist()
    )
    deduplicated_df = with_period_df.distinct()
    if run.previous:
        deduplicated_df = deduplicated_df.join(
            read_appended_periods(run.previous, seen_keys_table, periods),
            list(keys),
            "left_anti",
        )
    with staged(run.spark, deduplicated_df) as new_df:
        yield new_df.select(rows.columns)
        append(run, seen_keys_table, new_df.select(*keys, PERIOD), periods)


def with_bucket(df: DataFrame, driver_col: str) -> DataFrame:
    """Add a `bucket` column hashed from the driver ID. Sorting by it enables data skipping for driver lookups."""
    return df.withColumn("bucket", hash_bucket(_DRIVER_BUCKETS, driver_col))


def driver_bucket_filter(rows: DataFrame, driver_col: str) -> Column:
    """Return a predicate matching the `bucket` of any driver in `rows`."""
    return isin_integers(
        "bucket",
        with_bucket(rows, driver_col)
        .select("bucket")
        .distinct()
        .toArrow()[0]
        .to_pylist(),
    )


@contextmanager
def staged(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Stage a micro-batch as Parquet so it is computed once and has size statistics. The files are deleted on exit."""
    with files.temporary_folder(spark, new_scratch_path(spark, "batch")) as folder:
        batch.write.parquet(f"{folder}/rows")
        yield spark.read.schema(batch.schema).parquet(f"{folder}/rows")
