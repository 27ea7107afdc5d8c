"""Input sources for streaming jobs: a landing folder, JSON messages, or a replay of historical data."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadrate.session import run_concurrently
from roadrate.sources import files
from roadrate.sources.deliveries import DELIVERIES, split_by_arrival
from roadrate.sources.schemas import SCHEMAS
from roadrate.sources.tables import read_table
from roadrate.streaming.runtime import UNDECODED

# The column that defines arrival order for each streamed table.
ARRIVAL_ORDER = {
    "trips": "received_at",
    "score_feed": "score_id",
    "quote_requests": "request_id",
}

Job = Callable[[DataFrame, str], DataStreamWriter]


def read_stream(
    spark: SparkSession, inbox: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `inbox` and its subfolders, using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(inbox)


def decode_messages(messages_df: DataFrame, table: str) -> DataFrame:
    """Parse Kafka-style messages, each with one JSON object in `value`, into rows of `table`.

    Messages without the arrival order field, including malformed JSON, are passed through in the `UNDECODED`
    column. Every job writes them to a dead-letter table; see `roadrate.streaming.runtime.read_undecoded`.
    """
    payload = F.col("value").cast("string")
    arrival_col = ARRIVAL_ORDER[table]
    decoded_df = messages_df.select(
        "value", F.from_json(payload, SCHEMAS[table]).alias("row")
    )
    reason = F.when(
        F.json_object_keys(payload).isNull(), "not_a_json_object"
    ).otherwise(f"no_{arrival_col}")
    dead_letter = F.struct(
        F.col("value").cast("binary").alias("message"), reason.alias("reason")
    )
    return decoded_df.select(
        "row.*",
        F.when(F.col("row")[arrival_col].isNull(), dead_letter).alias(UNDECODED),
    )


@dataclass(frozen=True)
class Feed:
    """Source and trigger configuration for a streaming job.

    With an `inbox`, the job processes the files added since its last run and stops, or keeps polling if
    `interval_seconds` is set. Without an `inbox`, the stored table is replayed in `deliveries` batches.
    """

    inbox: str | None = None
    interval_seconds: int | None = None
    max_files_per_batch: int | None = None
    deliveries: int = DELIVERIES

    def run(
        self, spark: SparkSession, data_dir: str, table: str, job: Job, output: str
    ) -> None:
        if self.inbox is None:
            self._replay(read_table(spark, data_dir, table), table, job, output)
            return
        writer = job(
            read_stream(spark, self.inbox, table, self.max_files_per_batch), output
        )
        if self.interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_seconds} seconds")
        writer.start().awaitTermination()

    def _replay(self, history_df: DataFrame, table: str, job: Job, output: str) -> None:
        """Replay historical data in arrival order, resuming the job for each batch.

        Each batch is moved into the inbox atomically. All jobs skip rows they have already processed,
        so an interrupted replay is safe to rerun.
        """
        spark = history_df.sparkSession
        inbox = f"{output}/replayed"
        files.make_folder(spark, inbox)
        writer = job(read_stream(spark, inbox, table), output).trigger(
            availableNow=True
        )
        batches = split_by_arrival(history_df, ARRIVAL_ORDER[table], self.deliveries)
        batch_names = [f"delivery-{uuid.uuid4().hex}" for _ in batches]
        write_tasks = [
            partial(batch_df.write.parquet, f"{output}/{name}")
            for batch_df, name in zip(batches, batch_names)
        ]
        run_concurrently(spark, *write_tasks)
        for name in batch_names:
            files.move(spark, f"{output}/{name}", f"{inbox}/{name}")
            writer.start().awaitTermination()
