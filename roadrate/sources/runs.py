"""Publish a job's outputs atomically.

Each run writes to a new numbered folder and adds a completion marker last. Readers use the latest
complete run, so a run replaces its predecessor atomically, an interrupted run has no effect, and
earlier runs are retained for auditing. Only one job at a time may write to an output folder.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadrate.errors import MissingInputError
from roadrate.session import new_scratch_path
from roadrate.sources import files

_RUN_NAME_GLOB = "run-" + "[0-9]" * 8
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Run:
    """One run's folder of Parquet tables, JSON documents and models."""

    spark: SparkSession
    output: str
    name: str
    previous_name: str | None = None

    @property
    def previous(self) -> "Run | None":
        """The previous complete run, if any. Only set on a run opened for writing."""
        return (
            Run(self.spark, self.output, self.previous_name)
            if self.previous_name
            else None
        )

    def path(self, relative_path: str) -> str:
        return f"{self.output}/{self.name}/{relative_path}"

    @property
    def is_complete(self) -> bool:
        return files.exists(self.spark, self.path(_COMPLETE))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        df.write.parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def write_json(self, document_name: str, content) -> None:
        files.write_json(self.spark, self.path(f"{document_name}.json"), content)

    def read_json(self, document_name: str):
        return files.read_json(self.spark, self.path(f"{document_name}.json"))


def list_runs(spark: SparkSession, output: str) -> list[Run]:
    """List all runs in an output folder, including incomplete ones, oldest first."""
    return [
        Run(spark, output, name)
        for name in files.list_names(spark, output, _RUN_NAME_GLOB)
    ]


def find_current_run(spark: SparkSession, output: str) -> Run | None:
    return next(
        (run for run in reversed(list_runs(spark, output)) if run.is_complete), None
    )


def get_current_run(spark: SparkSession, output: str) -> Run:
    """Return the latest complete run in an output folder, or raise `MissingInputError` if there is none."""
    run = find_current_run(spark, output)
    if run is None:
        raise MissingInputError(f"There is no complete run in {output}.")
    return run


@contextmanager
def publish(
    spark: SparkSession, output: str | None, after: Run | None = None
) -> Iterator[Run]:
    """Open the next run and commit it only if the context exits without an error.

    A job that has just published the folder's latest run can pass it as `after` to avoid listing the folder.
    """
    output = output or new_scratch_path(spark, "output")
    prior_runs = [after] if after else list_runs(spark, output)
    run_number = int(prior_runs[-1].name.removeprefix("run-")) + 1 if prior_runs else 1
    previous_name = next(
        (prior_run.name for prior_run in reversed(prior_runs) if prior_run.is_complete),
        None,
    )
    run = Run(spark, output, f"run-{run_number:08d}", previous_name)
    yield run
    files.write_json(spark, run.path(_COMPLETE), {"completed_at": datetime.now(UTC)})
