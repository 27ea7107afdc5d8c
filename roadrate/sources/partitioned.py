"""A large partitioned table that merges changes by rewriting only the affected partitions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadrate.session import create_empty_df
from roadrate.sources import files
from roadrate.sources.runs import get_current_run, find_current_run, list_runs, publish

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table under `folder`, partitioned by the non-null numeric expression `partition`.

    Each merge publishes one run containing the rewritten partitions and a manifest of all partition
    paths. Merges are therefore atomic, and reading the table is a plain scan.
    """

    spark: SparkSession
    folder: str
    partition: Column

    def read(self) -> DataFrame:
        return read_partitioned(self.spark, self.folder)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by table partition to avoid writing many small files."""
        return (
            df.withColumn(_PARTITION_COLUMN, self.partition)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the affected partitions with `merge_fn(existing_df, changes_df)`, creating the table if needed.

        The result of `merge_fn` is written without repartitioning; see `gathered`.
        """
        previous_run = find_current_run(self.spark, self.folder)
        partition_paths = (
            previous_run.read_json("table")["partitions"] if previous_run else {}
        )
        affected_partitions = (
            changes_df.select(self.partition.cast("string")).distinct().collect()
            if partition_paths
            else []
        )
        replaced_paths = [
            partition_paths.pop(value)
            for (value,) in affected_partitions
            if value in partition_paths
        ]
        merged_df = merge_fn(
            _scan_partitions(
                self.spark, self.folder, changes_df.schema, replaced_paths
            ),
            changes_df,
        )

        with publish(self.spark, self.folder) as run:
            output_df = merged_df.select(
                *changes_df.columns, self.partition.alias(_PARTITION_COLUMN)
            )
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(run.path("rows"))
            for name in _list_partition_folders(self.spark, run.path("rows")):
                partition_paths[name.removeprefix(f"{_PARTITION_COLUMN}=")] = (
                    f"{run.name}/rows/{name}"
                )
            run.write_json(
                "table",
                {
                    "schema": changes_df.schema.jsonValue(),
                    "partitions": partition_paths,
                },
            )

    def superseded_paths(self) -> list[str]:
        """List partition folders from earlier runs that the table no longer references, for a retention job."""
        current_run = get_current_run(self.spark, self.folder)
        referenced_paths = {
            f"{self.folder}/{path}"
            for path in current_run.read_json("table")["partitions"].values()
        }
        candidate_paths = [
            run.path(f"rows/{name}")
            for run in list_runs(self.spark, self.folder)
            if run.name < current_run.name
            for name in _list_partition_folders(self.spark, run.path("rows"))
        ]
        return [path for path in candidate_paths if path not in referenced_paths]


def read_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current snapshot of the `PartitionedTable` in `folder`."""
    manifest = get_current_run(spark, folder).read_json("table")
    return _scan_partitions(
        spark,
        folder,
        StructType.fromJson(manifest["schema"]),
        list(manifest["partitions"].values()),
    )


def _scan_partitions(
    spark: SparkSession, folder: str, schema: StructType, paths: list[str]
) -> DataFrame:
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{path}" for path in paths])


def _list_partition_folders(spark: SparkSession, folder: str) -> list[str]:
    return files.list_names(spark, folder, f"{_PARTITION_COLUMN}=*")
