"""Read Parquet or CSV tables from a data folder and conform them to their declared schemas."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructType

from roadrate.errors import MissingInputError
from roadrate.functions.events import SAMPLE_SECONDS
from roadrate.functions.identity import trip_start_seconds
from roadrate.session import run_concurrently, create_empty_df
from roadrate.sources import files
from roadrate.sources.partitioned import read_partitioned
from roadrate.sources.runs import list_runs
from roadrate.sources.schemas import ALIASES, SCHEMAS

ASSUMED_KM_PER_POINT = 0.3
POLICY_TABLES = ("driver_profile", "vehicle_assignments", "vehicle_info")

_SUFFIXES = (".parquet", ".csv", "")
_ABSENT = "absent"


def find_table(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return the path of `<table>.parquet`, `<table>.csv` or the folder `<table>`, or None if none exists."""
    paths = [f"{data_dir}/{table}{suffix}" for suffix in _SUFFIXES]
    return next((path for path in paths if files.exists(spark, path)), None)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a required table, raising `MissingInputError` if it is missing."""
    path = find_table(spark, data_dir, table)
    if path is None:
        raise MissingInputError(f"The table {table} is missing from {data_dir}.")
    return read_path(spark, path, table)


def read_nonempty(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a required table, raising `MissingInputError` if it is missing or empty."""
    df = read_table(spark, data_dir, table)
    if df.isEmpty():
        raise MissingInputError(f"The table {table} in {data_dir} is empty.")
    return df


def read_optional(
    spark: SparkSession, data_dir: str, table: str, *extra_numbers: str
) -> DataFrame:
    """Read an optional table. If it is missing, return an empty DataFrame so the optimizer eliminates joins to it."""
    return read_path(spark, find_table(spark, data_dir, table), table, *extra_numbers)


def read_policy_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the optional driver profile, vehicle assignment and vehicle tables, and return them in that order."""
    return run_concurrently(
        spark,
        *[partial(read_optional, spark, data_dir, table) for table in POLICY_TABLES],
    )


def get_table_versions(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, list[int]]:
    """Map each table's path to the fingerprint of its files, skipping missing tables."""
    paths = filter(None, [find_table(spark, data_dir, table) for table in tables])
    return {path: files.fingerprint(spark, path) for path in paths}


def read_path(
    spark: SparkSession, path: str | None, table: str, *extra_numbers: str
) -> DataFrame:
    """Read CSV, Parquet or a `PartitionedTable` and apply `conform_to_schema`. The result is empty if `path` is None."""
    if path is None:
        source_df = create_empty_df(spark, StructType.fromDDL(SCHEMAS[table]))
    elif path.endswith(".csv"):
        source_df = spark.read.csv(path, header=True, escape='"')
    elif list_runs(spark, path):
        source_df = read_partitioned(spark, path)
    else:
        source_df = spark.read.parquet(path)
    return conform_to_schema(source_df, table, *extra_numbers)


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's CSV files as `trip_uploads`. Each upload ID is a hash of the file name and content."""
    if not files.exists(spark, folder):
        raise MissingInputError(f"The upload folder {folder} is missing.")
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    file_name = F.substring_index("path", "/", -1)
    return files_df.select(
        F.xxhash64(file_name, "content").alias("upload_id"),
        file_name.alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").cast("string").alias("csv_text"),
    )


def conform_to_schema(df: DataFrame, table: str, *extra_numbers: str) -> DataFrame:
    """Conform a DataFrame to the declared schema of `table`, followed by the `extra_numbers` columns as doubles.

    Columns are matched by name or alias, ignoring case and surrounding whitespace. Values that can't be cast
    to the declared type become null, unknown columns are dropped, and missing columns are added as nulls.
    """
    source_fields = {
        field.name.strip().lower(): field for field in reversed(df.schema.fields)
    }
    columns = []
    for target_field in StructType.fromDDL(
        ", ".join([SCHEMAS[table], *[f"{name} double" for name in extra_numbers]])
    ):
        candidate_names = (
            target_field.name.lower(),
            *ALIASES.get(table, {}).get(target_field.name, ()),
        )
        source_field = next(
            (source_fields[name] for name in candidate_names if name in source_fields),
            None,
        )
        if source_field is None:
            columns.append(
                F.lit(None)
                .cast(target_field.dataType)
                .alias(target_field.name, metadata={_ABSENT: True})
            )
        elif (source_field.name, source_field.dataType) == (
            target_field.name,
            target_field.dataType,
        ):
            columns.append(target_field.name)
        else:
            column = _cast_column(
                F.col(f"`{source_field.name}`"),
                source_field.dataType,
                target_field.dataType,
            )
            columns.append(column.alias(target_field.name))
    conformed_df = df.select(columns)
    return _fill_missing_columns(conformed_df) if table == "trips" else conformed_df


def has_source_columns(df: DataFrame, *names: str) -> bool:
    """Return whether the source had all these columns. Cleaning never drops rows over a column the source lacked."""
    return not any(df.schema[name].metadata.get(_ABSENT) for name in names)


def _cast_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        nested_columns = {
            field.name.lower(): column[field.name] for field in source_type
        }
        fields = [
            nested_columns.get(field.name, F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in target_type
        ]
        return F.when(column.isNotNull(), F.struct(fields))
    if isinstance(source_type, StringType) and isinstance(target_type, IntegerType):
        # Exports write integers as "3.0" in columns that contain nulls.
        column = column.try_cast("double")
    return column.try_cast(target_type)


def _fill_missing_columns(trips_df: DataFrame) -> DataFrame:
    """Fill in columns missing from raw device exports. Identical rows get the same ID, so they count as duplicates."""
    sampled_at = F.timestamp_seconds(
        trip_start_seconds() + SAMPLE_SECONDS * F.col("ts").cast("bigint")
    )
    defaults = {
        "point_id": F.xxhash64(F.to_json(F.struct("*"))),
        "distance_km": F.lit(ASSUMED_KM_PER_POINT),
        "event_time": sampled_at,
        "received_at": F.coalesce(
            "event_time", sampled_at, F.timestamp_seconds(F.lit(0))
        ),
    }
    missing_columns = {
        name: value
        for name, value in defaults.items()
        if not has_source_columns(trips_df, name)
    }
    return trips_df.withColumns(missing_columns) if missing_columns else trips_df
