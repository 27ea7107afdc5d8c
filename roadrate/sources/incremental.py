"""Incremental tables that a job appends to or upserts into on each run.

Each run writes only its own rows as a new layer, plus a manifest of the table's layers. Layers that
cover the same number of runs are compacted once there are `FAN_IN` of them, so both the layer count
and the write amplification grow logarithmically with the number of runs.
Every run must write to each of its job's tables, even if it has no rows to write.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadrate.session import create_empty_df
from roadrate.sources import files
from roadrate.sources.runs import Run, get_current_run, find_current_run, list_runs

FAN_IN = 8
PERIOD = "_period"

_UPSERT_TABLE = "rows"
_MANIFEST_SUFFIX = "-layers"


def append(run: Run, table: str, df: DataFrame, periods: Sequence[int] = ()) -> None:
    """Append rows to a table.

    If `df` has a `PERIOD` column, pass its values as `periods`; `read_appended_periods` uses them to prune layers.
    """

    def compact(layers_df: DataFrame, _: bool) -> DataFrame:
        return (
            layers_df.sortWithinPartitions(PERIOD)
            if PERIOD in df.columns
            else layers_df
        )

    _add_layer(run, table, df, compact, periods)


def read_appended(
    spark: SparkSession, output: str, table: str, schema: str
) -> DataFrame:
    """Read the `schema` columns of all rows appended by complete runs. The result is empty if no run has completed."""
    run = find_current_run(spark, output)
    target_schema = StructType.fromDDL(schema)
    return (
        _scan_layers(run, run.read_json(table + _MANIFEST_SUFFIX)).select(
            target_schema.names
        )
        if run
        else create_empty_df(spark, target_schema)
    )


def read_appended_periods(run: Run, table: str, periods: Sequence[int]) -> DataFrame:
    """Read the rows in `periods` as of a complete run, pruning non-overlapping layers. `periods` must be sorted."""
    manifest = run.read_json(table + _MANIFEST_SUFFIX)

    def overlaps_periods(span: list[int]) -> bool:
        return bool(span) and bisect_left(periods, span[0]) < bisect_right(
            periods, span[-1]
        )

    matching_layers = [
        layer for layer in manifest["layers"] if overlaps_periods(layer["span"])
    ]
    return _scan_layers(run, manifest | {"layers": matching_layers}).filter(
        isin_integers(PERIOD, periods)
    )


def isin_integers(name: str, values: Sequence[int]) -> Column:
    """Build the equivalent of `isin` for integers in a single JVM call, regardless of the number of values."""
    return F.expr(
        f"{name} IN ({', '.join(f'{value:d}' for value in values) or 'NULL'})"
    )


def upsert(
    run: Run, changes_df: DataFrame, keys: Sequence[str], deleted: Column | None = None
) -> None:
    """Upsert `changes_df`, which must have one row per key. Rows matching `deleted` delete their key.

    Compacted layers are sorted by the keys, so a filter on the leading key skips most of their data.
    """

    def compact(layers_df: DataFrame, is_oldest: bool) -> DataFrame:
        # Tombstones must be retained while an older layer may still contain the key.
        return (
            _get_latest_rows(layers_df, keys)
            .filter(~(F.col("_deleted") & F.lit(is_oldest)))
            .sortWithinPartitions(*keys)
        )

    versioned_df = changes_df.withColumns(
        {
            "_run": F.lit(run.name),
            "_deleted": F.lit(False) if deleted is None else deleted,
        }
    )
    _add_layer(run, _UPSERT_TABLE, versioned_df, compact, keys=list(keys))


def read_upserted_snapshot(run: Run) -> DataFrame:
    """Read the upsert table as of a complete run. Filters on its keys are pushed down to the file scan."""
    manifest = run.read_json(_UPSERT_TABLE + _MANIFEST_SUFFIX)
    return (
        _get_latest_rows(_scan_layers(run, manifest), manifest["keys"])
        .filter("NOT _deleted")
        .drop("_run", "_deleted")
    )


def read_upserted(spark: SparkSession, output: str) -> DataFrame:
    """Read the current snapshot of the upsert table."""
    return read_upserted_snapshot(get_current_run(spark, output))


def list_superseded_runs(spark: SparkSession, output: str) -> list[Run]:
    """List earlier runs that are no longer referenced by any of the job's tables, for a retention job."""
    current_run = get_current_run(spark, output)
    manifest_names = [
        name.removesuffix(".json")
        for name in files.list_names(
            spark, current_run.path(""), f"*{_MANIFEST_SUFFIX}.json"
        )
    ]
    referenced_runs = {
        layer["run"]
        for name in manifest_names
        for layer in current_run.read_json(name)["layers"]
    }
    return [
        run
        for run in list_runs(spark, output)
        if run.name < current_run.name and run.name not in referenced_runs
    ]


def _add_layer(
    run: Run,
    table: str,
    df: DataFrame,
    compact: Callable[[DataFrame, bool], DataFrame],
    periods: Sequence[int] = (),
    **metadata,
) -> None:
    manifest = {"table": table, "schema": df.schema.jsonValue(), **metadata}
    layers = (
        run.previous.read_json(table + _MANIFEST_SUFFIX)["layers"]
        if run.previous
        else []
    )

    def write_layer(
        layer_df: DataFrame, n_runs: int, layer_periods: Sequence[int]
    ) -> dict:
        layer_df.write.parquet(run.path(f"{table}-{n_runs}"))
        return {
            "run": run.name,
            "n_runs": n_runs,
            "span": [min(layer_periods), max(layer_periods)] if layer_periods else [],
        }

    layers.append(write_layer(df, 1, periods))
    while len(layers) >= FAN_IN and layers[-FAN_IN]["n_runs"] == layers[-1]["n_runs"]:
        older_layers, layers_to_compact = layers[:-FAN_IN], layers[-FAN_IN:]
        compacted_df = compact(
            _scan_layers(run, manifest | {"layers": layers_to_compact}),
            not older_layers,
        )
        period_bounds = [
            bound for layer in layers_to_compact for bound in layer["span"]
        ]
        layers = [
            *older_layers,
            write_layer(
                compacted_df, FAN_IN * layers_to_compact[0]["n_runs"], period_bounds
            ),
        ]
    run.write_json(table + _MANIFEST_SUFFIX, manifest | {"layers": layers})


def _scan_layers(run: Run, manifest: dict) -> DataFrame:
    schema = StructType.fromJson(manifest["schema"])
    paths = [
        f"{run.output}/{layer['run']}/{manifest['table']}-{layer['n_runs']}"
        for layer in manifest["layers"]
    ]
    return (
        run.spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(run.spark, schema)
    )


def _get_latest_rows(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_struct = F.struct([name for name in versions_df.columns if name not in keys])
    latest_df = versions_df.groupBy(*keys).agg(
        F.max_by(value_struct, "_run").alias("row")
    )
    return latest_df.select(
        [name if name in keys else f"row.{name}" for name in versions_df.columns]
    )
