"""Running totals, ranking, lags and as-of joins that avoid arbitrarily large window partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrate.functions.identity import random_sort_key, sort_prefix_hash
from roadrate.functions.numbers import ColumnOrName, or_zero
from roadrate.functions.periods import HOUR, period_number
from roadrate.operators.skew import get_latest_per_key, join_lookup, apply_per_key
from roadrate.session import materialize

STEPS_PER_BLOCK = 4096


def add_running_totals(
    df: DataFrame,
    order_cols: Sequence[ColumnOrName],
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum `cum_<name>` and a total `total_<name>` per group for each value column.

    Rows must be unique on `group_cols` and `order_cols`, so aggregate ties first; group keys must not be null.
    Rows are range-partitioned, summed within each partition, and offset by the totals of preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*group_cols, "_range"]

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_sums = partitioned.groupBy(keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = partition_sums.select(
        *keys,
        *[
            or_zero(F.sum(name).over(preceding_window)).alias(f"cum_{name}")
            for name in value_cols
        ],
        *[F.sum(name).over(full_window).alias(f"total_{name}") for name in value_cols],
    )

    running_window = (
        Window.partitionBy(keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"cum_{name}": F.col(f"cum_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return partitioned.join(offsets, keys).withColumns(running_sums).drop("_range")


def shuffle_within_strata(
    df: DataFrame, stratum_col: str, key: str, seed: int
) -> DataFrame:
    """Add `position`, a zero-based index in seeded random order within each stratum, and `stratum_size`."""
    numbered = add_running_totals(
        df.withColumn("one", F.lit(1)),
        [random_sort_key(key, seed), key],
        ["one"],
        [stratum_col],
    )
    return numbered.select(
        *df.columns,
        (F.col("cum_one") - 1).alias("position"),
        F.col("total_one").alias("stratum_size"),
    )


def rank_top_n(
    df: DataFrame, order_cols: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows by `order_cols`, ranked from 1 in `place`."""
    return (
        df.orderBy(*order_cols)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_cols)))
    )


def with_previous_step(
    df: DataFrame, key: str, step_col: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and integer step, with the preceding row in the `previous` struct.

    Rows are deduplicated on key and step, keeping the latest by `version_cols`. Hot keys are split into
    blocks of steps; only each block's first and last rows go to a single task to compute the lag across blocks.
    """
    lag_cols = [name for name in df.columns if name != key and name not in version_cols]
    previous_row = F.lag(F.struct(lag_cols))
    key_window = Window.partitionBy("_hash", key).orderBy(step_col)
    block_window = Window.partitionBy(
        F.floor(F.col(step_col) / STEPS_PER_BLOCK), key
    ).orderBy(step_col)

    def deduplicate(rows: DataFrame) -> DataFrame:
        return get_latest_per_key(
            rows.withColumn("_hash", sort_prefix_hash(key)),
            ["_hash", key, step_col],
            version_cols,
        ).drop(*version_cols)

    def lag_by_key(rows: DataFrame) -> DataFrame:
        return deduplicate(rows).withColumn("previous", previous_row.over(key_window))

    def lag_by_block(rows: DataFrame) -> DataFrame:
        blocks = deduplicate(rows).withColumns(
            {
                "previous": previous_row.over(block_window),
                "opens": F.lag(step_col).over(block_window).isNull(),
                "closes": F.lead(step_col).over(block_window).isNull(),
            }
        )
        boundaries = blocks.filter(F.col("opens") | F.col("closes")).withColumn(
            "previous", previous_row.over(key_window)
        )
        return (
            blocks.filter(~F.col("opens"))
            .unionByName(boundaries.filter("opens"))
            .drop("opens", "closes")
        )

    return apply_per_key(df, key, lag_by_key, lag_by_block).drop("_hash")


def join_as_of(
    events: DataFrame,
    time_col: str,
    history: DataFrame,
    version_cols: Sequence[str],
    key: str,
) -> DataFrame:
    """Join each event to the latest `history` row for its key that is effective at or before `time_col`.

    `version_cols` orders each key's history and must start with the effective timestamp. Distinct
    timestamps from both sides are partitioned by key and hour, and forward-filled from earlier hours,
    so a hot key never needs a many-to-many join or a sort of all its rows.
    """
    payload_cols = [
        *version_cols,
        *[name for name in history.columns if name != key and name not in version_cols],
    ]
    changes = history.select(
        key,
        F.col(version_cols[0]).alias(time_col),
        F.struct(payload_cols).alias("fact"),
    )
    timeline = (
        changes.unionByName(events.select(key, time_col), allowMissingColumns=True)
        .dropna(subset=[key, time_col])
        .groupBy(key, time_col)
        .agg(F.max("fact").alias("fact"))
        .withColumn("hour", period_number(time_col, HOUR))
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_hour = timeline.groupBy(key, "hour").agg(F.max("fact").alias("fact"))
    hour_start_state = latest_per_hour.withColumn(
        "fact", F.max("fact").over(preceding_window)
    )

    running_window = Window.partitionBy("hour", key).orderBy(
        F.asc_nulls_first(time_col)
    )
    filled = timeline.unionByName(
        hour_start_state, allowMissingColumns=True
    ).withColumn("fact", F.max("fact").over(running_window))
    return join_lookup(events, filled.drop("hour"), [key, time_col]).select(
        *events.columns, "fact.*"
    )
