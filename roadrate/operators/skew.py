"""Skew-tolerant grouping and joins for tables dominated by a hot key, such as a fleet account."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrate.functions.identity import hash_bucket, sort_prefix_hash
from roadrate.session import materialize

HOT_KEY_ROWS_OPTION = "spark.roadrate.hotKeyRows"
HOT_KEY_ROWS = 100_000
MAX_LISTED_KEYS = 4096

# Spark sizes tasks by compressed bytes, but points take about 20 times that space in aggregation hash tables.
TASK_ROWS_OPTION = "spark.roadrate.taskRows"
TASK_ROWS = 250_000

# At about 100 bytes per row, this is up to 150 MB on each executor. Wider rows count as more than one row.
BROADCAST_ROWS = 1_500_000
_NARROW_COLUMNS = 8

_SAMPLE_ROWS_PER_HOT_KEY = 200

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys with too many rows for one task, estimated from a sample of the key column.

    The estimate only affects the execution plan; results never depend on it.
    """
    return _estimate_hot_key_counts(df, key).filter(~F.col("is_total")).select(key)


def _estimate_hot_key_counts(df: DataFrame, key: str) -> DataFrame:
    """Estimate `n_rows` for each hot key, plus a grand total row flagged by `is_total`."""
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS_OPTION, str(HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    groups = df.select(key).sample(fraction, seed=0).rollup(key)
    key_counts = groups.agg(
        (F.grouping(key) == 1).alias("is_total"),
        (F.count("*") / fraction).alias("n_rows"),
    )
    return key_counts.filter(F.col("is_total") | (F.col("n_rows") >= threshold))


def _repartition_by_key(df: DataFrame, key: str, n_rows: float) -> DataFrame:
    """Repartition by key at about `TASK_ROWS` rows per task, or let Spark decide if that would leave cores idle."""
    spark = df.sparkSession
    n_partitions = ceil(n_rows / int(spark.conf.get(TASK_ROWS_OPTION, str(TASK_ROWS))))
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df.repartition(n_partitions, key)
        if n_partitions > parallelism
        else df.repartition(key)
    )


def apply_per_key(
    df: DataFrame,
    key: str,
    transform: Transform,
    hot_transform: Transform | None = None,
) -> DataFrame:
    """Apply `transform` to rows with a non-null key in one shuffle, handling hot keys separately.

    Regular keys are partitioned once, so any grouping or window in `transform` that includes the key needs
    no further shuffle. Hot-key rows are not repartitioned and go through `hot_transform` (by default
    `transform`), which must split them further. Up to `MAX_LISTED_KEYS` hot keys are isolated with
    a filter, and more with a join. Larger inputs increase the task count, not the task size.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    key_counts = (
        _estimate_hot_key_counts(keyed_df, key)
        .orderBy(F.desc("is_total"), key)
        .take(MAX_LISTED_KEYS + 2)
    )
    hot_keys = [row[key] for row in key_counts if not row.is_total]
    n_regular_rows = sum(
        row.n_rows if row.is_total else -row.n_rows for row in key_counts
    )
    if not hot_keys:
        return transform(_repartition_by_key(keyed_df, key, n_regular_rows))
    if len(hot_keys) <= MAX_LISTED_KEYS:
        regular_df = keyed_df.filter(~F.col(key).isin(hot_keys))
        hot_df = keyed_df.filter(F.col(key).isin(hot_keys))
    else:
        hot_keys_df = materialize(find_hot_keys(keyed_df, key))
        n_hot_keys = hot_keys_df.count()
        regular_df, hot_df = (
            join_lookup(keyed_df, hot_keys_df, key, how, max_rows=n_hot_keys)
            for how in ("left_anti", "left_semi")
        )
    return transform(_repartition_by_key(regular_df, key, n_regular_rows)).unionByName(
        (hot_transform or transform)(hot_df)
    )


def can_broadcast(table: DataFrame, max_rows: int | None) -> bool:
    """Check whether a table of numbers and short strings can be broadcast, given a measured upper bound on its rows."""
    return (
        max_rows is not None
        and max_rows * max(1, len(table.columns) / _NARROW_COLUMNS) <= BROADCAST_ROWS
    )


def join_lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    only_if: Column | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    The lookup is broadcast if `max_rows`, a measured upper bound on its row count, allows it. Otherwise AQE
    picks the strategy from runtime sizes and splits skewed fact partitions. It can't split them while
    the lookup retains the partitioning of an upstream aggregation, so the lookup is rebalanced.
    """
    key_aliases = {
        key: f"_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    join_condition = F.lit(True) if only_if is None else only_if
    for key, alias in key_aliases.items():
        join_condition &= F.col(key) == F.col(alias)
    table = (
        F.broadcast(table)
        if can_broadcast(table, max_rows)
        else table.hint("rebalance")
    )
    return facts.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(table: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Return the rows of `table` whose key occurs in `facts`. With few distinct fact keys, `table` isn't shuffled."""
    return table.join(facts.select(key).distinct(), key, "left_semi")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by `order_by`. Partial aggregation discards older rows before the shuffle."""
    value_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("winner")
    )
    return latest_df.select(
        [name if name in keys else f"winner.{name}" for name in df.columns]
    )


def get_top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return each key's first `limit` distinct rows by `order_by`, which must break all ties among them."""

    def top_n(input_df: DataFrame, *salt: Column) -> DataFrame:
        rank = F.dense_rank().over(
            Window.partitionBy(*salt, sort_prefix_hash(key), key).orderBy(*order_by)
        )
        return (
            input_df.withColumn("_place", rank)
            .filter(F.col("_place") <= limit)
            .drop("_place")
        )

    def salted_top_n(hot_df: DataFrame) -> DataFrame:
        n_salt_buckets = int(
            hot_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return top_n(
            top_n(hot_df.distinct(), hash_bucket(n_salt_buckets, *hot_df.columns))
        )

    return apply_per_key(
        df, key, lambda regular_df: top_n(regular_df).distinct(), salted_top_n
    )
