"""Split a corpus into shards that preserve its source distribution, using proportional stratified interleaving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.llm.frames import join_decisions, pack_row, unpack_row
from roadrate.operators.ordering import add_running_totals
from roadrate.session import materialize


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 42,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Each source is shuffled by a seeded hash of the id, and the i-th of its n rows gets the fractional
    rank (i - 1/2) / n. Sorting by this rank spreads every source evenly, so each shard, and each contiguous
    range within it, follows the corpus's source distribution. Shard row counts differ by at most one. Both
    rankings run on range-partitioned keys only, so a dominant source doesn't cause partition skew.

    A null source is its own stratum. Every row gets a unique slot, regardless of its text. Rows with the
    same id and source, including null ids, get consecutive ranks in input order.
    If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    stratum = F.struct(F.col(source_column).alias("value"))
    rows = materialize(
        pack_row(
            docs,
            stratum=stratum,
            id=F.col(id_column),
            serial=F.monotonically_increasing_id(),
        )
    )
    one = F.lit(1).alias("one")
    rank = F.col("cum_one")
    count = F.col("total_one")

    sort_keys = [F.xxhash64("id", F.lit(seed)), "id", "serial"]
    ranked = add_running_totals(
        rows.select("stratum", "id", "serial", one), sort_keys, ["one"], ["stratum"]
    )
    fractions = ranked.select(
        "stratum", "serial", ((rank - 0.5) / count).alias("fraction"), one
    )
    interleaved = add_running_totals(
        fractions, ["fraction", F.xxhash64("stratum", F.lit(seed)), "stratum"], ["one"]
    )

    shard = _integer_divide((rank - 1) * n_shards, count)
    shard_offset = _integer_divide(shard * count + (n_shards - 1), F.lit(n_shards))
    assignments = interleaved.select(
        "serial",
        shard.cast("int").alias("shard"),
        (rank - 1 - shard_offset).alias("slot"),
    )
    return unpack_row(
        join_decisions(rows, assignments, "serial"),
        shard=F.col("shard"),
        slot=F.col("slot"),
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned into `shard=<n>` subdirectories.

    A large shard is written by multiple tasks. Reading its Parquet files in name order yields rows in slot order.
    """
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
