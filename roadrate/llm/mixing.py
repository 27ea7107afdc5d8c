"""Mix sources to target weights by systematic sampling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.llm.frames import join_decisions, pack_row, unpack_row
from roadrate.operators.ordering import add_running_totals
from roadrate.operators.skew import join_lookup
from roadrate.session import materialize, release_materialized

# Expected copy counts are fixed-point multiples of 2^-24 so that sums don't depend on summation order.
_FRACTION_BITS = 24


@dataclass(frozen=True)
class MixSettings:
    """`budget` is the ratio of output size to corpus size; `max_repeats` caps each source's sampling rate."""

    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = 42

    def __post_init__(self):
        if self.budget < 0 or self.max_repeats <= 0:
            raise ValueError(
                "The budget can't be negative, and max_repeats must be positive."
            )


def assign_cyclic_weights(
    docs_df: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order, nulls last."""
    sources_df = (
        docs_df.select(F.col(source_column).alias("source"))
        .distinct()
        .withColumn("one", F.lit(1))
    )
    ranked_df = add_running_totals(
        materialize(sources_df), [F.asc_nulls_last("source")], ["one"]
    )
    pattern_idx = ((F.col("cum_one") - 1) % len(pattern)).cast("int")
    return ranked_df.select(
        "source",
        F.get(F.lit([float(weight) for weight in pattern]), pattern_idx).alias(
            "weight"
        ),
    )


def sample_copy_counts(
    docs_df: DataFrame,
    weights_df: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add `copies`, the number of times each document is sampled, and its source's `source_size` and `target`.

    A document's expected copy count is target / source_size. These form a running total per source, starting
    at a seeded offset, and a document gets one copy for each integer its interval of that total crosses.
    Documents are sorted by size, so a source misses its target by at most the size of its largest document.

    `weights_df` has the columns `source` and `weight`. Null is treated as a regular source. Sources with no
    positive weight or with zero total size get no copies. A null size counts as 0. Ties on size are broken by
    a seeded hash of the id for reproducibility. Each row is sampled separately; rows with the same source, size
    and id (including a null id) keep their read order. Empty input returns an empty DataFrame.
    """
    packed_df = pack_row(
        docs_df,
        stratum=_null_safe_key(source_column),
        item=_null_safe_key(id_column),
        size=F.coalesce(size, F.lit(0)),
    )
    packed_df, items_df = _assign_unique_keys(packed_df)
    sizes_df = items_df.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    targets_df = materialize(_allocate_budget(sizes_df, weights_df, settings))

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_copies_df = join_lookup(
        items_df, targets_df, "stratum", max_rows=targets_df.count()
    ).withColumn(
        "expected", F.round(sampling_rate * 2**_FRACTION_BITS).cast("bigint")
    )
    sort_keys = ["size", F.xxhash64("item.value", F.lit(settings.seed)), "item"]
    interval_end = F.col("cum_expected") + F.pmod(
        F.xxhash64("stratum", F.lit(settings.seed)), F.lit(2**_FRACTION_BITS)
    )
    n_copies = F.shiftright(interval_end, _FRACTION_BITS) - F.shiftright(
        interval_end - F.col("expected"), _FRACTION_BITS
    )
    copy_counts_df = add_running_totals(
        expected_copies_df, sort_keys, ["expected"], ["stratum"]
    ).select(
        "stratum", "item", "source_size", "target", n_copies.cast("int").alias("copies")
    )
    result_columns = {name: F.col(name) for name in ("source_size", "target", "copies")}
    return unpack_row(
        join_decisions(packed_df, copy_counts_df, ["stratum", "item"]), **result_columns
    )


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Build the mixed dataset by repeating each row, unchanged, as many times as `sample_copy_counts` specifies."""
    packed_df = pack_row(
        docs_df, doc_id=F.col(id_column), source=F.col(source_column), size=size
    )
    copy_counts_df = sample_copy_counts(packed_df, weights_df, F.col("size"), settings)
    return unpack_row(
        copy_counts_df.select("row", F.explode(F.array_repeat(F.lit(True), "copies")))
    )


def _assign_unique_keys(packed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with an `item` key that is unique per stratum, and a materialized table of keys and sizes.

    Full rows are materialized, with a surrogate key, only if a stratum contains duplicate ids.
    """
    items_df = materialize(
        packed_df.groupBy("stratum", "item").agg(
            F.sum("size").alias("size"), F.count("*").alias("n_rows")
        )
    )
    if items_df.filter("n_rows > 1").isEmpty():
        return packed_df, items_df.drop("n_rows")
    release_materialized(items_df)
    keyed_df = materialize(
        packed_df.withColumn(
            "item", F.col("item").withField("serial", F.monotonically_increasing_id())
        )
    )
    return keyed_df, keyed_df.drop("row")


def _allocate_budget(
    sizes_df: DataFrame, weights_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's limit (water-filling).

    Sources saturate in order of limit / weight. Assuming the first k are saturated gives a size per unit of
    weight for the rest. The maximum over k is the level that iterative redistribution would converge to.
    """
    source_weights_df = weights_df.groupBy(
        _null_safe_key("source").alias("stratum")
    ).agg(F.max("weight").cast("double").alias("weight"))
    limit = F.col("source_size") * float(settings.max_repeats)
    sources_df = materialize(
        sizes_df.join(
            source_weights_df.filter("weight > 0"), "stratum", "left"
        ).withColumn("limit", limit)
    )
    budget = settings.budget * (sources_df.agg(F.sum("source_size")).first()[0] or 0)

    cumulative_df = add_running_totals(
        sources_df.dropna(),
        [F.col("limit") / F.col("weight"), "stratum"],
        ["limit", "weight"],
    )
    remaining_budget = budget - (F.col("cum_limit") - F.col("limit"))
    remaining_weight = F.greatest(
        F.col("total_weight") - F.col("cum_weight"), F.lit(0.0)
    ) + F.col("weight")
    size_per_weight = (
        cumulative_df.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = F.least("limit", F.coalesce("weight", F.lit(0.0)) * size_per_weight)
    return sources_df.select("stratum", "source_size", target.alias("target"))


def _null_safe_key(column_name: str) -> Column:
    """Wrap a column in a struct to make it a null-safe join key."""
    return F.struct(F.col(column_name).alias("value"))
