"""Exact quantiles at any scale, without sorting or collecting the input rows.

Spark's `percentile` keeps every distinct value in a single task. Here a first pass builds a histogram
with logarithmic bins to locate the bin containing each target rank. Further passes split only
those bins, until every target rank is the minimum, the maximum or the only value of its bin.
That usually takes one or two more passes, and never more than eight. Only the per-bin statistics
are collected, and their size doesn't depend on the row count.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.functions.numbers import ColumnOrName, column
from roadrate.session import create_local_df, materialize

_MAX_BINNED_VALUE = 1e12
_BINS_PER_SPLIT = 1024
_MATERIALIZE_THRESHOLD = 1_000_000

# At this resolution each bin holds one age, count or calendar year, so their medians take a single pass.
_YEAR_RESOLUTION = 2100


class _Bin(NamedTuple):
    """A histogram bin of one series, covering values `low` to `high` and ranks `first` to `last`."""

    series: int
    first: int
    last: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def exact_quantiles(
    df: DataFrame,
    series: Mapping | Sequence[str],
    probabilities: Sequence[float],
    resolution: int = 64,
    repeats: str | None = None,
) -> dict:
    """Compute linearly interpolated quantiles of several series at once, one value per series and probability.

    `series` lists column names, or maps names to expressions. Null and non-finite values are
    ignored, and an empty series has None for every quantile. The first pass separates values that differ
    by one part in `resolution`, so a higher resolution can avoid a second pass over an expensive input.
    For pre-aggregated input, `repeats` names the column holding each row's frequency.
    """
    expressions = (
        series if isinstance(series, Mapping) else {name: name for name in series}
    )
    value_array = F.array(
        [column(value).cast("double") for value in expressions.values()]
    )
    value = F.col("value")
    count = (F.col(repeats) if repeats else F.lit(1)).alias("n")
    values = df.select(
        count, F.posexplode(value_array).alias("series", "value")
    ).filter(F.abs(value) < math.inf)

    # Zero gets its own bin, so all values in any other bin have the same sign.
    magnitude = F.ceil(
        resolution * F.log1p(F.least(F.abs(value), F.lit(_MAX_BINNED_VALUE)))
    )
    offsets = {index: (index, 0) for index in range(len(expressions))}
    bins = _count_bins(values, "series", F.signum(value) * magnitude, offsets)
    positions = {
        index: [p * series_bins[-1].last for p in probabilities]
        for index, series_bins in bins.items()
    }
    bin_by_rank = {
        (index, rank): _find_bin_for_rank(bins[index], rank)
        for index, series_positions in positions.items()
        for position in series_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    value_by_rank = _resolve_ranks(values, bin_by_rank)

    def interpolate(index: int, position: float) -> float:
        lower = value_by_rank[index, math.floor(position)]
        upper = value_by_rank[index, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        name: (
            [interpolate(index, position) for position in positions[index]]
            if index in positions
            else [None] * len(probabilities)
        )
        for index, name in enumerate(expressions)
    }


def compute_column_quantiles(
    df: DataFrame, col: ColumnOrName, probabilities: Sequence[float]
) -> list[float | None]:
    return exact_quantiles(df, {"only": col}, probabilities)["only"]


def compute_medians(df: DataFrame, *columns: str) -> dict[str, float | None]:
    return {
        name: median
        for name, (median,) in exact_quantiles(
            df, columns, [0.5], _YEAR_RESOLUTION
        ).items()
    }


def fill_nulls(df: DataFrame, defaults: Mapping[str, float | None]) -> DataFrame:
    """Cast the columns in `defaults` to double and replace their nulls with the given values."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("double"), F.lit(defaults[name]))
            for name in defaults
        }
    )


def fill_with_medians(df: DataFrame, *columns: str) -> DataFrame:
    """Impute nulls with each column's exact median."""
    return fill_nulls(df, compute_medians(df, *columns))


def _resolve_ranks(
    values: DataFrame, bin_by_rank: dict[tuple[int, int], _Bin]
) -> dict[tuple[int, int], float]:
    """Split bins until the value at every (series, rank) is known."""
    while unresolved := sorted(
        {bin_ for (_, rank), bin_ in bin_by_rank.items() if bin_.value_at(rank) is None}
    ):
        # At most two rows per requested quantile.
        ranges = create_local_df(
            values.sparkSession,
            [
                (parent_id, bin_.series, bin_.low, bin_.high)
                for parent_id, bin_ in enumerate(unresolved)
            ],
            "parent int, series int, low double, high double",
        )
        candidates = values.select("n", "series", "value").join(
            F.broadcast(ranges), "series"
        )
        candidates = candidates.filter(
            F.col("value").between(F.col("low"), F.col("high"))
        )
        if sum(bin_.last - bin_.first for bin_ in unresolved) > _MATERIALIZE_THRESHOLD:
            values = candidates = materialize(candidates)
        offsets = {
            parent_id: (bin_.series, bin_.first)
            for parent_id, bin_ in enumerate(unresolved)
        }
        child_bins = _count_bins(
            candidates,
            "parent",
            F.floor(_relative_bin_position() * _BINS_PER_SPLIT),
            offsets,
        )
        children_by_bin = {
            bin_: child_bins[parent_id] for parent_id, bin_ in enumerate(unresolved)
        }
        bin_by_rank = {
            (index, rank): (
                _find_bin_for_rank(children_by_bin[bin_], rank)
                if bin_ in children_by_bin
                else bin_
            )
            for (index, rank), bin_ in bin_by_rank.items()
        }
    return {
        (index, rank): bin_.value_at(rank)
        for (index, rank), bin_ in bin_by_rank.items()
    }


def _relative_bin_position() -> Column:
    """Normalize `value` to 0-1 between `low` and `high`, on a log scale in wide bins and linearly in narrow ones."""
    columns = [F.col(name) for name in ("value", "low", "high")]
    (value, low, high), (log_value, log_low, log_high) = columns, [
        F.log(F.abs(col)) for col in columns
    ]
    is_wide = F.abs(log_high - log_low) > 1
    return F.when(is_wide, (log_value - log_low) / (log_high - log_low)).otherwise(
        (value - low) / (high - low)
    )


def _count_bins(
    values: DataFrame,
    parent_col: str,
    bin_number: Column,
    offsets: dict[int, tuple[int, int]],
) -> dict[int, list[_Bin]]:
    """Return each parent's non-empty bins in order. `offsets` maps a parent to its series and first rank."""
    histogram = values.groupBy(parent_col, bin_number).agg(
        F.sum("n"), F.min("value"), F.max("value")
    )
    bins = defaultdict(list)
    for parent_id, _, count, low, high in sorted(histogram.collect()):
        series, first_rank = offsets[parent_id]
        if bins[parent_id]:
            first_rank = bins[parent_id][-1].last + 1
        bins[parent_id].append(
            _Bin(series, first_rank, first_rank + count - 1, low, high)
        )
    return dict(bins)


def _find_bin_for_rank(bins: list[_Bin], rank: int) -> _Bin:
    return bins[bisect_right(bins, rank, key=lambda bin_: bin_.first) - 1]
