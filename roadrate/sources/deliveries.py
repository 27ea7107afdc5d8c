"""Split historical data into batches by arrival order, for replay through an incremental job."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERIES = 3
MAX_ROWS_PER_DELIVERY = 5_000_000_000


def split_by_arrival(
    history_df: DataFrame, arrival_col: str, min_batches: int = DELIVERIES
) -> list[DataFrame]:
    """Split all rows into consecutive, equal-width ranges of the timestamp or numeric column `arrival_col`.

    Targets `min_batches` batches, or more for very large inputs. Each batch is a simple range filter,
    so predicate pushdown skips the files and row groups of the other batches.
    """
    n_rows, min_arrival, max_arrival = history_df.agg(
        F.count("*"), F.min(arrival_col), F.max(arrival_col)
    ).first()
    if min_arrival == max_arrival:
        return [history_df]
    n_batches = max(min_batches, math.ceil(n_rows / MAX_ROWS_PER_DELIVERY))
    bounds = sorted(
        {
            min_arrival + (max_arrival - min_arrival) * index // n_batches
            for index in range(1, n_batches)
        }
    )
    above_bounds = [
        F.lit(True),
        *[F.isnotnull(arrival_col) & (F.col(arrival_col) > bound) for bound in bounds],
        F.lit(False),
    ]
    return [
        history_df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(above_bounds)
    ]
