"""Two-phase aggregation of means and standard deviations: compute partial moments, then merge them per group."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def partial_moments(col_name: str) -> list[Column]:
    """Return the partial aggregates (count, sum, variance) consumed by `pooled_mean` and `pooled_std`."""
    return [
        F.count(col_name).alias(f"{col_name}_n"),
        F.sum(col_name).alias(f"{col_name}_total"),
        F.var_pop(col_name).alias(f"{col_name}_var"),
    ]


def pooled_mean(col_name: str) -> Column:
    """Aggregate partial moments into the overall mean, or null if there are no values."""
    return F.try_divide(F.sum(f"{col_name}_total"), F.sum(f"{col_name}_n"))


def pooled_std(col_name: str) -> Column:
    """Aggregate partial moments into the overall sample standard deviation, or null for fewer than two values."""
    return F.sqrt(
        F.try_divide(
            _pooled_sum_of_squares(col_name, lambda agg: agg),
            F.sum(f"{col_name}_n") - 1,
        )
    )


def pooled_moments(col_name: str, over: Callable[[Column], Column]) -> list[Column]:
    """Merge `partial_moments` into one set with the same columns. `over` can apply a window to each aggregate."""
    n = over(F.sum(f"{col_name}_n"))
    return [
        n.alias(f"{col_name}_n"),
        over(F.sum(f"{col_name}_total")).alias(f"{col_name}_total"),
        F.try_divide(_pooled_sum_of_squares(col_name, over), n).alias(
            f"{col_name}_var"
        ),
    ]


def _pooled_sum_of_squares(col_name: str, over: Callable[[Column], Column]) -> Column:
    """Return the sum of squared deviations from the overall mean.

    The between-group term uses covariances, which Spark accumulates around running means.
    The naive sum-of-squares formula would lose a small variance to catastrophic cancellation.
    """
    n, total, variance = (
        F.col(f"{col_name}_{moment}") for moment in ("n", "total", "var")
    )
    mean = F.try_divide(total, n)
    grand_mean = F.try_divide(over(F.sum(total)), over(F.sum(n)))
    ss_between = over(F.count(mean)) * (
        over(F.covar_pop(total, mean)) - grand_mean * over(F.covar_pop(n, mean))
    )
    return over(F.sum(n * variance)) + F.greatest(ss_between, F.lit(0.0))
