"""Numeric expressions that handle missing values consistently, whether or not ANSI mode is enabled."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def double_array_literal(values: Iterable[float | None]) -> Column:
    """Build an array literal of finite doubles in a single JVM call instead of one per element."""
    elements_sql = ", ".join(
        "NULL" if value is None else f"{float(value)!r}D" for value in values
    )
    return F.expr(f"CAST(array({elements_sql}) AS array<double>)")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Spark would otherwise order NaN above every number."""
    return F.when(F.abs(value) < math.inf, column(value))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clamp(
    value: ColumnOrName, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clamp the value to [lower, upper]. Null values stay null; null bounds are ignored."""
    value = column(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )


def round_for_comparison(
    value: ColumnOrName | float | None, decimals: int = 9
) -> Column:
    """Round the value so that floating-point error from distributed summation order can't break ties."""
    return F.round(
        value if isinstance(value, ColumnOrName) else F.lit(value).cast("double"),
        decimals,
    )


def sum_columns(terms: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.add, map(column, terms))


def multiply_columns(factors: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.mul, map(column, factors))


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def cost_from_log(log_cost: ColumnOrName) -> Column:
    """Invert the ln(1 + cost) transform, clamping negative costs to zero."""
    return clamp(F.expm1(log_cost), 0.0, None)


def share(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows that match the condition, treating null as false."""
    return F.avg(flag(condition))


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return or_zero(F.sum(value))


def is_non_constant(value: ColumnOrName) -> Column:
    """Aggregate function: check whether values differ, avoiding the floating-point error of a variance test."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
