"""Watch the data and the programme: quality gates, drift, cardinalities and monthly figures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrate.functions.events import STANDARD_EVENT_THRESHOLDS
from roadrate.functions.geo import cell_columns, has_valid_coordinates
from roadrate.functions.numbers import (
    sum_columns,
    finite_or_null,
    flag,
    or_zero,
    round_for_comparison,
    share,
    total,
)
from roadrate.functions.periods import utc_month
from roadrate.operators.cleaning import (
    deduplicate_points,
    filter_points_with_keys,
    select_finite,
)
from roadrate.operators.quantiles import exact_quantiles
from roadrate.session import create_local_df, materialize

REQUIRED_COLUMNS = (
    "user_id",
    "trip_id",
    "speed",
    "speed_limit",
    "accel",
    "hour_of_day",
    "rain",
    "lat",
    "lon",
)
MAX_NULL_SHARE = 0.3
MIN_DRIVERS = 100

DECILES = tuple(tenth / 10 for tenth in range(1, 10))
MIN_BIN_SHARE = 1e-4

# Sketches of 2^14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def run_quality_checks(
    trips: DataFrame,
    max_null_share: float = MAX_NULL_SHARE,
    min_drivers: int = MIN_DRIVERS,
) -> DataFrame:
    """Fourteen checks for each month of arrival: null pressure, value bounds and id cardinality."""
    rows = select_finite(trips, *REQUIRED_COLUMNS, "received_at").withColumn(
        "month_start", utc_month("received_at")
    )
    out_of_bounds = {
        "speed_negative": F.col("speed") < 0,
        "lat_out_of_range": ~F.col("lat").between(-90, 90),
        "lon_out_of_range": ~F.col("lon").between(-180, 180),
    }
    values = rows.groupBy("month_start").agg(
        F.count("*").alias("n_rows"),
        *[share(F.isnull(name)).alias(f"null_{name}") for name in REQUIRED_COLUMNS],
        *[
            F.count_if(condition).alias(name)
            for name, condition in out_of_bounds.items()
        ],
    )
    # Counted apart, so that the shuffle of ids doesn't carry the other thirteen counters along.
    ids = rows.groupBy("month_start").agg(
        F.count_distinct(F.trim("user_id")).alias("distinct_drivers"),
        F.count_distinct("trip_id").alias("distinct_trips"),
    )
    passes = {
        **{
            f"null_{name}": F.col(f"null_{name}") <= max_null_share
            for name in REQUIRED_COLUMNS
        },
        **{name: F.col(name) == 0 for name in out_of_bounds},
        "distinct_drivers": F.col("distinct_drivers") > min_drivers,
        "distinct_trips": F.col("distinct_trips") > F.col("distinct_drivers"),
    }
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(name).cast("double").alias("observed"),
            passed.alias("passed"),
        )
        for name, passed in passes.items()
    ]
    return (
        values.join(ids, "month_start")
        .select("month_start", "n_rows", F.inline(F.array(checks)))
        .select("month_start", "check_name", "n_rows", "observed", "passed")
    )


def estimate_cardinalities(trips: DataFrame) -> DataFrame:
    """Distinct drivers, trips and map cells per month of arrival and overall, from mergeable sketches."""
    members = {
        "approx_drivers": F.when(F.isnotnull("user_id"), F.xxhash64(F.trim("user_id"))),
        "approx_trips": F.when(F.isnotnull("trip_id"), F.xxhash64("trip_id")),
        "approx_cells": F.when(has_valid_coordinates(), F.xxhash64(*cell_columns())),
    }
    months = (
        trips.select(
            utc_month("received_at").alias("month"),
            *[value.alias(name) for name, value in members.items()],
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("n_rows"),
            *[F.hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in members],
        )
        .select(
            F.date_format("month", "yyyy-MM").alias("period_name"), "n_rows", *members
        )
    )
    overall = months.agg(F.lit("all"), total("n_rows"), *map(F.hll_union_agg, members))
    return months.union(overall).select(
        "period_name",
        "n_rows",
        *[F.hll_sketch_estimate(name).alias(name) for name in members],
    )


def compute_split_drift(drivers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each feature's population stability index from the training to the test side of split drivers."""
    deciles = exact_quantiles(drivers.filter(~F.col("is_test")), features, DECILES)
    cuts = _build_bin_edges(drivers, deciles)
    values = drivers.unpivot(
        "is_test",
        [round_for_comparison(name).alias(name) for name in features],
        "feature",
        "value",
    )
    sides = _count_by_decile(values.withColumn("weight", F.lit(1)), cuts, "is_test")
    train, test = (
        F.max(F.when(F.col("is_test") == side, F.struct("n_values", "counts")))
        for side in (False, True)
    )
    compared = sides.groupBy("feature").agg(train.alias("train"), test.alias("test"))
    return cuts.join(compared, "feature", "left").select(
        "feature",
        or_zero("train.n_values").alias("n_train"),
        or_zero("test.n_values").alias("n_test"),
        _compute_psi(F.col("train"), F.col("test")).alias("psi"),
    )


def compute_monthly_drift(
    trips: DataFrame, features: Sequence[str] = ("speed", "accel")
) -> DataFrame:
    """Each raw reading's population stability index per month of arrival, against its first month."""
    month = F.col("month_start")
    points = trips.select(
        "point_id",
        utc_month("received_at").alias("month_start"),
        *[finite_or_null(name).alias(name) for name in features],
    )
    values = (
        points.distinct()
        .unpivot("month_start", list(features), "feature", "value")
        .dropna(subset="value")
    )
    tallied = materialize(
        values.groupBy("feature", month, "value").agg(F.count("*").alias("weight"))
    )
    first_months = dict(tallied.groupBy("feature").agg(F.min(month)).collect())
    baselines = {
        name: F.when(
            (F.col("feature") == name) & (month == first_months.get(name)),
            F.col("value"),
        )
        for name in features
    }
    deciles = exact_quantiles(tallied, baselines, DECILES, repeats="weight")

    months = _count_by_decile(tallied, _build_bin_edges(trips, deciles), "month_start")
    this_month = F.struct("n_values", "counts")
    baseline = F.first(this_month).over(Window.partitionBy("feature").orderBy(month))
    return months.withColumn("baseline", baseline).select(
        "feature",
        month,
        "n_values",
        _compute_psi(F.col("baseline"), this_month).alias("psi"),
    )


def compute_program_kpis(trips: DataFrame) -> DataFrame:
    """Per month of driving: activity, retention, and how many retained drivers had fewer hard events."""
    dated = select_finite(
        filter_points_with_keys(trips),
        "point_id",
        "user_id",
        "trip_id",
        "event_time",
        "accel",
    )
    points = dated.filter(F.isnotnull("event_time")).withColumns(
        {
            "month_start": utc_month("event_time"),
            "hard": flag(STANDARD_EVENT_THRESHOLDS.hard_event()),
        }
    )
    driver_months = (
        deduplicate_points(points, "month_start", "hard")
        .groupBy("user_id", "month_start")
        .agg(F.count("*").alias("n_points"), F.sum("hard").alias("n_hard"))
    )
    history = Window.partitionBy("user_id").orderBy("month_start")
    hard_share = F.col("n_hard") / F.col("n_points")
    retained = F.add_months(F.lag("month_start").over(history), 1) == F.col(
        "month_start"
    )
    improved = retained & (hard_share < F.lag(hard_share).over(history))
    months = (
        driver_months.withColumns({"retained": retained, "improved": improved})
        .groupBy("month_start")
        .agg(
            F.count("*").alias("active_drivers"),
            (F.sum("n_hard") / F.sum("n_points")).alias("hard_event_share"),
            F.count_if("retained").alias("retained_drivers"),
            F.count_if("improved").alias("improved_drivers"),
        )
    )
    driven = points.groupBy("month_start").agg(
        F.count_distinct("trip_id").alias("n_trips")
    )
    return months.join(driven, "month_start").select(
        "month_start",
        "active_drivers",
        "n_trips",
        (F.col("n_trips") / F.col("active_drivers")).alias("trips_per_driver"),
        "hard_event_share",
        "retained_drivers",
        "improved_drivers",
    )


def _build_bin_edges(like: DataFrame, deciles: Mapping[str, list]) -> DataFrame:
    """One row per feature with its nine decile cuts."""
    cuts = create_local_df(
        like.sparkSession, list(deciles.items()), "feature string, cuts array<double>"
    )
    return cuts.withColumn(
        "cuts", F.transform("cuts", lambda cut: round_for_comparison(cut))
    )


def _count_by_decile(values: DataFrame, cuts: DataFrame, period: str) -> DataFrame:
    """Per feature and period: `n_values`, and in `counts` how they fall into the ten bins."""
    value, weight = F.col("value"), F.col("weight")
    bin_no = sum_columns(
        flag(F.col("cuts")[index] < value) for index in range(len(DECILES))
    )
    in_bin = [
        total(F.when(F.col("bin_no") == index, weight))
        for index in range(len(DECILES) + 1)
    ]
    return (
        values.filter(value.isNotNull())
        .join(F.broadcast(cuts), "feature")
        .withColumn("bin_no", bin_no)
        .groupBy("feature", period)
        .agg(F.sum(weight).alias("n_values"), F.array(in_bin).alias("counts"))
    )


def _compute_psi(expected: Column, actual: Column) -> Column:
    """The index between two structs of `n_values` and bin `counts`; null if either is missing."""

    def shares(side: Column) -> Column:
        return F.transform(
            side["counts"],
            lambda n: F.greatest(n / side["n_values"], F.lit(MIN_BIN_SHARE)),
        )

    terms = F.zip_with(
        shares(actual), shares(expected), lambda a, e: (a - e) * F.log(a / e)
    )
    return F.aggregate(terms, F.lit(0.0), lambda so_far, term: so_far + term)
