"""Exact model evaluation metrics.

A `cases` DataFrame has a predicted probability `p` and a binary `label`. Ranking metrics use a single
threshold sweep over the distinct probabilities, which avoids pairwise comparisons and binning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrate.functions.numbers import (
    cost_from_log,
    finite_or_null,
    or_zero,
    round_for_comparison,
    total,
    is_non_constant,
)
from roadrate.operators.claims import claim_losses, claim_outcomes
from roadrate.operators.ordering import add_running_totals
from roadrate.operators.scores import (
    SCORE_VERSION,
    get_trip_probabilities,
    get_trip_scores,
)
from roadrate.operators.skew import get_latest_per_key

OBJECTIVES = ("f1", "youden", "cost")
DEFAULT_THRESHOLD = 0.5
MAX_LOG_LOSS = 36.0


@dataclass(frozen=True)
class ErrorCosts:
    """Misclassification costs for the 'cost' objective."""

    false_positive: float = 1.0
    false_negative: float = 5.0


def driver_cases(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the latest valid probability per model and labelled driver, with the claim label."""
    p = F.coalesce(finite_or_null("risk_probability"), F.col("risk_score") / 100)
    scores = feed.select(
        "model_name",
        F.trim("driver_id").alias("driver_id"),
        *SCORE_VERSION,
        p.alias("p"),
    )
    latest = get_latest_per_key(
        scores.filter(F.col("p").between(0, 1)),
        ["model_name", "driver_id"],
        SCORE_VERSION,
    )
    outcomes = claim_outcomes(labels, "user_id").withColumnRenamed(
        "user_id", "driver_id"
    )
    return latest.join(outcomes, "driver_id").select(
        "model_name", "driver_id", "p", "label"
    )


def trip_cases(feed: DataFrame, labels: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each labelled trip with its probability and `extra_cols` from the score feed."""
    predictions = get_trip_probabilities(feed, *extra_cols).withColumnRenamed(
        "p_claim", "p"
    )
    return predictions.join(claim_outcomes(labels, "trip_id"), "trip_id")


def severity_cases(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `actual` and `predicted` cost of each trip with a positive claim loss and a prediction."""
    predictions = get_trip_scores(feed, "log_severity").dropna()
    positive_losses = claim_losses(labels, "trip_id").filter(F.col("claim_loss") > 0)
    return positive_losses.join(predictions, "trip_id").select(
        F.col("claim_loss").alias("actual"),
        cost_from_log("log_severity").alias("predicted"),
    )


def count_by_probability(cases: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `n_cases` and `n_positive` per group and distinct probability."""
    return cases.groupBy(*group_cols, "p").agg(
        F.count("*").alias("n_cases"), F.sum("label").alias("n_positive")
    )


def sweep_thresholds(cases: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute case counts and confusion counts using each distinct probability as the decision threshold."""
    totals = add_running_totals(
        count_by_probability(cases, group_cols),
        [F.desc("p")],
        ["n_cases", "n_positive"],
        group_cols,
    )
    tp = F.col("cum_n_positive")
    positives = F.col("total_n_positive")
    return totals.select(
        *group_cols,
        "p",
        "n_cases",
        "n_positive",
        (F.col("n_cases") - F.col("n_positive")).alias("n_negative"),
        tp.alias("tp"),
        (F.col("cum_n_cases") - tp).alias("fp"),
        positives.alias("positives"),
        (F.col("total_n_cases") - positives).alias("negatives"),
    )


def binary_metrics(
    cases: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute mean probability, ROC-AUC, average precision, F1, accuracy, Brier score and log loss per group."""
    p, n_pos, n_neg, tp, fp = map(F.col, ("p", "n_positive", "n_negative", "tp", "fp"))
    n_cases = F.sum("n_cases")
    positives = F.sum(n_pos)
    negatives = F.sum(n_neg)
    has_both_classes = (positives > 0) & (negatives > 0)
    threshold_tp, threshold_fp = _counts_at_threshold(threshold)

    def capped_log_loss(probability: Column) -> Column:
        return F.least(-F.log(probability), F.lit(MAX_LOG_LOSS))

    return (
        sweep_thresholds(cases, group_cols)
        .groupBy(*group_cols)
        .agg(
            or_zero(n_cases).alias("n_cases"),
            or_zero(positives).alias("n_positive"),
            (F.sum(F.col("n_cases") * p) / n_cases).alias("mean_predicted"),
            F.when(
                has_both_classes,
                F.sum(n_neg * (tp - n_pos / 2)) / positives / negatives,
            ).alias("roc_auc"),
            F.when(has_both_classes, F.sum(n_pos * (tp / (tp + fp))) / positives).alias(
                "avg_precision"
            ),
            or_zero(
                F.try_divide(2 * threshold_tp, threshold_tp + threshold_fp + positives)
            ).alias("f1"),
            ((threshold_tp + negatives - threshold_fp) / n_cases).alias("accuracy"),
            (F.sum(n_pos * (1 - p) ** 2 + n_neg * p**2) / n_cases).alias("brier"),
            (
                F.sum(n_pos * capped_log_loss(p) + n_neg * capped_log_loss(1 - p))
                / n_cases
            ).alias("log_loss"),
        )
    )


def rank_models(metrics: DataFrame) -> DataFrame:
    """Add `place`, each model's rank by descending ROC-AUC. Expects one row per model."""
    return metrics.withColumn(
        "place",
        F.row_number().over(Window.orderBy(F.desc_nulls_last("roc_auc"), "model_name")),
    )


def tune_thresholds(
    cases: DataFrame,
    group_cols: Sequence[str] = (),
    objectives: Sequence[str] = OBJECTIVES,
    costs: ErrorCosts = ErrorCosts(),
) -> DataFrame:
    """Return the optimal threshold, its objective value and its confusion counts per group and objective.

    Ties resolve to the highest threshold for 'youden' and to the lowest otherwise. A group with only
    one class falls back to the default threshold.
    """
    p, tp, fp, positives, negatives = map(
        F.col, ("p", "tp", "fp", "positives", "negatives")
    )
    # Each entry is (value, direction, tie-breaker); direction is 1 to maximise and -1 to minimise.
    objective_specs = {
        "f1": (2 * tp / (tp + fp + positives), 1, -p),
        "youden": (F.try_divide(tp, positives) - F.try_divide(fp, negatives), 1, p),
        "cost": (
            float(costs.false_positive) * fp
            + float(costs.false_negative) * (positives - tp),
            -1,
            -p,
        ),
    }

    def build_result(
        threshold: Column, value: Column, threshold_tp: Column, threshold_fp: Column
    ) -> Column:
        names = ("threshold", "objective_value", "tp", "fp")
        return F.struct(
            [
                expr.alias(name)
                for name, expr in zip(
                    names, (threshold, value, threshold_tp, threshold_fp)
                )
            ]
        )

    def select_best_threshold(objective: str) -> Column:
        value, direction, tie_breaker = objective_specs[objective]
        tuned = F.max_by(
            build_result(p, value, tp, fp),
            F.struct(direction * round_for_comparison(value, 12), tie_breaker),
        )
        fallback = build_result(
            F.lit(DEFAULT_THRESHOLD),
            F.lit(None),
            *_counts_at_threshold(DEFAULT_THRESHOLD),
        )
        result = F.when((positives > 0) & (negatives > 0), tuned).otherwise(fallback)
        return F.struct(F.lit(objective).alias("objective"), result.alias("best"))

    return (
        sweep_thresholds(cases, group_cols)
        .groupBy(*group_cols, positives, negatives)
        .agg(F.array(*map(select_best_threshold, objectives)).alias("choices"))
        .select("*", F.inline("choices"))
        .select(
            *group_cols,
            "objective",
            "best.*",
            (positives - F.col("best.tp")).alias("fn"),
            (negatives - F.col("best.fp")).alias("tn"),
        )
    )


def calibration_curve(cases: DataFrame, bins: int = 10) -> DataFrame:
    """Compare predicted and observed claim rates in equal-width probability bins."""
    p = F.col("p")
    return cases.groupBy(
        F.least(F.floor(bins * p), F.lit(bins - 1)).cast("int").alias("bin_no")
    ).agg(
        F.count("*").alias("n_cases"),
        F.avg(p).alias("mean_predicted"),
        F.avg("label").alias("observed_rate"),
        F.avg((p - F.col("label")) ** 2).alias("brier"),
    )


def lift_deciles(cases: DataFrame) -> DataFrame:
    """Compute lift and cumulative claim capture per decile, highest risk first. Tied cases share a decile."""
    decile = F.expr(
        "cast(1 + 10 * (tp + fp - n_cases) div (positives + negatives) as int)"
    )
    claim_rate = F.sum("n_positive") / F.sum("n_cases")
    positives = F.max("positives")
    negatives = F.max("negatives")
    return (
        sweep_thresholds(cases)
        .groupBy(decile.alias("decile"))
        .agg(
            F.sum("n_cases").alias("n_cases"),
            F.sum("n_positive").alias("n_positive"),
            claim_rate.alias("claim_rate"),
            F.try_divide(claim_rate, positives / (positives + negatives)).alias("lift"),
            F.try_divide(F.max("tp"), positives).alias("cum_capture"),
        )
    )


def check_monotonicity(drivers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute mean `risk_probability` per feature decile and flag whether it is at least the previous decile's."""
    value_totals = (
        drivers.unpivot("risk_probability", list(features), "feature", "value")
        .groupBy("feature", round_for_comparison("value").alias("level"))
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("value"),
            F.sum("risk_probability").alias("risk"),
        )
    )
    bins = (
        add_running_totals(value_totals, ["level"], ["n"], ["feature"])
        .groupBy(
            "feature",
            F.expr("cast(1 + 10 * (cum_n - n) div total_n as int)").alias("bin_no"),
        )
        .agg(
            F.sum("n").alias("n_drivers"),
            (F.sum("value") / F.sum("n")).alias("mean_value"),
            (F.sum("risk") / F.sum("n")).alias("mean_risk"),
        )
    )
    risk_decrease = F.lag("mean_risk").over(
        Window.partitionBy("feature").orderBy("bin_no")
    ) - F.col("mean_risk")
    return bins.withColumn("non_decreasing", or_zero(risk_decrease) <= 1e-9)


def regression_metrics(
    cases: DataFrame, actual_col: str = "actual", predicted_col: str = "predicted"
) -> DataFrame:
    """Return a single row with the case count, MAE, RMSE, MAPE and R-squared."""
    abs_error = F.abs(F.col(predicted_col) - F.col(actual_col))
    return cases.agg(
        F.count("*").alias("n_cases"),
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(abs_error**2)).alias("rmse"),
        (100 * F.avg(F.try_divide(abs_error, F.abs(actual_col)))).alias("mape"),
        F.when(
            is_non_constant(actual_col),
            1 - F.try_divide(F.avg(abs_error**2), F.var_pop(actual_col)),
        ).alias("r2"),
    )


def _counts_at_threshold(threshold: Column | float) -> tuple[Column, Column]:
    """Return aggregates over a threshold sweep that count true and false positives (`p >= threshold`)."""
    return tuple(
        total(F.when(F.col("p") >= threshold, F.col(name)))
        for name in ("n_positive", "n_negative")
    )
