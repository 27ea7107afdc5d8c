import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from roadrate.operators import targets
from roadrate.operators.targets import BEHAVIOR_TARGET_INPUTS, TargetSettings
from roadrate.session import create_local_df
from tests.support import point, rows


def create_uniform_drivers(spark, **columns: str) -> DataFrame:
    """Create 40 drivers that differ only in the given SQL expressions on `id`. The last 10 form the test set."""
    defaults = dict.fromkeys(
        ["claim_rate", "severity_per_trip", "has_any_claim", *BEHAVIOR_TARGET_INPUTS],
        "0D",
    )
    column_exprs = {"user_id": "string(id)", "is_test": "id >= 30"} | defaults | columns
    return spark.range(40).withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )


RARE_CLAIMS = {"claim_rate": "double(id < 2)", "has_any_claim": "int(id < 2)"}


@pytest.mark.parametrize(
    ("columns", "has_behavior", "source", "labels"),
    [
        ({"claim_rate": "id / 40"}, True, "claims", {0, 1}),
        ({"hard_brake_rate": "id / 40"}, True, "behavioral_synthetic", {0, 1}),
        (RARE_CLAIMS, True, "behavioral_synthetic", {1}),
        (RARE_CLAIMS, False, "claims_any", {0, 1}),
        ({"has_any_claim": "1"}, False, "none", {0}),
    ],
)
def test_target_prefers_claims_and_uses_any_claim_only_without_behavior(
    spark, columns, has_behavior, source, labels
):
    target = targets.select_target(
        create_uniform_drivers(spark, **columns), has_behavior=has_behavior
    )
    assert (target.source, {label for (label,) in rows(target.drivers, "label")}) == (
        source,
        labels,
    )


def test_holdout_drivers_do_not_leak_into_training_labels(spark):
    baseline, with_outliers = (
        targets.build_claims_target(
            create_uniform_drivers(
                spark, severity_per_trip=f"if(id >= 30, {cost}D, id)"
            )
        )
        for cost in (0, 1e9)
    )
    assert rows(baseline.table().filter("NOT is_test")) == rows(
        with_outliers.table().filter("NOT is_test")
    )


@pytest.mark.parametrize(("n_tied", "threshold"), [(50, 20.3), (78, 2.2), (97, 0.0)])
def test_label_threshold_falls_back_to_another_quantile_on_heavy_ties(
    spark, n_tied, threshold
):
    scores = create_local_df(
        spark,
        [(max(0.0, i + 1.0 - n_tied),) for i in range(100)],
        "target_score double",
    )
    assert targets.select_label_threshold(scores, TargetSettings()) == pytest.approx(
        threshold
    )
