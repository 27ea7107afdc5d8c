"""Evaluate each model on held-out drivers or trips. All but the premium model search use default settings."""

import numpy as np
import pytest
from roadrate.plans import models, trips
from tests.support import data_dir, roc_auc

pytestmark = pytest.mark.slow


def test_out_of_fold_predictions_meet_auc_threshold_and_are_calibrated(spark):
    predictions = models.out_of_fold_predictions(spark, data_dir("sf0.1")).toPandas()
    assert roc_auc(predictions.label, predictions.oof_probability) > 0.75
    assert predictions.oof_probability.mean() == pytest.approx(
        predictions.label.mean(), abs=0.03
    )


def test_monotone_model_meets_auc_threshold(spark):
    predictions = (
        models.monotone_risk_model(spark, data_dir("sf0.1")).where("is_test").toPandas()
    )
    assert roc_auc(predictions.label, predictions.probability) > 0.75


def test_forward_claim_model_meets_auc_threshold_and_is_calibrated(spark):
    predictions = (
        models.forward_claim_model(spark, data_dir("sf0.1")).where("is_test").toPandas()
    )
    assert roc_auc(predictions.label, predictions.probability) > 0.65
    assert predictions.probability.mean() == pytest.approx(
        predictions.label.mean(), abs=0.08
    )


def test_forest_approximates_rule_based_premiums(spark):
    metrics = (
        trips.rule_vs_model_premiums(spark, data_dir("sf0.01"))
        .toPandas()
        .set_index("pricer")
    )
    assert metrics.premium_mean["model"] == pytest.approx(
        metrics.premium_mean["rule"], rel=0.01
    )
    assert metrics.test_mae["model"] < 0.4 * metrics.premium_std["rule"]
