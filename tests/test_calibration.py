import numpy as np
import pandas as pd
import pytest
from roadrate.plans.evaluation import isotonic_calibration, sigmoid_calibration
from tests.support import expected, rows, write_tables


def reference_isotonic_fit(counts: pd.DataFrame) -> np.ndarray:
    """Compute isotonic regression using the max-min formula over the mean labels of all contiguous ranges."""
    cum_cases, cum_positives = (
        np.concatenate([[0], counts[column].cumsum()])
        for column in ("n_cases", "n_positive")
    )
    fitted = np.zeros(len(counts))
    for start in range(len(counts)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_cases[start + 1 :] - cum_cases[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted


def assert_optimal_sigmoid(cases: pd.DataFrame) -> None:
    """Assert that the fit is a sigmoid with zero loss gradient, which is optimal because the loss is convex."""
    n_positive = cases.label.sum()
    n_negative = (1 - cases.label).sum()
    residuals = cases.calibrated_p - np.where(
        cases.label, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    assert [residuals.mean(), (residuals * cases.raw_p).mean()] == pytest.approx(
        [0, 0], abs=1e-8
    )
    design_matrix = np.vander(cases.raw_p, 2)
    log_odds = np.log(1 / cases.calibrated_p - 1).to_numpy()
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-7
    )


def test_isotonic_calibration_matches_reference_fit(spark, folder):
    labels = expected(folder, "trip_cases").groupby("p").label
    counts = labels.agg(n_cases="size", n_positive="sum").reset_index()
    actual = rows(isotonic_calibration(spark, folder))
    assert [row[:3] for row in sorted(actual)] == list(counts.itertuples(index=False))
    assert [row[3] for row in sorted(actual)] == pytest.approx(
        reference_isotonic_fit(counts)
    )


def test_sigmoid_calibration_minimizes_log_loss_per_model(spark, folder):
    actual = sigmoid_calibration(spark, folder).toPandas()
    cases = expected(folder, "driver_cases").rename(columns={"p": "raw_p"})
    assert len(actual) == len(cases) == len(actual.merge(cases))
    for _, model_cases in actual.groupby("model_name"):
        assert_optimal_sigmoid(model_cases)


def test_calibration_returns_no_rows_for_empty_input(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, trip_labels=[], trip_score_feed=[], score_feed=[]
    )
    assert (
        rows(isotonic_calibration(spark, input_dir))
        == rows(sigmoid_calibration(spark, input_dir))
        == []
    )
