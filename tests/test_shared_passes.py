"""Test that model fits share passes over the training data without changing the fitted models."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate.models import learners, risk
from roadrate.models.encoding import Encoder
from roadrate.models.learners import ModelSettings
from roadrate.models.pipelines import estimate, prepare_examples
from tests.support import rows


@pytest.fixture(scope="module")
def table(spark) -> DataFrame:
    return spark.range(200).selectExpr(
        "id",
        "id % 17 AS x",
        "id % 7 AS y",
        "int(id % 5) AS fold",
        "int(id % 17 + id % 11 > 15) AS label",
    )


def test_calibration_logistic_fits_share_a_single_scan(spark, table):
    encoder = Encoder.fit(table, ["x", "y"])
    rows_read = spark.sparkContext.accumulator(0)
    examples = prepare_examples(table, encoder, "id", "fold")
    count_reads_udf = F.udf(lambda values: rows_read.add(1) or values, "array<double>")
    features = array_to_vector(count_reads_udf(vector_to_array(F.col("features"))))
    spy_df = examples.withColumn("features", features).withMetadata(
        "features", examples.schema["features"].metadata
    )
    risk.fit_calibrated("logistic", spy_df, encoder, ModelSettings(calibration=None))
    # One scan for training and one for prediction.
    assert rows_read.value == 2 * 200


def test_each_shared_logistic_fit_minimizes_loss_on_its_training_folds(table):
    examples = prepare_examples(table, Encoder.fit(table, ["x", "y"]), "id", "fold")
    examples = examples.withColumn("label", F.expr("if(fold = 4, 0, label)"))
    holdout_sets = [(), (0,), (1, 3), (0, 1, 2, 3)]
    models = learners.fit_classifiers(
        "logistic", examples, holdout_sets, ModelSettings()
    )
    assert set(rows(estimate(models[holdout_sets.pop()], examples, "p"), "p")) == {(0,)}

    all_rows = examples.collect()
    for holdout_folds in holdout_sets:
        train_rows = [row for row in all_rows if row.fold not in holdout_folds]
        x = np.array([[*row.features, 1] for row in train_rows])
        y = np.array([row.label for row in train_rows])
        sample_weights = len(y) / 2 / np.bincount(y)[y]
        coefs = models[holdout_folds].stages[-1].coefficients.toArray()
        gradient = coefs + x.T @ (sample_weights * (1 / (1 + np.exp(-x @ coefs)) - y))
        assert list(gradient) == pytest.approx([0, 0, 0], abs=1e-8)
