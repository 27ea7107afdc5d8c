"""Test that batched inference for large forests exactly matches Spark's row-by-row predictions."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from roadrate.models import forests
from roadrate.models.encoding import Encoder, Feature
from roadrate.models.pipelines import CLASS_PROBABILITIES, prepare_examples
from roadrate.models.predictor import Predictor
from tests.support import rows

ENCODER = Encoder((Feature("x", mean=0.0), Feature("y", mean=0.0)))


def fit_predictor(spark, estimator, label_expr: str) -> Predictor:
    df = spark.range(300).selectExpr(
        "id", "id % 17 AS x", "id % 7 AS y", "1 + id % 3 / 7 AS weight", label_expr
    )
    return Predictor(
        ENCODER,
        Pipeline(stages=[estimator]).fit(prepare_examples(df, ENCODER, "id", "weight")),
    )


@pytest.fixture
def unseen(spark, options) -> DataFrame:
    """Return rows spanning several Arrow batches, with out-of-range values, exact split thresholds and nulls."""
    options({"spark.sql.execution.arrow.maxRecordsPerBatch": "64"})
    return spark.range(0, 400, 1, 2).selectExpr(
        "id", "id % 41 / 2 - 1 AS x", "nullif(id % 15, 3) / 2 AS y"
    )


def assert_batched_predictions_match(
    model: Predictor, df: DataFrame, monkeypatch
) -> None:
    expected = rows(model.predict(df, "estimate"))
    monkeypatch.setattr(forests, "LARGE_FOREST_NODES", 1)
    monkeypatch.setattr(
        model.learner,
        "transform",
        lambda _: pytest.fail("The forest was applied row by row."),
    )
    assert rows(model.predict(df, "estimate")) == expected
    assert rows(model.predict(df.filter("id < 0"), "estimate")) == []


def test_weighted_forest_batched_probabilities_match_spark(spark, unseen, monkeypatch):
    forest = RandomForestClassifier(
        weightCol="weight", probabilityCol=CLASS_PROBABILITIES, numTrees=7, seed=42
    )
    assert_batched_predictions_match(
        fit_predictor(spark, forest, "int(id % 17 + id % 11 > 15) AS label"),
        unseen,
        monkeypatch,
    )
