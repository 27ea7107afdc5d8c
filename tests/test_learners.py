from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate.models import risk
from roadrate.models.encoding import Encoder
from roadrate.models.learners import (
    CLASSIFIERS,
    BoostingSettings,
    ModelSettings,
    fit_classifier,
)
from roadrate.models.pipelines import prepare_examples
from roadrate.models.predictor import Predictor
from roadrate.session import create_local_df, materialize
from tests.support import SMALL_MODELS, collect_by_key, roc_auc, rows


@pytest.fixture(scope="module")
def drivers(spark) -> DataFrame:
    """Generate drivers whose risk increases with `speeding` and decreases with `care`.

    `events` has one extreme outlier, and `care` contains nulls.
    """
    rng = np.random.default_rng(4)
    speeding, care, noise = rng.normal(size=(3, 500))
    pdf = pd.DataFrame(
        {
            "user_id": [f"d{i}" for i in range(500)],
            "is_test": np.arange(500) >= 350,
            "label": (2 * speeding - care + noise > 1).astype("int32"),
            "speeding": speeding,
            "care": care,
            "events": np.concatenate([[1e6], rng.poisson(5, 499)]),
            "constant": 7.0,
        }
    )
    return materialize(
        spark.createDataFrame(pdf).withColumn(
            "care", F.when(F.col("events") != 3, F.col("care"))
        )
    )


@pytest.fixture(scope="module")
def encoder(drivers) -> Encoder:
    return Encoder.fit(
        drivers.where("NOT is_test"), ["speeding", "care", "events", "constant"]
    )


def fit_predictor(
    kind: str,
    drivers: DataFrame,
    encoder: Encoder,
    settings: ModelSettings = SMALL_MODELS,
) -> Predictor:
    examples = prepare_examples(drivers.where("NOT is_test"), encoder, "user_id")
    return Predictor(encoder, fit_classifier(kind, examples, settings))


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_classifier_learns_signal_and_round_trips_through_save_and_load(
    spark, drivers, encoder, kind, tmp_path
):
    model = fit_predictor(kind, drivers, encoder)
    predictions = model.predict(drivers.where("is_test"), "risk")
    assert roc_auc(*zip(*rows(predictions, "label", "risk"))) > 0.85
    assert model.importances(spark)[0][0] == "speeding"

    model.save(spark, str(tmp_path))
    assert rows(
        Predictor.load(spark, str(tmp_path)).predict(drivers.where("is_test"), "risk")
    ) == rows(predictions)


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_seeded_tree_models_are_independent_of_input_partitioning(
    drivers, encoder, kind
):
    models = [
        fit_predictor(kind, df, encoder)
        for df in (drivers, drivers.repartition(5, "speeding"))
    ]
    assert rows(models[0].predict(drivers, "risk")) == rows(
        models[1].predict(drivers, "risk")
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_yields_constant_predictions(
    drivers, encoder, label
):
    model = fit_predictor("boosted", drivers.where(F.col("label") == label), encoder)
    assert set(rows(model.predict(drivers, "risk"), "risk")) == {(label,)}


def test_each_boosted_tree_fits_residuals_of_all_previous_trees(spark):
    records = [
        (str(i), False, i % 2, int(i % 10 in (0, 1, 3, 5, 7))) for i in range(100)
    ]
    train_df = create_local_df(
        spark, records, "user_id string, is_test boolean, night int, label int"
    )
    boosting = BoostingSettings(trees=5, learning_rate=0.5, row_share=1)
    model = fit_predictor(
        "boosted",
        train_df,
        Encoder.fit(train_df, ["night"]),
        ModelSettings(boosting=boosting),
    )

    # The margin is half the log odds. The first tree is fitted on labels encoded as -1 and 1.
    claim_rates = np.array([0.2, 0.8])
    margin = 2 * claim_rates - 1
    for _ in range(4):
        margin += 0.5 * 4 * (claim_rates - 1 / (1 + np.exp(-2 * margin)))
    actual = collect_by_key(
        model.predict(train_df.select("night").distinct(), "risk"), "night", "risk"
    )
    assert list(actual.values()) == pytest.approx(1 / (1 + np.exp(-2 * margin)))


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_tree_importances_equal_normalized_total_gain(spark, drivers, encoder, kind):
    model = fit_predictor(kind, drivers, encoder)
    gains = np.zeros(len(encoder.features))
    nodes = [tree._java_obj.rootNode() for tree in model.learner.stages[0].trees]
    for node in nodes:
        if node.numDescendants():
            gains[node.split().featureIndex()] += (
                node.gain() * node.impurityStats().count()
            )
            nodes += [node.leftChild(), node.rightChild()]
    assert dict(model.importances(spark)) == pytest.approx(
        dict(zip(encoder.names, gains / gains.sum()))
    )


def test_monotone_model_ignores_features_that_decrease_risk(spark, drivers, encoder):
    assert (
        dict(fit_predictor("logistic", drivers, encoder).importances(spark))["care"]
        > 0.5
    )
    assert (
        dict(fit_predictor("monotone", drivers, encoder).importances(spark))["care"]
        == 0
    )


@pytest.mark.parametrize("calibration", ["isotonic", None])
def test_out_of_fold_predictions_have_no_label_leakage(drivers, encoder, calibration):
    settings = replace(SMALL_MODELS, calibration=calibration)
    examples = risk.prepare_cv_examples(drivers, encoder, "user_id", settings)
    flipped_examples = examples.withColumn(
        "label", F.expr("if(fold = 0, 1 - label, label)")
    )
    before, after = (
        risk.predict_nested_cv("logistic", df, settings)
        .toPandas()
        .set_index(["fold", "user_id"])
        .p.sort_index()
        for df in (examples, flipped_examples)
    )
    assert list(after[0]) == pytest.approx(list(before[0]))
    assert list(after[1]) != pytest.approx(list(before[1]))


def test_encoder_uses_categories_and_scaling_from_training_data(spark):
    schema = "age int, use string, trim string"
    train = create_local_df(
        spark,
        [(20 + 20 * (n % 2), ["a.b `c`", None][n % 2], f"t{n}") for n in range(18)],
        schema,
    )
    encoder = Encoder.fit(train, ["age"], ["use", "trim"])
    assert encoder.names == ["age", "use_a.b `c`"]
    assert Encoder.from_json(encoder.to_json()) == encoder

    test = create_local_df(spark, [(60, "new", "t0"), (None, "a.b `c`", None)], schema)
    assert collect_by_key(
        test.withColumn("scaled", encoder.scaled()), "age", "scaled"
    ) == {60: [3, -1], None: [None, 1]}
