"""Test that feature importances are computed as soon as each model is fitted, without waiting for the slowest."""

from dataclasses import replace
from threading import Event
from types import SimpleNamespace

from roadrate.models.encoding import Encoder, Feature
from roadrate.models.learners import feature_importances, fit_classifier
from roadrate.models.risk import TrainingSet
from roadrate.operators.cleaning import CleaningFit
from roadrate.plans import models
from tests.support import SMALL_MODELS, rows


def test_forest_importances_are_computed_while_boosted_model_trains(spark, monkeypatch):
    importances_started = Event()

    def spy_feature_importances(*args):
        importances_started.set()
        return feature_importances(*args)

    def blocking_fit_classifier(model_type, examples, settings):
        assert model_type == "forest" or importances_started.wait(120)
        return fit_classifier(model_type, examples, settings)

    drivers = spark.range(60).selectExpr(
        "id AS user_id", "id AS speeding", "false AS is_test", "int(id > 29) AS label"
    )
    training = TrainingSet(
        SimpleNamespace(drivers=drivers),
        Encoder((Feature("speeding", mean=0.0),)),
        CleaningFit(),
    )
    monkeypatch.setattr(models, "training_set", lambda *_: training)
    monkeypatch.setattr(models, "feature_importances", spy_feature_importances)
    monkeypatch.setattr(models, "fit_classifier", blocking_fit_classifier)
    result_df = models.feature_importance(
        spark, "", model=replace(SMALL_MODELS, candidates=("boosted", "forest"))
    )
    assert rows(result_df) == [
        ("boosted", 1, "speeding", 1),
        ("forest", 1, "speeding", 1),
    ]
