"""Model total claim cost per driver, trained on drivers with claims."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.models.encoding import Encoder
from roadrate.models.learners import fit_regressor
from roadrate.models.pipelines import build_sql_stage, prepare_examples
from roadrate.models.predictor import Predictor
from roadrate.operators.features import TEXT_FEATURES, FeatureSettings
from roadrate.operators.targets import get_training_rows
from roadrate.operators.tiers import TierRates


def is_claimant() -> Column:
    return (F.col("total_claims") > 0) & (F.col("total_severity") > 0)


def fit_severity_model(
    drivers: DataFrame,
    feature_settings: FeatureSettings,
    seed: int,
    fallback: float = TierRates.fallback_severity,
) -> Predictor:
    """Fit total claim cost on a log scale using the training claimants, or predict `fallback` if there are none.

    Shallow trees with large leaves are robust to noisy costs and don't extrapolate to fleet-sized counts.
    """
    train_df = (
        get_training_rows(drivers)
        .filter(is_claimant())
        .withColumn("label", F.log1p("total_severity"))
    )
    encoder = Encoder.fit(
        train_df, ("n_trips", *feature_settings.numeric_features()), TEXT_FEATURES
    )
    stages = [
        RandomForestRegressor(
            predictionCol="log_cost",
            numTrees=100,
            maxDepth=5,
            minInstancesPerNode=20,
            seed=seed,
        ),
        build_sql_stage("greatest(expm1(log_cost), 0D)"),
    ]
    return Predictor(
        encoder,
        fit_regressor(stages, prepare_examples(train_df, encoder, "user_id"), fallback),
    )
