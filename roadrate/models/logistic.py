"""L2-regularized logistic regression using Newton's method, fitted for several sample weightings at once.

A fold is held out by giving it zero weight, so all cross-validation fits share the same passes over the
data, about ten in total. Each task returns only its partial sums of the loss, gradient and Hessian.
"""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrate.models.encoding import vector_length
from roadrate.models.pipelines import build_sql_stage
from roadrate.session import (
    run_concurrently,
    create_local_df,
    materialize,
    scratch_scope,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

log = logging.getLogger(__name__)

_MAX_PASSES = 100
_STEP_TOLERANCE = 1e-6


def fit_logistic(
    examples: DataFrame, weightings: np.ndarray
) -> list[list[Transformer]]:
    """Fit one model per weighting and return the pipeline stages of each.

    Fit `n` uses the sample weights `weightings[n, fold, label]` and minimizes the weighted log loss plus half
    the sum of squared coefficients. The intercept is also regularized, so it is added as a constant feature of ones.
    """
    spark = examples.sparkSession
    n_features = vector_length(examples)
    array_df = examples.select(
        "fold", "label", vector_to_array(F.col("features")).alias("values")
    )
    feature_cols = [
        F.col("values")[index].alias(f"x{index}") for index in range(n_features)
    ]
    with scratch_scope():
        solutions = _minimize_loss(
            materialize(array_df.select("fold", "label", *feature_cols)),
            weightings,
            n_features + 1,
        )
    return run_concurrently(
        spark,
        *[
            partial(_build_model_stages, spark, coefficients)
            for coefficients in solutions
        ],
    )


def _minimize_loss(
    examples: DataFrame, weightings: np.ndarray, n_coefs: int
) -> np.ndarray:
    """Run Newton iterations until all fits converge, backtracking by half a step whenever a fit's loss increases."""
    coefficients, steps = np.zeros((2, len(weightings), n_coefs))
    best_loss = np.full(len(weightings), np.inf)
    for _ in range(_MAX_PASSES):
        partition_sums = examples.mapInArrow(
            partial(
                _compute_partition_sums,
                coefficients=coefficients,
                weightings=weightings,
            ),
            "sums binary",
        )
        sums = sum(np.frombuffer(row.sums) for row in partition_sums.collect()).reshape(
            len(weightings), -1
        )
        loss = sums[:, 0] + (coefficients**2).sum(axis=1) / 2
        gradient = sums[:, 1 : 1 + n_coefs] + coefficients
        hessian = sums[:, 1 + n_coefs :].reshape(-1, n_coefs, n_coefs) + np.eye(n_coefs)
        newton_steps = -np.linalg.solve(hessian, gradient[..., None])[..., 0]

        improved = (loss <= best_loss * (1 + 1e-10))[:, None]
        best_loss = np.minimum(loss, best_loss)
        steps = np.where(improved, newton_steps, steps / 2)
        coefficients = coefficients + np.where(improved, steps, -steps)
        if np.abs(steps).max() < _STEP_TOLERANCE:
            break
    else:
        log.warning("The logistic fit has not settled after %d passes.", _MAX_PASSES)
    return coefficients


def _compute_partition_sums(
    batches: Iterator[pa.RecordBatch], coefficients: np.ndarray, weightings: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one row with each fit's loss, gradient and Hessian summed over the partition."""
    n_fits, n_coefs = coefficients.shape
    loss = np.zeros(n_fits)
    gradient = np.zeros((n_fits, n_coefs))
    hessian = np.zeros((n_fits, n_coefs, n_coefs))
    for batch in batches:
        fold, label, *features = (column.to_numpy() for column in batch.columns)
        inputs = np.stack([*features, np.ones(len(batch))])
        weight = weightings[:, fold, label.astype(int)]
        margin = coefficients @ inputs
        odds = np.exp(-np.abs(margin))
        p = np.where(margin > 0, 1, odds) / (1 + odds)
        loss += (
            weight * (np.maximum(margin, 0) - label * margin + np.log1p(odds))
        ).sum(axis=1)
        gradient += (weight * (p - label)) @ inputs.T
        for fit_index, hessian_weights in enumerate(weight * odds / (1 + odds) ** 2):
            hessian[fit_index] += (inputs * hessian_weights) @ inputs.T
    sums = np.column_stack([loss, gradient, hessian.reshape(n_fits, -1)])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _build_model_stages(
    spark: SparkSession, coefficients: np.ndarray
) -> list[Transformer]:
    """Build Spark ML stages that predict with the given coefficients and can be saved and loaded.

    Spark only creates models by fitting, so this fits a synthetic dataset with one row per coefficient,
    whose exact solution is the given coefficients.
    """
    scale = 1 / max(1.0, np.abs(coefficients).max())
    inputs = scale * np.eye(len(coefficients))
    labels = 1 / (1 + np.exp(-scale * coefficients))
    df = create_local_df(
        spark,
        list(zip(inputs.tolist(), labels.tolist())),
        "inputs array<double>, label double",
    )
    # With a large sample weight, Spark's initial estimate is already the solution.
    df = df.select(
        array_to_vector(F.col("inputs")).alias("inputs"),
        "label",
        F.lit(1e9).alias("weight"),
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", featuresCol="inputs", weightCol="weight", fitIntercept=False
    )
    assembler = VectorAssembler(inputCols=["features", "bias"], outputCol="inputs")
    return [build_sql_stage("1D", "bias"), assembler, estimator.fit(df.coalesce(1))]
