"""Vectorized batch inference for large random forests, one tree at a time.

Spark evaluates all trees for each row in turn, so a forest larger than the CPU cache is reloaded from memory
for every row. A single tree fits in the cache. Votes are summed in Spark's order to give identical results.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrate.functions.numbers import or_zero
from roadrate.session import new_scratch_path, pickle_module_by_value
from roadrate.sources import files

pickle_module_by_value(__name__)

LARGE_FOREST_NODES = 50_000


def is_large_forest(stage: Transformer) -> bool:
    is_forest = isinstance(
        stage, RandomForestClassificationModel | RandomForestRegressionModel
    )
    return is_forest and stage.totalNumNodes >= LARGE_FOREST_NODES


@contextmanager
def node_table(spark: SparkSession, trees: Transformer) -> Iterator[DataFrame]:
    """Save a tree ensemble to a temporary folder and yield its node table, valid only within the context."""
    with files.temporary_folder(spark, new_scratch_path(spark, "trees")) as folder:
        trees.save(f"{folder}/model")
        yield spark.read.parquet(f"{folder}/model/data").select("treeID", "nodeData.*")


def predict_with_forest(spark: SparkSession, forest: Transformer) -> Column:
    """Return the regression prediction or the probability of label 1, computed from numeric `features`."""
    is_classifier = isinstance(forest, RandomForestClassificationModel)
    class_weights = F.col("impurityStats")
    probabilities = [
        or_zero(F.try_divide(class_weights[label], class_weights[0] + class_weights[1]))
        for label in (0, 1)
    ]
    trees = _extract_tree_arrays(
        spark, forest, probabilities if is_classifier else [F.col("prediction")]
    )
    depth = forest.getMaxDepth()

    @F.arrow_udf("double")
    def predict_batch(features: pa.Array) -> pa.Array:
        votes = _sum_leaf_votes(
            features.flatten().to_numpy().reshape(len(features), -1), trees, depth
        )
        return pa.array(
            votes[:, -1] / (votes.sum(axis=1) if is_classifier else len(trees))
        )

    return predict_batch(vector_to_array(F.col("features")))


def _extract_tree_arrays(
    spark: SparkSession, forest: Transformer, votes: list[Column]
) -> list[tuple[np.ndarray, ...]]:
    """Return each tree's node arrays: feature, threshold, (right, left) children and votes. Leaves point to themselves."""
    children = [
        F.when(F.col(side) >= 0, F.col(side)).otherwise(F.col("id"))
        for side in ("rightChild", "leftChild")
    ]
    split_columns = [
        F.greatest("split.featureIndex", F.lit(0)),
        or_zero(F.get("split.leftCategoriesOrThreshold", 0)),
    ]
    with node_table(spark, forest) as nodes:
        table = nodes.select(
            "treeID", "id", *split_columns, *children, *votes
        ).toArrow()
    sorted_nodes = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, feature_indices, thresholds, right, left, *vote_arrays = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    node_arrays = (
        feature_indices,
        thresholds,
        np.column_stack([right, left]),
        np.column_stack(vote_arrays),
    )
    return list(
        zip(
            *[
                np.split(array, np.flatnonzero(node_ids == 0)[1:])
                for array in node_arrays
            ]
        )
    )


def _sum_leaf_votes(
    values: np.ndarray, trees: list[tuple[np.ndarray, ...]], depth: int
) -> np.ndarray:
    """Sum the leaf votes across all trees for each row of feature values."""
    flat_values = values.T.ravel()
    row_indices = np.arange(len(values))
    total_votes = 0.0
    for feature_indices, thresholds, children, votes in trees:
        offsets = len(row_indices) * feature_indices.astype(np.intp)
        child_ids = children.astype(np.intp).ravel()
        node_ids = np.zeros_like(row_indices)
        for _ in range(depth):
            goes_left = (
                flat_values[offsets[node_ids] + row_indices] <= thresholds[node_ids]
            )
            node_ids = child_ids[2 * node_ids + goes_left]
        total_votes += votes.take(node_ids, axis=0)
    return total_votes
