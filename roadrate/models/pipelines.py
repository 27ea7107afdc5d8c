"""Shared model interface: training takes examples and returns a Spark ML `PipelineModel`.

Examples are rows with a `features` vector and a `label`. A pipeline's estimate is its `prediction`
column, or the probability of label 1 if its last stage is a classifier.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate.models.encoding import Encoder
from roadrate.models.forests import predict_with_forest, is_large_forest
from roadrate.session import checkpoint

CLASS_PROBABILITIES = "class_probabilities"

_MIN_ROWS_PER_PARTITION = 4_000
_MAX_ROWS_PER_PARTITION = 400_000
_SMALL_DATASET_PARTITIONS = 8
_CONCURRENT_FIT_ROWS_PER_PARTITION = 100_000


def prepare_examples(
    df: DataFrame, encoder: Encoder, key: str, *extra_cols: str
) -> DataFrame:
    """Encode labelled rows and checkpoint them for iterative training.

    Rows are partitioned and sorted by key, and the partition count depends only on the row count.
    This makes seeded sampling reproducible across runs and clusters.
    """
    n_rows = df.count()
    min_partitions = min(
        _SMALL_DATASET_PARTITIONS, math.ceil(n_rows / _MIN_ROWS_PER_PARTITION)
    )
    n_partitions = max(1, min_partitions, math.ceil(n_rows / _MAX_ROWS_PER_PARTITION))
    return _repartition_and_checkpoint(
        df.select(key, "label", *extra_cols, encoder.vector()), n_partitions
    )


def repartition_for_concurrent_fits(examples: DataFrame) -> DataFrame:
    """Repartition prepared examples into fewer, larger partitions for concurrent tree fits.

    For every level of every tree, a task sends statistics for all nodes, regardless of its row count.
    Small partitions speed up a single fit, but concurrent fits already keep the cores busy.
    """
    n_partitions = max(
        1, math.ceil(examples.count() / _CONCURRENT_FIT_ROWS_PER_PARTITION)
    )
    return (
        _repartition_and_checkpoint(examples, n_partitions)
        if n_partitions < examples.rdd.getNumPartitions()
        else examples
    )


def _repartition_and_checkpoint(examples: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by the key (the first column), sort each partition by it, and checkpoint the result."""
    key = examples.columns[0]
    return checkpoint(examples.repartition(n_partitions, key).sortWithinPartitions(key))


def estimate(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Set `output_col` to the model's estimate and drop the pipeline's intermediate columns."""
    if len(model.stages) == 1 and is_large_forest(model.stages[0]):
        output_df = df
        prediction = predict_with_forest(df.sparkSession, model.stages[0])
    else:
        output_df = model.transform(df)
        is_classifier = CLASS_PROBABILITIES in output_df.columns
        prediction = (
            vector_to_array(F.col(CLASS_PROBABILITIES))[1]
            if is_classifier
            else F.col("prediction")
        )
    return output_df.select(
        *[name for name in df.columns if name != output_col],
        prediction.alias(output_col),
    )


def build_sql_stage(expression: str, output_col: str = "prediction") -> SQLTransformer:
    """Build a pipeline stage that adds a column from a SQL expression."""
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS {output_col} FROM __THIS__"
    )


def build_sql_model(expression: str) -> PipelineModel:
    """Build a model whose prediction is a SQL expression, such as a constant."""
    return PipelineModel([build_sql_stage(expression)])
