"""Validate and quantize vector columns, and convert them to NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrate.functions.numbers import ColumnOrName
from roadrate.session import pickle_module_by_value

pickle_module_by_value(__name__)


def is_finite(vector: ColumnOrName) -> Column:
    """Check that a vector is non-null and contains no null, NaN or infinite values. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value) < float("inf")), F.lit(False)
    )


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x). Return null if the vector fails `is_finite`."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda value: F.floor(value.cast("double") * scale)),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists without nulls to matrix rows, zero-padding shorter lists to `width`."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = list_array.flatten().to_numpy()
    if len(values) == len(list_array) * width:
        return values.reshape(len(list_array), width)
    matrix = np.zeros((len(list_array), width), values.dtype)
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = values
    return matrix
