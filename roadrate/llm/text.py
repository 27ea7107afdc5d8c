"""Helpers for counting words and applying Python functions to text columns."""

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from roadrate.functions.numbers import ColumnOrName
from roadrate.session import pickle_module_by_value

pickle_module_by_value(__name__)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_CACHE_ENTRIES = 400_000
MAX_CACHE_KEY_LENGTH = 64

_RESULT_BATCH_SIZE = 512


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def sanitize_text(text: ColumnOrName) -> Column:
    """Make text safe for Python UDFs: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_text_udf(
    func_factory: Callable[[], Callable[[str], object]],
    text: ColumnOrName,
    result_type: str,
) -> Column:
    """Apply a function to each text after `sanitize_text`. Each task calls `func_factory` once to build the function.

    Texts arrive in Arrow batches and are converted to Python strings one at a time; results are returned in
    small batches. Spark reuses Python workers across stages, so each task releases its memory when done.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for start in range(0, len(texts), _RESULT_BATCH_SIZE):
                yield pa.array(
                    [
                        func(value.as_py())
                        for value in texts.slice(start, _RESULT_BATCH_SIZE)
                    ],
                    arrow_type,
                )
        del func
        gc.collect()
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)(sanitize_text(text))


class BoundedCache(dict):
    """A size-limited memoization cache. Long keys are not cached, and the cache is cleared when full."""

    def __init__(self, function: Callable, max_entries: int = MAX_CACHE_ENTRIES):
        self.function = function
        self.entries = max_entries

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value
