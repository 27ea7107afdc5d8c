"""Helpers for document DataFrames, which may contain arbitrary extra columns, duplicate rows and null ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key that identifies documents and sorts them by id (nulls last), then by text hash."""
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("content"),
    )


def pack_row(input_df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add the given working columns."""
    return input_df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in working_columns.items()]
    )


def unpack_row(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Undo `pack_row` and add the result columns, replacing input columns of the same name (case-insensitive)."""
    new_columns = {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    row_columns = [
        new_columns.pop(name.lower(), F.col("row")[name].alias(name))
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(*row_columns, *new_columns.values())


def join_decisions(
    rows_df: DataFrame,
    decisions_df: DataFrame,
    join_keys: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join full document rows to a narrow decisions table, using a shuffle hash join to avoid sorting the text.

    The decisions are never broadcast: they grow with the corpus, and their compressed size understates memory use.
    """
    return rows_df.join(decisions_df.hint("shuffle_hash"), join_keys, how)


def with_struct_fields(input_df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed_df = pack_row(input_df, result=struct_column)
    return unpack_row(
        packed_df,
        **{
            name: F.col("result")[name]
            for name in packed_df.schema["result"].dataType.names
        }
    )
