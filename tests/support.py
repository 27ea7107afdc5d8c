"""Helpers shared by the tests: building small tables, running SQL, and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrate.models.learners import BoostingSettings, ForestSettings, ModelSettings
from roadrate.sources import files
from roadrate.sources.schemas import SCHEMAS
from roadrate.statements import build_statement

NAN, INF = math.nan, math.inf
START = datetime(2025, 3, 3, 12, tzinfo=UTC)

# Columns rounded to cents, where a half cent may round up or down.
ROUNDED_AMOUNTS = {"annual_premium", "monthly_premium", "predicted_premium"}

# Model settings sized for the few dozen drivers that most tests use. test_accuracy.py covers the defaults.
SMALL_MODELS = ModelSettings(
    folds=3,
    forest=ForestSettings(trees=10, depth=3, min_leaf_size=2),
    boosting=BoostingSettings(trees=10, depth=2, learning_rate=0.5, min_leaf_size=2),
)

_point_ids = count(1)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def session_options(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def point(**overrides) -> dict:
    """Build a telemetry point with a unique ID, default values and optional overrides."""
    defaults = {
        "point_id": next(_point_ids),
        "user_id": "ann",
        "trip_id": "ann_1741003200",
        "ts": 0,
        "speed": 30.0,
        "accel": 0.0,
        "speed_limit": 35.0,
        "is_brake": 0,
        "lat": 40.0,
        "lon": -75.0,
        "hour_of_day": 12,
        "rain": 0,
        "distance_km": 0.4,
        "event_time": START,
        "received_at": START,
    }
    return defaults | overrides


def create_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping] = ()
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(
            create_arrow_table(name, records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def copy_tables(source_dir: str, target_dir: Path, *table_names: str) -> str:
    target_dir.mkdir(parents=True, exist_ok=True)
    for name in table_names:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def approx_rows(*expected_rows: tuple) -> list[tuple]:
    """Wrap floats in `pytest.approx` so that comparisons with `rows` tolerate rounding error."""
    return [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected_rows
    ]


def collect_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
            else:
                conn.register(table_name, create_arrow_table(table_name, []))
        return pa.table(conn.sql(sql).arrow())


def expected(input_dir: str, statement_name: str) -> pd.DataFrame:
    """Run the named reference SQL statement against a data directory."""
    return run_sql(input_dir, build_statement(statement_name)).to_pandas()


def assert_same_values(
    actual: pd.DataFrame,
    reference: pd.DataFrame,
    key: str,
    *columns: str,
    tolerance=1e-9,
) -> None:
    """Assert that both DataFrames have the same unique keys and matching values in the given columns."""
    indexed = [
        pdf.set_index(key, verify_integrity=True).sort_index()[list(columns)]
        for pdf in (actual, reference)
    ]
    pd.testing.assert_frame_equal(
        *indexed, check_dtype=False, check_names=False, rtol=1e-9, atol=tolerance
    )


def assert_same_rows(actual: pa.Table, reference: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error from summation order."""
    assert actual.column_names == reference.column_names
    assert [field.type for field in actual.schema] == [
        field.type for field in reference.schema
    ]
    assert (
        actual.num_rows == reference.num_rows
    ), f"{actual.num_rows} rows instead of {reference.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(reference)):
        if row != expected_row:
            for name, value, expected_value in zip(
                actual.column_names, row, expected_row
            ):
                assert _is_close(
                    name, value, expected_value
                ), f"{name} is {value} instead of {expected_value} in {row}"


def stopping_before_publication() -> AbstractContextManager:
    """Interrupt a job after a run's data is written but before it is marked complete."""
    return _simulate_publish_failure(published=False)


def stopping_after_publication() -> AbstractContextManager:
    """Interrupt a job right after a run is marked complete, before a stream can checkpoint its progress."""
    return _simulate_publish_failure(published=True)


def record_plans(monkeypatch, spark: SparkSession) -> list[str]:
    """Patch `DataFrame.write` to capture the physical plan of every subsequent write in the returned list."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def write(df: DataFrame):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write))
    return plans


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(list(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def _simulate_publish_failure(published: bool) -> AbstractContextManager:
    original_write_json = files.write_json

    def failing_write_json(spark: SparkSession, path: str, content) -> None:
        is_completion_marker = path.endswith("_COMPLETE")
        if published or not is_completion_marker:
            original_write_json(spark, path, content)
        if is_completion_marker:
            raise InterruptedError

    return mock.patch.object(files, "write_json", failing_write_json)


def _is_close(column: str, actual, reference) -> bool:
    if isinstance(actual, list) and isinstance(reference, list):
        return len(actual) == len(reference) and all(
            _is_close(column, *pair) for pair in zip(actual, reference)
        )
    if not (isinstance(actual, float) and isinstance(reference, float)):
        return actual == reference
    atol = (
        0.010001 if column in ROUNDED_AMOUNTS and actual == round(actual, 2) else 2e-9
    )
    return math.isclose(actual, reference, rel_tol=1e-9, abs_tol=atol) or (
        math.isnan(actual) and math.isnan(reference)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding error can't change the order."""
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    sorted_table = table.sort_by(sort_keys) if sort_keys else table
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))
