from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from roadrate.session import (
    run_concurrently,
    materialize,
    release_materialized,
    scratch_scope,
)


def stored(spark) -> tuple[DataFrame, Path]:
    df = materialize(spark.range(3))
    return df, Path(urlparse(df.inputFiles()[0]).path).parent


def test_scope_cleans_up_its_tables_from_any_thread_unless_retained(spark):
    _, existing_dir = stored(spark)
    with scratch_scope() as retain:
        (df, retained_dir), (_, temp_dir) = run_concurrently(
            spark, lambda: stored(spark), lambda: stored(spark)
        )
        release_materialized(stored(spark)[0])
        retain(df)
    assert [path.exists() for path in (existing_dir, retained_dir, temp_dir)] == [
        True,
        True,
        False,
    ]
    assert df.count() == 3


def test_outer_scope_cleans_up_retained_table_even_on_failure(spark):
    with pytest.raises(InterruptedError), scratch_scope():
        with scratch_scope() as retain:
            df, retained_dir = stored(spark)
            retain(df)
        assert retained_dir.exists()
        raise InterruptedError
    assert not retained_dir.exists()
