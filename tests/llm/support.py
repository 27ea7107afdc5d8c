"""Helpers for building small test corpora. All texts, hosts and vectors here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrate.llm.statements import read_sql_statement
from roadrate.session import create_local_df
from tests.support import data_dir

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
SOURCE_TEXT_SCHEMA = "doc_id bigint, source string, text string"

# Names the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = tuple(
    "row doc id lines removed stratum item one serial _range cum_one total_one result leader word count vector "
    "domain fit expected weight limit v order feature odd.name".split()
)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential document IDs starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and stale `output_cols`, each holding its own name as a literal."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *output_cols)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    assert table.num_rows
    for name in CONFLICTING_COLUMNS:
        assert set(table[name].to_pylist()) == {name}


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    return df.toArrow().sort_by([(name, "ascending") for name in sort_cols]).to_pylist()


def sample(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet and return the folder path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_reference_sql(folder: str, name: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(read_sql_statement(name)).arrow())


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "bdfgaeu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
