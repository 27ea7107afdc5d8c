"""Tests for invariants shared by all corpus queries, and for the end-to-end pipeline."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from roadrate.llm import queries
from roadrate.session import materialize, new_scratch_path
from tests.llm import support
from tests.llm.support import generate_random_text, records, write_corpus
from tests.support import data_dir, record_plans, rows

RESULT_SCHEMAS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.deduplicated_lines: "doc_id:bigint,text:string,n_lines:int,n_removed:int",
    queries.stratified_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.simhash_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    corpus_pipeline.run: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string,token_ids:array<int>",
}


@pytest.mark.parametrize("query", RESULT_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path))
    assert result_df.schema.simpleString().startswith(f"struct<{RESULT_SCHEMAS[query]}")
    assert result_df.toArrow().num_rows == 0


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.stratified_shards, queries.url_verdicts],
)
def test_native_operators_avoid_python_execution_and_cross_joins(
    spark, monkeypatch, query
):
    plans = record_plans(monkeypatch, spark)
    materialize(query(spark, data_dir("sf0.001")))
    assert len(plans) > 1
    for node in ("Python", "Arrow", "Pandas", "ExistingRDD", "Cartesian", "NestedLoop"):
        assert not any(node in plan for plan in plans), node


def test_pipeline_leaves_only_its_result_in_scratch_dir(spark):
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("*"))
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() > 0
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    # `snork` is a synthetic toxic term.
    rng = random.Random(1)
    texts = {
        doc_id: generate_random_text(rng, 40) + " snork" * (doc_id < 30)
        for doc_id in range(200)
    }
    article = generate_random_text(rng, 4000)
    passage = generate_random_text(rng, 60)
    texts |= {
        200: article,
        201: f"{article} more",
        202: f"{passage}\nsnork",
        203: f"one\n{passage}",
    }
    texts |= {204: f"two\n{passage}", 205: article, 206: None, 207: ""}
    documents = [
        (doc_id, text, None, [None, "a"][doc_id % 2], None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id < 30)) for doc_id in range(200)]
    folder = write_corpus(
        tmp_path, documents=[*documents, documents[50]], labels=labels
    )

    stage_dfs = [
        support.with_conflicting_columns(
            queries.read_corpus_table(spark, folder, "documents"), "score", "copies"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    input_df, non_toxic_df, line_deduped_df, doc_deduped_df, mixed_df, encoded_df = (
        stage_dfs
    )
    assert all(docs.dtypes == input_df.dtypes for docs in stage_dfs[:-1])

    def count_ids(docs) -> Counter:
        return Counter(doc_id for (doc_id,) in rows(docs, "doc_id"))

    assert count_ids(input_df) - count_ids(non_toxic_df) == Counter([*range(30), 202])
    assert count_ids(non_toxic_df) - count_ids(line_deduped_df) == Counter([205])
    assert rows(
        line_deduped_df.exceptAll(non_toxic_df), "doc_id", "text", "n_chars"
    ) == [(204, "two", 3)]
    assert count_ids(line_deduped_df) - count_ids(doc_deduped_df) == Counter(
        [50, 201, 207]
    )
    assert count_ids(mixed_df).keys() == count_ids(doc_deduped_df).keys() and set(
        count_ids(mixed_df).values()
    ) == {1, 2}
    assert count_ids(encoded_df) == count_ids(mixed_df)
    support.assert_conflicting_columns_preserved(mixed_df)
    assert records(corpus_pipeline.run(spark, folder), "doc_id") == records(
        encoded_df, "doc_id"
    )
