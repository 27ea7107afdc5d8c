import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from roadrate.llm.queries import stratified_shards
from roadrate.llm.sharding import assign_shards, write_shards
from roadrate.session import create_local_df
from tests.llm import support
from tests.llm.support import records, sample
from tests.support import data_dir, rows


def assert_balanced_and_stratified(assignments: list[dict], n_shards: int) -> None:
    slots = defaultdict(list)
    source_counts = Counter(row["source"] for row in assignments)
    for row in assignments:
        slots[row["shard"]].append(row["slot"])
    assert set(slots) <= set(range(n_shards))
    shard_sizes = [len(slots[shard]) for shard in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    shard_source_counts = Counter((row["shard"], row["source"]) for row in assignments)
    for shard, shard_size in enumerate(shard_sizes):
        assert sorted(slots[shard]) == list(range(shard_size))
        for source, source_count in source_counts.items():
            fraction = source_count / len(assignments)
            assert abs(
                shard_source_counts[shard, source] - fraction * shard_size
            ) <= 1 + fraction * len(source_counts)


def skewed(spark):
    sources = ["hot"] * 2000 + ["warm"] * 700 + [None] * 290 + ["rare"] * 13
    return create_local_df(
        spark, list(enumerate(sources)), "doc_id bigint, source string"
    )


def test_stratified_shards_returns_metadata_and_assignment_for_every_document(spark):
    docs = sorted(sample("documents"), key=lambda doc: doc["doc_id"])
    actual = records(stratified_shards(spark, data_dir("sf0.01")), "doc_id")
    for doc, row in zip(docs, actual, strict=True):
        content = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )
        assert (row["doc_id"], row["law"], row["grown_shard"]) == (
            doc["doc_id"],
            "rows",
            None,
        )
    assert_balanced_and_stratified(actual, 40)


def test_sharding_skewed_sources_is_stratified_and_deterministic_per_seed(
    spark, spread_out
):
    docs = skewed(spark)
    sharded_df = assign_shards(docs, 7)
    actual = records(sharded_df, "shard", "slot")
    assert_balanced_and_stratified(actual, 7)
    hot_ids = [row["doc_id"] for row in actual if row["source"] == "hot"]
    assert hot_ids != sorted(hot_ids)
    assert (
        rows(sharded_df)
        == rows(assign_shards(docs.repartition(5), 7))
        != rows(assign_shards(docs, 7, seed=1))
    )


def test_written_shards_are_sorted_by_slot(spark, spread_out, tmp_path):
    write_shards(assign_shards(skewed(spark), 3), str(tmp_path / "shards"))
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(part_files) > 1
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(1001))


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    input_rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, None, None),
        (None, None, ""),
        (2, "b", "y" * 2_000_000),
    ]
    docs = support.with_conflicting_columns(
        create_local_df(spark, input_rows, support.SOURCE_TEXT_SCHEMA), "shard"
    )
    sharded_df = assign_shards(docs, 8)
    assert Counter(rows(sharded_df, "doc_id", "source", "text")) == Counter(input_rows)
    assert_balanced_and_stratified(records(sharded_df, "shard"), 8)
    support.assert_conflicting_columns_preserved(sharded_df)
