import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadrate.llm.mixing import (
    MixSettings,
    sample_copy_counts,
    mix_sources,
    assign_cyclic_weights,
)
from roadrate.llm.queries import source_mix
from roadrate.llm.text import WORD_PATTERN, word_count
from roadrate.session import create_local_df
from tests.llm import support
from tests.llm.support import records, sample
from tests.support import data_dir, collect_by_key, rows

SIZED = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def test_source_mix_meets_each_target_within_one_document(spark):
    docs = sorted(sample("documents"), key=lambda doc: doc["doc_id"])
    actual = records(source_mix(spark, data_dir("sf0.01")), "doc_id")
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for doc, row in zip(docs, actual, strict=True):
        assert row["size"] == len(re.findall(WORD_PATTERN, doc["text"]))
        sizes[doc["source"]] += row["size"]
        sampled_sizes[doc["source"]] += row["taken"]
        max_doc_sizes[doc["source"]] = max(max_doc_sizes[doc["source"]], row["size"])
    targets = reference_budget_allocation(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5
    )
    for doc, row in zip(docs, actual):
        source = doc["source"]
        rate = row["target"] / row["source_size"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row["copies"] in (math.floor(rate), math.ceil(rate)) and row["copies"] <= 2
        )
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = [None, "😀", "\uffff", "é", "b", "b", "a10", "a9", "Z", ""]
    docs = create_local_df(spark, [(name,) for name in names], "source string")
    expected = {
        "": 5,
        "Z": 2,
        "a10": 1,
        "a9": 5,
        "b": 2,
        "é": 1,
        "\uffff": 5,
        "😀": 2,
        None: 1,
    }
    assert (
        collect_by_key(assign_cyclic_weights(docs, [5, 2, 1]), "source", "weight")
        == expected
    )


@pytest.mark.parametrize(
    ("budget", "wanted"),
    [
        (0.01, [6.25, 2.5, 1.25]),
        (1.5, [20, 580, 900]),
        (3, [20, 580, 1400]),
        (0, [0, 0, 0]),
    ],
)
def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(
    spark, budget, wanted
):
    docs = create_local_df(spark, [(1, "a", 10), (2, "b", 290), (3, None, 700)], SIZED)
    weights = create_local_df(spark, [("a", 5.0), ("b", 2.0), (None, 1.0)], WEIGHTS)
    sampled_df = sample_copy_counts(
        docs, weights, F.col("size"), MixSettings(budget=budget)
    )
    assert [row["target"] for row in records(sampled_df, "doc_id")] == pytest.approx(
        wanted
    )


def test_dominant_source_is_sampled_systematically_across_partitions(spark, spread_out):
    rng = random.Random(1)
    docs = create_local_df(
        spark,
        [(doc_id, "hot", rng.choice([7, 7, 7, 40, 900])) for doc_id in range(3000)],
        SIZED,
    )
    weights = create_local_df(spark, [("hot", 1.0)], WEIGHTS)

    def sample_rows(df, seed):
        settings = MixSettings(budget=0.37, seed=seed)
        return rows(
            sample_copy_counts(df, weights, F.col("size"), settings),
            "doc_id",
            "size",
            "copies",
        )

    sampled = sample_rows(docs, 1)
    for size, count in Counter(size for _, size, _ in sampled).items():
        assert (
            abs(
                sum(copies for _, doc_size, copies in sampled if doc_size == size)
                - 0.37 * count
            )
            < 1.001
        )
    assert sampled == sample_rows(docs.repartition(5), 1) != sample_rows(docs, 2)


@pytest.mark.parametrize("shared_id", [None, 7])
def test_rows_sharing_a_hot_id_are_sampled_individually(spark, spread_out, shared_id):
    docs = create_local_df(
        spark, [(i if i % 3 else shared_id, "web", 10) for i in range(900)], SIZED
    )
    weights = create_local_df(spark, [("web", 1.0)], WEIGHTS)

    def count_sampled_ids(df):
        return Counter(
            rows(
                mix_sources(df, weights, F.col("size"), MixSettings(budget=0.5)),
                "doc_id",
            )
        )

    id_counts = count_sampled_ids(docs)
    assert id_counts.total() == 450
    assert id_counts[shared_id,] in (150, 151)
    assert id_counts == count_sampled_ids(docs.repartition(5))


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 200_000
    input_rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
        (None, None, long_text),
    ]
    input_rows += [(4, "void", ""), (5, "new", "z")]
    docs = support.with_conflicting_columns(
        create_local_df(spark, input_rows, support.SOURCE_TEXT_SCHEMA), "copies"
    )
    weights = create_local_df(
        spark, [("a", 1.0), (None, 1.0), ("void", 1.0), ("new", None)], WEIGHTS
    )

    sampled_df = sample_copy_counts(
        docs, weights, word_count("text"), MixSettings(budget=5)
    )
    expected = [
        (1, 4, 2),
        (1, 4, 2),
        (2, 4, 2),
        (4, 0, 0),
        (5, 1, 0),
        (None, 200_000, 2),
    ]
    assert rows(sampled_df, "doc_id", "source_size", "copies") == expected
    mixed_df = mix_sources(docs, weights, word_count("text"), MixSettings(budget=5))
    assert mixed_df.columns == docs.columns
    assert Counter(rows(mixed_df, "doc_id", "source", "text")) == Counter(
        2 * input_rows[:4]
    )
    support.assert_conflicting_columns_preserved(mixed_df)
