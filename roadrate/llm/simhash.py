"""SimHash near-duplicate detection using meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance r if and only if some variant is within floor(r / 2) of one
and ceil(r / 2) of the other. Each fingerprint therefore emits the variants in its Hamming ball, equal
variants are grouped, and the resulting candidate pairs are deduplicated and verified.

A ball is large (2,081 variants for r = 3), so it is shuffled in compact form: variants are bucketed by
their low bits, and one row represents all variants of a fingerprint in the same bucket. The bucket's
task expands them. Oversized buckets are split on additional bits, down to single variants.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.functions.numbers import ColumnOrName
from roadrate.llm.frames import document_key, join_decisions, pack_row, unpack_row
from roadrate.llm.text import BoundedCache, apply_text_udf
from roadrate.operators.components import connected_components, merge_components
from roadrate.operators.skew import join_lookup
from roadrate.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

FINGERPRINT_BITS = 64

_BITS_PER_SPLIT = 8
_VALUE_BATCH_SIZE = 1 << 16
_PREFILTER_BITS = 21
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimHashSettings:
    """`max_distance` is the Hamming distance threshold. `bucket_variants` caps work per task without affecting results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_variants: int = 4_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 6:
            raise ValueError(
                "A shingle needs a word, and balls are practical up to a distance of 6."
            )


def simhash(
    text: ColumnOrName, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's fingerprint as a long: the bits that are set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle is counted. A text
    shorter than a shingle is treated as one shingle. Nulls and texts without words return 0.
    """
    return apply_text_udf(
        lambda: partial(_compute_fingerprint, settings), text, "bigint"
    )


def cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add `root`, the smallest fingerprint in each row's connected component. `fingerprint` must be unique."""
    mask_cache = BoundedCache(lambda key: _flip_masks(*key))

    def link_bucket(bucket: pa.Table) -> pa.Table:
        return _find_spanning_links(bucket, settings.max_distance, mask_cache)

    buckets = _assign_variant_buckets(fingerprints, settings).groupBy(
        "known_bits", "bucket"
    )
    roots = connected_components(
        buckets.applyInArrow(link_bucket, "child bigint, parent bigint")
    )
    joined = fingerprints.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def cluster_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are deduplicated first, so any number of exact duplicates emits one Hamming ball. Null and
    empty texts have fingerprint 0 and are clustered normally. Duplicate rows are kept. `component_id` is
    null only if every id in the cluster is null. Empty input gives empty output.
    """
    fingerprints, representatives = _build_clusters(docs, settings, id_column, text)
    return fingerprints.join(representatives.drop("doc"), "fingerprint").select(
        F.col("doc.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each cluster found by `cluster_near_duplicates`."""
    _, representatives = _build_clusters(docs, settings, id_column, text)
    # Matching key types avoid a cast in the join, so dropDuplicates can reuse the join's partitioning.
    rows = pack_row(
        docs,
        leader=document_key(id_column, text).cast(
            representatives.schema["leader"].dataType
        ),
    )
    representative_rows = join_decisions(
        rows, representatives.filter("leader = doc").select("leader"), "leader"
    )
    return unpack_row(representative_rows.dropDuplicates(["leader"]))


def _build_clusters(
    docs: DataFrame, settings: SimHashSettings, id_column: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and each fingerprint's smallest `doc` and cluster representative (`leader`)."""
    fingerprints = materialize(
        docs.select(
            document_key(id_column, text).alias("doc"),
            simhash(text, settings).alias("fingerprint"),
        )
    )
    clusters = cluster_fingerprints(
        materialize(fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("doc"))),
        settings,
    )
    representatives = clusters.groupBy("root").agg(F.min("doc").alias("leader"))
    return fingerprints, materialize(join_lookup(clusters, representatives, "root"))


def _compute_fingerprint(settings: SimHashSettings, text: str) -> int:
    words = text.encode().lower().split()
    shifted = [
        islice(words, start, None)
        for start in range(min(settings.shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(settings.seed)
        ),
        np.uint64,
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VALUE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VALUE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _assign_variant_buckets(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return one row per fingerprint and `bucket`, where `bucket` is the lowest `known_bits` bits of a variant."""
    radius = (settings.max_distance + 1) // 2
    flips = F.col("flips")
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("flips"))
    finalized = []
    for known_bits in range(_BITS_PER_SPLIT, FINGERPRINT_BITS + 1, _BITS_PER_SPLIT):
        flip_budgets = range(radius, -1, -1)
        masks = [
            _flip_masks(known_bits - _BITS_PER_SPLIT, known_bits, budget).view(np.int64)
            for budget in flip_budgets
        ]
        next_masks = F.array([F.lit(budget_masks) for budget_masks in masks])[
            F.bit_count(flips)
        ]
        bucket_mask = (1 << known_bits) - 1 if known_bits < FINGERPRINT_BITS else -1
        rows = (
            pending.withColumn("further", F.explode(next_masks))
            .select(
                "fingerprint",
                flips.bitwiseOR(F.col("further")).alias("flips"),
                F.lit(known_bits).alias("known_bits"),
            )
            .withColumn(
                "bucket", F.col("fingerprint").bitwiseXOR(flips).bitwiseAND(bucket_mask)
            )
        )
        variant_counts = F.lit(
            [
                sum(comb(FINGERPRINT_BITS - known_bits, n) for n in range(budget + 1))
                for budget in flip_budgets
            ]
        )
        bucket_sizes = rows.groupBy("bucket").agg(
            F.sum(variant_counts[F.bit_count(flips)]).alias("variants")
        )
        oversized = materialize(
            bucket_sizes.filter(F.col("variants") > settings.bucket_variants).select(
                "bucket"
            )
        )
        if known_bits == FINGERPRINT_BITS or not (n_oversized := oversized.count()):
            finalized.append(rows)
            break
        finalized.append(
            join_lookup(rows, oversized, "bucket", "left_anti", max_rows=n_oversized)
        )
        pending = materialize(
            join_lookup(
                rows, oversized, "bucket", "left_semi", max_rows=n_oversized
            ).select("fingerprint", "flips")
        )
    return reduce(DataFrame.union, finalized).drop("flips")


def _flip_masks(start_bit: int, end_bit: int, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip up to `max_flips` bits in the range [start_bit, end_bit)."""
    bit_sets = [
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(start_bit, end_bit), count)
    ]
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)


def _find_spanning_links(
    bucket: pa.Table, max_distance: int, mask_cache: BoundedCache
) -> pa.Table:
    """Return a spanning forest of the pairs matched in this bucket, with at most one parent link per fingerprint."""
    known_bits = bucket["known_bits"][0].as_py()
    signed = np.sort(bucket["fingerprint"].to_numpy())
    fingerprints = signed.view(np.uint64)
    bucket_mask = np.uint64((1 << known_bits) - 1)
    centers = fingerprints & ~bucket_mask | np.int64(bucket["bucket"][0].as_py()).view(
        np.uint64
    )
    flip_counts = np.bitwise_count(fingerprints ^ centers)

    def expand_variants(radius: int):
        """Yield the bucket's variants within `radius` in batches of (fingerprint indices, one row of variants each)."""
        for n_flips in range(radius + 1):
            indices = np.flatnonzero(flip_counts == n_flips)
            masks = mask_cache[known_bits, FINGERPRINT_BITS, radius - n_flips]
            for batch in np.array_split(
                indices, len(indices) * len(masks) // _VALUE_BATCH_SIZE + 1
            ):
                yield batch, centers[batch, None] ^ masks

    inner = [
        (np.repeat(indices, variants.shape[1]), variants.ravel())
        for indices, variants in expand_variants(max_distance // 2)
    ]
    inner_indices, inner_variants = map(np.concatenate, zip(*inner))
    order = np.argsort(inner_variants)
    inner_indices = inner_indices[order]
    inner_variants = inner_variants[order]
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_prefilter_slots(inner_variants)] = True

    roots = np.arange(len(fingerprints))
    for indices, variants in expand_variants(max_distance - max_distance // 2):
        candidates = np.flatnonzero(prefilter[_prefilter_slots(variants)])
        probe_idx, match_idx = _find_matching_indices(
            variants.ravel()[candidates], inner_variants
        )
        pairs = np.stack(
            [
                inner_indices[match_idx],
                indices[candidates[probe_idx] // variants.shape[1]],
            ]
        )
        diff_bits = fingerprints[pairs[0]] ^ fingerprints[pairs[1]]
        # Pairs collide on several variants, so keep only one: the smaller fingerprint with its lowest differing bits flipped.
        midpoints = fingerprints[pairs[0]] ^ _lowest_bits(diff_bits, max_distance // 2)
        is_canonical = (pairs[0] < pairs[1]) & (inner_variants[match_idx] == midpoints)
        roots = merge_components(
            roots,
            pairs[:, is_canonical & (np.bitwise_count(diff_bits) <= max_distance)],
        )
    children = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table({"child": signed[children], "parent": signed[roots[children]]})


def _prefilter_slots(variants: np.ndarray) -> np.ndarray:
    return (
        variants * _GOLDEN_RATIO >> np.uint64(FINGERPRINT_BITS - _PREFILTER_BITS)
    ).view(np.int64)


def _find_matching_indices(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices i and j where values[i] == sorted_values[j]."""
    starts = np.searchsorted(sorted_values, values)
    counts = np.searchsorted(sorted_values, values, "right") - starts
    value_indices = np.repeat(np.arange(len(values)), counts)
    return (
        value_indices,
        np.arange(len(value_indices))
        + (starts - (np.cumsum(counts) - counts))[value_indices],
    )


def _lowest_bits(values: np.ndarray, count: int) -> np.ndarray:
    remaining = values
    for _ in range(count):
        remaining = remaining & (remaining - np.uint64(1))
    return values ^ remaining
