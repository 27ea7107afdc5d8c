"""Find near-duplicate embeddings with an exact similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity >= t have squared distance <= 2 - 2t. If the rotated dimensions are split
into blocks, each with a proportional share of that bound, at least one block must be within its share. A range
join on each low-dimensional block therefore finds every matching pair. The union of these candidate pairs is
then verified against the original vectors.

Each block's subspace is partitioned into k-d tree cells. A vector is on the build ("resident") side of its
home cell and probes the cells within range. Skewed cells are split into tiles to bound task size. Tasks return
link counts and a spanning forest instead of the pairs. For random vectors, a fixed fraction of all pairs are
candidates (about 0.7% at t = 0.9), and that fraction drops sharply as t increases.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate.llm.vectors import as_matrix, is_finite
from roadrate.operators.components import connected_components, merge_components
from roadrate.operators.skew import join_lookup
from roadrate.session import create_local_df, materialize, pickle_module_by_value

pickle_module_by_value(__name__)

# Rotated coordinates are quantized to multiples of 1/1024. Distances are then exact even in float32,
# so all tasks agree on which block finds a pair first.
_QUANTIZATION_SCALE = 1024
# The rotation uses fixed-point multiples of 2^-20, so dot products are exact in any summation order.
_FINE_QUANTIZATION_SCALE = 1 << 20
_LEAF_ROWS = 256
_PROBE_BATCH_SIZE = 2048
_MIN_SAMPLE_PER_CELL = 8
_DENSITY_THRESHOLD = 0.02
_LINK_SCHEMA = "id bigint, n_links bigint, head bigint"


@dataclass(frozen=True)
class PigeonholeSettings:
    """Similarity join settings. Only `threshold`, the minimum cosine similarity for a link, affects the result.

    Blocks have up to `block_width` dimensions. Cells target `cell_rows` vectors and are split at the medians
    of a sample of at most `sample_rows`. Each task holds about `tile_rows` build rows and as many probe rows.
    """

    threshold: float = 0.9
    block_width: int = 8
    cell_rows: int = 16_384
    tile_rows: int = 32_768
    sample_rows: int = 32_768
    seed: int = 42

    def __post_init__(self):
        if not -1 <= self.threshold <= 1:
            raise ValueError("The threshold is a cosine, from -1 to 1.")


@dataclass(frozen=True)
class _Block:
    """A slice of the rotated dimensions and the maximum squared distance (`budget`) for a candidate pair."""

    axes: slice
    budget: int


def cluster_embeddings(
    vectors_df: DataFrame,
    settings: PigeonholeSettings = PigeonholeSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return `n_links`, `component_id` and `kept` for each integer id.

    `n_links` counts the other vectors whose cosine similarity, in double precision, meets the threshold.
    `component_id` is the smallest id in the connected component, and `kept` is true for that id.

    Identical vectors always link and are deduplicated before the join. Vectors that are null, empty or zero,
    or contain a null or non-finite element, have no links. Vectors of different dimensions never link.
    Rows with a null id are dropped, and duplicate ids use the greatest valid vector. Extra columns are
    ignored. Empty input returns an empty DataFrame.
    """
    input_df = vectors_df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    is_valid = is_finite("vector") & F.exists("vector", lambda value: value != 0)
    valid_vector = F.max(F.when(is_valid, F.col("vector"))).alias("vector")
    rows_df = materialize(input_df.dropna(subset="id").groupBy("id").agg(valid_vector))
    distinct_df = materialize(
        rows_df.dropna()
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )

    dim_counts = (
        distinct_df.groupBy(F.size("vector")).count().filter("count > 1").collect()
    )
    link_dfs = [
        _find_similarity_links(
            distinct_df.filter(F.size("vector") == dim), dim, count, settings
        )
        for dim, count in dim_counts
    ]
    links_df = materialize(
        reduce(
            DataFrame.union,
            link_dfs,
            create_local_df(vectors_df.sparkSession, [], _LINK_SCHEMA),
        )
    )
    components_df = connected_components(
        links_df.select(F.col("id").alias("child"), F.col("head").alias("parent"))
    )
    clusters_df = (
        distinct_df.join(
            links_df.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(components_df.toDF("id", "head"), "id", "left")
        .select(
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("head", "id").alias("head"),
        )
    )
    clustered_df = join_lookup(rows_df.dropna(), clusters_df, "vector").select(
        "id", "n_links", "head"
    )
    invalid_df = rows_df.filter(F.col("vector").isNull()).select("id", F.lit(0), "id")
    return clustered_df.union(invalid_df).select(
        F.col("id").alias(id_column),
        "n_links",
        F.col("head").alias("component_id"),
        (F.col("id") == F.col("head")).alias("kept"),
    )


def _find_similarity_links(
    vectors_df: DataFrame, dim: int, n_vectors: int, settings: PigeonholeSettings
) -> DataFrame:
    """Self-join distinct vectors of equal dimension, returning each linked id's link count and root per tile."""
    blocks = _build_blocks(dim, settings)
    rotation = _random_rotation_matrix(dim, settings.seed)
    rotated_df = materialize(_with_coordinates(vectors_df, rotation))
    sample_df = rotated_df.filter(
        F.pmod(F.xxhash64("id"), F.lit(n_vectors)) < settings.sample_rows
    ).limit(settings.sample_rows)
    sample = _bytes_to_matrix(
        sample_df.select("coordinates").toArrow()["coordinates"], np.int16, dim
    )
    depth = ceil(
        log2(
            max(
                1,
                min(n_vectors / settings.cell_rows, len(sample) / _MIN_SAMPLE_PER_CELL),
            )
        )
    )
    kd_trees = [_build_kd_tree(sample[:, block.axes], depth) for block in blocks]

    def assign_batch_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = _bytes_to_matrix(batch["coordinates"], np.int16, dim)
            payload = batch.drop_columns("coordinates")
            for block_idx, block in enumerate(blocks):
                for cell, rows, is_local in _iter_cell_probes(
                    coordinates[:, block.axes], kd_trees[block_idx], block.budget
                ):
                    cell_columns = {
                        "block": np.full(len(rows), block_idx),
                        "cell": np.full(len(rows), cell),
                        "is_local": is_local,
                    }
                    yield pa.record_batch(
                        {
                            **dict(
                                zip(payload.schema.names, payload.take(rows).columns)
                            ),
                            **cell_columns,
                        }
                    )

    def join_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _join_tile(
            tile, rotation, blocks[: key[0].as_py() + 1], settings.threshold
        )

    def assign_cells(df: DataFrame) -> DataFrame:
        """Assign rows to cells and drop the coordinates, which are cheaper to recompute than to shuffle."""
        payload_ddl = df.drop("coordinates").schema.toDDL()
        return df.mapInArrow(
            assign_batch_cells,
            f"{payload_ddl}, block bigint, cell bigint, is_local boolean",
        )

    partition_counts_df = (
        assign_cells(rotated_df.select("id", "coordinates"))
        .groupBy("block", "cell")
        .agg(
            F.ceil(F.count_if("is_local") / settings.tile_rows).alias("resident_parts"),
            F.ceil(F.count("*") / settings.tile_rows).alias("probe_parts"),
        )
    )
    nonempty_cells_df = materialize(partition_counts_df.filter("resident_parts > 0"))
    probes_df = join_lookup(
        assign_cells(rotated_df),
        nonempty_cells_df,
        ["block", "cell"],
        "inner",
        max_rows=len(blocks) << depth,
    )
    return (
        _assign_tiles(probes_df)
        .groupBy("block", "cell", "resident_part", "probe_part")
        .applyInArrow(join_tile, _LINK_SCHEMA)
    )


def _build_blocks(dim: int, settings: PigeonholeSettings) -> list[_Block]:
    """Split dimensions into near-equal blocks, padding each bound for the worst-case error of both quantizations."""
    rounding_margin = (
        1.001 + 5 * sqrt(dim) * _QUANTIZATION_SCALE / _FINE_QUANTIZATION_SCALE
    )
    axis_radius = (
        _QUANTIZATION_SCALE * sqrt((2 - 2 * settings.threshold) / dim) + rounding_margin
    )
    axis_groups = np.array_split(np.arange(dim), ceil(dim / settings.block_width))
    return [
        _Block(slice(axes[0], axes[-1] + 1), ceil(len(axes) * axis_radius**2))
        for axes in axis_groups
    ]


def _random_rotation_matrix(dim: int, seed: int) -> np.ndarray:
    return np.rint(
        _FINE_QUANTIZATION_SCALE
        * np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim))).Q
    )


def _rotate_and_quantize(values: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Rotate, normalize and quantize each row. Sums are exact, so the result is deterministic across tasks."""
    fixed_point = np.rint(_FINE_QUANTIZATION_SCALE * _scale_rows(values)[0])
    norms = np.sqrt(_squared_norms(fixed_point.astype(np.int64)))
    return np.rint(
        fixed_point
        @ rotation
        / norms[:, None]
        * (_QUANTIZATION_SCALE / _FINE_QUANTIZATION_SCALE)
    ).astype(np.int16)


def _with_coordinates(vectors_df: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Replace `vector` with binary columns for its original `values` and its rotated, quantized `coordinates`."""

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch["vector"], len(rotation))
            values = values if values.dtype == np.float32 else values.astype(float)
            coordinates = _rotate_and_quantize(values, rotation)
            binary_columns = [
                pa.array([row.tobytes() for row in matrix], pa.binary())
                for matrix in (values, coordinates)
            ]
            yield pa.record_batch(
                [batch["id"], batch["copies"], *binary_columns],
                ["id", "copies", "values", "coordinates"],
            )

    return vectors_df.mapInArrow(
        rotate, "id bigint, copies bigint, values binary, coordinates binary"
    )


def _build_kd_tree(sample: np.ndarray, depth: int) -> dict[int, tuple[int, float]]:
    """Build a k-d tree as a map of node to (axis, split value). The root is 1; node n has children 2n and 2n + 1."""
    splits, stack = {}, [(1, sample)]
    while stack:
        node, points = stack.pop()
        if node < 1 << depth and len(points) > 1:
            axis = int(points.var(axis=0).argmax())
            splits[node] = axis, float(np.median(points[:, axis]))
            above_split = points[:, axis] > splits[node][1]
            stack += [
                (2 * node, points[~above_split]),
                (2 * node + 1, points[above_split]),
            ]
    return splits


def _iter_cell_probes(
    points: np.ndarray, splits: dict, max_sq_dist: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each cell, the indices of the rows that probe it, and a mask of the rows located in it.

    A point probes only its home cell and later cells within range, so each pair is compared in at most one cell.
    """
    stack = [
        (1, np.arange(len(points)), np.zeros(points.shape), np.ones(len(points), bool))
    ]
    while stack:
        node, rows, sq_offsets, is_local = stack.pop()
        if node not in splits:
            yield node, rows, is_local
            continue
        axis, split_value = splits[node]
        offset = points[rows, axis] - split_value
        for is_upper in (False, True):
            inside = (offset > 0) == is_upper
            child_sq_offsets = sq_offsets.copy()
            child_sq_offsets[~inside, axis] = offset[~inside] ** 2
            probe_mask = (child_sq_offsets.sum(axis=1) <= max_sq_dist) & (
                inside | is_upper | ~is_local
            )
            if probe_mask.any():
                stack.append(
                    (
                        2 * node + is_upper,
                        rows[probe_mask],
                        child_sq_offsets[probe_mask],
                        (is_local & inside)[probe_mask],
                    )
                )


def _assign_tiles(probes_df: DataFrame) -> DataFrame:
    """Split each cell into a grid of tiles by salting each join side and replicating it across the other's salts."""

    def salt(side: str):
        return F.pmod(F.xxhash64("id", F.lit(side)), F.col(f"{side}_parts"))

    def all_salts(side: str):
        return F.sequence(F.lit(0), F.col(f"{side}_parts") - 1)

    is_build_row = F.col("is_local") & (F.col("resident_part") == salt("resident"))
    return (
        probes_df.withColumn("resident_part", F.explode(all_salts("resident")))
        .withColumn(
            "probe_part",
            F.explode(
                F.when(is_build_row, all_salts("probe")).otherwise(
                    F.array(salt("probe"))
                )
            ),
        )
        .withColumns(
            {"resides": is_build_row, "probes": F.col("probe_part") == salt("probe")}
        )
        .drop("resident_parts", "probe_parts")
    )


def _join_tile(
    tile: pa.Table, rotation: np.ndarray, blocks: list[_Block], threshold: float
) -> pa.Table:
    """Range-join a tile on the last block and verify the candidates, excluding pairs found by an earlier block."""
    tile, dim = tile.sort_by("id"), len(rotation)
    ids, copies, is_local = (
        tile[name].to_numpy() for name in ("id", "copies", "is_local")
    )
    raw_values = _bytes_to_matrix(
        tile["values"], f"f{len(tile['values'][0].as_py()) // dim}", dim
    )
    coordinates = _rotate_and_quantize(raw_values, rotation).astype(np.float32)
    values, norms = _scale_rows(raw_values)
    join_sides = [
        np.flatnonzero(tile[side].to_numpy()) for side in ("resides", "probes")
    ]

    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for build_idx, probe_idx, pairs in _range_join(
        coordinates[:, blocks[-1].axes], *join_sides, blocks[-1].budget
    ):
        # Drop self-pairs and mirrored duplicates, since vectors in the same cell probe each other.
        pairs = pairs[
            :,
            ~is_local[probe_idx[pairs[1]]]
            | (probe_idx[pairs[1]] < build_idx[pairs[0]]),
        ]
        norm_products = norms[build_idx[pairs[0]]] * norms[probe_idx[pairs[1]]]
        pairs = pairs[
            :,
            _pair_dot_products(values, build_idx, probe_idx, pairs) / norm_products
            >= threshold,
        ]
        for prev_block in blocks[:-1]:
            if pairs.size:
                diffs = (
                    coordinates[build_idx[pairs[0]], prev_block.axes]
                    - coordinates[probe_idx[pairs[1]], prev_block.axes]
                )
                pairs = pairs[:, _squared_norms(diffs) > prev_block.budget]
        edges = np.stack([build_idx[pairs[0]], probe_idx[pairs[1]]])
        np.add.at(n_links, edges.ravel(), copies[edges[::-1].ravel()])
        roots = merge_components(roots, edges)
    linked_idx = np.flatnonzero(n_links)
    return pa.table(
        {
            "id": ids[linked_idx],
            "n_links": n_links[linked_idx],
            "head": ids[roots[linked_idx]],
        }
    )


def _range_join(
    points: np.ndarray, build_idx: np.ndarray, probe_idx: np.ndarray, max_sq_dist: int
) -> Iterator[tuple]:
    """Yield batches of build indices, probe indices, and the pairs of positions in them within `max_sq_dist`.

    The build side is bisected into small leaves, pruning probes that are out of range of each bounding box.
    """
    points = np.ascontiguousarray(points)
    sq_norms = _squared_norms(points)[:, None]
    ones = np.ones((len(points), 1), np.float32)
    build_matrix = np.hstack([-2 * points, sq_norms, ones])
    probe_matrix = np.hstack([points, ones, sq_norms])
    stack = [(build_idx, probe_idx)] if len(build_idx) else []
    while stack:
        build_idx, probe_idx = stack.pop()
        build_points = points[build_idx]
        probe_points = points[probe_idx]
        low = build_points.min(axis=0)
        high = build_points.max(axis=0)
        probe_idx = probe_idx[
            _squared_norms(probe_points - np.clip(probe_points, low, high))
            <= max_sq_dist
        ]
        if len(build_idx) > _LEAF_ROWS:
            sorted_idx = build_idx[
                np.argsort(build_points[:, build_points.var(axis=0).argmax()])
            ]
            stack += [(half, probe_idx) for half in np.array_split(sorted_idx, 2)]
            continue
        for start in range(0, len(probe_idx), _PROBE_BATCH_SIZE):
            probe_batch = probe_idx[start : start + _PROBE_BATCH_SIZE]
            matches = np.flatnonzero(
                build_matrix[build_idx] @ probe_matrix[probe_batch].T <= max_sq_dist
            )
            yield build_idx, probe_batch, np.stack(np.divmod(matches, len(probe_batch)))


def _pair_dot_products(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute each pair's dot product. For dense candidates, one matrix multiply is faster than gathering pairs."""
    if pairs.shape[1] > _DENSITY_THRESHOLD * len(left) * len(right):
        return (values[left] @ values[right].T)[pairs[0], pairs[1]]
    return np.einsum("ij,ij->i", values[left[pairs[0]]], values[right[pairs[1]]])


def _scale_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 rows, each scaled by a power of two to avoid overflow when squared, and their norms."""
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    scaled = np.ldexp(values.astype(float), -exponents)
    return scaled, np.sqrt(_squared_norms(scaled))


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _bytes_to_matrix(rows: pa.Array | pa.ChunkedArray, dtype, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype).reshape(
        -1, dim
    )
