"""Connected components over an edge list with node IDs of any sortable type."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrate.operators.skew import join_lookup
from roadrate.session import materialize, release_materialized, pickle_module_by_value

pickle_module_by_value(__name__)

_BATCHES_PER_SHORTCUT = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from edges that point from a `child` ID to a smaller `parent` ID.

    The result maps every non-root node to its component's root, the smallest ID. Each iteration
    applies the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the iteration count is logarithmic in the longest path length,
    and the edges of a high-degree node are never all shuffled to a single task.
    """
    child, parent = F.col("child"), F.col("parent")
    edges = materialize(
        _shortcut(edges.select(child, parent).filter(child != parent).distinct())
    )
    while not _has_converged(edges):
        # Large-star: connect each node's larger neighbours to the minimum ID in its neighbourhood.
        min_parents = _min_parent_per_child(edges).withColumnRenamed("child", "parent")
        large_star_edges = materialize(
            join_lookup(edges, min_parents, "parent").select(
                child, F.coalesce("smallest", parent).alias("parent")
            )
        )
        release_materialized(edges)
        # Small-star: connect each node and its smaller neighbours to the minimum ID among them.
        small_star_edges = join_lookup(
            large_star_edges, _min_parent_per_child(large_star_edges), "child"
        ).select(
            F.when(parent == F.col("smallest"), child).otherwise(parent).alias("child"),
            F.col("smallest").alias("parent"),
        )
        edges = materialize(_shortcut(small_star_edges.distinct()))
        release_materialized(large_star_edges)
    return edges


def merge_components(head: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components in memory using union-find. `head` maps each node index to the smallest in its component.

    `edges` has shape (2, n_edges). Initialize `head` with `np.arange(n)`. It may be mutated in place,
    so use only the returned array afterwards.
    """
    while ((roots := head[edges])[0] != roots[1]).any():
        np.minimum.at(head, roots.max(axis=0), roots.min(axis=0))
        while ((grandparents := head[head]) != head).any():
            head = grandparents
    return head


def _min_parent_per_child(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child appears in exactly one edge, meaning it has one parent and no children."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "id")
    node_stats = endpoints.groupBy("id").agg(
        F.count("*").alias("n_links"),
        F.bool_or(F.col("role") == "child").alias("is_child"),
    )
    return node_stats.filter(F.col("is_child") & (F.col("n_links") > 1)).isEmpty()


def _shortcut(edges: DataFrame) -> DataFrame:
    """Compress paths within bounded chunks of each partition, connecting each node to its smallest reachable ID.

    This preserves connectivity, never increases the edge count, and reduces the number of iterations.
    """
    return edges.mapInArrow(_shortcut_batches, edges.schema.toNullable())


def _shortcut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_SHORTCUT)):
        edges = pa.concat_batches(chunk)
        ids = pa.concat_arrays(edges.columns).unique().sort()
        endpoint_indices = np.stack(
            [pc.index_in(column, ids).to_numpy() for column in edges.columns]
        )
        roots = merge_components(np.arange(len(ids)), endpoint_indices)
        children = np.flatnonzero(roots != np.arange(len(ids)))
        yield pa.record_batch(
            {"child": ids.take(children), "parent": ids.take(roots[children])}
        )
