"""Exact top-k search by integer inner product, using block-max pruning.

Follows Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024),
treating vector dimensions as terms. Pruning is most effective on sparse vectors, and when adjacent ids
have similar vectors; otherwise the upper bounds are loose and nearly every block is scored.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrate.llm.vectors import as_matrix, is_finite
from roadrate.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

_NO_SCORE = -np.iinfo(np.int64).max
_BOUND_BATCH_SIZE = 1 << 21
_CANDIDATE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SearchSettings:
    """Each task runs about `batch_rows` queries against about `segment_rows` documents, in blocks of `block_rows`."""

    block_rows: int = 32
    segment_rows: int = 16_384
    batch_rows: int = 2_048


def top_k(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    skip_own_id: bool = False,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "impacts",
) -> DataFrame:
    """Return the top `k` documents per query as `query_id`, one-based `rank`, document id and `score`.

    Both inputs must have integer ids and vectors. Each (query batch, document segment) pair is searched
    in a task of bounded size, and only each segment's top `k` are merged; nothing is broadcast.

    Ties go to the smaller id. Rows with a null id, vector or vector element are dropped. Shorter vectors
    are zero-padded. Duplicate ids keep the lexicographically largest vector. Extra columns are ignored,
    an empty input gives no rows, and an error is raised if scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, docs = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, docs)
    )
    n_batches = max(1, ceil(queries.count() / settings.batch_rows))
    n_segments = max(1, ceil(docs.count() / settings.segment_rows))

    def hash_bucket(n_buckets: int, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search_segment(batch: pa.Table, segment: pa.Table) -> pa.Table:
        return _search_segment(
            batch, segment.sort_by("id"), k, skip_own_id, settings.block_rows
        )

    block_id = F.floor(F.col("id") / settings.block_rows)
    batches = queries.select(
        "*",
        hash_bucket(n_batches, F.col("id")).alias("batch"),
        explode_buckets(n_segments).alias("segment"),
    )
    segments = docs.select(
        "*",
        explode_buckets(n_batches).alias("batch"),
        hash_bucket(n_segments, block_id).alias("segment"),
    )
    candidates = (
        batches.groupBy("batch", "segment")
        .cogroup(segments.groupBy("batch", "segment"))
        .applyInArrow(search_segment, "query_id bigint, id bigint, score bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    ).filter(F.col("rank") <= k)


class BlockIndex:
    """Block-max index over consecutive rows, storing each block's forward index and per-term max and min impacts."""

    def __init__(self, impacts: np.ndarray, block_rows: int):
        self.first_rows = np.arange(0, len(impacts), block_rows)
        self.blocks_scored = 0
        self.forward = np.split(impacts, self.first_rows[1:])
        self.maxima, self.minima = (
            ufunc.reduceat(impacts, self.first_rows)
            for ufunc in (np.maximum, np.minimum)
        )

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows and scores per query, skipping its excluded row and padding with row -1.

        Each query visits blocks by descending upper bound, in batches that double in size, until the bounds
        fall below its k-th score. Within a batch, a block is read once for all the queries that need it.
        """
        # For a negative weight, the minimum impact gives the upper bound.
        bounds = (
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )
        top_hits = _Leaders(len(queries), k)
        query_indices = np.arange(len(queries))[:, None]
        batch_starts = 1 << np.arange((len(self.forward) - 1).bit_length())
        for blocks in np.split(
            np.argsort(-bounds, axis=1, kind="stable"), batch_starts, axis=1
        ):
            should_score = np.zeros((len(self.forward), len(queries)), bool)
            should_score[blocks, query_indices] = bounds[
                query_indices, blocks
            ] >= top_hits.needed(query_indices, self.first_rows[blocks])
            if not should_score.any():
                break
            for block in np.flatnonzero(should_score.any(axis=1)):
                self._score_block(
                    block,
                    np.flatnonzero(should_score[block]),
                    queries,
                    excluded_rows,
                    top_hits,
                )
            top_hits.settle()
        return top_hits.rows, top_hits.scores

    def _score_block(
        self,
        block: int,
        query_indices: np.ndarray,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        top_hits: "_Leaders",
    ) -> None:
        self.blocks_scored += len(query_indices)
        scores = self.forward[block] @ queries[query_indices].T
        thresholds = top_hits.needed(query_indices, self.first_rows[block]).astype(
            scores.dtype
        )
        offsets, columns = np.divmod(
            np.flatnonzero(scores >= thresholds), len(query_indices)
        )
        candidates = np.stack(
            [
                query_indices[columns],
                self.first_rows[block] + offsets,
                scores[offsets, columns].astype(np.int64),
            ]
        )
        top_hits.offer(candidates[:, candidates[1] != excluded_rows[candidates[0]]])


class _Leaders:
    """Tracks each query's current top `k` rows and scores in rank order, with a bounded buffer of pending candidates."""

    def __init__(self, n_queries: int, k: int):
        self.rows = np.full((n_queries, k), -1)
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.backlog, self.n_waiting = [], 0

    def needed(self, query_indices: np.ndarray, first_row: np.ndarray) -> np.ndarray:
        """Return the minimum score to enter the top `k` from `first_row` on. Rows after the k-th hit's row lose ties."""
        return self.scores[query_indices, -1] + (
            first_row > self.rows[query_indices, -1]
        )

    def offer(self, candidates: np.ndarray) -> None:
        """Buffer candidates, given as columns of (query index, row, score), and merge them once the buffer is full."""
        self.backlog.append(candidates)
        self.n_waiting += candidates.shape[1]
        if self.n_waiting > _CANDIDATE_BATCH_SIZE:
            self.settle()

    def settle(self) -> None:
        n_queries, k = self.rows.shape
        current_hits = np.stack(
            [np.repeat(np.arange(n_queries), k), self.rows.ravel(), self.scores.ravel()]
        )
        query_indices, rows, scores = np.hstack([current_hits, *self.backlog])
        order = np.lexsort((rows, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], np.arange(n_queries))[:, None]
            + np.arange(k)
        ]
        self.rows, self.scores, self.backlog, self.n_waiting = (
            rows[top_indices],
            scores[top_indices],
            [],
            0,
        )


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    rows = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<bigint>").alias("v"),
    )
    valid_rows = rows.filter(F.col("id").isNotNull() & is_finite("v"))
    return materialize(valid_rows.groupBy("id").agg(F.max("v").alias("impacts")))


def _search_segment(
    batch: pa.Table, segment: pa.Table, k: int, skip_own_id: bool, block_rows: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(batch) and len(segment):
        n_dims = max(
            1,
            *[
                pc.max(pc.list_value_length(table["impacts"])).as_py()
                for table in (batch, segment)
            ],
        )
        queries = as_matrix(batch["impacts"], n_dims)
        impacts = as_matrix(segment["impacts"], n_dims)
        query_ids = batch["id"].to_numpy()
        doc_ids = segment["id"].to_numpy()
        excluded_rows = np.where(
            np.isin(query_ids, doc_ids) & skip_own_id,
            np.searchsorted(doc_ids, query_ids),
            -1,
        )
        exact_dtype = _select_exact_dtype(queries, impacts)
        index = BlockIndex(impacts.astype(exact_dtype), block_rows)
        chunk_size = max(1, _BOUND_BATCH_SIZE // len(index.forward))
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            rows, scores = index.search(
                queries[chunk].astype(exact_dtype), k, excluded_rows[chunk]
            )
            query_indices, ranks = np.nonzero(rows >= 0)
            results.append(
                np.stack(
                    [
                        query_ids[chunk][query_indices],
                        doc_ids[rows[query_indices, ranks]],
                        scores[query_indices, ranks],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])


def _select_exact_dtype(queries: np.ndarray, impacts: np.ndarray) -> type:
    """Return the fastest dtype that represents every score and bound exactly."""
    score_bound = np.abs(queries.astype(float)).max(axis=0) @ np.abs(
        impacts.astype(float)
    ).max(axis=0)
    for dtype, exact_bits in ((np.float32, 24), (np.float64, 52), (np.int64, 62)):
        if score_bound < 2**exact_bits:
            return dtype
    raise OverflowError(
        "Inner products of these vectors may not fit in 64 bits; quantize them more coarsely."
    )
