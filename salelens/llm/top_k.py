"""Exact top-k search by integer inner product, using the threshold algorithm of Fagin, Lotem and Naor.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task sorts one shard
along every dimension and searches those lists for one query block. A window function then merges the per-shard results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salelens.shipping import ship_library
from salelens.sources.scratch import stage_to_parquet

_QUERIES_PER_BATCH = 128
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_MAX_SCORE = 2**63 - 1


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x), clipped to 64 bits.

    Embeddings that are null, or contain a null or non-finite component, are dropped.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    shard_size: int = 16_384,
    block_size: int = 16_384,
) -> DataFrame:
    """Find the top `k` candidates by inner product for each query. Both inputs need `vec_id` and an integer `vector`.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. The candidate with the query's own id is excluded, and
    all others are returned if there are fewer than `k`. Ties are broken by the smaller vec_id. `shard_size` and
    `block_size` bound per-task memory and do not affect the result.

    Rows with a null id, vector or vector component are dropped. Rows are deduplicated by id, keeping the smallest
    vector. Shorter vectors, including empty ones, are zero-padded. Scores are clipped to 64 bits. Other columns are
    ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(queries.sparkSession)
    queries = stage_to_parquet(_clean_vectors(queries))
    candidates = stage_to_parquet(_clean_vectors(candidates))
    # Split even a small search into a few tasks per core.
    min_partitions = math.ceil(
        2 * math.sqrt(queries.sparkSession.sparkContext.defaultParallelism)
    )
    n_blocks = max(math.ceil(queries.count() / block_size), min_partitions)
    n_shards = max(math.ceil(candidates.count() / shard_size), min_partitions)
    blocks = queries.select(
        "*",
        _hash_partition_id(n_blocks).alias("block"),
        _explode_partition_ids(n_shards).alias("shard"),
    )
    shards = candidates.select(
        "*",
        _explode_partition_ids(n_blocks).alias("block"),
        _hash_partition_id(n_shards).alias("shard"),
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return _MATCH_SCHEMA.empty_table()
        n_dims = pc.max(pc.list_value_length(shard["vector"])).as_py()
        index = SortedLists(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], n_dims)
        )
        batches = (
            block.slice(offset, _QUERIES_PER_BATCH)
            for offset in range(0, block.num_rows, _QUERIES_PER_BATCH)
        )
        return pa.concat_tables(
            index.top_k(b["vec_id"].to_numpy(), _to_matrix(b["vector"], n_dims), k)
            for b in batches
        )

    cogrouped = blocks.groupBy("block", "shard").cogroup(
        shards.groupBy("block", "shard")
    )
    matches = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """An index of a shard's vectors, sorted by each dimension. `n_scored` counts the inner products computed so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self.n_scored = 0

    def top_k(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Find each query's top `k` matches by scanning the lists inward from both ends, scoring each vector once.

        An unseen vector lies between the two scan positions in every list, which bounds its score. A query stops
        once its kth score strictly exceeds that bound, since an unseen vector at the bound could win the tie-break.
        """
        unseen = np.ones(len(self._ids), bool)
        # Track k + 1 results, since one may be the query itself.
        best_scores = best_ids = np.empty((len(queries), 0), np.int64)
        results, prev_depth, depth = [], 0, 1
        while len(queries):
            new_rows = np.unique(
                [self._rows[prev_depth:depth], self._rows[::-1][prev_depth:depth]]
            )
            new_rows = new_rows[unseen[new_rows]]
            unseen[new_rows] = False
            scores = _inner_products(queries, self._vectors[new_rows])
            self.n_scored += scores.size
            ids = np.broadcast_to(self._ids[new_rows], scores.shape)
            best_scores, best_ids = _select_top_k(
                np.hstack([best_scores, scores]), np.hstack([best_ids, ids]), k + 1
            )

            done = np.full(len(queries), not unseen.any())
            if unseen.any() and best_scores.shape[1] > k:
                done = best_scores[:, k] > self._bound(queries, depth)
            results.append(
                _build_matches_table(
                    query_ids[done], best_ids[done], best_scores[done], k
                )
            )
            query_ids, queries, best_scores, best_ids = (
                x[~done] for x in (query_ids, queries, best_scores, best_ids)
            )
            prev_depth, depth = depth, 2 * depth
        return pa.concat_tables(results)

    def _bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of any unseen vector.

        Positive components are multiplied by the largest unscanned value in their list, negative ones by the smallest.
        """
        split_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        value_bounds = np.concatenate([self._values[-1 - depth], self._values[depth]])
        return _inner_products(split_by_sign, value_bounds[None, :])[:, 0]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using doubles if no sum can exceed 53 bits and Python ints otherwise."""
    left_doubles = left.astype(np.float64)
    right_doubles = right.astype(np.float64)
    if (
        np.abs(left_doubles).sum(axis=1).max() * np.abs(right_doubles).max(initial=0)
        < 2**52
    ):
        return (left_doubles @ right_doubles.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -_MAX_SCORE, _MAX_SCORE
    ).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top `k` scores and their ids in rank order. Only scores at or above the kth are sorted."""
    k = min(k, scores.shape[1])
    rows, columns = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    scores = scores[rows, columns]
    ids = ids[rows, columns]
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    top_indices = np.lexsort((ids, -scores, rows))[row_starts[:, None] + np.arange(k)]
    return scores[top_indices], ids[top_indices]


def _build_matches_table(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    not_self = ids != query_ids[:, None]
    in_top_k = not_self & (not_self.cumsum(axis=1) <= k)
    return pa.table(
        [np.repeat(query_ids, in_top_k.sum(axis=1)), ids[in_top_k], scores[in_top_k]],
        _MATCH_SCHEMA,
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to the shard's dimensionality.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    n_dims = max(n_dims, 1)
    padded = pc.list_slice(
        vectors.combine_chunks().cast(pa.list_(pa.int64())),
        0,
        n_dims,
        return_fixed_size_list=True,
    )
    return padded.flatten().fill_null(0).to_numpy().reshape(-1, n_dims)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("vector").alias("vector")
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
