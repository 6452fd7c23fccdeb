"""Find 64-bit fingerprints within a small Hamming distance of each other using pivot-based filtering.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their
distance. Pairs whose bound exceeds the threshold for any pivot are pruned, and the remaining candidates are verified
by exact Hamming distance.

To distribute the search across tasks, fingerprints are first bucketed by several different bit masks. By the
pigeonhole principle, every near-duplicate pair shares at least one bucket.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salelens.llm.components import EDGE_SCHEMA, UnionFind
from salelens.llm.salting import salted_join
from salelens.operators.frames import collect_aggregates, union_all
from salelens.shipping import ship_library
from salelens.sources.scratch import stage_to_parquet

N_PIVOTS = 32
MAX_BUCKET_SIZE = 1_024

_MEMBERS_PER_TABLE = 200_000
_BUCKET_KEY = ("mask", "masked")


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`node`, `target`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be materialized, with one `node` per distinct `fingerprint`. Each task emits only a spanning
    forest of its pairs, so a dense cluster produces a few edges per member rather than one for every pair.
    """
    ship_library(fingerprints.sparkSession)
    masks = _initial_masks(max_distance)
    members = _assign_buckets(
        fingerprints, F.array(*(F.lit(mask).cast("long") for mask in masks))
    )
    n_members = fingerprints.count() * len(masks)
    small_buckets = []
    while True:
        oversized_buckets = stage_to_parquet(
            _find_oversized_buckets(members, max_distance)
        )
        (n_rows_to_rebucket,) = collect_aggregates(oversized_buckets, "sum(n_rows)")
        if not n_rows_to_rebucket:
            break
        members = stage_to_parquet(
            salted_join(
                members, oversized_buckets, _BUCKET_KEY, "left", n_rows_to_rebucket
            )
        )
        small_buckets.append(
            members.filter(F.col("finer_masks").isNull()).drop("finer_masks")
        )
        members = _assign_buckets(members, F.col("finer_masks")).distinct()
        n_members += n_rows_to_rebucket * max_distance

    def search_buckets(table: pa.Table) -> pa.Table:
        columns = (table[name].to_numpy() for name in ("node", "fingerprint", "mask"))
        return pa.table(_search_buckets(*columns, max_distance).links())

    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_members / _MEMBERS_PER_TABLE), 4 * parallelism)
    sharded_members = union_all([*small_buckets, members]).withColumn(
        "table", F.pmod(F.xxhash64(*_BUCKET_KEY), F.lit(n_shards))
    )
    return (
        sharded_members.drop("masked")
        .groupBy("table")
        .applyInArrow(search_buckets, EDGE_SCHEMA)
    )


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return a Hamming distance matrix with one row per fingerprint and one column per fixed random pivot."""
    pivots = np.random.default_rng(0).integers(2**64, size=N_PIVOTS, dtype=np.uint64)
    return np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], axis=1
    ).astype(np.int8)


def _search_buckets(
    nodes: np.ndarray, fingerprints: np.ndarray, masks: np.ndarray, max_distance: int
) -> UnionFind:
    """Sort each bucket by distance to the first pivot and compare members whose distances differ by at most `max_distance`."""
    fingerprints = fingerprints.view(np.uint64)
    masks = masks.view(np.uint64)
    distances = pivot_distances(fingerprints)
    masked = fingerprints & masks
    order = np.lexsort((distances[:, 0], masked, masks))
    union_find = UnionFind(nodes)
    positions = np.arange(len(order) - 1)
    offset = 1
    while len(positions):
        left = order[positions]
        right = order[positions + offset]
        same_bucket = (masks[left] == masks[right]) & (masked[left] == masked[right])
        in_range = same_bucket & (
            distances[right, 0] - distances[left, 0] <= max_distance
        )
        left, right = left[in_range], right[in_range]
        is_candidate = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        union_find.join(left[is_match], right[is_match])
        offset += 1
        positions = positions[in_range & (positions + offset < len(order))]
    return union_find


def _initial_masks(max_distance: int) -> list[int]:
    """Return one mask per pair of bit blocks. With `max_distance` + 2 blocks, near duplicates match on at least two."""
    n_blocks = max_distance + 2
    blocks = np.array(
        [
            sum(1 << bit for bit in range(block, 64, n_blocks))
            for block in range(n_blocks)
        ],
        np.uint64,
    )
    return [
        left | right for left, right in combinations(blocks.view(np.int64).tolist(), 2)
    ]


def _find_oversized_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Return the oversized buckets, each with the `finer_masks` used to rebucket its members.

    The bits that vary within a bucket are split into `max_distance` + 1 parts, so near duplicates match on at least one.
    Each round leaves fewer varying bits, which guarantees termination: a bucket with v of them has at most 2^v members.
    """
    n_parts = max_distance + 1
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    part_bits = f"filter({varying_bits}, (bit, place) -> place % {n_parts} = part)"
    finer_mask = (
        f"aggregate({part_bits}, ~varying, (finer, bit) -> finer | shiftleft(1L, bit))"
    )
    return (
        members.groupBy(*_BUCKET_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        )
        .filter(F.col("n_rows") > max(MAX_BUCKET_SIZE, 2**max_distance))
        .selectExpr(
            *_BUCKET_KEY,
            "n_rows",
            f"transform(sequence(0, {max_distance}), part -> {finer_mask}) AS finer_masks",
        )
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    members = fingerprints.select("node", "fingerprint", F.explode(masks).alias("mask"))
    return members.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))
