"""Distributed connected components using alternating star operations (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.llm.salting import salted_join
from salelens.operators.frames import collect_aggregates
from salelens.shipping import ship_library
from salelens.sources.scratch import stage_to_parquet

EDGE_SCHEMA = "node long, target long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between `node` and `target`, map each node to the smallest node in its connected component.

    The smallest node itself has no output row. The edge count never grows, and each iteration is staged to Parquet.
    """
    ship_library(edges.sparkSession)
    edges = edges.select(
        F.greatest("node", "target").alias("node"),
        F.least("node", "target").alias("target"),
    )
    while True:
        edges = stage_to_parquet(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_small_stars, EDGE_SCHEMA)
        )
        endpoints = edges.select(F.col("target"), F.lit(None).alias("parent")).union(
            edges
        )
        vertices = stage_to_parquet(
            endpoints.groupBy("target").agg(
                F.count_if(F.col("parent").isNull()).alias("n_rows"),
                F.count("parent").alias("n_parents"),
                F.min("parent").alias("parent"),
            )
        )
        n_edges, not_converged = collect_aggregates(
            vertices,
            "sum(n_rows)",
            "any(n_parents > 1 OR n_parents = 1 AND n_rows > 0)",
        )
        if not not_converged:
            return edges
        targets = vertices.filter("n_rows > 0").drop("n_parents")
        edges_with_parent = salted_join(edges, targets, ["target"], total_rows=n_edges)
        edges = edges_with_parent.select(
            "node", F.coalesce("parent", "target").alias("target")
        ).distinct()


class UnionFind:
    """Vectorized union-find over the nodes in one task. The input node array may contain duplicates."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._index = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of nodes, given as indices into the input node array."""
        left = self._index[left]
        right = self._index[right]
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its set, sorted by node."""
        targets = self._nodes[self._roots]
        return pa.record_batch({"node": self._nodes, "target": targets}).filter(
            self._nodes != targets
        )


def _small_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each batch of edges, sorted by node, into star graphs.

    The last node may have more edges in the next batch, so its edge is carried over.
    """
    carryover = []
    for batch in batches:
        nodes, targets = (
            np.concatenate([chunk[column] for chunk in [*carryover, batch]])
            for column in ("node", "target")
        )
        union_find = UnionFind(np.concatenate([nodes, targets]))
        indices = np.arange(len(nodes))
        union_find.join(indices, indices + len(nodes))
        star_edges = union_find.links()
        yield star_edges[:-1]
        carryover = [star_edges[-1:]]
    yield from carryover
