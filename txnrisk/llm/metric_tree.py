"""Exact top-k search by inner product with an M-tree.

Vectors lie in pages of metric nodes.  A node has a pivot and the radius that
covers all below it, and every entry and child keeps its distance to that
pivot.  The search takes nodes from a queue by their least possible distance;
the triangle inequality on the stored distances tells which nodes and entries
cannot reach the k-th best so far, and these are passed over without computing
their distance.

An inner product becomes a distance by one more coordinate that lifts all
vectors to the same norm: the largest product is then the shortest distance.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import read_table
from txnrisk.llm.vector_search import best_of, search_blocks, usable_vectors

PAGE = 256
FANOUT = 16
# Rounding of distances between whole-number vectors stays far below this.
SLACK = 1e-3


class _Node:
    __slots__ = ("pivot", "radius", "apart", "members", "distances", "page", "children", "pivots")


class MetricTree:
    """An M-tree over the rows of an integer-valued matrix, loaded in bulk."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors
        norms = (vectors**2).sum(axis=1)
        self.top = float(norms.max())
        self.lifted = np.column_stack([vectors, np.sqrt(self.top - norms)])
        self.root = self._node(np.arange(len(vectors)), self.lifted.mean(axis=0))

    def _node(self, members: np.ndarray, pivot: np.ndarray) -> _Node:
        node = _Node()
        node.pivot, node.children = pivot, []
        distances = np.linalg.norm(self.lifted[members] - pivot, axis=1)
        order = np.argsort(distances, kind="stable")
        node.members, node.distances = members[order], distances[order]
        node.radius = float(distances.max())
        node.page = None
        if len(members) > PAGE and node.radius > 0:
            # Pivots spread over the node's range of distances; each member
            # joins the nearest one.
            parts = min(FANOUT, -(-2 * len(members) // PAGE))
            picks = np.unique(np.linspace(0, len(members) - 1, parts).astype(int))
            pivots = self.lifted[node.members[picks]]
            squares = (pivots**2).sum(axis=1) - 2 * self.lifted[node.members] @ pivots.T
            nearest = squares.argmin(axis=1)
            groups = [(p, node.members[nearest == i]) for i, p in enumerate(pivots)]
            groups = [(p, g) for p, g in groups if len(g)]
            if len(groups) > 1:
                node.children = [self._node(g, p) for p, g in groups]
                node.pivots = np.stack([p for p, _ in groups])
                for child in node.children:
                    child.apart = float(np.linalg.norm(child.pivot - pivot))
        if not node.children:
            node.page = self.exact[node.members]
        return node

    def search(self, queries: np.ndarray, k: int, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each query's ``k`` best rows but its ``own`` (-1: none), as
        positions and inner products; ties go to the smaller position.

        Queries in one part of the space see much the same nodes first, so
        they share a queue.
        """
        points = np.column_stack([queries, np.zeros(len(queries))])
        found = _Found(queries, own, k, (queries**2).sum(axis=1) + self.top)
        for group in self._neighbourhoods(points):
            self._best_first(points, group, found)
        yield from found.best

    def _neighbourhoods(self, points: np.ndarray) -> list[np.ndarray]:
        """The queries by the child of the root that they are nearest to."""
        everyone = np.arange(len(points))
        if not self.root.children:
            return [everyone]
        nearest = ((self.root.pivots**2).sum(axis=1) - 2 * points @ self.root.pivots.T).argmin(axis=1)
        return [everyone[nearest == i] for i in np.unique(nearest)]

    def _best_first(self, points: np.ndarray, group: np.ndarray, found: "_Found") -> None:
        """Open nodes in order of the least distance that anything in them can
        have, until no node can hold a better row for any query.

        A query's distance to a child's pivot is at least the difference of
        both distances to the parent's pivot, which are known: if that already
        rules the child out, its distance is not computed.
        """
        number = itertools.count()

        def entry(node: _Node, active: np.ndarray, distance: np.ndarray) -> tuple:
            least = np.maximum(0, distance - node.radius)
            return float(least.min()), float(distance.mean()), next(number), node, active, distance

        queue = [entry(self.root, group, np.linalg.norm(points[group] - self.root.pivot, axis=1))]
        while queue:
            *_, node, active, distance = heapq.heappop(queue)
            open_ = distance - node.radius <= found.reach[active]
            active, distance = active[open_], distance[open_]
            if not len(active):
                continue
            if not node.children:
                reach = found.reach[active]
                low = np.searchsorted(node.distances, (distance - reach).min())
                high = np.searchsorted(node.distances, (distance + reach).max(), "right")
                found.add(active, node.members[low:high], node.page[low:high])
                continue
            for child in node.children:
                may = np.abs(distance - child.apart) - child.radius <= found.reach[active]
                if may.any():
                    some = active[may]
                    gap = np.linalg.norm(points[some] - child.pivot, axis=1)
                    near = gap - child.radius <= found.reach[some]
                    if near.any():
                        heapq.heappush(queue, entry(child, some[near], gap[near]))


class _Found:
    """The best rows of every query so far, and its reach: the distance beyond
    which no row can be among them."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, k: int, base: np.ndarray):
        self.queries, self.own, self.k, self.base = queries, own, k, base
        self.best = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        self.least, self.reach = np.full(len(queries), -np.inf), np.full(len(queries), np.inf)

    def add(self, active: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the ``active`` queries with some rows."""
        scores = self.queries[active] @ vectors.T
        scores[rows == self.own[active, None]] = -np.inf
        better = (scores >= self.least[active, None]) & (scores > -np.inf)
        for i in np.flatnonzero(better.any(axis=1)):
            q, fine = active[i], better[i]
            positions, values = self.best[q]
            self.best[q] = best_of(np.concatenate([positions, rows[fine]]), np.concatenate([values, scores[i, fine]]), self.k)
            if len(self.best[q][1]) == self.k:
                self.least[q] = self.best[q][1][-1]
                self.reach[q] = np.sqrt(max(0.0, self.base[q] - 2 * self.least[q])) + SLACK


def nearest_by_tree(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query with whole-number
    vectors (columns id and v): query_id, rank, vec_id, score."""
    return search_blocks(vectors, is_query, k, lambda v: MetricTree(v).search, "long")


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding, on components in 64ths."""
    vectors = usable_vectors(read_table(spark, sf_dir, "embeddings"))
    whole = vectors.select("id", F.transform("v", lambda x: F.floor(x * 64).cast("double")).alias("v"))
    return nearest_by_tree(whole, F.col("id") % 20 == 0, 20)
