"""Approximate nearest neighbours by counting hash collisions.

Every vector is projected on a number of random lines, and each line keeps its
projections sorted.  A query looks at a window around its own projection on
every line.  A vector that lies in enough of the windows is verified with its
true score.  If too few are found, all windows are widened together, which
needs no new hash tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import read_table
from txnrisk.llm.vector_search import best_of, search_blocks, usable_vectors

LINES = 64
# A vector is verified once it lies in this share of the windows.
THRESHOLD = 0.7
# First half-width of the windows, in standard deviations of the projections,
# and the factor by which they grow.
WIDTH, GROWTH = 1.0, 1.2
# Windows stop growing when this share of the block and SPARE vectors for each
# neighbour asked for have been verified: it sets the recall.
VERIFIED, SPARE = 0.15, 10


class CollisionIndex:
    """Sorted projections of the rows of a matrix, lifted to equal norms so
    that the largest inner product is the shortest distance."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.exact = vectors
        norms = (vectors**2).sum(axis=1)
        lifted = np.column_stack([vectors, np.sqrt(norms.max() - norms)])
        self.lines = np.random.default_rng(seed).standard_normal((lifted.shape[1], LINES))
        projected = (lifted @ self.lines).T
        order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, order, axis=1)
        # Where each row stands on each line: it lies in a window if its place
        # is between the window's ends.
        self.places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self.places, order, np.arange(len(vectors), dtype=self.places.dtype)[None], axis=1)
        self.spread = projected.std(axis=1) + 1e-12

    def search(self, queries: np.ndarray, k: int, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and inner products of each query's ``k`` best verified
        rows but its ``own`` (-1: none); all other rows, if they are no more
        than ``k``."""
        n, kind = len(self.exact), self.places.dtype
        at = queries @ self.lines[:-1]
        wanted = min(n, SPARE * k + 1 + int(VERIFIED * n))
        best: list = [None] * len(queries)
        waiting, width = np.arange(len(queries)), WIDTH
        while len(waiting):
            reach, still = width * self.spread, []
            low = np.column_stack([np.searchsorted(x, a) for x, a in zip(self.sorted, (at[waiting] - reach).T)])
            high = np.column_stack([np.searchsorted(x, a, "right") for x, a in zip(self.sorted, (at[waiting] + reach).T)])
            for q, start, size in zip(waiting, low.astype(kind)[:, :, None], (high - low).astype(kind)[:, :, None]):
                # Places before the window wrap around to large numbers.
                hits = np.add.reduce((self.places - start < size).view(np.uint8), axis=0, dtype=np.uint8)
                found = np.flatnonzero(hits >= THRESHOLD * LINES)
                if len(found) < wanted:
                    still.append(q)
                    continue
                found = found[found != own[q]]
                best[q] = best_of(found, self.exact[found] @ queries[q], k)
            waiting, width = np.array(still, np.int64), width * GROWTH
        yield from best


def nearest_by_collisions(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """About the ``k`` largest inner products of every query (columns id and
    v): query_id, rank, vec_id, score.  Every vector is indexed."""
    return search_blocks(vectors, is_query, k, lambda v: CollisionIndex(v).search, "double")


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest found for every 20th embedding."""
    vectors = usable_vectors(read_table(spark, sf_dir, "embeddings"), allow_zero=False)
    return nearest_by_collisions(vectors, F.col("id") % 20 == 0, 20)
