"""Run a query set against all vectors, block by block.

Vectors are dealt into blocks of bounded size.  A task gets one block of
vectors, builds its index once, and then reads a long run of queries, a batch
at a time.  It returns each query's best candidates of the block; a query's
overall best follow from these.  So no task holds all vectors, and none holds
more than a batch of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# index(vectors) gives search(queries, k, own), which yields for each query the
# positions and scores of its best vectors but the one at position ``own``.
Search = Callable[[np.ndarray, int, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", allow_zero: bool = True) -> DataFrame:
    """(id, v) of the vectors without null or non-finite components, as doubles."""
    v = F.col(vector_col).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if not allow_zero:
        fine &= F.exists(v, lambda x: x != 0)
    return table.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & v.isNotNull() & (F.size(v) > 0) & fine)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, np.ndarray, np.ndarray]]:
    """Sorted rows in stretches of one group and kind: group, whether they are
    queries, ids and vectors."""
    for batch in batches:
        if batch.num_rows:
            b, q, asked, ids = (batch[x].to_numpy() for x in ("b", "q", "asked", "id"))
            values = batch["v"].flatten().to_numpy().reshape(len(ids), -1)
            change = (np.diff(b) != 0) | (np.diff(q) != 0) | (np.diff(asked) != 0)
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(ids)]
            for start, end in zip(cuts, cuts[1:]):
                yield (b[start], q[start]), bool(asked[start]), ids[start:end], values[start:end]


def search_blocks(vectors: DataFrame, is_query: Column, k: int, index: Callable[[np.ndarray], Search], score_type: str, block: int = 16_384, query_block: int = 262_144) -> DataFrame:
    """The ``k`` best vectors of every query: query_id, rank, vec_id, score.

    ``vectors`` has columns id and v, all of one length.  A query's own id is
    no candidate.  Ties go to the smaller id.  Rows with the same id count as
    one, the one whose vector is first in order.
    """
    vectors = vectors.groupBy("id").agg(F.min("v").alias("v"))
    count = vectors.agg(F.count("*").alias("n"), F.sum(is_query.cast("long")).alias("q")).first()
    blocks, query_blocks = -(-count.n // block) or 1, -(-(count.q or 0) // query_block) or 1
    deal = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(n)).cast("int")
    every = lambda n, place: F.transform(F.sequence(F.lit(0), F.lit(n - 1)), place)
    place = lambda b, q, asked: F.struct(b.alias("b"), q.alias("q"), F.lit(asked).alias("asked"))
    stored = every(query_blocks, lambda q: place(deal(blocks, 1), q, 0))
    asked = F.when(is_query, every(blocks, lambda b: place(b, deal(query_blocks, 2), 1)))
    dealt = vectors.withColumn("place", F.explode(F.concat(stored, F.coalesce(asked, F.array())))).select("id", "v", "place.*")
    kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64 if score_type == "double" else np.int64}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, held, find = None, [], [], None
        for now, asking, some, v in runs(batches):
            if now != group:
                group, ids, held, find = now, [], [], None
            if not asking:
                ids.append(some)
                held.append(v)
            elif ids:
                if find is None:
                    known, find = np.concatenate(ids), index(np.concatenate(held))
                    held.clear()
                at = np.minimum(np.searchsorted(known, some), len(known) - 1)
                found = list(find(v, k, np.where(known[at] == some, at, -1)))
                columns = np.repeat(some, [len(x) for x, _ in found]), known[np.concatenate([x for x, _ in found])], np.concatenate([x for _, x in found])
                yield pa.RecordBatch.from_pydict({name: x.astype(kind) for (name, kind), x in zip(kinds.items(), columns)})

    grouped = dealt.repartition("b", "q").sortWithinPartitions("b", "q", "asked", "id")
    best = grouped.mapInArrow(search, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_of(positions: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller position."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = scores >= least
        positions, scores = positions[keep], scores[keep]
    order = np.lexsort((positions, -scores))[:k]
    return positions[order], scores[order]
