"""Nearest neighbours by Euclidean distance, searched in vantage-point trees.

Vectors are dealt into shards and each shard gets one tree. A node of the tree has a
vantage point and the median distance of its vectors to it: nearer ones go left, the
others right. A search enters a half only if, by the triangle inequality, it can hold a
vector nearer than the ones found. High-dimensional distances are so alike that this
seldom rules anything out, so the gap that a half must bridge is multiplied by a factor:
above one more halves are skipped and a few neighbours missed, at one none is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
RELAXATION = 1.3
#: Vectors in one tree.
SHARD_VECTORS = 20_000
#: Vectors compared directly at the end of a branch.
LEAF_VECTORS = 256
SEED = 5


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from the differences of the components."""
    return np.stack([np.sqrt(np.square(vectors - q).sum(axis=1)) for q in queries]) if len(queries) else np.zeros((0, len(vectors)))


class VPTree:
    """Vantage-point tree over the rows of ``vectors``; ``ids`` decide ties."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.draw = np.random.default_rng(SEED)
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF_VECTORS:
            return (rows,)
        vantage = self.vectors[self.draw.choice(rows)]
        far = distances(vantage[None], self.vectors[rows])[0]
        middle = float(np.median(far))
        inner = far < middle
        if not inner.any():  # at least half of the vectors are equally far, so no distance parts them
            inner = np.arange(len(rows)) < len(rows) // 2
            return vantage, float(far.max()), middle, self._grow(rows[inner]), self._grow(rows[~inner])
        return vantage, float(far[inner].max()), middle, self._grow(rows[inner]), self._grow(rows[~inner])

    def search(self, own: np.ndarray, queries: np.ndarray, count: int, relaxation: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``count`` nearest found per query, its ``own`` id left out.

        Queries travel together: each branch is visited once, by all that can't skip it.
        Missing neighbours have an infinite distance.
        """
        self.best = np.full((len(queries), count), np.inf)
        self.found = np.full((len(queries), count), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(queries)), own, queries, relaxation)
        return self.found, self.best

    def _visit(self, node: tuple, asked: np.ndarray, own: np.ndarray, queries: np.ndarray, relaxation: float) -> None:
        if len(asked) == 0:
            return
        if len(node) == 1:
            rows = node[0]
            far = distances(queries[asked], self.vectors[rows])
            far[self.ids[rows] == own[asked][:, None]] = np.inf
            ids = np.concatenate([self.found[asked], np.broadcast_to(self.ids[rows], far.shape)], axis=1)
            far = np.concatenate([self.best[asked], far], axis=1)
            order = np.lexsort((ids, far), axis=1)[:, : self.best.shape[1]]
            self.found[asked] = np.take_along_axis(ids, order, axis=1)
            self.best[asked] = np.take_along_axis(far, order, axis=1)
            return
        vantage, inner, outer, left, right = node
        to = distances(vantage[None], queries[asked])[0]
        near_left = to < outer
        for first in (True, False):
            # the likelier half first, so that the other one meets a short reach
            for half, mine, gap in ((left, near_left, to - inner), (right, ~near_left, outer - to)):
                going = mine if first else ~mine
                going = going & (gap * relaxation <= self.best[asked, -1] * (1 + 1e-9))
                self._visit(half, asked[going], own, queries, relaxation)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows with an id and a finite vector that isn't zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        rows.select(F.col("vec_id").cast("long"), vector.alias("vector"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    )


def _search(count: int, relaxation: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Shards one after another, each with its vectors before its queries."""
        shard, parts, tree = None, [], None
        for batch in batches:
            for (length, number, asks), rows in batch.groupby(["length", "shard", "asks"]):
                if (length, number) != shard:
                    shard, parts, tree = (length, number), [], None
                ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())
                if not asks:
                    parts.append((ids, vectors))
                    continue
                if tree is None and parts:
                    tree, parts = VPTree(*(np.concatenate(x) for x in zip(*parts))), []
                if tree is not None:
                    near, far = tree.search(ids, vectors, count, relaxation)
                    found = pd.DataFrame({"query_id": np.repeat(ids, count), "vec_id": near.ravel(), "score": far.ravel()})
                    yield found[np.isfinite(found["score"])]

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, relaxation: float = RELAXATION
) -> DataFrame:
    """The ``count`` nearest of ``vectors`` for each of ``queries``.

    Both have ``vec_id`` and ``embedding``; further columns are ignored. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the distance, with ties going to the smaller
    id. A vector is no neighbour of the query with its own id. Rows without id and vectors
    that are null, empty, zero or not finite take no part, and rows that repeat an id count
    once. Only vectors of a query's own length are compared with it. With ``relaxation`` 1
    the result is exact.

    Each vector is sent to its shard once and each query to every shard. A task builds one
    tree at a time and answers the shard's queries as they stream in, ``count`` rows each.
    """
    held = usable_vectors(vectors).dropDuplicates(["vec_id"]).withColumn("length", F.size("vector"))
    asked = usable_vectors(queries).dropDuplicates(["vec_id"]).withColumn("length", F.size("vector"))
    shards = max(1, -(-held.count() // SHARD_VECTORS))
    held = held.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("asks", F.lit(False))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    asked = asked.withColumn("shard", every).withColumn("asks", F.lit(True))
    dealt = held.unionByName(asked).repartition("length", "shard").sortWithinPartitions("length", "shard", "asks", "vec_id")
    near = dealt.mapInPandas(_search(count, relaxation), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
