"""Approximate nearest neighbours by inner product with vantage-point trees.

One more coordinate, the root of what a vector's square lacks to the longest
one's, turns the largest inner product into the smallest distance, for which the
triangle inequality holds.  The table is dealt into shards of bounded size; each
task builds one shard's tree and searches it for one block of queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

SHARD_ROWS = 10_000
QUERY_ROWS = 2_000
LEAF = 128


class VantageTree:
    """A tree over distinct vectors that splits them by their distance to one of them.

    Of vectors with equal inner products, those in earlier rows are nearer.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.vectors, self.longest = vectors, squares.max()
        rest = np.sqrt(np.maximum(self.longest - squares, 0))
        self.points = np.column_stack([vectors, rest])
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        far = np.linalg.norm(self.points[rows] - self.points[rows[0]], axis=1)
        point = self.points[rows[np.argmax(far)]]  # a point at the edge splits better than one amid the others
        far = np.linalg.norm(self.points[rows] - point, axis=1)
        middle = np.median(far)
        near = far <= middle
        if near.all():
            return (rows,)
        return point, middle, self._build(rows[near]), self._build(rows[~near])

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` vectors with the largest inner products for each query; -1 where fewer exist.

        A side is left out when the triangle inequality puts it farther away than the
        k-th distance found so far divided by ``factor``: at 1 nothing nearer is missed.
        """
        points = np.column_stack([queries, np.zeros(len(queries))])
        squares = np.einsum("ij,ij->i", queries, queries) + self.longest
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1)

        def visit(node: tuple, who: np.ndarray) -> None:
            if not len(who):
                return
            if len(node) == 1:
                rows = node[0]
                for part in np.array_split(who, len(who) // 512 + 1):
                    # Unlike a matrix product, this gives a pair the same score whatever stands around it.
                    scores = np.hstack([best[part], np.einsum("qd,rd->qr", queries[part], self.vectors[rows])])
                    names = np.hstack([found[part], np.broadcast_to(rows, (len(part), len(rows)))])
                    top = np.lexsort((names, -scores), axis=1)[:, :k]
                    best[part] = np.take_along_axis(scores, top, 1)
                    found[part] = np.take_along_axis(names, top, 1)
                return
            point, middle, inside, outside = node
            gap = np.linalg.norm(points[who] - point, axis=1) - middle
            within = gap <= 0
            visit(inside, who[within])
            visit(outside, who[~within])
            rounding = 1e-12 * squares[who]
            reach = np.sqrt(np.maximum(squares[who] - 2 * best[who].min(axis=1), 0) + rounding) / factor
            open_ = np.abs(gap) <= reach * (1 + 1e-9)
            visit(outside, who[within & open_])
            visit(inside, who[~within & open_])

        visit(self.root, np.arange(len(queries)))
        return found, best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.5) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query, other than its own row.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties by smaller id, all
    candidates if fewer than ``k``.  ``factor`` 1 searches exactly; more skips more.
    Vectors that are null, zero or hold null or non-finite numbers take no part,
    and vectors of another length than the query's are no candidates.  Rows that
    repeat an id are candidates each, other than for a query of that id.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    clean = lambda t: t.select(F.col("vec_id").cast("long"), x.cast("array<double>").alias("embedding")).where(
        "vec_id is not null"
    ).where(usable)
    vectors, queries = clean(vectors), clean(queries)
    shards, blocks = vectors.count() // SHARD_ROWS + 1, queries.count() // QUERY_ROWS + 1
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    size = F.size("embedding").alias("size")
    rows = vectors.select(size, deal(shards).alias("shard"), every(blocks).alias("block"), "vec_id", "embedding")
    asked = queries.select(size, every(shards).alias("shard"), deal(blocks).alias("block"), "vec_id", "embedding")

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(held) and len(asking):
            ids, wanted = held["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
            order = np.argsort(ids)
            distinct, first, group = np.unique(
                _matrix(held["embedding"])[order] + 0.0, axis=0, return_index=True, return_inverse=True
            )
            by_id = np.argsort(first)  # rows in the order of their smallest ids, which decides ties
            distinct, group = distinct[by_id], np.argsort(by_id)[group]
            by_group = np.argsort(group, kind="stable")  # equal vectors are one point with all their ids, in order
            starts = np.searchsorted(group[by_group], np.arange(len(distinct) + 1))
            ids = ids[order][by_group]
            asking = _matrix(asking["embedding"])
            # One more than k, as the query itself may be among them.
            for query, rows, scores in zip(wanted, *VantageTree(distinct).search(asking, min(k + 1, len(distinct)), factor)):
                near = [(-s, i) for s, r in zip(scores, rows) if r >= 0 for i in ids[starts[r] : min(starts[r] + k + 1, starts[r + 1])]]
                out += [(query, i, -s) for s, i in sorted(near) if i != query][:k]
        columns = list(zip(*out)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(np.array(c), t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    key = ("size", "shard", "block")
    near = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
