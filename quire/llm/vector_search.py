"""Exact top-k inner products with one KD-tree per shard of vectors.

A tree splits its shard at medians and keeps a tight box around every node.
The largest inner product that a query can have with anything in a box bounds
what lies below, so most-promising leaves come first and a query stops when no
box left can beat its k-th best score.  Each block of queries first searches
one shard and takes the k-th scores found there along to all others.

Shards and query blocks are hash classes of bounded size; blocks travel to the
shards by an ordinary join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.batches import map_batches
from quire.session import materialize, ship_package

SHARD_ROWS = 8192
BLOCK_QUERIES = 1024
LEAF_ROWS = 128
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class BoxTree:
    """A balanced KD-tree: leaves are equal runs of the reordered rows, nodes lie in heap order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.ids, self.vectors, self.low, self.high = ids, vectors, low, high
        self.levels = (len(low) + 1).bit_length() - 1

    @staticmethod
    def _bounds(n: int, level: int) -> np.ndarray:
        return np.arange((1 << level) + 1) * n >> level

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> BoxTree:
        levels, order, low, high = 1, np.arange(len(ids)), [], []
        while len(ids) >> (levels - 1) > leaf_rows:
            levels += 1
        for level in range(levels):
            at = cls._bounds(len(ids), level)
            for a, b in zip(at, at[1:]):
                rows = vectors[order[a:b]]
                low.append(rows.min(axis=0))
                high.append(rows.max(axis=0))
                if level + 1 < levels:  # split the widest side at its median
                    middle = (cls._bounds(len(ids), level + 1)[2 * (len(low) - (1 << level)) + 1]) - a
                    order[a:b] = order[a:b][np.argpartition(rows[:, np.argmax(high[-1] - low[-1])], middle)]
        return cls(ids[order], vectors[order], np.array(low), np.array(high))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merges this shard into each query's best ``k``: ``scores`` (descending) and ``ids``, changed in place."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        alive = np.ones((len(queries), 1), dtype=bool)
        for level in range(self.levels):  # boxes that can't beat the k-th score take their leaves with them
            nodes = slice((1 << level) - 1, (2 << level) - 1)
            bound = up @ self.high[nodes].T + down @ self.low[nodes].T
            alive = (alive if level == 0 else np.repeat(alive, 2, axis=1)) & (bound >= scores[:, -1:])
        bound = np.where(alive, bound, -np.inf)
        order = np.argsort(-bound, axis=1, kind="stable")
        at = self._bounds(len(self.ids), self.levels - 1)
        for turn in range(order.shape[1]):
            leaf = order[:, turn]
            best = bound[np.arange(len(queries)), leaf]
            todo = np.flatnonzero((best >= scores[:, -1]) & (best > -np.inf))
            if len(todo) == 0:
                break
            todo = todo[np.argsort(leaf[todo], kind="stable")]
            cuts = np.flatnonzero(np.diff(leaf[todo])) + 1
            for rows in np.split(todo, cuts):
                a, b = at[leaf[rows[0]]], at[leaf[rows[0]] + 1]
                found = queries[rows] @ self.vectors[a:b].T
                if found.dtype == object:
                    found = np.clip(found, LOWEST + 1, HIGHEST)
                found = found.astype(np.int64)
                found[self.ids[a:b] == query_ids[rows][:, None]] = LOWEST
                all_scores = np.hstack([scores[rows], found])
                all_ids = np.hstack([ids[rows], np.broadcast_to(self.ids[a:b], found.shape)])
                top = np.lexsort((all_ids, -np.maximum(all_scores, LOWEST + 1)), axis=-1)[:, :k]
                scores[rows], ids[rows] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)


def _matrix(column: pa.Array, scale: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled, floored vectors padded to ``width``, and which rows take part."""
    out, use = np.zeros((len(column), width)), np.zeros(len(column), dtype=bool)
    for i, v in enumerate(column):
        if v.is_valid and v.values.null_count == 0:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            use[i] = np.isfinite(x).all()
            if use[i]:
                out[i, :len(x)] = np.floor(scale * x)
    return out, use


def _exact(x: np.ndarray, largest: float) -> np.ndarray:
    """Doubles while every inner product stays exact in them, else 64-bit integers, else integers of any size."""
    bound = largest * largest * x.shape[1]
    return x if bound < 2.0 ** 52 else x.astype(np.int64) if bound < 2.0 ** 62 else np.frompyfunc(int, 1, 1)(x)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` largest inner products of every query with all other rows.

    Components x count as floor(scale * x).  Ties go to the smaller id.  Rows
    without an id, and vectors that are NULL or hold a NULL or non-finite
    component, take no part; shorter vectors count as padded with zeros.  Rows
    that share the query's id are its own.  Scores beyond 64 bits count as the
    largest or smallest number of 64 bits.  Fewer than ``k`` candidates give
    fewer rows.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("q")).where(
        "id is not null and v is not null")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("q"), 1)).alias("q"), F.max(F.size("v")).alias("width")).first()
    shards, blocks, width = max(1, -(-size["n"] // SHARD_ROWS)), max(1, -(-size["q"] // BLOCK_QUERIES)), max(1, size["width"] or 0)

    def pack(table: pa.Table) -> pa.Table:
        """One row per hash class: its ids and matrix, in order of id."""
        key, table = table.column(0)[0].as_py(), table.sort_by("id").combine_chunks()
        x, use = _matrix(table.column("v").chunk(0), scale, width)
        ids = table.column("id").to_numpy()[use]
        return pa.table({"part": pa.array([key], pa.int64()), "ids": pa.array([ids.tobytes()], pa.binary()),
                         "x": pa.array([x[use].tobytes()], pa.binary())})

    def packed(df: DataFrame, parts: int) -> DataFrame:
        keyed = df.select(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), "id", "v")
        return keyed.groupBy("part").applyInArrow(pack, "part long, ids binary, x binary")

    def plant():
        def build(batch: pa.RecordBatch) -> pa.RecordBatch:
            trees = []
            for part, ids, x in zip(*batch.columns):
                ids = np.frombuffer(ids.as_buffer(), np.int64)
                if len(ids):
                    t = BoxTree.build(ids, np.frombuffer(x.as_buffer()).reshape(len(ids), width))
                    trees.append([part.as_py(), t.ids.tobytes(), *(a.tobytes() for a in (t.vectors, t.low, t.high))])
            return pa.RecordBatch.from_arrays([pa.array([t[i] for t in trees], pa.int64() if i == 0 else pa.binary()) for i in range(5)],
                                              names=["shard", "ids", "x", "low", "high"])
        return build

    def visit():
        def search(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = []
            for ids, x, low, high, block, q_ids, q, scores, best in zip(*batch.columns):
                t_ids, q_ids = (np.frombuffer(b.as_buffer(), np.int64) for b in (ids, q_ids))
                parts = [np.frombuffer(b.as_buffer()).reshape(-1, width) for b in (x, low, high, q)]
                largest = max(np.abs(p).max(initial=0) for p in parts)
                *tree, asked = (_exact(p, largest) for p in parts)
                tree = BoxTree(t_ids, *tree)
                scores, best = (np.frombuffer(b.as_buffer(), np.int64).reshape(-1, k).copy() if b.is_valid else
                                np.full((len(q_ids), k), fill) for b, fill in ((scores, LOWEST), (best, np.iinfo(np.int64).max)))
                tree.search(q_ids, asked, k, scores, best)
                out.append((block.as_py(), q_ids.tobytes(), scores.tobytes(), best.tobytes()))
            return pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.binary() if i else pa.int64()) for i in range(4)],
                                              names=["block", "q_ids", "scores", "best"])
        return search

    def unpack():
        def rows_of(batch: pa.RecordBatch) -> pa.RecordBatch:
            q, scores, best = (np.concatenate([np.frombuffer(b.as_buffer(), np.int64) for b in c]) for c in batch.columns)
            q = np.repeat(q, k)
            real = scores > LOWEST
            return pa.RecordBatch.from_arrays([pa.array(a[real]) for a in (q, best, scores)], names=["query_id", "vec", "score"])
        return rows_of

    trees = materialize(map_batches(packed(rows, shards), plant, "shard long, ids binary, x binary, low binary, high binary"))
    queries = materialize(packed(rows.where("q"), blocks).where(F.octet_length("ids") > 0).select(
        F.col("part").alias("block"), F.col("ids").alias("q_ids"), F.col("x").alias("q")))
    found_type = "block long, q_ids binary, scores binary, best binary"
    order = ["ids", "x", "low", "high", "block", "q_ids", "q", "scores", "best"]
    home = F.pmod("block", F.lit(shards))
    nothing = F.lit(None).cast("binary")
    first = materialize(map_batches(queries.withColumns({"shard": home, "scores": nothing, "best": nothing}).join(trees, "shard").select(*order),
                                    visit, found_type))
    again = queries.join(first.drop("q_ids"), "block", "left").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(
        F.col("shard") != home)
    rest = map_batches(again.join(trees, "shard").select(*order), visit, found_type)
    best = map_batches(first.unionByName(rest).select("q_ids", "scores", "best"), unpack, "query_id long, vec long, score long").distinct()
    # A query has at most k rows per shard here.
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("vec").alias(id_col), "score")
