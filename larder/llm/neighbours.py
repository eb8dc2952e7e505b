"""Nearest vectors by cosine, from one vantage-point tree per shard.

On vectors of length one, the Euclidean distance orders neighbours as the cosine does and obeys the triangle
inequality: a subtree whose distances to the vantage point lie further from the query's than the worst neighbour found
so far holds nothing better.  ``factor`` scales that margin: 1 is exact, less skips more subtrees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.runtime import ship_package

SHARD_ROWS = 20_000
BLOCK_QUERIES = 2_000
LEAF = 256
#: Rounding in distances may not decide whether a subtree is skipped or a tie is lost.
SLACK = 1e-7
#: Cosines that agree to this many places are ties.
PLACES = 13
#: Candidates that a task holds before it drops those that cannot be among the best.
CANDIDATES = 500_000


@dataclass
class Node:
    """A vantage point with its near and far half, or a leaf with rows."""

    rows: np.ndarray
    point: int = -1
    near: Node | None = None
    far: Node | None = None
    near_span: tuple[float, float] = (0.0, 0.0)
    far_span: tuple[float, float] = (0.0, 0.0)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def build(unit: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Node:
    if len(rows) <= LEAF:
        return Node(rows)
    point = int(rng.choice(rows))
    away = distances(unit[rows], unit[point:point + 1])[:, 0]
    order = np.argsort(away, kind="stable")
    half = len(rows) // 2
    near, far = order[:half], order[half:]
    return Node(rows, point, build(unit, rows[near], rng), build(unit, rows[far], rng),
                (away[near[0]], away[near[-1]]), (away[far[0]], away[far[-1]]))


class Search:
    """Distances to the ``k`` nearest rows of ``unit`` for every query, as the tree is walked."""

    def __init__(self, unit: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.unit, self.queries, self.factor = unit, queries, factor
        self.best = np.full((len(queries), k), np.inf)

    def offer(self, which: np.ndarray, rows: np.ndarray) -> None:
        k = self.best.shape[1]
        away = np.concatenate([self.best[which], distances(self.queries[which], self.unit[rows])], axis=1)
        self.best[which] = np.partition(away, k - 1, axis=1)[:, :k]

    def walk(self, node: Node, which: np.ndarray, take: Callable[[np.ndarray, np.ndarray], None]) -> None:
        """Hand the queries ``which`` and the rows of every leaf that may hold something for them to ``take``."""
        if not len(which):
            return
        if node.near is None:
            take(which, node.rows)
            return
        away = distances(self.queries[which], self.unit[node.point:node.point + 1])[:, 0]
        nearer = away <= (node.near_span[1] + node.far_span[0]) / 2
        halves = ((node.near, node.near_span), (node.far, node.far_span))
        for side, order in ((nearer, halves), (~nearer, halves[::-1])):
            for child, (low, high) in order:
                gap = np.maximum(np.maximum(low - away[side], away[side] - high), 0)
                self.walk(child, which[side][gap <= self.factor * self.best[which[side]].max(axis=1) + SLACK], take)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of matching rows in double precision, each computed the same way wherever its row stands."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Shard:
    """The tree over one shard's directions; rows of one direction stand in it once, with their smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, factor: float):
        self.k, self.factor = k, factor
        same = np.unique(np.round(unit_rows(vectors), 12) + 0.0, axis=0, return_inverse=True)[1].ravel()
        order = np.lexsort((ids, same))
        place = np.arange(len(ids)) - np.searchsorted(same[order], same[order])
        order = order[place <= k]  # one more than wanted: the query itself may be among them
        self.ids, self.vectors, self.begin = ids[order], vectors[order], np.searchsorted(same[order], np.arange(same.max() + 2))
        self.unit = unit_rows(self.vectors[self.begin[:-1]])
        self.tree = build(self.unit, np.arange(len(self.unit)), np.random.default_rng(5))

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, ...]:
        """(query id, row id, score) of the ``k`` best rows for every query; those as far as the last one are all compared."""
        search = Search(self.unit, unit_rows(queries), min(self.k + 1, len(self.unit)), self.factor)
        everyone = np.arange(len(queries))
        search.walk(self.tree, everyone, search.offer)
        found, held = [], 0

        def best(parts: list[tuple]) -> tuple[np.ndarray, ...]:
            q, row, score = (np.concatenate(c) for c in zip(*parts))
            order = np.lexsort((self.ids[row], -np.round(score, PLACES), q))
            q, row, score = q[order], row[order], score[order]
            keep = np.arange(len(q)) - np.searchsorted(q, q) < self.k
            return q[keep], row[keep], score[keep]

        def gather(which: np.ndarray, rows: np.ndarray) -> None:
            nonlocal found, held
            reach = search.best[which].max(axis=1) + SLACK
            q, r = np.nonzero(distances(search.queries[which], self.unit[rows]) <= reach[:, None])
            q, r = which[q], rows[r]
            sizes = self.begin[r + 1] - self.begin[r]
            row = np.repeat(self.begin[r] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            q = np.repeat(q, sizes)
            other = self.ids[row] != query_ids[q]
            q, row = q[other], row[other]
            found.append((q, row, cosine(queries[q], self.vectors[row])))
            held += len(q)
            if held > CANDIDATES:
                found = [best(found)]
                held = len(found[0][0])

        search.walk(self.tree, everyone, gather)
        q, row, score = best(found)
        return query_ids[q], self.ids[row], score


def search_shards(k: int, factor: float, block_queries: int):
    """From rows (size, shard, is_query, id, v) in this order: each shard's rows become a tree, and its queries stream past it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, shard, last = None, [], None, None
        for batch in batches:
            size, number, is_query, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(4))
            values = batch.column(4).flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(size)])
            turns = np.flatnonzero((np.diff(size) != 0) | (np.diff(number) != 0) | (np.diff(is_query.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *turns], [*turns, len(ids)]):
                if a == b:
                    continue
                if (size[a], number[a]) != now:
                    now, rows, shard, last = (size[a], number[a]), [], None, None
                if is_query[a] and shard is None:
                    shard = Shard(*(np.concatenate(c) for c in zip(*rows)), k, factor) if rows else None
                    rows, last = [], None
                vectors = values[ends[a]:ends[b]].reshape(b - a, size[a])
                new = np.concatenate([[ids[a] != last], ids[a + 1:b] != ids[a:b - 1]])  # the first of an id's rows counts
                last, own, vectors = ids[b - 1], ids[a:b][new], vectors[new]
                if not is_query[a]:
                    rows.append((own, vectors))
                elif shard:
                    for part in range(0, len(own), block_queries):
                        found = shard.search(own[part:part + block_queries], vectors[part:part + block_queries])
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 5, factor: float = 1.0, id_col: str = "vec_id",
            vector_col: str = "embedding", shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """For every row of ``queries`` its ``k`` nearest rows of ``vectors`` with another id: query_id, rank, vec_id, score.

    Null vectors, zero vectors and vectors with null or non-finite components take no part, nor do null ids; vectors are
    compared with those of their own length only.  Of rows that repeat an id the one with the smallest vector counts.  Scores
    that agree to 13 places are ties and go to the smaller id.  The rows are dealt to shards of ``shard_rows`` on average;
    each builds its tree once, and all queries stream past it, ``block_queries`` at a time.
    """
    ship_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & v.isNotNull()).where(finite & F.exists(v, lambda x: x != 0)).withColumn("size", F.size("v")))

    rows, asked = usable(vectors), usable(queries)
    shards = 1 + rows.count() // shard_rows
    dealt = rows.select("size", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "id", "v")
    every = asked.select("size", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<int>")).alias("shard"), F.lit(True).alias("is_query"), "id", "v")
    order = ["size", "shard", "is_query", "id", "v"]
    found = dealt.unionAll(every).repartition("size", "shard").sortWithinPartitions(*order).mapInArrow(
        search_shards(k, factor, block_queries), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.round("score", PLACES).desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
