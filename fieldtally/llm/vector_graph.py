"""Approximate nearest neighbours by largest inner product over robust-pruned directed graphs.

Vectors are dealt to shards of bounded size. In each shard every vector is a node: a greedy search over the graph so
far proposes its neighbours, and relaxed distance pruning keeps those that no closer kept neighbour already covers, so
edges point in different directions and long ones survive. A beam search from the centre answers queries in each shard;
the shards' answers are scored exactly and merged. Inner products become distances by one more dimension that
evens out the vectors' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.storage import stored

_TOGETHER = 256
_QUERY_BLOCK = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


class VectorGraph:
    """A directed neighbour graph over distinct points, searched from the one nearest their mean."""

    def __init__(self, points: np.ndarray, degree: int = 24, beam: int = 48, relaxed: float = 1.2, seed: int = 5):
        self.points = points.astype(np.float32)
        self.norms = np.einsum("ij,ij->i", self.points, self.points)
        self.start = int(np.argmin(self.norms - 2 * self.points @ self.points.mean(axis=0)))
        n = len(points)
        self.degree, self.relaxed = min(degree, max(n - 1, 1)), relaxed
        self.edges = np.full((n, self.degree), -1, np.int32)
        order = np.random.default_rng(seed).permutation(n)
        order = np.concatenate([[self.start], order[order != self.start]])
        # Nodes join in growing batches, each searched in the graph of those before it.
        done = 1
        while done < n:
            batch = order[done : done + max(1, min(done, _TOGETHER))]
            self._join(batch, beam)
            done += len(batch)
        for a in range(0, n, _TOGETHER):
            self._join(order[a : a + _TOGETHER], beam)

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distance of each query to its row of nodes, less the query's own norm; infinite where there is no node."""
        products = np.matmul(self.points[nodes], queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, self.norms[nodes] - 2 * products, np.inf).astype(np.float32)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The ``beam`` nearest nodes found for each query, nearest first; -1 where there are fewer."""
        n = len(queries)
        nodes = np.full((n, beam), -1, np.int32)
        nodes[:, 0] = self.start
        far = self._distances(queries, nodes)
        tried = far == np.inf
        seen = np.zeros((n, len(self.points) + 1), bool)
        seen[:, [self.start, -1]] = True
        active = np.arange(n)
        while len(active):
            # Look at the nearest four untried nodes of each beam.
            open_far = np.where(tried[active], np.inf, far[active])
            pick = np.argpartition(open_far, min(3, beam - 1), axis=1)[:, :4]
            chosen = np.where(np.take_along_axis(open_far, pick, 1) < np.inf, np.take_along_axis(nodes[active], pick, 1), -1)
            tried[active[:, None], pick] = True
            near = np.where(chosen[:, :, None] >= 0, self.edges[chosen], -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[active[:, None], near]] = -1
            seen[active[:, None], near] = True
            all_nodes = np.concatenate([nodes[active], near], axis=1)
            all_far = np.concatenate([far[active], self._distances(queries[active], near)], axis=1)
            all_tried = np.concatenate([tried[active], near < 0], axis=1)
            best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
            nodes[active], far[active], tried[active] = (np.take_along_axis(x, best, 1) for x in (all_nodes, all_far, all_tried))
            active = active[~tried[active].all(axis=1)]
        return np.take_along_axis(nodes, np.argsort(far, axis=1, kind="stable"), 1)

    def _prune(self, owners: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """For each owner the kept neighbours out of its row of candidates."""
        nodes = np.sort(nodes, axis=1)
        nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
        nodes[nodes == owners[:, None]] = -1
        far = self._distances(self.points[owners], nodes) + self.norms[owners][:, None]
        order = np.argsort(far, axis=1, kind="stable")
        nodes, far = np.take_along_axis(nodes, order, 1), np.take_along_axis(far, order, 1)
        vectors, norms = self.points[nodes], self.norms[nodes]
        between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
        rows, kept = np.arange(len(owners)), np.full((len(owners), self.degree), -1, np.int32)
        left = nodes >= 0
        for k in range(self.degree):
            first = left.argmax(axis=1)
            some = left[rows, first]
            if not some.any():
                break
            kept[some, k] = nodes[rows, first][some]
            left &= self.relaxed**2 * np.maximum(between[rows, first], 0) > far
            left[rows, first] = False
        return kept

    def _join(self, batch: np.ndarray, beam: int) -> None:
        found = self.search(self.points[batch], beam)
        self.edges[batch] = self._prune(batch, np.concatenate([found, self.edges[batch]], axis=1))
        # Each new neighbour gets an edge back; where there is no room, its edges are pruned again.
        to, source = self.edges[batch].ravel(), np.repeat(batch, self.degree)
        order = np.argsort(to[to >= 0], kind="stable")
        to, source = to[to >= 0][order], source[to >= 0][order]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        for level in range(0, int(counts.max(initial=0)), self.degree):
            some = counts > level
            take = first[some, None] + level + np.arange(self.degree)
            inside = take < (first + counts)[some, None]
            more = np.where(inside, source[np.where(inside, take, 0)], -1)
            self.edges[targets[some]] = self._prune(targets[some], np.concatenate([self.edges[targets[some]], more], axis=1))


def evened(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all of them the same length."""
    norms = np.einsum("ij,ij->i", vectors, vectors)
    return np.concatenate([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]], axis=1)


def build_index(vectors: DataFrame, k: int, shard_rows: int = 4096) -> DataFrame:
    """One row for each shard of ``vectors`` (id, vector): its ids, their nodes, and the graph over distinct vectors.

    Of equal vectors only the ``k + 1`` smallest ids can be among a query's ``k`` nearest, so only these are kept.
    """
    rows = vectors.select("id", "vector", F.size("vector").alias("dims"))
    copies = Window.partitionBy("vector").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    count = rows.count()
    shard = F.pmod(F.xxhash64("vector"), F.lit(max(1, -(-count // shard_rows))))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        points, node = np.unique(np.stack(rows["vector"].to_list()).astype(np.float64), axis=0, return_inverse=True)
        graph = VectorGraph(evened(points))
        out = (points.shape[1], rows["id"].to_numpy(), node.ravel(), points.tobytes(), graph.edges.tobytes(), graph.edges.shape[1], graph.start)
        return pd.DataFrame([out], columns=["dims", "ids", "node", "points", "edges", "degree", "start"])

    schema = "dims int, ids array<long>, node array<int>, points binary, edges binary, degree int, start int"
    return stored(rows.withColumn("shard", shard).groupBy("dims", "shard").applyInPandas(build, schema), "vector-graphs")


def _opened(row) -> tuple[VectorGraph, np.ndarray]:
    points = np.frombuffer(row.points, np.float64).reshape(-1, row.dims)
    graph = VectorGraph.__new__(VectorGraph)
    graph.points = evened(points).astype(np.float32)
    graph.norms = np.einsum("ij,ij->i", graph.points, graph.points)
    graph.edges = np.frombuffer(row.edges, np.int32).reshape(-1, row.degree)
    graph.start = row.start
    return graph, points


def _answers(row, ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> pd.DataFrame:
    """The best ``k`` vectors of one shard for each query, with exact scores."""
    graph, points = _opened(row)
    order = np.argsort(row.node, kind="stable")
    owners, counts = np.asarray(row.ids)[order], np.bincount(row.node, minlength=len(points))
    first = np.cumsum(counts) - counts
    out = []
    for a in range(0, len(queries), _TOGETHER):
        block = queries[a : a + _TOGETHER]
        nodes = graph.search(np.pad(block, ((0, 0), (0, 1))).astype(np.float32), max(beam, k + 1))
        scores = np.einsum("qnd,qd->qn", points[nodes], block)
        query, at = np.nonzero(nodes >= 0)
        node, score = nodes[query, at], scores[query, at]
        n = counts[node]
        copy = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        query, score, found = np.repeat(query, n), np.repeat(score, n), owners[np.repeat(first[node], n) + copy]
        other = found != ids[a + query]
        query, score, found = query[other], score[other], found[other]
        best = np.lexsort((found, -score, query))
        query, score, found = query[best], score[best], found[best]
        per_query = np.bincount(query, minlength=len(block))
        top = np.arange(len(query)) - (np.cumsum(per_query) - per_query)[query] < k
        out.append(pd.DataFrame({"query_id": ids[a + query[top]], "vec_id": found[top], "score": score[top]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, beam: int = 96) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``is_query`` holds its ``k`` nearest other rows found.

    ``vectors`` has vec_id and embedding. Nearness is the largest inner product; ties go to the smaller vec_id. Vectors
    that are null, zero or not finite take no part, rows without a vec_id neither; vectors of different length are not
    compared. Queries are handled in blocks of bounded size, each against every shard.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), is_query.alias("asks"))
    index = build_index(rows, k)
    shards = index.count()
    asked = stored(rows.where("asks").select("id", "vector"), "vector-queries")
    blocks = max(1, -(-asked.count() // _QUERY_BLOCK))
    spark, found = vectors.sparkSession, []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        by_size: dict[int, list] = {}
        for i, v in zip(part["id"].to_pylist(), part["vector"], strict=True):
            by_size.setdefault(len(v), []).append((i, v.values.to_numpy().astype(np.float64)))
        shared = spark.sparkContext.broadcast(
            {n: (np.array([i for i, _ in q]), np.stack([v for _, v in q])) for n, q in by_size.items()}
        )

        def answer(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    if row.dims in shared.value:
                        yield _answers(row, *shared.value[row.dims], k, beam)

        spread = index.coalesce(1).repartition(max(1, shards))
        found.append(spread.mapInPandas(answer, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", "vec_id", "score")
