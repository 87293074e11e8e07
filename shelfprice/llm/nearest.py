"""Approximate nearest neighbours: one navigable small-world graph per shard of vectors.

A shard holds vectors of like length: next to much longer ones, the links by inner product
would pass the short ones by.
Each shard's graph is a stack of flat neighbour arrays, the upper ones over ever fewer
nodes.  Nodes are inserted, and queries answered, in blocks that walk the graph in step.
Rows stream through a shard's task, vectors first and queries after them, so a task holds
one shard and one block of queries.  The shards' best candidates are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 1 << 18
SHARD_VALUES = 1 << 24  # components of all vectors of a shard
LEAST_SHARDS = 8


class SmallWorldGraph:
    """Graph over the rows of ``vectors``; nearness is the inner product."""

    def __init__(self, vectors: np.ndarray, links: int = 24, effort: int = 96, seed: int = 3):
        self.vectors, self.effort = vectors, effort
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self.points = vectors[self.order].astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 16 * links:
            sizes.append(sizes[-1] // 16)
        self.layers: list[np.ndarray] = []  # from the smallest, each over the first nodes
        for size in reversed(sizes):
            self._add_layer(size, links if size < len(vectors) else 2 * links)

    def _add_layer(self, size: int, width: int) -> None:
        near = np.full((size, width), -1, dtype=np.int32)
        worth = np.full((size, width), -np.inf, dtype=np.float32)
        done = min(size, width + 1)
        first = self.points[:done] @ self.points[:done].T
        np.fill_diagonal(first, -np.inf)
        for i in range(done):
            best = np.argsort(-first[i], kind="stable")[:done - 1]
            near[i, :done - 1], worth[i, :done - 1] = best, first[i, best]
        while done < size:
            block = np.arange(done, min(size, 2 * done, done + self._block(size)))
            start = self._descend(self.points[block], len(self.layers))
            start = np.where(start < done, start, 0)
            found, score = self._walk(near[:done], self.points[block], start, self.effort)
            self._connect(near, worth, block, found, score, width)
            done = block[-1] + 1
        self.layers.append(near)

    def _connect(self, near, worth, block, found, score, width) -> None:
        """Link new nodes both ways; half of a node's own links must lead to different sides."""
        points = self.points[np.maximum(found, 0)]
        between = points @ points.transpose(0, 2, 1)
        kept = np.zeros(found.shape, dtype=bool)
        for k in range(found.shape[1]):
            crowded = (kept & (between[:, k] > score[:, k, None])).any(axis=1)
            kept[:, k] = ~crowded & (found[:, k] >= 0) & (kept.sum(axis=1) < width // 2)
        rank = np.argsort(np.where(found < 0, 2, 1 - kept), axis=1, kind="stable")[:, :width]
        own, value = np.take_along_axis(found, rank, 1), np.take_along_axis(score, rank, 1)
        near[block, :own.shape[1]], worth[block, :own.shape[1]] = own, np.where(own < 0, -np.inf, value)
        back = own >= 0
        to, new, value = own[back], np.repeat(block, back.sum(axis=1)), value[back]
        order = np.argsort(to, kind="stable")
        to, new, value = to[order], new[order], value[order]
        turn = np.arange(len(to)) - np.searchsorted(to, to)
        for k in range(turn.max(initial=-1) + 1):
            u, v, w = to[turn == k], new[turn == k], value[turn == k]
            at = worth[u, width // 4:].argmin(axis=1) + width // 4  # the first quarter stays for good
            better = w > worth[u, at]
            near[u[better], at[better]], worth[u[better], at[better]] = v[better], w[better]

    def _block(self, size: int) -> int:
        return max(1, min(512, (1 << 27) // max(1, size)))

    def _descend(self, queries: np.ndarray, layers: int) -> np.ndarray:
        at = np.zeros(len(queries), dtype=np.int64)
        for near in self.layers[:layers]:
            at = self._walk(near, queries, at, 8)[0][:, 0].astype(np.int64)
        return at

    def _walk(self, near, queries, start, effort) -> tuple[np.ndarray, np.ndarray]:
        """Best ``effort`` nodes that each query meets, and their products, best first."""
        n, rows = len(near), np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), n), dtype=bool)
        ids = np.full((len(queries), effort), -1, dtype=np.int64)
        score = np.full((len(queries), effort), -np.inf, dtype=np.float32)
        fresh = np.zeros(ids.shape, dtype=bool)
        ids[:, 0], fresh[:, 0] = start, True
        score[:, 0] = np.einsum("ij,ij->i", self.points[start], queries)
        seen[rows[:, 0], start] = True
        while fresh.any():
            pick = np.argsort(np.where(fresh, -score, np.inf), axis=1, kind="stable")[:, :4]
            live = np.take_along_axis(fresh, pick, 1)
            np.put_along_axis(fresh, pick, False, 1)
            step = np.where(live[:, :, None], near[np.take_along_axis(ids, pick, 1)], -1).reshape(len(queries), -1)
            step = np.sort(step, axis=1)
            new = (step >= 0) & (np.diff(step, axis=1, prepend=-2) != 0) & ~seen[rows, step]
            step = np.where(new, step, -1)
            row, column = np.nonzero(new)
            seen[row, step[row, column]] = True
            value = np.full(step.shape, -np.inf, dtype=np.float32)
            value[row, column] = np.einsum("ij,ij->i", self.points[step[row, column]], queries[row])
            every = np.concatenate([score, value], axis=1)
            best = np.argpartition(-every, effort - 1, axis=1)[:, :effort]
            score = np.take_along_axis(every, best, 1)
            ids = np.take_along_axis(np.concatenate([ids, step], axis=1), best, 1)
            fresh = np.take_along_axis(np.concatenate([fresh, new], axis=1), best, 1) & (ids >= 0)
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)

    def search(self, queries: np.ndarray, effort: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, its number and the row numbers of the near vectors met."""
        flat = queries.astype(np.float32)
        step = self._block(len(self.points))
        for at in range(0, len(flat), step):
            some = flat[at:at + step]
            found, _ = self._walk(self.layers[-1], some, self._descend(some, len(self.layers) - 1), effort)
            for i, ids in enumerate(found, at):
                yield i, self.order[ids[ids >= 0]]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, effort: int = 200) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both have ``vec_id`` and ``embedding``; a row is no neighbour of its own id.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go by ``vec_id``.
    Vectors that are null, zero, or hold null or non-finite values take no part, nor do
    queries of another width than a vector's.  Higher ``effort`` finds more true neighbours.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    stored, shards = _by_length(vectors)
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asks"), "*")
    found = (stored.union(asked).withColumn("width", F.size("embedding")).repartitionById(shards, "shard")
             .sortWithinPartitions("shard", "width", "asks")
             .mapInArrow(_search(k, effort), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _by_length(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vectors`` with the ``shard`` of each, and the number of shards, all of about one size."""
    rows, values = vectors.agg(F.count("*"), F.coalesce(F.sum(F.size("embedding")), F.lit(0))).first()
    shards = max(LEAST_SHARDS, -(-rows // SHARD_ROWS), -(-values // SHARD_VALUES))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    # a small share of the id's hash spreads vectors of equal length over several shards
    length = F.log(F.greatest(square, F.lit(1e-300))) + F.xxhash64("vec_id") / F.lit(2.0 ** 73)
    sized = vectors.withColumn("length", F.least(length, F.lit(1e300)))
    edges = sorted(set(sized.approxQuantile("length", [n / shards for n in range(1, shards)], 0.1 / shards))) or [0.0]
    split = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="length", outputCol="part")
    return split.transform(sized).select(F.col("part").cast("int").alias("shard"), F.lit(0).alias("asks"), *vectors.columns), shards


def _usable(rows: DataFrame) -> DataFrame:
    value = F.col("embedding").cast("array<double>")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col("vec_id").cast("long"), value.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)))


def _search(k: int, effort: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, parts, graph = None, [], [], None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("shard", "width", "asks")])
            cuts = np.flatnonzero(np.any(np.diff(keys, axis=0), axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                part = batch.slice(start, end - start)
                shard, width, asks = keys[start] if end > start else (0, 0, 0)
                if at != (shard, width):
                    at, ids, parts, graph = (shard, width), [], [], None
                own = part.column("vec_id").to_numpy()
                values = part.column("embedding").flatten().to_numpy().reshape(len(own), -1)
                if not asks:
                    ids.append(own)
                    parts.append(values)
                elif ids:
                    if graph is None:
                        known, parts = np.concatenate(ids), [np.concatenate(parts)]
                        graph = SmallWorldGraph(parts[0])
                    yield _answers(graph, known, own, values, k, max(effort, k + 1))
    return search


def _answers(graph, known, own, values, k, effort) -> pa.RecordBatch:
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int64),) * 2 + (np.empty(0),)]
    for i, rows in graph.search(values, effort):
        rows = rows[known[rows] != own[i]]
        score = (graph.vectors[rows] * values[i]).sum(axis=1)
        best = np.lexsort([known[rows], -score])[:k]
        out.append((np.full(len(best), own[i]), known[rows[best]], score[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])
