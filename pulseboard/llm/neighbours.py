"""Nearest neighbours over balanced posting lists.

Centroids are learnt from a bounded sample and joined into a graph that every
task keeps in memory.  A greedy walk over the graph finds a vector's nearest
centroids; a vector joins the lists of all centroids about as near as the
nearest, so vectors at a boundary are in several lists.  A query reads the lists
that pass the same kind of distance-ratio test, and further ones until they hold
enough vectors, and compares exact distances.  A query that still has too few
neighbours is compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.storage import read_table, staged

SAMPLE = 20_000
LIST_SIZE = 200
MOST_CENTROIDS = 4096
DEGREE = 16
BEAM = 48
REPLICAS = 4
STORE_RATIO = 1.10
PROBE_RATIO = 1.35
LEAST_HELD = 20  # stored entries that a query's lists hold at least, for each neighbour asked for
BLOCK = 2048


@dataclass(frozen=True)
class Graph:
    """Centroids, the nearest other centroids of each, and where walks begin."""

    centroids: np.ndarray
    edges: np.ndarray
    entries: np.ndarray


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T), 0)


def build_graph(sample: np.ndarray, count: int, rounds: int = 12, seed: int = 5) -> Graph:
    """Balanced k-means, then a graph of each centroid's nearest ones.

    After every round centroids of nearly empty cells move next to those of the
    fullest cells, which splits the latter.
    """
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    count = min(count, len(sample))
    centroids = sample[rng.choice(len(sample), count, replace=False)]
    for turn in range(rounds):
        near = np.concatenate([squared(part, centroids).argmin(1) for part in np.array_split(sample, -(-len(sample) // 4096))])
        sizes = np.bincount(near, minlength=count)
        for c in np.flatnonzero(sizes):
            centroids[c] = sample[near == c].mean(0)
        if turn < rounds - 2:
            by_size = np.argsort(sizes)
            for small, large in zip(by_size, by_size[::-1]):
                if sizes[small] * 4 >= len(sample) / count or sizes[large] * count <= 2 * len(sample):
                    break
                centroids[small] = sample[rng.choice(np.flatnonzero(near == large))]
    between = squared(centroids, centroids)
    edges = np.argsort(between, axis=1)[:, 1:DEGREE + 1]
    far = rng.integers(0, count, (count, 4))  # a few long edges keep the graph in one piece
    entries = rng.choice(count, min(count, 32), replace=False)
    return Graph(centroids, np.concatenate([edges, far], axis=1), entries)


def walk(graph: Graph, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to BEAM nearest centroids of each vector found by best-first steps, with distances."""
    beam = min(BEAM, len(graph.centroids))
    norms = (graph.centroids ** 2).sum(1)
    lengths = (vectors ** 2).sum(1)[:, None]

    def tidy(ids: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(ids, axis=1, kind="stable")
        ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
        far[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)

    def distance(ids: np.ndarray) -> np.ndarray:
        return np.maximum(lengths + norms[ids] - 2 * np.einsum("nd,nkd->nk", vectors, graph.centroids[ids]), 0)

    ids = np.tile(graph.entries, (len(vectors), 1))
    ids, far = tidy(ids, distance(ids))
    for width in (4, 4, 8, 8, 16, 16):
        open_ids = graph.edges[ids[:, :width]].reshape(len(vectors), -1)
        ids, far = tidy(np.concatenate([ids, open_ids], 1), np.concatenate([far, distance(open_ids)], 1))
    return ids, np.sqrt(far)


def usable(vectors: DataFrame, id_name: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(vec_id, embedding as doubles) of the vectors that can be compared: not
    null or zero, without null or non-finite parts, of the most common length."""
    numbers = F.col(column).cast("array<double>")
    sound = (F.col(column).isNotNull() & F.col(id_name).isNotNull() & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    found = vectors.select(F.col(id_name).alias("vec_id"), numbers.alias("embedding")).where(sound)
    length = found.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("embedding") == (length["n"] if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def lists_of(vectors: DataFrame, graph: Graph, ratio: float, most: int, held: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """Rows (vec_id, embedding, list): the centroids within ``ratio`` of the nearest, and
    the next ones until their lists, which have ``held`` entries each, hold ``least``."""
    held = np.zeros(len(graph.centroids), np.int64) if held is None else held
    shipped = vectors.sparkSession.sparkContext.broadcast((graph, held))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                graph, held = shipped.value
                ids, far = walk(graph, matrix(part.column("embedding")))
                before = np.cumsum(held[ids], axis=1) - held[ids]
                wanted = (far <= far[:, :1] * ratio + 1e-12) | (before < least)
                chosen = np.isfinite(far) & wanted & (np.arange(far.shape[1]) < most)
                row, place = np.nonzero(chosen)
                out = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([out.column("vec_id"), out.column("embedding"), pa.array(ids[row, place], pa.int64())],
                                                 names=["vec_id", "embedding", "list"])
    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, embedding array<double>, list long")


def nearest_in_block(table: pa.Table, k: int) -> pa.Table:
    """The k nearest stored vectors of each query in one block, by exact distance."""
    query = table.column("is_query").to_numpy()
    ids, data = table.column("vec_id").to_numpy(), matrix(table.column("embedding"))
    asked, stored, names, base = ids[query], ids[~query], data[query], data[~query]
    repeated = len(np.unique(stored)) < len(stored)
    out: tuple[list, list, list] = ([], [], [])
    for at in range(0, len(asked), 256):
        rough = squared(names[at:at + 256], base)
        for i, row in enumerate(rough, at):
            row[stored == asked[i]] = np.inf
            if k < len(row) and not repeated:
                limit = np.partition(row, k - 1)[k - 1]
                close = np.flatnonzero(row <= limit + 1e-9 * (limit + (names[i] ** 2).sum() + 1e-300))
            else:
                close = np.flatnonzero(row < np.inf)
            close = close[row[close] < np.inf]
            exact = np.sqrt(((base[close] - names[i]) ** 2).sum(1))
            best = np.lexsort((stored[close], exact))
            if repeated:  # an id counts once, at its smallest distance
                best = best[np.sort(np.unique(stored[close][best], return_index=True)[1])]
            best = best[:k]
            out[0].extend([asked[i]] * len(best))
            out[1].extend(stored[close][best])
            out[2].extend(exact[best])
    return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})


def searched(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The k nearest stored vectors of each query among the lists it asks, from rows
    (vec_id, embedding, list) of both."""
    parts = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    blocks = parts(stored, "stored_parts").join(parts(asked, "asked_parts"), "list")
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    both = (stored.join(blocks, "list").select("list", own("stored_parts").alias("part"), every("asked_parts").alias("turn"),
                                               F.lit(False).alias("is_query"), "vec_id", "embedding")
            .unionByName(asked.join(blocks, "list").select("list", every("stored_parts").alias("part"), own("asked_parts").alias("turn"),
                                                           F.lit(True).alias("is_query"), "vec_id", "embedding")))
    found = both.groupBy("list", "part", "turn").applyInArrow(lambda t: nearest_in_block(t, k), "query_id long, vec_id long, score double")
    closest = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return closest.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank, vec_id, score.

    ``vectors`` holds (vec_id, embedding); ``is_query`` is a condition on vec_id.
    The score is the Euclidean distance in double precision; ties go to the
    smaller vec_id.  Vectors that are null, zero, of another length or with null
    or non-finite parts neither ask nor answer; rows that repeat a vec_id count
    once at their smallest distance.  The index holds every vector; only the
    centroids rest on a sample (``SAMPLE``).  Lists and their queries are cut
    into blocks of ``BLOCK``, so one very common vector does not fill a task.
    """
    points = staged(usable(vectors), "vectors")
    total = points.count()
    if not total:
        return points.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / total) * (1 << 30))
    sample = points.where(chance).select("embedding").toArrow()
    if sample.num_rows == 0:
        sample = points.select("embedding").limit(1).toArrow()
    graph = build_graph(matrix(sample.column("embedding")), max(1, min(total // LIST_SIZE, MOST_CENTROIDS, sample.num_rows // 4)))
    stored = staged(lists_of(points, graph, STORE_RATIO, REPLICAS), "postings")
    counts = stored.groupBy("list").count().toArrow()
    held = np.zeros(len(graph.centroids), np.int64)
    held[counts.column("list").to_numpy()] = counts.column("count").to_numpy()
    asked = staged(lists_of(points.where(is_query), graph, PROBE_RATIO, BEAM, held, LEAST_HELD * k), "probes")
    found = staged(searched(stored, asked, k), "nearest")
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = staged(points.where(is_query).join(complete, "vec_id", "left_anti"), "short")
    if short.isEmpty():
        return found
    everywhere = F.lit(0).cast("long").alias("list")
    again = searched(points.select("*", everywhere), short.select("*", everywhere), k)
    return found.join(complete.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").select(found.columns).unionByName(again)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
