"""Approximate nearest neighbours from balanced posting lists."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.reuse import stored
from tessera.sources.files import read_table

#: Vectors that the lists' centroids are fitted on, and lists whose centroids every task holds, at most.
TRAINING_VECTORS, MAX_LISTS = 40_000, 8192
#: Vectors for each list. Where that takes more than MAX_LISTS lists, each list is divided.
LIST_VECTORS = 150
#: The parts of a divided list are fitted on about so many of its vectors for each part.
PART_SAMPLE = 20
#: A vector goes into so many parts of a list at most, by the same ratio as into lists.
PART_COPIES = 3
#: A vector goes into so many lists at most, each at most this much farther than its nearest.
COPIES, COPY_RATIO = 8, 1.2
#: A list is left out for a vector if a chosen list's centroid is nearer to it than this part of the vector's distance.
BEHIND = 0.4
#: A query looks into so many lists at most, each at most this much farther than its nearest.
PROBES, PROBE_RATIO = 96, 1.6
#: It looks into so many lists in any case: a centroid may happen to lie next to it.
LEAST_PROBES = 24
#: Vectors or queries that are compared in one go.
BLOCK = 1024


class Lists(NamedTuple):
    """Centroids of posting lists and a graph that leads from each to near ones."""

    centroids: np.ndarray
    graph: np.ndarray
    entries: np.ndarray


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def halved(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centroids of equally large groups of a sample.

    The sample is halved again and again across its widest direction, so
    dense regions get as many more lists as they have more vectors.
    """
    groups = [np.arange(len(sample))]
    while len(groups) < lists:
        groups.sort(key=len)
        rows = groups.pop()
        if len(rows) < 2:
            groups.append(rows)
            break
        centred = sample[rows] - sample[rows].mean(0)
        order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")
        groups += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return np.stack([sample[g].mean(0) for g in groups])


def fit_lists(sample: np.ndarray, lists: int, links: int = 24) -> Lists:
    """Centroids of a sample's groups, and their neighbour graph."""
    centroids = halved(sample, lists)
    near = np.concatenate([np.argsort(_squares(centroids[i:i + 512], centroids), axis=1, kind="stable")[:, :links + 1] for i in range(0, len(centroids), 512)])
    entries = np.unique(np.linspace(0, len(centroids) - 1, int(np.sqrt(len(centroids))) + 1).astype(int))
    far = np.random.default_rng(0).integers(0, len(centroids), (len(centroids), 4))
    return Lists(centroids, np.concatenate([near, far], 1), entries)


def nearest_lists(vectors: np.ndarray, lists: Lists, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroids of each vector and their distances, found by walking the graph for all vectors at once.

    Each vector keeps its best centroids so far and goes on to the neighbours
    of the nearest one that it has not left yet, until all have been left.
    """
    n, k = len(vectors), len(lists.centroids)
    beam = min(max(wanted, 16), k)
    seen = np.zeros((n, k), bool)
    rows = np.arange(n)[:, None]
    found = np.broadcast_to(lists.entries, (n, len(lists.entries)))
    seen[rows, found] = True
    squares = _squares(vectors, lists.centroids[lists.entries])
    left = np.zeros(found.shape, bool)
    size = (lists.centroids ** 2).sum(1)
    own = (vectors ** 2).sum(1)
    while True:
        order = np.argsort(squares, axis=1, kind="stable")[:, :beam]
        found, squares, left = found[rows, order], squares[rows, order], left[rows, order]
        open_ = np.where(left, np.inf, squares)
        step = open_.argmin(1)
        live = np.flatnonzero(np.isfinite(open_[np.arange(n), step]))
        if not len(live):
            return found[:, :wanted], np.sqrt(squares[:, :wanted])
        left[live, step[live]] = True
        next_ = lists.graph[found[live, step[live]]]
        new = ~seen[live[:, None], next_]
        # A centroid that the graph lists twice counts once.
        order = np.argsort(next_, axis=1, kind="stable")
        twice = np.zeros_like(new)
        ordered = np.take_along_axis(next_, order, 1)
        np.put_along_axis(twice, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
        new &= ~twice
        seen[live[:, None], next_] = True
        there = size[next_] + own[live, None] - 2 * np.einsum("nd,nkd->nk", vectors[live], lists.centroids[next_])
        more = np.full((n, next_.shape[1]), np.inf)
        more[live] = np.where(new, np.maximum(there, 0), np.inf)
        ids = np.zeros((n, next_.shape[1]), found.dtype)
        ids[live] = next_
        found, squares = np.concatenate([found, ids], 1), np.concatenate([squares, more], 1)
        left = np.concatenate([left, np.isinf(more)], 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _assign(lists: Broadcast, most: int, ratio: float, spread: bool, least: int = 1):
    """One row for each vector and list; with ``spread``, lists that lie behind a chosen one are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = lists.value
        step = max(64, min(2048, 16_000_000 // len(index.centroids)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                found, far = nearest_lists(_matrix(part["vector"]).astype(np.float64), index, most)
                keep = far <= ratio * far[:, :1] + 1e-9
                keep[:, :least] = True
                keep &= np.isfinite(far)
                for j in range(1, found.shape[1] if spread else 0):
                    between = np.linalg.norm(index.centroids[found[:, j]][:, None] - index.centroids[found[:, :j]], axis=2)
                    keep[:, j] &= ~((between < BEHIND * far[:, j, None]) & keep[:, :j]).any(1)
                row, place = np.nonzero(keep)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(found[row, place].astype(np.int64)), taken["vec_id"], taken["vector"]], names=["list", "vec_id", "vector"])
    return run


def _fit_parts(parts: int):
    """Centroids of the parts of each list, from a sample of its vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors = batch["ids"][i].values, batch["vectors"][i].values
                sample = vectors.to_numpy().reshape(len(ids), -1).astype(np.float64)
                centroids = pa.array([halved(sample, parts).ravel()], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch["list"].slice(i, 1), centroids], names=["list", "centroids"])
    return run


def _nearest_parts(most: int, ratio: float, parts: int):
    """For each vector of a block the nearest parts of the block's list, numbered over all lists, and their distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors = batch["ids"][i].values, batch["vectors"][i].values
                there = vectors.to_numpy().reshape(len(ids), -1).astype(np.float64)
                centroids = batch["centroids"][i].values.to_numpy().reshape(-1, there.shape[1]) if batch["centroids"][i].is_valid else there[:1]
                far = np.sqrt(_squares(there, centroids))
                order = np.argsort(far, axis=1, kind="stable")[:, :most]
                far = np.take_along_axis(far, order, 1)
                row, place = np.nonzero(far <= ratio * far[:, :1] + 1e-9)
                yield pa.RecordBatch.from_arrays([pa.array(batch["list"][i].as_py() * parts + order[row, place]), ids.take(pa.array(row)), pa.array(far[row, place])],
                                                 names=["list", "vec_id", "far"])
    return run


def divide_lists(postings: DataFrame, probes: DataFrame, vectors: DataFrame, asked: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
    """Divide every list into parts around centroids of its own; gives postings and probes of parts in place of lists.

    A query looks into the nearest PROBES parts of all its lists. So the
    vectors it is compared with do not grow with the table, only the centroids.
    """
    sizes = postings.groupBy("list").count()
    drawn = F.pmod(F.xxhash64("vec_id", "list"), F.lit(1 << 30)) * F.col("count") < F.lit(float(PART_SAMPLE * parts)) * (1 << 30)
    sampled = postings.join(sizes, "list").where(drawn).groupBy("list").agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    centroids = stored(sampled.select("list", F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("vectors"))
                       .mapInArrow(_fit_parts(parts), "list long, centroids array<double>"), "parts")

    def near(rows: DataFrame, most: int, ratio: float) -> DataFrame:
        placed = _blocks(rows, "ids", "vectors").join(centroids, "list", "left")
        return placed.mapInArrow(_nearest_parts(most, ratio, parts), "list long, vec_id long, far double")

    divided = near(postings, PART_COPIES, COPY_RATIO).drop("far").join(vectors, "vec_id")
    nearest = F.row_number().over(Window.partitionBy("vec_id").orderBy("far", "list"))
    chosen = near(probes, PROBES, PROBE_RATIO).withColumn("place", nearest).where(F.col("place") <= PROBES).select("list", "vec_id")
    return stored(divided.select("list", "vec_id", "vector"), "divided"), stored(chosen.join(asked, "vec_id").select("list", "vec_id", "vector"), "chosen")


def _blocks(postings: DataFrame, ids: str, vectors: str) -> DataFrame:
    """Rows of up to about BLOCK vectors of one list, however long the list."""
    parts = postings.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    return (postings.join(parts, "list").groupBy("list", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
            .select("list", F.col("rows.vec_id").alias(ids), F.flatten("rows.vector").alias(vectors)))


def _compare(most: int):
    """The nearest vectors of a block for each query of a block, by exact distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, vectors = (batch[c][i].values.to_numpy() for c in ("query_ids", "vec_ids"))
                asked = batch["query_vectors"][i].values.to_numpy().reshape(len(queries), -1).astype(np.float64)
                there = batch["vectors"][i].values.to_numpy().reshape(len(vectors), -1).astype(np.float64)
                order = np.argsort(vectors)
                vectors, there = vectors[order], there[order]
                ids, near, far = [], [], []
                for query, vector in zip(queries, asked):
                    distance = np.sqrt(((there - vector) ** 2).sum(1))
                    distance[vectors == query] = np.inf
                    best = np.argsort(distance, kind="stable")[:most]
                    best = best[np.isfinite(distance[best])]
                    ids.append(np.full(len(best), query))
                    near.append(vectors[best])
                    far.append(distance[best])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, near, far)], names=["query_id", "vec_id", "score"])
    return run


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, most: int = 10, max_lists: int = MAX_LISTS, list_vectors: int = LIST_VECTORS) -> DataFrame:
    """For each query its nearest vectors by Euclidean distance: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a vector with the query's own id is
    not its neighbour. Vectors are kept in posting lists around centroids. A
    vector near a border is copied into several lists. A query walks a graph
    of the centroids, held in memory, and reads the lists whose distance is
    within a ratio of the nearest one's. Distances in these lists are exact,
    in double precision; ties go to the smaller vec_id.

    Centroids are fitted on a bounded sample; every vector is in the index.
    Beyond ``max_lists`` lists of about ``list_vectors`` vectors, lists are divided
    into parts with centroids of their own, fitted and searched in tasks.
    Lists and queries are compared in blocks of bounded size. Of equal vectors
    only the most + 1 with the smallest ids can be among the nearest, so only
    these are indexed. Null and zero vectors and such with null, infinite or
    undefined components take no part, nor do vectors of another length than
    most have. A query with fewer candidates has fewer rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = rows.where(F.size("vector") == lengths["length"]).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= most + 1).drop("copy")
    rows = stored(rows, "vectors")
    count = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).select("vector").toArrow()
    lists = spark.sparkContext.broadcast(fit_lists(_matrix(sample["vector"].combine_chunks()).astype(np.float64), min(max_lists, -(-count // list_vectors))))
    schema = f"list long, vec_id long, vector {rows.schema['vector'].dataType.simpleString()}"
    postings = stored(rows.mapInArrow(_assign(lists, COPIES, COPY_RATIO, True), schema), "postings")
    asked = queries.where(usable("embedding") & (F.size("embedding") == lengths["length"])).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(rows.schema["vector"].dataType).alias("vector"))
    probes = stored(asked.mapInArrow(_assign(lists, PROBES, PROBE_RATIO, False, LEAST_PROBES), schema), "probes")
    parts = -(-count // (list_vectors * max_lists))
    if parts > 1:
        postings, probes = divide_lists(postings, probes, rows, asked, parts)
    pairs = _blocks(probes, "query_ids", "query_vectors").join(_blocks(postings, "vec_ids", "vectors"), "list")
    found = pairs.select("query_ids", "query_vectors", "vec_ids", "vectors").mapInArrow(_compare(most), "query_id long, vec_id long, score double").distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
