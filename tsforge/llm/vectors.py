"""Nearest neighbours by a hierarchical k-means tree with best-bin-first search.

The tree is fitted on a bounded sample and every vector is filed under a leaf. A
query visits leaves in the order in which a priority queue over the distances to
node centres yields them. How many it must visit is calibrated: for some queries
the true neighbours are found by brute force, and visits widen until enough of
them lie in visited leaves. A query whose leaves hold too few vectors visits more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.session import materialize

#: Vectors, chosen by a hash of their id, on which the tree is fitted.
SAMPLE_VECTORS = 20_000
BRANCHES = 16
#: A node with fewer sampled vectors is a leaf.
LEAF_SAMPLE = 64
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.97
#: Vectors that one task searches; a fuller leaf is spread over several tasks.
TASK_VECTORS = 10_000


class Tree(NamedTuple):
    centres: np.ndarray  #: one row per node; node 0 is the root
    children: list[list[int]]  #: of inner nodes; empty for leaves


def _clusters(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = points[rng.choice(len(points), BRANCHES, replace=False)]
    for _ in range(10):
        near = _nearest(points, centres)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres, _nearest(points, centres)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def fit_tree(points: np.ndarray) -> Tree:
    """Split the points by k-means, then each part again, until parts are small."""
    rng = np.random.default_rng(7)
    centres, children, open_ = [points.mean(0)], [[]], [(0, points)]
    while open_:
        node, part = open_.pop()
        if len(part) < max(LEAF_SAMPLE, BRANCHES):
            continue
        means, near = _clusters(part, rng)
        if len(np.unique(near)) < 2:  # equal vectors
            continue
        for k in np.unique(near).tolist():
            children[node].append(len(centres))
            open_.append((len(centres), part[near == k]))
            centres.append(means[k])
            children.append([])
    return Tree(np.array(centres), children)


def leaf_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    """The leaf of each point: the nearest child at every level."""
    leaf, open_ = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
    while open_:
        node, rows = open_.pop()
        leaf[rows] = node
        if tree.children[node] and len(rows):
            near = _nearest(points[rows], tree.centres[tree.children[node]])
            open_ += [(child, rows[near == k]) for k, child in enumerate(tree.children[node])]
    return leaf


def leaves_by_priority(tree: Tree, query: np.ndarray) -> Iterator[int]:
    """Leaves in best-bin-first order."""
    distance = ((tree.centres - query) ** 2).sum(1).tolist()
    queue = [(0.0, 0)]
    while queue:
        _, node = heapq.heappop(queue)
        if not tree.children[node]:
            yield node
        for child in tree.children[node]:
            heapq.heappush(queue, (distance[child], child))


def matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) that can be searched.

    Left out are null ids, and vectors that are null, zero, of another length than
    most, or hold null or non-finite components.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.select("vec_id", vector.alias("vector")).where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _best(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, float]]:
    """The k nearest rows but the query's own, ties to the smaller id."""
    distance = np.sqrt(((vectors - query) ** 2).sum(1))
    distance[ids == query_id] = np.inf
    if len(ids) > k:
        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        ids, distance = ids[near], distance[near]
    order = np.lexsort((ids, distance))[:k]
    return [(i, d) for i, d in zip(ids[order].tolist(), distance[order].tolist(), strict=True) if d < np.inf]


def _merge(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def brute_force(vectors: DataFrame, queries: dict[int, np.ndarray], k: int) -> DataFrame:
    """True neighbours of a bounded set of queries among all `vectors` (vec_id, vector)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), matrix(batch.column(1))
            out = [(q, i, d) for q, query in queries.items() for i, d in _best(ids, rows, q, query, k)]
            yield pa.RecordBatch.from_pylist([{"query_id": q, "vec_id": i, "score": d} for q, i, d in out], pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    return _merge(vectors.select("vec_id", "vector").mapInArrow(run, "query_id long, vec_id long, score double"), k)


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10, recall: float = TARGET_RECALL) -> DataFrame:
    """The k nearest found rows of `table` for each row of `queries` (both vec_id, embedding).

    Nearness is Euclidean distance in double precision; a row is not its own
    neighbour, and of equal distances the smaller id comes first. Repeated query ids
    are searched once. Returns query_id, rank from 1, vec_id and score, the distance.
    """
    spark = table.sparkSession
    vectors, asked = materialize(usable_vectors(table)), usable_vectors(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"), F.count("*").alias("own"))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).collect()
    trial = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).collect()
    if not sample or not trial:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(np.array([r["vector"] for r in sample]))

    def file_under(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf_of(tree, matrix(batch.column(1))))], ["vec_id", "vector", "leaf"])

    filed = materialize(vectors.mapInArrow(file_under, "vec_id long, vector array<double>, leaf long"))

    trial = {r["vec_id"]: np.array(r["vector"]) for r in trial}
    true = brute_force(vectors, trial, k).select("query_id", "vec_id").distinct().join(filed.select("vec_id", "leaf"), "vec_id").collect()
    place = {q: {leaf: n for n, leaf in enumerate(leaves_by_priority(tree, v), 1)} for q, v in trial.items()}
    needed = sorted(place[r["query_id"]][r["leaf"]] for r in true)
    visits = needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1

    first, pieces, sizes, task, room = {}, {}, {}, 0, TASK_VECTORS
    for row in filed.groupBy("leaf").count().orderBy("leaf").collect():  # one row per leaf of the tree
        sizes[row["leaf"]] = row["count"]
        if row["count"] > room:
            task, room = task + 1, TASK_VECTORS
        first[row["leaf"]], pieces[row["leaf"]] = task, -(-row["count"] // TASK_VECTORS)
        task, room = task + pieces[row["leaf"]] - 1, max(0, room - row["count"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([first[leaf] + i // 100 % pieces[leaf] for i, leaf in rows], pa.int64())], ["vec_id", "vector", "leaf", "task"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, (query, own) in enumerate(zip(matrix(batch.column(1)), batch.column(2).to_pylist(), strict=True)):
                tasks: dict[int, list[int]] = {}
                held = 0
                for n, leaf in enumerate(leaves_by_priority(tree, query)):
                    if n >= visits and held >= k + own:
                        break
                    held += sizes.get(leaf, 0)
                    for t in range(pieces.get(leaf, 0)):
                        tasks.setdefault(first[leaf] + t, []).append(leaf)
                out += [(row, t, leaves) for t, leaves in tasks.items()]
            rows, tasks, leaves = zip(*out, strict=True) if out else ((), (), ())
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(leaves, pa.list_(pa.int64())), pa.array(tasks, pa.int64())], ["query_id", "query", "leaves", "task"])

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(wanted):
            leaf = rows["leaf"].to_numpy()
            order = np.argsort(leaf, kind="stable")
            leaf, ids, points = leaf[order], rows["vec_id"].to_numpy()[order], matrix(rows["vector"].combine_chunks())[order]
            for q, query, leaves in zip(*(wanted[c].to_pylist() for c in ("query_id", "query", "leaves")), strict=True):
                inside = np.isin(leaf, leaves)
                out += [(q, i, d) for i, d in _best(ids[inside], points[inside], q, np.array(query), k)]
        return pa.table([pa.array([r[c] for r in out], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    dealt = filed.mapInArrow(deal, "vec_id long, vector array<double>, leaf long, task long").groupBy("task")
    visiting = asked.mapInArrow(visit, "query_id long, query array<double>, leaves array<long>, task long").groupBy("task")
    found = dealt.cogroup(visiting).applyInArrow(search, "query_id long, vec_id long, score double")
    return _merge(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector among all vectors."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(table, table.where("vec_id % 100 = 0"))
