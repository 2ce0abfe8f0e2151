"""Approximate nearest neighbours through learned partitions.

A neighbour graph of a sample is cut into partitions of equal size that keep
neighbours together. A small classifier learns to tell from a vector which
partitions hold its neighbours. Every vector is stored in its most probable
partition; a query is compared with all vectors of its several most probable
ones. How many those are is measured on the sample, for a stated recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import read_table, stored

# Vectors per block of a partition, and queries that meet a block at once.
BLOCK = 4_096


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other points of each unit vector, by blocks of rows."""
    found, points = [], points.astype(np.float32)
    for start in range(0, len(points), 200):
        scores = -points[start : start + 200] @ points.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = np.inf
        found.append(np.argpartition(scores, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(found)


def _balanced(scores: np.ndarray, room: int) -> np.ndarray:
    """Each row's best column, with at most ``room`` rows to a column; clear cases first."""
    ranked = np.argsort(-scores, axis=1, kind="stable")
    top = np.take_along_axis(scores, ranked[:, :2], axis=1)
    free, chosen = np.full(scores.shape[1], room), np.zeros(len(scores), dtype=np.int64)
    for row in np.argsort(top[:, -1] - top[:, 0], kind="stable"):
        chosen[row] = next(column for column in ranked[row] if free[column])
        free[chosen[row]] -= 1
    return chosen


def partition_graph(points: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A partition for every point: equal sizes, few neighbours apart."""
    room = -(-len(points) // parts)
    centres = points[np.random.default_rng(5).choice(len(points), parts, replace=False)]
    chosen = _balanced(points @ centres.T, room)
    for _ in range(rounds):
        near = np.zeros((len(points), parts))
        np.add.at(near, (np.repeat(np.arange(len(points)), graph.shape[1]), chosen[graph].ravel()), 1)
        np.add.at(near, (graph.ravel(), np.repeat(chosen, graph.shape[1])), 1)
        chosen = _balanced(near + points @ _unit(np.stack([points[chosen == p].sum(axis=0) + 1e-12 for p in range(parts)])).T, room)
    return chosen


@dataclass
class Router:
    """A softmax classifier from unit vectors to partitions, and how many to visit."""

    weights: np.ndarray
    visits: int

    def ranked(self, points: np.ndarray) -> np.ndarray:
        return np.argsort(-(points @ self.weights), axis=1, kind="stable")


def fit_router(sample: np.ndarray, parts: int, recall: float = 0.97, k: int = 10, steps: int = 300) -> Router:
    """Learns partitions and routing from sampled vectors."""
    points = _unit(sample.astype(np.float64))
    if parts < 2 or len(points) <= max(k, parts):
        return Router(np.zeros((points.shape[1], 1)), 1)
    graph = neighbour_graph(points, k)
    chosen = partition_graph(points, graph, parts)
    wanted = np.zeros((len(points), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(points)), k), chosen[graph].ravel()), 1 / k)
    weights = np.zeros((points.shape[1], parts))
    speed = np.zeros_like(weights)
    for _ in range(steps):
        logits = points @ weights
        given = np.exp(logits - logits.max(axis=1, keepdims=True))
        given /= given.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + points.T @ (wanted - given) / len(points)
        weights += 5.0 * speed
    router = Router(weights, parts)
    ranks = np.argsort(router.ranked(points), axis=1)
    stored_in = ranks.argmin(axis=1)
    visited = np.take_along_axis(ranks, stored_in[graph], axis=1)
    router.visits = int(np.searchsorted(np.cumsum(np.bincount(visited.ravel(), minlength=parts)) / visited.size, recall)) + 1
    return router


def usable(vector: Column) -> Column:
    """Vectors that have a direction: no null or non-finite component, not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0)


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best rows of one block, by exact cosine in double precision."""
    found = []
    if len(queries) and len(rows):
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        units = vectors / lengths[:, None]
        for start in range(0, len(queries), 256):
            part = queries[start : start + 256]
            asked = np.stack(part["vector"]).astype(np.float64)
            sizes = np.sqrt((asked * asked).sum(axis=1))
            rough = (asked / sizes[:, None]) @ units.T
            rough[part["query_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
            last = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            for i, query in enumerate(part["query_id"]):
                # Rounding in the product above must not decide between equals.
                near = np.flatnonzero((rough[i] >= last[i] - 1e-9) & (rough[i] > -np.inf))
                scores = (vectors[near] * asked[i]).sum(axis=1) / (lengths[near] * sizes[i])
                best = np.lexsort((ids[near], -scores))[:k]
                found.extend(zip([query] * len(best), ids[near][best], scores[best]))
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(vectors: DataFrame, queries: Column, k: int = 5, sample: int = 10_000, rows_per_part: int = 1_500, recall: float = 0.97) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k nearest found.

    Takes ``vec_id`` and ``vector``; ``queries`` tells which rows are queries.
    The router is fitted on about ``sample`` vectors chosen by a hash of their
    id; all vectors are indexed. Unusable vectors, those of another length than
    most, and rows without an id take no part. Of rows that repeat an id, one
    counts. Equal scores go to the smaller id. A query of a table with no more
    than k others gets them all.
    """
    spark = vectors.sparkSession
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    good = stored(good.withColumn("asks", F.coalesce(queries, F.lit(False))), "vectors")
    sizes = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = sizes[0]
    good = good.where(F.size("vector") == size)
    drawn = good.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < min(1.0, sample / total) * 1_000_000)
    points = np.array(drawn.select("vector").toPandas()["vector"].tolist(), dtype=np.float64).reshape(-1, size)
    parts = int(np.clip(total // rows_per_part, 1, max(1, len(points) // 150)))
    router = fit_router(points, parts, recall)
    shared = spark.sparkContext.broadcast(router)

    def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(shared.value.ranked(_unit(np.stack(batch).astype(np.float64))).astype(np.int32)))

    routed = stored(good.withColumn("parts", F.pandas_udf(route, "array<int>")("vector")), "routed-vectors")
    # One row per partition.
    held = {r["part"]: r for r in routed.groupBy(F.col("parts")[0].alias("part")).count().collect()}
    rows_in = [held[p]["count"] if p in held else 0 for p in range(parts)]
    held_rows = F.array(*(F.lit(n) for n in rows_in))
    # On past the usual number of partitions while those visited hold too few rows.
    before = lambda i: F.aggregate(F.slice("parts", 1, i), F.lit(0), lambda n, p: n + F.get(held_rows, p).cast("int"))
    visited = F.filter("parts", lambda p, i: (i < router.visits) | (before(i) <= k))
    asked = routed.where("asks").select(F.col("vec_id").alias("query_id"), "vector", F.explode(visited).alias("part"))
    asked_in = {r["part"]: r["count"] for r in asked.groupBy("part").count().collect()}
    blocks = F.array(*(F.lit(-(-n // BLOCK)) for n in rows_in))
    groups = F.array(*(F.lit(-(-asked_in.get(p, 0) // BLOCK)) for p in range(parts)))

    def spread(key: str, own: Column, other: Column) -> list[Column]:
        """A fixed place among the own blocks, against every block of the other side."""
        place = F.pmod(F.xxhash64(key), F.greatest(F.get(own, F.col("part")), F.lit(1))).cast("int")
        return [place.alias("own"), F.explode(F.when(F.get(other, F.col("part")) > 0, F.sequence(F.lit(0), F.get(other, F.col("part")) - 1))).alias("other")]

    left = asked.select("query_id", "vector", "part", *spread("query_id", groups, blocks)).withColumnsRenamed({"own": "group", "other": "block"})
    right = routed.select("vec_id", "vector", F.col("parts")[0].alias("part"))
    right = right.select("vec_id", "vector", "part", *spread("vec_id", blocks, groups)).withColumnsRenamed({"own": "block", "other": "group"})
    cell = ["part", "block", "group"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(lambda q, r: _nearest(q, r, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
