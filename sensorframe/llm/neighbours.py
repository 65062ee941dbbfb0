"""Approximate nearest neighbours by small-world graphs, one per shard.

Distinct vectors are dealt to shards by hash. Each shard's vectors are linked
into a hierarchical navigable small-world graph, stored as one row of flat
arrays. A search walks the graph of every shard and keeps the nearest of all
results; distances are exact, only the choice of candidates is approximate.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sensorframe.llm.tables import read, written

LINKS = 16
BUILD_WIDTH = 48
SEARCH_WIDTH = 96
SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096


@dataclass
class Graph:
    """``links[level, node]`` holds neighbours, -1 where there is none."""

    vectors: np.ndarray
    links: np.ndarray
    entry: int = 0

    def search(self, query: np.ndarray, starts: list[int], width: int, level: int) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes met on a best-first walk, nearest first."""
        seen = np.zeros(len(self.vectors), bool)
        seen[starts] = True
        gap = self.vectors[starts] - query
        near = list(zip(np.einsum("ij,ij->i", gap, gap).tolist(), starts))
        heapq.heapify(near)
        best = [(-d, n) for d, n in near]
        heapq.heapify(best)
        links = self.links[level]
        while near:
            d, node = heapq.heappop(near)
            if len(best) >= width and d > -best[0][0]:
                break
            around = links[node]
            around = around[around >= 0]
            around = around[~seen[around]]
            if not len(around):
                continue
            seen[around] = True
            gap = self.vectors[around] - query
            for d, n in zip(np.einsum("ij,ij->i", gap, gap).tolist(), around.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (-d, n))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, n))
                else:
                    continue
                heapq.heappush(near, (d, n))
        return sorted((-d, n) for d, n in best)

    def descend(self, query: np.ndarray, level: int) -> list[int]:
        """Where to start on ``level``: the nearest node found on the levels above."""
        starts = [self.entry]
        for above in range(len(self.links) - 1, level, -1):
            starts = [self.search(query, starts, 1, above)[0][1]]
        return starts

    def nearest(self, query: np.ndarray, width: int) -> list[tuple[float, int]]:
        return self.search(query, self.descend(query, 0), width, 0)


def spread_out(vectors: np.ndarray, found: list[tuple[float, int]], most: int) -> list[tuple[float, int]]:
    """Near nodes in different directions: each nearer to the new node than to
    those chosen before; the nearest others fill up."""
    nodes = vectors[[n for _, n in found]]
    squares = np.einsum("ij,ij->i", nodes, nodes)
    between = squares[:, None] + squares[None, :] - 2 * nodes @ nodes.T
    chosen: list[int] = []
    for i, (d, _) in enumerate(found):
        if len(chosen) == most:
            break
        if not chosen or d < between[i, chosen].min():
            chosen.append(i)
    rest = [i for i in range(len(found)) if i not in chosen]
    return [found[i] for i in chosen + rest[: most - len(chosen)]]


def build_graph(vectors: np.ndarray, links: int = LINKS, width: int = BUILD_WIDTH) -> Graph:
    """Inserts the vectors one by one; levels come from a fixed random seed."""
    n = len(vectors)
    draws = 1 - np.random.default_rng(7).random(n)
    tops = np.floor(-np.log(draws) / math.log(links)).astype(int)
    graph = Graph(vectors, np.full((tops.max() + 1, n, 2 * links), -1, np.int32))
    gaps = np.full(graph.links.shape, np.inf)
    highest, graph.entry = tops[0], 0
    for node in range(1, n):
        starts = [graph.entry]
        for level in range(highest, -1, -1):
            if level > tops[node]:
                starts = [graph.search(vectors[node], starts, 1, level)[0][1]]
                continue
            found = graph.search(vectors[node], starts, width, level)
            starts = [m for _, m in found]
            for i, (d, m) in enumerate(spread_out(vectors, found, links)):
                graph.links[level, node, i], gaps[level, node, i] = m, d
                worst = int(gaps[level, m].argmax())
                if d < gaps[level, m, worst]:
                    graph.links[level, m, worst], gaps[level, m, worst] = node, d
        if tops[node] > highest:
            highest, graph.entry = tops[node], node
    return graph


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id, vector`` (doubles) without null, zero or non-finite vectors."""
    numbers = F.transform(F.col(vector), lambda x: x.cast("double") + F.lit(0.0))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        rows.select(F.col(vec_id).cast("long").alias("vec_id"), numbers.alias("vector"))
        .where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
        .where(F.coalesce(fine, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    )


def build_index(vectors: DataFrame, neighbours: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard and vector length with its graph as flat arrays.

    Equal vectors are one node that keeps its ``neighbours + 1`` smallest ids,
    all that a result can hold.
    """
    ranked = W.partitionBy("vector").orderBy("vec_id")
    nodes = written(
        vectors.distinct()
        .withColumn("nth", F.row_number().over(ranked))
        .where(F.col("nth") <= neighbours + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "nodes",
    )
    shards = max(1, math.ceil(nodes.count() / shard_vectors))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ids", key=lambda ids: ids.str[0])
        graph = build_graph(np.stack(group["vector"].to_numpy()).astype(np.float64))
        ids = group["ids"].tolist()
        row = {
            "size": group["size"].iloc[0],
            "shard": group["shard"].iloc[0],
            "entry": int(graph.entry),
            "levels": len(graph.links),
            "vectors": graph.vectors.tobytes(),
            "links": graph.links.tobytes(),
            "ids": np.concatenate(ids).astype(np.int64).tobytes(),
            "copies": np.array([len(i) for i in ids], np.int64).tobytes(),
        }
        return pd.DataFrame([row])

    return written(
        nodes.withColumns({"size": F.size("vector"), "shard": F.pmod(F.xxhash64("vector"), F.lit(shards))})
        .groupBy("size", "shard")
        .applyInPandas(
            build,
            "size int, shard long, entry int, levels int, vectors binary, links binary, ids binary, copies binary",
        ),
        "graphs",
    )


def nearest_neighbours(
    index: DataFrame, queries: DataFrame, neighbours: int, width: int = SEARCH_WIDTH
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest found for each distinct query.

    Repeated query rows are answered once.
    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller ``vec_id``. A query never finds its own id. Only vectors of the
    query's length are candidates.
    """
    queries = queries.distinct()
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    # Each block of queries meets each shard in a task of its own.
    asked = queries.withColumns({"size": F.size("vector"), "block": block}).join(
        written(index.select("size", "shard"), "shards"), "size"
    )
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if not len(shard) or not len(asked):
            return pd.DataFrame({n: [] for n in names})
        row = shard.iloc[0]
        vectors = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
        links = np.frombuffer(row["links"], np.int32).reshape(row["levels"], len(vectors), -1)
        graph = Graph(vectors, links, row["entry"])
        ids, copies = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["copies"], np.int64)
        ends = np.cumsum(copies)
        rows = []
        for query, vector in zip(asked["vec_id"], asked["vector"]):
            found = [
                (math.sqrt(d), int(i))
                for d, n in graph.nearest(np.asarray(vector, np.float64), width)
                for i in ids[ends[n] - copies[n] : ends[n]]
                if i != query
            ]
            rows += [(query, i, d) for d, i in sorted(found)[:neighbours]]
        return pd.DataFrame(rows, columns=names)

    found = (
        graphs.groupBy("size", "shard", "block")
        .cogroup(asked.groupBy("size", "shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = W.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = usable_vectors(read(spark, base_dir, "embeddings"), "vec_id", "embedding")
    index = build_index(vectors, 10)
    return nearest_neighbours(index, vectors.where("vec_id % 100 = 0"), 10)
