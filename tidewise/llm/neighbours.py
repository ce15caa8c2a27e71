"""Nearest vectors by largest inner product, found with a forest of random-projection trees.

Each tree halves the vectors again and again by random hyperplanes until a leaf
is reached.  A query walks all trees at once: one priority queue holds the
branches not taken, the most promising first, until enough leaves are visited.
All vectors of those leaves are then scored exactly.

How many leaves are enough depends on the vectors: few where they form clusters, many
where they do not.  It is measured with some queries, whose nearest vectors are found by
comparing them with all.  Trees have the same depth at every size: each leaf that a
query visits gives it some candidates, whose number would else grow with the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewise.llm.storage import load, stored

TREES = 4
#: Hyperplanes from the root of a tree to a leaf.
DEPTH = 6
#: Share of the nearest vectors that a search must find.
RECALL = 0.95
#: Queries that this is measured with.
MEASURED_QUERIES = 128
#: Vectors that the trees are fitted on at most.
SAMPLE_ROWS = 20_000
#: Vectors, and queries, that one task scores against each other at a time.
TILE_ROWS = 4096


@dataclass
class Forest:
    """Hyperplanes of every tree, numbered as in a binary heap from 1; ``norm`` is the largest vector length."""

    planes: np.ndarray
    cuts: np.ndarray
    norm: float

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector (down) in each tree (across)."""
        vectors = self.lifted(vectors)
        found = np.ones((len(vectors), len(self.planes)), np.int64)
        for tree, (planes, cuts) in enumerate(zip(self.planes, self.cuts)):
            side = vectors @ planes.T > cuts
            for _ in range(DEPTH):
                found[:, tree] = 2 * found[:, tree] + side[np.arange(len(vectors)), found[:, tree]]
        return found - 2**DEPTH + 2**DEPTH * np.arange(len(self.planes))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """One more component gives all vectors the same length, so that the nearest has the largest product."""
        rest = np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest])

    def visited(self, queries: np.ndarray, count: int, sizes: list[int], least: int) -> list[list[int]]:
        """The ``count`` most promising leaves with members for each query, from one queue over all trees.

        ``sizes`` has the members of every leaf; more leaves follow until ``least`` vectors are reached.
        """
        scaled = queries * (self.norm / np.sqrt((queries**2).sum(1, keepdims=True)))
        lifted = np.column_stack([scaled, np.zeros(len(queries))])
        margins = [(lifted @ planes.T - cuts).tolist() for planes, cuts in zip(self.planes, self.cuts)]
        return [self.walk([m[row] for m in margins], count, sizes, least * len(self.planes)) for row in range(len(queries))]

    def walk(self, margins: list[list[float]], count: int, sizes: list[int], least: int) -> list[int]:
        queue = [(-np.inf, tree, 1) for tree in range(len(margins))]
        heapq.heapify(queue)
        leaves: list[int] = []
        reached = 0  # every vector is in one leaf of each tree
        while queue and (len(leaves) < count or reached < least):
            doubt, tree, node = heapq.heappop(queue)
            while node < 2**DEPTH:
                margin = margins[tree][node]
                taken = 2 * node + (margin > 0)
                heapq.heappush(queue, (max(doubt, abs(margin)), tree, taken ^ 1))
                node = taken
            leaf = node - 2**DEPTH + 2**DEPTH * tree
            if sizes[leaf]:
                leaves.append(leaf)
                reached += sizes[leaf]
        return leaves

    def enough(self, queries: np.ndarray, row: np.ndarray, nearest: np.ndarray, sizes: list[int]) -> int:
        """The least number of leaves that finds a share of :data:`RECALL` of the ``nearest`` vectors of each ``row`` of queries."""
        place = np.full((len(queries), len(sizes)), len(sizes))
        for k, leaves in enumerate(self.visited(queries, len(sizes), sizes, 0)):
            place[k, leaves] = range(len(leaves))
        first = np.sort(place[row[:, None], self.leaves(nearest)].min(1))
        return int(first[int(np.ceil(RECALL * len(first))) - 1]) + 1


def planted(sample: np.ndarray, norm: float) -> Forest:
    """Grow the trees: a hyperplane lies between two random vectors of its node, at the median."""
    forest = Forest(np.zeros((TREES, 2**DEPTH, sample.shape[1] + 1)), np.zeros((TREES, 2**DEPTH)), norm)
    lifted, draw = forest.lifted(sample), np.random.default_rng(11)
    for tree in range(TREES):
        node = np.ones(len(lifted), np.int64)
        for k in range(1, 2**DEPTH):
            own = np.flatnonzero(node == k)
            if len(own) > 1:
                a, b = lifted[draw.choice(own, 2, replace=False)]
                plane = a - b if np.any(a != b) else draw.standard_normal(lifted.shape[1])
            else:
                plane = draw.standard_normal(lifted.shape[1])
            plane /= np.linalg.norm(plane)
            place = lifted[own] @ plane
            forest.planes[tree, k], forest.cuts[tree, k] = plane, np.median(place) if len(own) else 0.0
            node[own] = 2 * k + (place > forest.cuts[tree, k])
    return forest


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``queries``, ids and exact scores of the ``count`` vectors with the largest products each."""
    scores = queries @ vectors.T
    count = min(count, len(ids))
    least = np.partition(scores, len(ids) - count, axis=1)[:, len(ids) - count]
    row, place = np.nonzero(scores >= (least - 1e-9 * np.abs(least) - 1e-12)[:, None])
    exact = (queries[row] * vectors[place]).sum(1)  # summed alike for equal vectors, so that they tie
    order = np.lexsort((ids[place], -exact, row))
    row, place, exact = row[order], place[order], exact[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < count], ids[place[rank < count]], exact[rank < count]


def compared_with_all(vectors: DataFrame, queries: pa.Table, count: int) -> pa.Table:
    """The nearest vectors of a few queries: the row of the ``query``, and the ``embedding``."""
    own, asked = queries["same_as"].to_numpy(), matrix(queries["embedding"]) if queries.num_rows else None
    kind = vectors.schema["embedding"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and asked is not None:
                row, place, score = best(np.arange(batch.num_rows), matrix(batch.column(1)), asked, count + 1)
                other = batch.column(0).to_numpy()[place] != own[row]
                row, place, score = row[other], place[other], score[other]
                yield pa.record_batch([pa.array(row), pa.array(score), *batch.take(pa.array(place)).columns], ["query", "score", "id", "embedding"])

    first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = vectors.mapInArrow(compare, f"query long, score double, id long, embedding {kind}")
    return found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= count).select("query", "embedding").toArrow()


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, leaves: int | None = None) -> DataFrame:
    """The nearest vectors found for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` has a unique long ``vec_id`` and a list ``embedding``; queries are
    the rows for which ``is_query`` holds, and every row but the query itself may
    be found.  Equal scores rank by ``vec_id``.  Vectors that are null, zero, not
    finite or not of the usual number of components take no part.  A query visits
    ``leaves`` leaves of the forest; by default as many as :data:`RECALL` needs.

    Equal vectors always score alike, so of each only the ``count`` + 1 smallest
    numbers can be in any result; the others are set aside before the search,
    and equal queries are searched once.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("is_query")).where(usable(F.col("embedding")))
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return spark.createDataFrame([], schema)
    vectors = vectors.where(F.size("embedding") == lengths[0]["n"])
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    norm = vectors.agg(F.sqrt(F.max(squares))).first()[0]
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    forest = spark.sparkContext.broadcast(planted(matrix(sample["embedding"]), norm))

    equal = Window.partitionBy("embedding").orderBy("vec_id")
    searched = vectors.withColumn("k", F.row_number().over(equal)).where(F.col("k") <= count + 1)
    asked = vectors.where("is_query").select("vec_id", "embedding")
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("same_as"))
    kind = vectors.schema["embedding"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = forest.value.leaves(matrix(batch.column(1)))
                for tree in range(found.shape[1]):
                    yield pa.record_batch([pa.array(found[:, tree]), *batch.columns], ["leaf", "id", "embedding"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = forest.value.visited(matrix(part.column(1)), leaves, sizes, count + 1)
                rows = np.repeat(np.arange(part.num_rows), [len(x) for x in found])
                taken = part.take(pa.array(rows))
                yield pa.record_batch([pa.array(np.concatenate(found)), *taken.columns], ["leaf", "id", "embedding"])

    def score(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not queries.num_rows or not members.num_rows:
            return pa.table({"same_as": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        row, ids, exact = best(members["id"].to_numpy(), matrix(members["embedding"]), matrix(queries["embedding"]), count + 1)
        return pa.table({"same_as": queries["id"].to_numpy()[row], "vec_id": ids, "score": exact})

    columns = f"leaf long, id long, embedding {kind}"
    members = stored(searched.select("vec_id", "embedding").mapInArrow(index, columns), "leaf-members")
    sizes = [0] * (TREES * 2**DEPTH)
    for row in members.groupBy("leaf").count().collect():
        sizes[row["leaf"]] = row["count"]
    if leaves is None:
        some = distinct.orderBy(F.xxhash64("same_as"), "same_as").limit(MEASURED_QUERIES).select("same_as", "embedding").toArrow()
        # Each vector is in one leaf of the first tree.
        exact = compared_with_all(members.where(F.col("leaf") < 2**DEPTH).select("id", "embedding"), some, count)
        leaves = forest.value.enough(matrix(some["embedding"]), exact["query"].to_numpy(), matrix(exact["embedding"]), sizes) if exact.num_rows else 1
    visits = stored(distinct.select("same_as", "embedding").mapInArrow(search, columns), "leaf-visits")

    def tiles(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias(name))

    # One row per leaf of the forest, which has a fixed number of them.
    cut = F.broadcast(tiles(members, "down").join(tiles(visits, "across"), "leaf"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Every row in one row (or column) of its leaf's tiles."""
        return df.join(cut, "leaf").select(
            "leaf", F.pmod(F.xxhash64("id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other), "id", "embedding",
        )

    tile = ["leaf", "down", "across"]
    scored = dealt(visits, "across", "down").groupBy(*tile).cogroup(dealt(members, "down", "across").groupBy(*tile)).applyInArrow(
        score, "same_as long, vec_id long, score double"
    )
    first = Window.partitionBy("same_as").orderBy(F.desc("score"), "vec_id")
    found = scored.groupBy("same_as", "vec_id").agg(F.max("score").alias("score"))
    found = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= count + 1).drop("place")
    asked = asked.join(distinct, "embedding").select(F.col("vec_id").alias("query_id"), "same_as")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(found, "same_as")
        .where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
