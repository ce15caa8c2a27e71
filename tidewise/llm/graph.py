"""Connected components of a graph given as a table of links, or as rows that are close."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node with a link.

    ``links`` has long columns ``a`` and ``b``; nulls, loops and repeats change
    nothing.  Each round ties all larger neighbours of a node to its smallest
    neighbour, then all smaller ones, until every component is a star around
    its smallest node; the number of rounds grows with the logarithm of the
    longest chain.  A node with very many links is aggregated before shuffles
    and its joins are split, so no task holds all of them.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        links = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("m"))
        tied = links.join(nearest, "a")
        links = stored(
            tied.select("a", F.col("m").alias("b")).union(tied.where("b <> m").select("b", "m")).distinct(), "links"
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def close_rows(found: np.ndarray, differing: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that join up all rows that differ in at most so many columns."""
    one, other, left = [], [], np.arange(len(found))
    reached: list[int] = []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
        row = reached.pop()
        near = (found[left] != found[row]).sum(1) <= differing
        one.append(left[near])
        other.append(np.full(int(near.sum()), row))
        reached += left[near].tolist()
        left = left[~near]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *one]), np.concatenate([empty, *other])
