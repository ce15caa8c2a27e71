"""Recall and work of the forest of random-projection trees against comparing all vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewise.llm import neighbours


def vectors(clusters: int | None, count: int = 6000, size: int = 24) -> np.ndarray:
    draw = np.random.default_rng(4)
    if clusters is None:
        return draw.standard_normal((count, size))
    return draw.standard_normal((clusters, size))[draw.integers(0, clusters, count)] + 0.2 * draw.standard_normal((count, size))


@pytest.mark.parametrize(("clusters", "most_scored"), [(None, 1.0), (100, 0.25)])
def test_recall_with_the_default_setting(spark, monkeypatch, clusters, most_scored):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 64)
    work = []

    def enough(forest, queries, row, nearest, sizes):
        leaves = measured(forest, queries, row, nearest, sizes)
        work.append(np.mean([sum(sizes[leaf] for leaf in own) for own in forest.visited(queries, leaves, sizes, 21)]))
        return leaves

    measured = neighbours.Forest.enough
    monkeypatch.setattr(neighbours.Forest, "enough", enough)
    all_vectors = vectors(clusters)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(all_vectors)), "embedding": all_vectors.tolist()}))
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0).toPandas()
    scores = all_vectors[::20] @ all_vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(all_vectors), 20)] = -np.inf
    want = np.argsort(-scores, axis=1)[:, :20]
    got = found.groupby("query_id")["vec_id"].agg(set)
    assert len(found) == want.size and np.allclose(found["score"], scores[found["query_id"] // 20, found["vec_id"]])
    assert np.mean([len(got[20 * k] & set(own)) / 20 for k, own in enumerate(want)]) >= 0.9
    assert work[0] <= most_scored * neighbours.TREES * len(all_vectors)


def test_one_group_of_equal_vectors(spark):
    rows = [(k, [1.0, 2.0]) for k in range(500)] + [(500, [2.0, 1.0]), (501, None), (502, [0.0, 0.0]), (503, [float("nan"), 1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(3, 500, 501), 4).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == {
        *((3, k + 1, v) for k, v in enumerate([0, 1, 2, 4])), *((500, k + 1, k) for k in range(4))
    }
