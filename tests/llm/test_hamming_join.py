"""The signature join against comparisons of all pairs, on texts made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.test_ngram_join import groups_of_all_pairs, ngrams, texts
from tidewise.llm import graph, hamming_join, ngram_join


@pytest.mark.parametrize(("size", "percent", "rows_a_tile"), [(5, 85, 1024), (5, 80, 4)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, size, percent, rows_a_tile):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", rows_a_tile)
    rows = texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keys string")
    found = hamming_join.minhash_groups(docs, size, percent).collect()
    groups = groups_of_all_pairs(rows, size, percent)
    assert {r["doc_id"]: r["component_id"] for r in found} == groups
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(ngrams(t, size)) for i, t in rows}
    assert {r["doc_id"] for r in found if r["kept"]} == set(groups.values())


def test_close_signatures_share_a_key_and_stay_together():
    draw = np.random.default_rng(6)
    for differing in (0, 1, 13, 27, 40):
        for _ in range(200):
            pair = np.repeat(draw.integers(0, 1 << 16, (1, hamming_join.LENGTH), dtype=np.uint16), 2, 0)
            pair[1, draw.choice(hamming_join.LENGTH, differing, replace=False)] ^= 1
            keys = hamming_join.chunk_keys(pair, differing)
            assert np.any(keys[0] == keys[1])
            assert len(graph.close_rows(pair, differing)[0]) == 1
            assert differing == 0 or len(graph.close_rows(pair, differing - 1)[0]) == 0


def test_similar_sets_have_close_signatures():
    draw = np.random.default_rng(7)
    apart = []
    for _ in range(1000):
        union = draw.integers(0, 1 << 63, 200, dtype=np.uint64)
        one, other = union[:185], union[15:]
        made = hamming_join.signatures(np.concatenate([one, other]), np.array([0, 185, 370]))
        apart.append((made[0] != made[1]).sum())
    # 170 of 200 in common: 85 %.
    assert abs(np.mean(apart) - 0.15 * hamming_join.LENGTH) < 0.5
    assert np.std(apart) < 3.2
    assert max(apart) <= hamming_join.most_differing(85)


def test_empty_table(spark):
    assert hamming_join.minhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
