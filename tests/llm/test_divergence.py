"""Differences of sources against a count by hand, on documents made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewise.llm import divergence


def by_hand(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source, text = lang or "", source or "", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of = {s: shares(counts[lang, s]) for s in sources}
        common = shares(whole)
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(common[t] - of[s][t], t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > common[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)}
    return found


def rows() -> list[tuple]:
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdé漢Z") for _ in range(1 + k % 4)) for k in range(150)]
    found = []
    for k in range(900):
        liked = words[k % 7 * 20 :] if k % 3 else words[:30]
        text = " 1-".join(draw.choice(liked) for _ in range(draw.randrange(30)))
        found.append((draw.choice(["en", "en", "fr", None]), f"s{k % 7}" if k % 10 else None, text))
    return found + [("en", "null text", None), ("xx", "alone", "rare words"), ("xx", "other", ""), ("yy", "single", "word " * 50)] + found[:5]


@pytest.mark.parametrize(("tile_rows", "tile_columns"), [(32, 2048), (2, 16)])
def test_equals_a_count_by_hand(spark, monkeypatch, tile_rows, tile_columns):
    monkeypatch.setattr(divergence, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(divergence, "TILE_COLUMNS", tile_columns)
    docs = spark.createDataFrame([(*r, 1) for r in rows()], "lang string, source string, text string, term int").repartition(4)
    found = divergence.source_differences(docs, 10, 8).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == by_hand(rows(), 10, 8)


def test_empty_table(spark):
    assert divergence.source_differences(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_tree_equals_the_full_matrix():
    draw = np.random.default_rng(1)
    for height, columns, share in [(1, 1, 1), (3, 100, 0.1), (20, 9, 0.5), (40, 300, 0.02), (10, 64, 0), (5, 0, 0)]:
        absent = draw.integers(1, 9, height)
        matrix = np.repeat(absent[:, None], columns, 1)
        row, column = np.nonzero(draw.random((height, columns)) < share)
        matrix[row, column] = draw.integers(10, 99, len(row))
        found = divergence.compared(divergence.QuadTree(row, column, matrix[row, column], absent, columns))
        want = np.abs(matrix[:, None] - matrix[None]).sum(2)
        upper = np.triu_indices(height, 1)
        assert np.array_equal(found[upper], want[upper])
