"""Near-duplicate groups against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidewise.llm import ngram_join
from tidewise.llm.ngram_join import SizeBands, near_duplicate_groups, without_near_duplicates
from tidewise.llm.words import shingle_sets, slices


def ngrams(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def groups_of_all_pairs(rows: list[tuple], size: int, percent: int) -> dict[int, int]:
    sets = {i: ngrams(text, size) for i, text in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def texts() -> list[tuple[int, str | None]]:
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(40)]
    rows: list[tuple[int, str | None]] = []
    for _ in range(40):
        base = [word() for _ in range(draw.choice([3, 8, 30, 120]))] + passage * draw.randrange(2)
        for _ in range(draw.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + k, t) for k, t in enumerate(["", None, " \n ", "One", "one", "one two", rows[0][1]])]
    return rows


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rows = texts()
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == groups_of_all_pairs(rows, size, percent)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(ngrams(t, size)) for i, t in rows}


def test_one_of_each_group_stays_with_all_columns(spark):
    rows = [(i, t, "x", i) for i, t in texts()]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, group_id int")
    kept = without_near_duplicates(docs)
    groups = groups_of_all_pairs(texts(), 5, 80)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 85, 99])
def test_linked_sets_share_a_part(percent):
    rng = np.random.default_rng(percent)
    bands, shared, apart = SizeBands(percent), 0, 0
    for _ in range(3000):
        union = rng.choice(1 << 40, int(rng.choice([2, 3, 5, 8, 13, 40, 400])), replace=False)
        differing = rng.integers(0, max(1, 2 * len(union) * (100 - percent) // 100) + 1)
        cut = rng.integers(0, differing + 1)
        one, other = np.sort(union[cut:]), np.sort(np.concatenate([union[:cut], union[differing:]]))
        if not len(one) or not len(other) or np.array_equal(one, other):
            continue
        pair = np.concatenate([one, other]).view(np.uint64), np.array([0, len(one), len(one) + len(other)])
        keys, owners = bands.keys(*pair)
        common = set(keys[owners == 0].tolist()) & set(keys[owners == 1].tolist())
        if 100 * (len(union) - differing) >= percent * len(union):
            assert common
            first, second = ({s["band"]: np.frombuffer(s["bytes"], np.uint8) for s in of} for of in bands.sketches(*pair))
            assert any((first[band] != second[band]).sum() <= bands.differing[band] for band in first.keys() & second.keys())
            shared += 1
        apart += not common
    assert shared > 100 and apart > 100


@pytest.mark.parametrize("few", [1, 8])
def test_small_tiles_give_the_same_groups(spark, monkeypatch, few):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 4)
    monkeypatch.setattr(ngram_join, "TILE_NGRAMS", 100)
    monkeypatch.setattr(ngram_join, "FEW_SETS", few)
    found = near_duplicate_groups(spark.createDataFrame(texts(), "doc_id long, text string"), 4, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == groups_of_all_pairs(texts(), 4, 85)


def test_texts_with_a_common_passage_are_not_chained_up(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FEW_SETS", 4)
    draw = random.Random(5)  # texts made up for the test
    passage = " ".join(f"common{k}" for k in range(40))
    rows = [(i, " ".join(f"w{draw.randrange(10**9)}" for _ in range(200)) + " " + passage) for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, rows[7][1] + " more")], "doc_id long, text string")
    sets = ngram_join.document_sets(docs, 5, 80)
    found = ngram_join.close_pairs(ngram_join.part_keys(docs, 5, 80), sets, 80).distinct().collect()
    ids = {r["set_id"] for r in sets.where("doc_id in (7, 200)").collect()}
    assert [{r["a"], r["b"]} for r in found] == [ids]


def test_a_batch_of_long_texts_is_read_in_slices():
    column = pa.array(["word " * 3000, None, "one two three four five"] * 200)
    batch = pa.record_batch([column], ["text"])
    parts = list(slices(batch, column, 100_000))
    assert max(part.nbytes for part in parts) < 300_000 and pa.concat_arrays([p.column(0) for p in parts]).equals(column)
    values, bounds = shingle_sets(column, 4)
    assert np.diff(bounds).tolist() == [1, 0, 2] * 200
    assert np.array_equal(values[:3], values[3:6])
