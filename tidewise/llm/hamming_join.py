"""Near-identical texts by a multi-index join of their signatures.

A signature has :data:`LENGTH` symbols of :data:`BITS` bits, each a hash of the
n-gram of a text that is smallest under one of as many orders.  Two texts agree
in a symbol as often as their n-gram sets overlap, so similar texts differ in
few symbols.  Signatures are joined as follows:

1. Cut into ``c`` chunks, two signatures with at most ``d`` differing symbols
   have a chunk with at most ``d // c`` of them.  Every way to leave out that many
   symbols of a chunk gives a key, and the two share one of these keys.
2. Signatures that share keys, directly or over others, form a block.  In it, all
   differences are counted, in tiles, and pairs with more than ``d`` part again.

The join misses no pair of signatures up to ``d``.  What is left is confirmed
on the full n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm import ngram_join
from tidewise.llm.graph import close_rows, connected_components
from tidewise.llm.storage import load, stored
from tidewise.llm.words import mixed, shingle_sets, slices

#: Symbols of a signature, and the bits that each keeps.
LENGTH, BITS = 64, 16
#: Symbols of a chunk that may differ.
CHUNK_ERRORS = 1
#: How often texts that are just similar enough may differ in more symbols than are searched for.
MISSED = 1e-7

_ORDERS = np.random.default_rng(20250317).integers(1, 1 << 32, (2, LENGTH), dtype=np.uint32)
_ORDERS[0] |= 1


@cache
def most_differing(percent: int) -> int:
    """The symbols in which signatures may differ, so that of texts with just this overlap no more than :data:`MISSED` are lost."""
    apart, left, differing = 1 - percent / 100, 1.0, -1
    while left > MISSED and differing < LENGTH:
        differing += 1
        left -= comb(LENGTH, differing) * apart**differing * (1 - apart) ** (LENGTH - differing)
    return differing


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of symbols per set of n-gram hashes; sets must not be empty."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(bounds) - 1, LENGTH), np.uint16)
    for k in range(LENGTH if len(found) else 0):
        least = np.minimum.reduceat((short ^ _ORDERS[1, k]) * _ORDERS[0, k], bounds[:-1])
        found[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    return found


@cache
def chunk_choices(differing: int) -> list[tuple[int, ...]]:
    """The symbols that make up each key, so that signatures with up to ``differing`` other symbols share a key."""
    chunks = np.array_split(np.arange(LENGTH), min(LENGTH, differing // (CHUNK_ERRORS + 1) + 1))
    return [kept for chunk in chunks for kept in combinations(chunk.tolist(), max(1, len(chunk) - CHUNK_ERRORS))]


def chunk_keys(found: np.ndarray, differing: int) -> np.ndarray:
    """One row of keys per signature."""
    symbols = mixed(found.astype(np.uint64) + (np.arange(1, LENGTH + 1, dtype=np.uint64) << np.uint64(BITS)))
    keys = [symbols[:, list(kept)].sum(1, dtype=np.uint64) for kept in chunk_choices(differing)]
    return mixed(np.stack(keys, 1))


def document_signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: ``text_key``, ``n_shingles`` and ``set_id`` as in the n-gram join, its
    ``signature`` and the ``keys`` to look it up by.

    A text without words has neither.  Of the copies that a task reads, most have
    no signature and keys, so that very many copies do not become as many rows of
    each key.
    """
    differing = most_differing(percent)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = ngram_join.SeenSets()
        for batch in batches:
            for part in slices(batch, batch.column(1)):
                values, bounds = shingle_sets(part.column(1), words)
                ids = ngram_join.set_ids(values, bounds)
                new = seen.new(ids)
                own, ends = ngram_join.selected(values, bounds, new)
                made = signatures(own, np.append(ends[:-1][new], ends[-1]))
                keys = chunk_keys(made, differing)
                texts = iter(made)
                yield pa.record_batch(
                    [
                        part.column(0),
                        part.column(2),
                        pa.array(np.diff(bounds)),
                        ids,
                        pa.array([next(texts).tobytes() if has else None for has in new], pa.binary()),
                        pa.ListArray.from_arrays(np.append(0, np.cumsum(new * keys.shape[1])).astype(np.int32), keys.ravel().view(np.int64)),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_id", "signature", "keys"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(
        described, "doc_id long, text_key long, n_shingles long, set_id long, signature binary, keys array<long>"
    )


def close_signatures(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``block`` of every set whose signature is close to another one's.

    Sets are in one block if their signatures differ in few enough symbols,
    directly or over others.  ``sets`` is what :func:`document_signatures` returns.
    """
    differing = most_differing(percent)
    wide = ngram_join.candidate_blocks(sets.select("set_id", F.explode("keys").alias("key")))
    one_each = sets.where("signature is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))

    def near(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        found = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint16).reshape(-1, LENGTH)
        a, b = close_rows(found, differing)
        return pa.table({"a": ids[a], "b": ids[b]})

    members = stored(wide, "signature-blocks").join(one_each, "set_id")
    links = ngram_join.by_tile(ngram_join.tiled(ngram_join.in_bands(members, percent))).applyInArrow(near, "a long, b long")
    return connected_components(links).select(F.col("node").alias("set_id"), F.col("root").alias("block"))


def minhash_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-identical texts that each document is in, by their signatures.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles`` (distinct runs of ``words``
    words), ``component_id``, the smallest ``doc_id`` reachable over pairs whose
    sets overlap by at least ``percent`` percent of their union, and ``kept``,
    whether the document has that number itself.

    A text of fewer words is one n-gram.  A null or blank text has none and is
    kept as a group of its own.  Rows that share a ``doc_id`` but not the text are
    compared each by its own text.
    """
    sets = stored(document_signatures(docs, words, percent), "signatures")
    blocks = stored(close_signatures(sets, percent), "close-signatures")
    groups = ngram_join.groups_within(blocks, sets, docs, words, percent)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def minhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 5-word runs, and which document of each stays."""
    return minhash_groups(load(spark, tables_dir, "documents"), percent=85)
