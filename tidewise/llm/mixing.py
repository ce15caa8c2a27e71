"""Mixing sources to target weights by pivotal rounding.

Each source is to fill a share of the mix, so each of its documents is due a
fractional number of copies.  The whole part is taken; of the fractions, pairs
of documents repeatedly pass words from one to the other, in a random direction
that keeps both expectations, until one of them is whole.  The words taken from
a source thus stay at its target throughout, and at most one document is left
over per block.  The left-overs of all blocks are paired in the same way along
a tree, down to one document per source.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import load, quoted, stored

#: Documents of one source that are rounded in one task, on average.
BLOCK_ROWS = 20_000
#: Left-overs of so many blocks meet in one task of the next level.
FAN_IN = 64
#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

UNITS = "source string, doc_id long, size long, rows long, copies long, open double, block long"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...], most_copies: float) -> dict[str | None, float]:
    """Words due from each source, for sources in order of their names (none last), weighted in turn.

    No source gives more than ``most_copies`` times its size; what it cannot
    give is shared out among the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    found = {name: 0.0 for name in names}
    free, left = [n for n in names if sizes[n]], float(sum(sizes.values()))
    while free:
        total = sum(weight[n] for n in free)
        full = [n for n in free if left * weight[n] / total > most_copies * sizes[n]]
        if not full:
            return found | {n: left * weight[n] / total for n in free}
        for n in full:
            found[n] = most_copies * sizes[n]
        left -= sum(found[n] for n in full)
        free = [n for n in free if n not in full]
    return found


def rounded(words: np.ndarray, share: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """The shares, each now 0 or 1 but for at most one; their sum weighted by ``words`` is kept."""
    share = share.tolist()
    words = words.tolist()
    chance = draw.random(len(share)).tolist()
    held = -1
    for k in range(len(share)):
        if not 0 < share[k] < 1:
            continue
        if held < 0:
            held = k
            continue
        ratio = words[k] / words[held]
        up = min(1 - share[k], share[held] / ratio)
        down = min(share[k], (1 - share[held]) / ratio)
        grow = chance[k] * (up + down) < down
        move = up if grow else -down
        share[k] += move
        share[held] -= move * ratio
        for unit in (k, held):
            if min(share[unit], 1 - share[unit]) < 1e-9:
                share[unit] = float(round(share[unit]))
        held = k if 0 < share[k] < 1 else held if 0 < share[held] < 1 else -1
    return np.array(share)


def copies(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: float = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (its words, not null).  Returns
    one row for each different triple of them, with ``copies``, ``source_size``
    and ``target``; rows that agree in all three are taken equally often.  A
    document without words is due as many copies as others of its source.  The
    same rows, in any order, give the same result.
    """
    units = stored(
        docs.groupBy("source", F.col("doc_id").cast("long").alias("doc_id"), "size").agg(F.count(F.lit(1)).alias("rows")), "mix-units"
    )
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("words")).collect()  # one row per source
    sizes = {r["source"]: r["words"] for r in totals}
    due = targets(sizes, weights, most_copies)
    rate = {name: due[name] / sizes[name] if sizes[name] else 0.0 for name in sizes}
    blocks = 1 + units.count() // BLOCK_ROWS

    def settle(table: pa.Table, level: int, last: bool) -> pa.Table:
        # From long to short, so that what is left open in the end is mostly short.
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending")])
        source, block = table["source"][0].as_py(), table["block"][0].as_py()
        draw = np.random.default_rng([seed, level, block, zlib.crc32((source or "").encode()), source is None])
        words = (table["size"].to_numpy() * table["rows"].to_numpy()).astype(float)
        share = table["open"].to_numpy().copy()
        blank = words == 0
        share[blank] = draw.random(int(blank.sum())) < share[blank]
        share = rounded(words, share, draw)
        if last:
            share = np.where((share > 0) & (share < 1), draw.random(len(share)) < share, share)
        whole = np.where(share < 1, 0, 1)
        table = table.set_column(4, "copies", pa.array(table["copies"].to_numpy() + whole))
        return table.set_column(5, "open", pa.array(share - whole))

    def first(table: pa.Table) -> pa.Table:
        due = min(rate[table["source"][0].as_py()], most_copies)
        table = table.append_column("copies", pa.array(np.full(len(table), int(due))))
        table = table.append_column("open", pa.array(np.full(len(table), due - int(due))))
        return settle(table.select(["source", "doc_id", "size", "rows", "copies", "open", "block"]), 0, blocks == 1)

    block = F.pmod(F.xxhash64("doc_id", "size"), F.lit(blocks))
    level, done = 0, stored(units.withColumn("block", block).groupBy("source", "block").applyInArrow(first, UNITS), "mix-blocks")
    settled = [done.where("open = 0")]
    while blocks > 1:
        blocks, level = -(-blocks // FAN_IN), level + 1
        left = done.where("open > 0").withColumn("block", F.floor(F.col("block") / FAN_IN))
        step = (lambda level, last: lambda table: settle(table, level, last))(level, blocks == 1)
        done = stored(left.groupBy("source", "block").applyInArrow(step, UNITS), "mix-left-over")
        settled.append(done.where("open = 0"))
    result = settled[0]
    for more in settled[1:]:
        result = result.union(more)
    names = [(name, int(sizes[name]), float(due[name])) for name in sizes]
    sources = docs.sparkSession.createDataFrame(names, "name string, source_size long, target double")
    # One row per source, as gathered above.
    return result.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "doc_id", "size", "copies", "source_size", "target"
    )


def with_copies(sized: DataFrame, **how) -> DataFrame:
    """``sized`` (``doc_id``, ``source``, ``size`` and any others) with ``copies``, ``source_size`` and ``target``."""
    keys = {name: f"_{name}" for name in ("source", "doc_id", "size")}
    same = [F.col(name).eqNullSafe(F.col(other)) for name, other in keys.items()]
    return sized.join(copies(sized, **how).withColumnsRenamed(keys), same).drop(*keys.values())


def mixed(docs: DataFrame, **how) -> DataFrame:
    """``docs``, each repeated as often as the mix takes it (see :func:`copies`); other columns stay as they are."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    taken = copies(sized, **how).where("copies > 0").select("source", "doc_id", "size", "copies")
    taken = taken.toDF("_mix_source", "_mix_id", "_mix_size", "_mix_copies")
    same = (
        F.col("source").eqNullSafe(F.col("_mix_source"))
        & F.col("doc_id").cast("long").eqNullSafe(F.col("_mix_id"))
        & (word_count(F.col("text")) == F.col("_mix_size"))
    )
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_mix_copies"))).alias("_mix_copy")
    return docs.join(taken, same).select(*map(quoted, docs.columns), each).drop("_mix_copy")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix with source weights 1, 2, 3, 1, ... takes from each document."""
    docs = load(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return with_copies(sized).withColumn("taken", F.col("size") * F.col("copies"))
