"""How the sources of a language differ in their words.

The term counts of a language form a matrix of sources by terms that is mostly
zero.  It is cut into tiles of bounded size.  Each tile is kept as a K-squared
tree: a square is split into four quadrants again and again, and only quadrants
that hold a count are split further.  Two sources are compared by walking the
tree for both at once.  Where neither has a count, all terms of the quadrant
add the same difference, so it is multiplied out; only the leaves with counts
are compared term by term.

Shares of terms are whole numbers (parts in :data:`UNIT`), so sums are exact
in whatever order tasks add them up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewise.llm.storage import load, stored
from tidewise.llm.words import slices

#: A share of 1 in whole numbers.
UNIT = 1_000_000_000
#: Occurrences that every kept term is given beforehand, in every group.
SMOOTHING = 5
#: Sources and terms of a tile, on average; a tile compares the sources of two such ranges.
TILE_ROWS, TILE_COLUMNS = 32, 2048
#: Side of the smallest quadrants.
LEAF = 8
#: Term counts that a task gathers before it hands them on.
GATHERED = 200_000

#: A-Z as a-z, all other ASCII bytes as blanks; bytes of other characters stay.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: its occurrences ``times`` and its ``documents``.

    A term is a longest run of characters that are ASCII letters or not ASCII.
    Every group also has a row with a null term, which counts nothing.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in batches:
            for part in slices(batch, batch.column(2)):
                for lang, source, text in zip(*(column.to_pylist() for column in part.columns)):
                    times, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                    terms = text.encode().translate(_LETTERS).split()
                    times.update(terms)
                    documents.update(set(terms))
                if sum(len(times) for times, _ in groups.values()) > GATHERED:
                    yield from handed_on(groups)
                    groups = {}
        yield from handed_on(groups)

    def handed_on(groups: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in groups.items():
            size = len(times) + 1
            yield pa.record_batch(
                [
                    pa.repeat(lang, size),
                    pa.repeat(source, size),
                    pa.array([None, *(term.decode() for term in times)], pa.string()),
                    pa.array([0, *times.values()], pa.int64()),
                    pa.array([0, *(documents[term] for term in times)], pa.int64()),
                ],
                ["lang", "source", "term", "times", "documents"],
            )

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = texts.mapInArrow(counted, "lang string, source string, term string, times long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))


def share(times: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in whole parts, exact at any count; 0 in a language without terms."""
    parts = f"{UNIT} * (cast({times} AS decimal(20,0)) + {SMOOTHING})"
    whole = f"(cast({total} AS decimal(20,0)) + {SMOOTHING} * cast({terms} AS decimal(12,0)))"
    return F.expr(f"CASE WHEN {terms} > 0 THEN 1 + {parts} div {whole} ELSE 0L END")


def source_differences(docs: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that each of them prefers.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls are empty strings and
    other columns are ignored.  A language keeps the terms that at least
    ``least_documents`` of its documents hold.  For each ``lang`` and ``source``,
    ``part`` ``pair`` has every other source of the language as ``item`` and the
    sum of all differences of their terms' shares as ``value``; ``part`` ``term``
    has up to ``top_terms`` terms with a larger share than in the language as a
    whole, and by how much.  ``rank`` orders each part from the largest value,
    ties by item.  An empty table gives no rows; a language in which no term is
    kept has only pairs, with value 0.
    """
    counts = stored(term_counts(docs), "term-counts")
    known = counts.where("term is not null").groupBy("lang", "term")
    known = known.agg(F.sum("documents").alias("documents"), F.sum("times").alias("lang_times"))
    vocabulary = stored(known.where(F.col("documents") >= least_documents).drop("documents"), "term-vocabulary")
    languages = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_times").alias("lang_total"))
    kept = counts.join(vocabulary, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = (
        counts.where("term is null")
        .select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("absent", share("0", "total", "terms"))
    )
    groups = stored(groups, "term-groups")
    cells = kept.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        share("times", "total", "terms").alias("share"),
        share("lang_times", "lang_total", "terms").alias("lang_share"),
    )
    cells = stored(cells, "term-shares")
    preferred = cells.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    apart = pair_differences(cells, groups)
    both = apart.union(apart.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    pairs = both.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).union(
        preferred.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    )


def pair_differences(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``other`` (once for each two sources) and the sum of differences over all terms.

    ``cells`` has the ``share`` of each term that a source holds, ``groups`` all
    sources with the share ``absent`` of a term that they do not hold and the
    number of ``terms`` of their language.
    """
    blocks, ranges = F.greatest(F.ceil(F.col("terms") / TILE_COLUMNS), F.lit(1)), F.ceil(F.col("sources") / TILE_ROWS)
    sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    placed = (
        groups.join(sources, "lang")
        .select("lang", "source", "absent", blocks.alias("blocks"), ranges.alias("ranges"))
        .withColumn("own", F.pmod(F.xxhash64("source"), "ranges"))
    )
    terms = cells.join(placed.select("lang", "source", "blocks", "ranges", "own"), ["lang", "source"])
    terms = terms.withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    widths = terms.groupBy("lang", "block").agg(F.countDistinct("term").alias("columns"))
    rows = placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.join(widths, ["lang", "block"], "left").na.fill(0, ["columns"])
    # One row per source says what an absent term counts; the others hold the terms that it has.
    header = rows.select("lang", "block", "ranges", "own", "source", F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"), "columns")
    filled = terms.select("lang", "block", "ranges", "own", "source", "term", "share", F.lit(0).cast("long").alias("columns"))
    tiles = (
        header.union(filled)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ranges") - 1)))
        .withColumn("low", F.least("own", "with"))
        .withColumn("high", F.greatest("own", "with"))
    )
    summed = tiles.groupBy("lang", "block", "low", "high").applyInArrow(
        tile_differences, "lang string, source string, other string, value long"
    )
    return summed.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def tile_differences(tile: pa.Table) -> pa.Table:
    """The sums of differences over the terms of one tile, for its pairs of sources."""
    header = tile["term"].is_null().to_numpy()
    heads, cells = tile.filter(pa.array(header)), tile.filter(pa.array(~header))
    names = heads["source"].to_pylist()
    number = {name: k for k, name in enumerate(names)}
    absent, own = heads["share"].to_numpy(), heads["own"].to_numpy()
    row = np.array([number[name] for name in cells["source"].to_pylist()], np.int64)
    column = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    # Terms of the same sources side by side, so that the other quadrants stay empty.
    count = int(column.max()) + 1 if len(column) else 0
    first = np.full(count, len(names))
    np.minimum.at(first, column, row)
    place = np.empty(count, np.int64)
    place[np.lexsort((first, np.bincount(column, minlength=count)))] = np.arange(count)
    columns = int(heads["columns"][0].as_py())
    apart = compared(QuadTree(row, place[column], cells["share"].to_numpy(), absent, columns))
    one, other = np.triu_indices(len(names), 1)
    if tile["low"][0] != tile["high"][0]:  # pairs within a range have a tile of their own
        across = own[one] != own[other]
        one, other = one[across], other[across]
    pairs = [sorted((names[i], names[j]), key=str.encode) for i, j in zip(one.tolist(), other.tolist())]
    return pa.table(
        {
            "lang": pa.array([tile["lang"][0].as_py()] * len(pairs), pa.string()),
            "source": pa.array([a for a, _ in pairs], pa.string()),
            "other": pa.array([b for _, b in pairs], pa.string()),
            "value": apart[one, other],
        }
    )


class QuadTree:
    """A K-squared tree over a matrix of shares, in which most cells are absent.

    ``splits`` has one array per level, from the largest quadrants down: for each
    quadrant with cells, the numbers of its four parts among those of the next
    level, -1 for a part without cells.  ``leaves`` holds the shares of the last
    level, ``absent[row]`` where there is no cell, and 0 beyond the last column.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, share: np.ndarray, absent: np.ndarray, columns: int):
        self.rows, self.columns = len(absent), columns
        self.side = LEAF
        while self.side < max(self.rows, columns):
            self.side *= 2
        self.absent = np.zeros(-(-self.rows // LEAF) * LEAF, np.int64)
        self.absent[: self.rows] = absent
        self.splits: list[np.ndarray] = []
        self.root = 0 if len(row) else -1
        node, size, count = np.zeros(len(row), np.int64), self.side // 2, min(len(row), 1)
        while size >= LEAF:
            part = 4 * node + 2 * (row // size % 2) + column // size % 2
            filled = np.zeros(4 * count, bool)
            filled[part] = True
            numbers = np.cumsum(filled) - 1
            self.splits.append(np.where(filled, numbers, -1).reshape(-1, 4))
            node, size, count = numbers[part], size // 2, int(filled.sum())
        leaf_row, leaf_column = np.zeros(count, np.int64), np.zeros(count, np.int64)
        leaf_row[node], leaf_column[node] = row // LEAF, column // LEAF
        self.leaves = self.empty_leaves(leaf_row, leaf_column)
        self.leaves[node, row % LEAF, column % LEAF] = share

    def empty_leaves(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """The cells of leaves without counts at these places."""
        inside = column[:, None] * LEAF + np.arange(LEAF) < self.columns
        return self.absent.reshape(-1, LEAF)[row][:, :, None] * inside[:, None, :]

    def leaf(self, node: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        cells = self.empty_leaves(row, column)
        cells[node >= 0] = self.leaves[node[node >= 0]]
        return cells


def compared(tree: QuadTree) -> np.ndarray:
    """For every two rows ``i < j``, the sum over all columns of the difference of their cells."""
    height = len(tree.absent)
    apart = np.zeros((height // LEAF, height // LEAF, LEAF, LEAF), np.int64)
    empty = np.zeros((height, height), np.int64)  # columns in which neither row has a count

    def priced(one: np.ndarray, other: np.ndarray, column: np.ndarray, size: int) -> None:
        count = -(-height // size)
        width = np.zeros((count, count), np.int64)
        np.add.at(width, (one, other), np.clip(tree.columns - column * size, 0, size))
        empty.__iadd__(width.repeat(size, 0).repeat(size, 1)[:height, :height])

    # Quadrants of two ranges of rows and one of columns, each with its node in the tree.
    a = b = np.array([tree.root])
    one = other = column = np.zeros(1, np.int64)
    size = tree.side
    for level in [*tree.splits, None]:
        blank = (a < 0) & (b < 0)
        priced(one[blank], other[blank], column[blank], size)
        a, b, one, other, column = (x[~blank] for x in (a, b, one, other, column))
        if level is None:
            break
        size //= 2
        found = []
        for i, j, k in np.ndindex(2, 2, 2):
            part = (
                np.where(a >= 0, level[a, 2 * i + k], -1),
                np.where(b >= 0, level[b, 2 * j + k], -1),
                2 * one + i,
                2 * other + j,
                2 * column + k,
            )
            inside = (part[2] <= part[3]) & (part[3] * size < tree.rows) & (part[4] * size < tree.columns)
            found.append([x[inside] for x in part])
        a, b, one, other, column = (np.concatenate(x) for x in zip(*found))
    for start in range(0, len(a), 1024):
        part = slice(start, start + 1024)
        left = tree.leaf(a[part], one[part], column[part])
        right = tree.leaf(b[part], other[part], column[part])
        np.add.at(apart, (one[part], other[part]), np.abs(left[:, :, None, :] - right[:, None, :, :]).sum(3))
    whole = apart.transpose(0, 2, 1, 3).reshape(height, height)
    return whole + empty * np.abs(tree.absent[:, None] - tree.absent[None, :])


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ within each language, and by which terms."""
    return source_differences(load(spark, tables_dir, "documents"))
