"""Groups of near-identical texts by exact n-gram Jaccard similarity.

The overlaps of all texts are the product of the sparse document-by-n-gram
matrix with its own transpose.  Only blocks of it that can hold a link are
computed:

1. Texts with equal n-gram sets form one class; one of its texts stands for it.
2. Two sets that reach the similarity differ in few n-grams.  Dealt by hash into
   more parts than that, they have a part in common that is equal n-gram for
   n-gram.  Classes that have no equal part fall into different blocks.
3. Dealt into twice as many parts, they differ in no more parts than n-grams.  So
   one byte a part tells most other sets of a block apart, and splits it up.
4. Within a block, overlap counts are accumulated over slices of its n-grams and
   pairs below the bound that follows from the two set sizes are dropped.

Blocks are cut into bands of similar set sizes, as sets of very different sizes
cannot be linked, and large bands into tiles, one per pair of ranges, so that no
task holds more than two ranges of sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewise.llm.graph import close_rows, connected_components
from tidewise.llm.storage import load, quoted, stored
from tidewise.llm.words import mixed, shingle_sets, slices

#: Sets in one range of a tile, and their n-grams, on average.
TILE_ROWS, TILE_NGRAMS = 1024, 1 << 21
#: Sets that share a part of their n-grams and are compared two by two.
FEW_SETS = 20
#: The bits of a key that are written out: keys that are equal by chance cost a comparison, long ones cost disk.
KEY_BITS = np.uint64((1 << 48) - 1)
#: The largest set of a size band has about this many times the n-grams of the smallest.
BAND_WIDTH = 1.4
#: N-grams in one slice of a tile's product.
SLICE_COLUMNS = 2048
#: N-grams in more rows of a tile than this are multiplied as a dense matrix, others pair by pair.
SPARSE_ROWS = 64


class SizeBands:
    """Ranges of set sizes such that linked sets lie in the same range or in neighbouring ones.

    ``starts[k]`` is the smallest size of band ``k``.  If the smaller of two
    linked sets is in band ``k``, they differ in at most ``differing[k]``
    n-grams.  Both are dealt into ``parts[k]`` parts, a few more than that, as
    parts may stay empty.
    """

    def __init__(self, percent: int):
        starts = [0, 1]
        while starts[-1] < 1 << 40:
            starts.append(max(starts[-1], (starts[-1] - 1) * 100 // percent) + 1)
        self.starts = np.array(starts)
        self.differing = (self.starts[1:] - 1) * (100 - percent) // percent
        self.parts = self.differing + self.differing // 8 + 3

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, "right") - 1

    def dealt(self, values: np.ndarray, bounds: np.ndarray, band: np.ndarray, parts: np.ndarray):
        """Deal each set into the ``parts`` of a ``band`` (0: leave it out).

        Returns a hash of what is in each part, whether there is anything, and the set and number of each part.
        """
        sizes = np.diff(bounds)
        rows = np.flatnonzero((band > 0) & (self.differing[band] > 0))
        count = parts[band[rows]]
        first = np.concatenate([[0], np.cumsum(count)])
        member = np.repeat(np.arange(len(rows)), sizes[rows])
        picked = np.arange(len(member)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows] - bounds[rows], sizes[rows])
        hashed = mixed(values[picked].astype(np.uint64) + np.uint64(1))
        place = first[member] + ((hashed >> np.uint64(24)) % count[member].astype(np.uint64)).astype(np.int64)
        total = np.zeros(first[-1], np.uint64)
        np.add.at(total, place, hashed)
        filled = np.zeros(first[-1], bool)
        filled[place] = True
        row = np.repeat(np.arange(len(rows)), count)
        return total, filled, rows[row], np.arange(first[-1]) - first[row]

    def keys(self, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the parts of each set, and which set each is of.

        Linked sets that are not equal have a hash in common.  A set with too few
        filled parts to be sure of that gets one more, which all such sets of its
        band share.
        """
        return self.spared_keys(values, bounds)[:2]

    def spared_keys(self, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The :meth:`keys`, which set each is of, and how many keys of its band that set can do without.

        Two linked sets have more filled parts in common than either can spare.
        So both keep the least shared one of these, if each leaves out only its
        most shared keys.  The last bit of a key tells the two bands of a set apart.
        """
        own = self.of(np.diff(bounds))
        found, owners, spare = [], [], []
        for band in (own, own - 1):
            total, filled, row, number = self.dealt(values, bounds, band, self.parts)
            names = ((band[row] << 44) + number).astype(np.uint64)
            several = np.bincount(row[filled], minlength=len(own))
            few = np.flatnonzero((several > 0) & (several <= self.differing[band]))
            of = np.concatenate([row[filled], few])
            keys = np.concatenate([mixed(total + mixed(names))[filled], mixed(band[few].astype(np.uint64))])
            found.append(keys & ~np.uint64(1) | (band[of] & 1).astype(np.uint64))
            owners.append(of)
            spare.append(np.maximum(several - self.differing[band] - 1, 0)[of])
        return np.concatenate(found), np.concatenate(owners), np.concatenate(spare)

    def sketches(self, values: np.ndarray, bounds: np.ndarray) -> list[list[dict]]:
        """For each set and band that it may have links in: one byte for each of twice as many parts as may differ.

        Linked sets differ in no more bytes of a band than in n-grams.
        """
        own = self.of(np.diff(bounds))
        found: list[list[dict]] = [[] for _ in own]
        for band in (own, own - 1):
            total, _, row, _ = self.dealt(values, bounds, band, 2 * self.differing)
            digits = (mixed(total) >> np.uint64(56)).astype(np.uint8)
            ends = np.searchsorted(row, np.arange(len(own) + 1))
            for k in np.flatnonzero(np.diff(ends)).tolist():
                found[k].append({"band": int(band[k]), "bytes": digits[ends[k] : ends[k + 1]].tobytes()})
        return found


def document_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: ``text_key`` (a hash of the text), ``n_shingles``, ``set_id`` (one of the
    whole set; null if empty) and the ``sketches`` of the set.

    Of the copies that a task reads, most have no sketches.
    """
    bands = SizeBands(percent)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenSets()
        kind = pa.list_(pa.struct({"band": pa.int64(), "bytes": pa.binary()}))
        for part in (part for batch in batches for part in slices(batch, batch.column(1))):
            values, bounds = shingle_sets(part.column(1), words)
            ids = set_ids(values, bounds)
            sketches = pa.array(bands.sketches(*selected(values, bounds, seen.new(ids))), kind)
            columns = [part.column(0), part.column(2), pa.array(np.diff(bounds)), ids, sketches]
            yield pa.record_batch(columns, ["doc_id", "text_key", "n_shingles", "set_id", "sketches"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(
        described, "doc_id long, text_key long, n_shingles long, set_id long, sketches array<struct<band: long, bytes: binary>>"
    )


def part_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``set_id`` and ``key`` for every part of the documents' sets, of which linked sets share one,
    and how many keys of the same band the set can ``spare``.

    Most of the copies that a task reads are passed over, so that very many
    copies of a text do not become as many rows of each key.
    """
    bands = SizeBands(percent)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenSets()
        for part in (part for batch in batches for part in slices(batch, batch.column(0))):
            values, bounds = shingle_sets(part.column(0), words)
            ids = set_ids(values, bounds)
            keys, owners, spare = bands.spared_keys(*selected(values, bounds, seen.new(ids)))
            columns = [pa.array(spare), ids.take(pa.array(owners)), pa.array((keys & KEY_BITS).view(np.int64))]
            yield pa.record_batch(columns, ["spare", "set_id", "key"])

    return docs.select("text").mapInArrow(dealt, "spare long, set_id long, key long")


class SeenSets:
    """The sets that a task has met, forgotten when there are many."""

    MOST = 1_000_000

    def __init__(self) -> None:
        self.ids: set[int] = set()

    def new(self, ids: pa.Array) -> np.ndarray:
        """Which of the sets (null if empty) were not met before."""
        found = np.zeros(len(ids), bool)
        if len(self.ids) > self.MOST:
            self.ids.clear()
        for k, one in enumerate(ids.to_pylist()):
            if one is not None and one not in self.ids:
                self.ids.add(one)
                found[k] = True
        return found


def selected(values: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the rows to keep; all other rows are empty."""
    sizes = np.diff(bounds)
    return values[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(np.where(keep, sizes, 0))])


def set_ids(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 64-bit hash of each set of n-grams given in ascending order; null for an empty one."""
    ends = zip(bounds[:-1].tolist(), bounds[1:].tolist())
    return pa.array([set_id(values[start:end]) if start < end else None for start, end in ends], pa.int64())


def set_id(values: np.ndarray) -> int:
    """A 64-bit hash of a set of n-grams given in ascending order."""
    import xxhash

    return int(np.uint64(xxhash.xxh3_64_intdigest(values.tobytes())).view(np.int64))


def candidate_blocks(keys: DataFrame) -> DataFrame:
    """``set_id`` and ``block`` of every class that may have a link to another one.

    ``keys`` has one row for each ``key`` of a ``set_id``.  All sets with a key
    are tied to the first of them, as they come.
    """
    with_key = Window.partitionBy("key").orderBy("set_id").rowsBetween(Window.unboundedPreceding, 0)
    tied = keys.select(F.col("set_id").alias("a"), F.first("set_id").over(with_key).alias("b"))
    return connected_components(tied).select(F.col("node").alias("set_id"), F.col("root").alias("block"))


def close_pairs(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join up all classes that may be linked, most others being told apart.

    The sets that share a key are few as a rule; then each two of them are
    compared by their sketches.  Of the keys that more than :data:`FEW_SETS` share, each
    set leaves out the most shared ones, as many as it can spare: common phrases
    would otherwise chain up more and more texts as a table grows.  Where as many
    still share one, all are tied to the first, and :func:`likely_blocks` tells
    them apart.
    """
    bands = SizeBands(percent)
    with_key = Window.partitionBy("key").orderBy("set_id")
    once_each = keys.withColumn("before", F.lag("set_id").over(with_key)).where("before is null or before <> set_id")
    sharing = F.count(F.lit(1)).over(Window.partitionBy("key"))
    shared = stored(once_each.select("spare", "set_id", "key", sharing.alias("sharing")).where("sharing > 1"), "ngram-keys")
    most_shared = Window.partitionBy("set_id", F.col("key").bitwiseAND(1)).orderBy(F.desc("sharing"), "key")
    common = shared.where(F.col("sharing") > FEW_SETS).withColumn("place", F.row_number().over(most_shared))
    needed = stored(common.where("place > spare").select("set_id", "key", sharing.alias("sharing")), "ngram-common-keys")
    several = needed.where(F.col("sharing") > FEW_SETS)
    tied = several.groupBy("key").agg(F.min("set_id").alias("b")).join(several, "key").select(F.col("set_id").alias("a"), "b")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for first, second in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                other = {sketch["band"]: sketch["bytes"] for sketch in second}
                both = [(s["band"], s["bytes"], other[s["band"]]) for s in first if s["band"] in other]
                close.append(any(np.count_nonzero(np.frombuffer(x, np.uint8) != np.frombuffer(y, np.uint8)) <= bands.differing[band] for band, x, y in both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(close, pa.bool_()))

    few = shared.select("set_id", "key", "sharing").union(needed).where(F.col("sharing") <= FEW_SETS)
    pairs = few.select("key", F.col("set_id").alias("a")).join(few.select("key", F.col("set_id").alias("b")), "key").where("a > b")
    one_each = sets.where("size(sketches) > 0").groupBy("set_id").agg(F.first("sketches").alias("sketches"))
    compared = (
        pairs.select("a", "b")
        .distinct()
        .join(one_each.toDF("a", "first"), "a")
        .join(one_each.toDF("b", "second"), "b")
        .select("a", "b", "first", "second")
    )
    return compared.mapInArrow(near, "a long, b long").union(tied)


def in_bands(members: DataFrame, percent: int) -> DataFrame:
    """``members`` once for each ``band`` of sizes in which they may have links.

    A set is in the size band of its own size and in those down to the smallest
    size that it can be linked with.
    """

    def band(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(BAND_WIDTH))

    count = F.col("n_shingles")
    return members.withColumn("band", F.explode(F.sequence(band(count * percent / 100), band(count))))


def tiled(banded: DataFrame) -> DataFrame:
    """``banded`` (``set_id``, ``block``, ``band``, ``n_shingles`` and small others) once for each tile that needs them."""
    ranges = F.ceil(F.greatest(F.count(F.lit(1)) / TILE_ROWS, F.sum("n_shingles") / TILE_NGRAMS))
    sizes = banded.groupBy("block", "band").agg(ranges.alias("ranges"))
    return (
        banded.join(sizes, ["block", "band"])
        .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("ranges")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ranges") - 1)))
        .select(F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), *banded.columns)
    )


def by_tile(rows: DataFrame):
    """Rows grouped by tile, in a fixed number of partitions: the work on a tile is
    large for its bytes, so small partitions must not be merged."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile = ["block", "band", "row", "column"]
    return rows.repartition(partitions, *tile).groupBy(*tile)


def likely_blocks(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Smaller blocks, from the sketches alone: sets that differ in too many parts are not linked."""
    bands = SizeBands(percent)
    one_each = sets.where("size(sketches) > 0").groupBy("set_id").agg(F.first(F.struct("n_shingles", "sketches")).alias("of"))
    members = blocks.join(one_each, "set_id").select("set_id", "block", "of.n_shingles", F.inline("of.sketches"))

    def near(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        differing = int(bands.differing[tile["band"][0].as_py()])
        digits = np.frombuffer(b"".join(tile["bytes"].to_pylist()), np.uint8).reshape(len(ids), -1)
        a, b = close_rows(digits, differing)
        return pa.table({"a": ids[a], "b": ids[b]})

    links = by_tile(tiled(members)).applyInArrow(near, "a long, b long")
    return connected_components(links).select(F.col("node").alias("set_id"), F.col("root").alias("block"))


def linked_sets(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join up all classes of a tile that are linked in it.

    ``members`` has ``block``, ``set_id``, ``n_shingles`` and the ``doc_id`` of a text in ``docs``.  A text that is not of its class (as
    happens where numbers repeat) and a second one of a class are passed over.
    """

    def product(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        values, bounds = shingle_sets(table["text"].combine_chunks(), words)
        own = set_ids(values, bounds).fill_null(0).to_numpy()
        rows = np.flatnonzero(own == ids)
        once = np.zeros(len(ids), bool)
        once[rows[np.unique(ids[rows], return_index=True)[1]]] = True
        values, bounds = selected(values, bounds, once)
        a, b = linked_rows(values, bounds, percent)
        return pa.table({"a": ids[a], "b": ids[b]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return by_tile(tiled(in_bands(members, percent)).join(texts, "doc_id").drop("doc_id")).applyInArrow(product, "a long, b long")


def linked_rows(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join up all rows whose sets reach the similarity, by the product of the incidence matrix.

    Each row is paired with the first one that it is linked with, directly or
    over others.
    """
    sizes, count = np.diff(bounds), len(bounds) - 1
    _, column, shared = np.unique(values, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(count), sizes)
    used = shared[column] > 1
    column, row = column[used], row[used]
    order = np.lexsort((row, column))
    column, row = column[order], row[order]
    rare = shared[column] <= SPARSE_ROWS
    overlap = rare_overlaps(column[rare], row[rare], count)
    column, row = np.unique(column[~rare], return_inverse=True)[1], row[~rare]
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, SLICE_COLUMNS):
        low, high = np.searchsorted(column, [start, start + SLICE_COLUMNS])
        part = np.zeros((count, min(SLICE_COLUMNS, width - start)), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        overlap += part @ part.T
    linked = np.zeros((count, count), bool)
    for start in range(0, count, 256):  # a few rows at a time, as these take more memory than the counts
        part = slice(start, start + 256)
        common = overlap[part].astype(np.float64)
        linked[part] = (common > 0) & (100 * common >= percent * (sizes[part, None] + sizes - common))
    first, before = np.arange(count), None
    while before is None or np.any(first != before):
        before = first
        least = [np.where(linked[k : k + 256], before, count).min(1, initial=count) for k in range(0, count, 256)]
        first = np.minimum(before, np.concatenate([before[:0], *least]))
        first = first[first]
    rows = np.flatnonzero(first != np.arange(count))
    return rows, first[rows]


def rare_overlaps(column: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Common n-grams of every two rows, from entries sorted by n-gram and row."""
    overlap = np.zeros((count, count), np.float32)
    for ahead in range(1, SPARSE_ROWS):
        same = np.flatnonzero(column[ahead:] == column[:-ahead])
        if not len(same):
            break
        pairs, times = np.unique(row[same] * count + row[same + ahead], return_counts=True)
        overlap.ravel()[pairs] += times
    return overlap + overlap.T


def near_duplicate_groups(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """The group of near-identical texts that each document is in.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles`` (distinct runs of ``words``
    words) and ``component_id``, the smallest ``doc_id`` reachable over pairs
    whose sets overlap by at least ``percent`` percent of their union; then
    ``group_id``, which is the same for all texts of a group, and ``text_key``.

    A text of fewer words is one n-gram.  A null or blank text has none and is a
    group of its own, with a null ``group_id``.  Equal n-grams are told by 64-bit hashes.  Rows that share
    a ``doc_id`` but not the text are compared each by its own text.
    """
    sets = stored(document_sets(docs, words, percent), "ngram-sets")
    blocks = connected_components(close_pairs(part_keys(docs, words, percent), sets, percent))
    blocks = stored(blocks.select(F.col("node").alias("set_id"), F.col("root").alias("block")), "ngram-candidates")
    blocks = stored(likely_blocks(blocks, sets, percent), "ngram-blocks")
    return groups_within(blocks, sets, docs, words, percent)


def groups_within(blocks: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The group of each document, from links between sets of the same block.

    ``blocks`` gives a ``block`` to every ``set_id`` that may have a link, ``sets``
    has the ``doc_id``, ``text_key``, ``set_id`` and ``n_shingles`` of each of ``docs``.
    Returns what :func:`near_duplicate_groups` does.
    """
    with_set = sets.where("set_id is not null")
    classes = with_set.groupBy("set_id").agg(F.min("doc_id").alias("smallest"), F.max("n_shingles").alias("n_shingles"))
    members = blocks.join(classes, "set_id").select("set_id", "block", "n_shingles", F.col("smallest").alias("doc_id"))
    groups = connected_components(linked_sets(members, docs, words, percent))
    tied = groups.join(classes, groups["node"] == classes["set_id"]).select("root", "set_id", "smallest")
    lowest = tied.groupBy("root").agg(F.min("smallest").alias("component_id"))
    tied = tied.join(lowest, "root").select("set_id", "root", "component_id")
    components = classes.join(tied, "set_id", "left").select(
        "set_id", F.coalesce("root", "set_id").alias("group_id"), F.coalesce("component_id", "smallest").alias("component_id")
    )
    return sets.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group_id", "text_key"
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-identical texts, unchanged: that with the smallest ``doc_id``.

    Documents without words all stay.  Rows that repeat both number and text are
    one document.
    """
    groups = stored(near_duplicate_groups(docs, words, percent), "ngram-groups")
    first = groups.where("group_id is not null").groupBy("group_id").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    kept = first.select("first.*").union(groups.where("group_id is null").select("doc_id", "text_key").distinct())
    kept = kept.toDF("_kept_id", "_kept_text")
    keyed = docs.withColumn("_kept_key", F.xxhash64("text"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_kept_id")) & (F.col("_kept_key") == F.col("_kept_text"))
    return keyed.join(kept, same).dropDuplicates(["_kept_id", "_kept_key"]).select(*map(quoted, docs.columns))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word runs."""
    return near_duplicate_groups(load(spark, tables_dir, "documents"))
