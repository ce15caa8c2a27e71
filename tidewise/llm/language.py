"""Language identification by prediction by partial matching.

For every language a tree of byte contexts of up to three bytes is learned.  A
byte is coded in the longest context known, and an escape passes to the next
shorter one when it was not seen there.  The tree is frozen after training, so
the exact length in bits of a text under each language is a sum of fixed costs;
the language that codes a text in the fewest bits is predicted.  Texts are
lower-cased first, so that capitals alone do not look like another language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidewise.llm.storage import load, quoted
from tidewise.llm.words import slices, text_bytes

ORDER = 3
#: Text learned from for each language, in bytes (on average over draws).
SAMPLE_BYTES = 3_000_000
#: Contexts seen less often are left to shorter ones.
LEAST_SEEN = 24
#: Bytes scored at a time.
WINDOW_BYTES = 1 << 18
UNDETERMINED = "und"


@dataclass
class ContextTrees:
    """Costs in bits of every byte in every context, for each language.

    ``symbol`` numbers the bytes that occur in training from 1, all others
    being 0, as is the start of a text.  ``context`` maps the last ``ORDER``
    symbols to the longest context known.
    """

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    costs: np.ndarray

    def bits(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The code length of each row (down) under each language (across)."""
        width = int(self.symbol.max()) + 1
        total = np.zeros((len(bounds) - 1, len(self.languages)))
        for at in range(0, len(raw), WINDOW_BYTES):
            end = min(at + WINDOW_BYTES, len(raw))
            begin = max(0, at - ORDER)
            symbols = np.concatenate([np.zeros(ORDER - (at - begin), np.int64), self.symbol[raw[begin:end]].astype(np.int64)])
            count = end - at
            low, high = np.searchsorted(bounds, [at - ORDER, end], "left")
            opened = np.unique(bounds[low:high]) - at
            state = np.zeros(count, np.int64)
            for back in range(ORDER, 0, -1):
                earlier = symbols[ORDER - back : ORDER - back + count].copy()
                for ahead in range(back):  # what lies before the start of a row is no context
                    hidden = opened + ahead
                    earlier[hidden[(hidden >= 0) & (hidden < count)]] = 0
                state = state * width + earlier
            place = self.context[state] * np.int64(width) + symbols[ORDER:]
            first = np.searchsorted(bounds, at, "right") - 1
            last = np.searchsorted(bounds, end, "left")
            cuts = np.clip(bounds[first : last + 1] - at, 0, count)
            for k, costs in enumerate(self.costs):
                summed = np.concatenate([[0.0], np.cumsum(costs[place], dtype=np.float64)])
                total[first:last, k] += np.diff(summed[cuts])
        return total


def sequence_counts(docs: DataFrame) -> DataFrame:
    """How often each run of ``ORDER`` + 1 bytes occurs in each language; a text starts with zero bytes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                raw, _ = text_bytes(batch.column(1).slice(row, 1))
                raw = np.concatenate([np.zeros(ORDER, np.uint8), raw]).astype(np.int64)
                runs = sum(raw[k : len(raw) - ORDER + k] << 8 * (ORDER - k) for k in range(ORDER + 1))
                runs, count = np.unique(runs, return_counts=True)
                names = pa.array([batch.column(0)[row].as_py()] * len(runs), pa.string())
                yield pa.record_batch([names, pa.array(runs), pa.array(count)], ["lang", "run", "times"])

    counts = docs.select("lang", "text").mapInArrow(counted, "lang string, run long, times long")
    return counts.groupBy("lang", "run").agg(F.sum("times").alias("times"))


def learned(docs: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> ContextTrees:
    """The context trees of all languages in ``lang``, from texts drawn up to ``sample_bytes`` for each.

    Rows without a language or without text teach nothing.  The sample bounds
    the size of the trees, which every task holds in memory.
    """
    docs = docs.where("lang is not null and length(text) > 0")
    docs = docs.select("doc_id", "lang", F.lower("text").alias("text"))
    sizes = {r["lang"]: r["bytes"] for r in docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], np.zeros(256, np.uint8), np.zeros(1, np.int32), np.zeros((0, 1), np.float32))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, sample_bytes / sizes[name]))])
    drawn = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    counts = sequence_counts(docs.where(drawn)).toArrow()
    seen = np.unique((counts["run"].to_numpy()[:, None] >> 8 * np.arange(ORDER + 1)) & 255)
    symbol = np.zeros(256, np.uint8)
    symbol[seen[seen > 0]] = np.arange(1, np.count_nonzero(seen) + 1)
    return trees(counts, languages, symbol)


def trees(counts: pa.Table, languages: list[str], symbol: np.ndarray) -> ContextTrees:
    """Turn the counts of byte runs into costs, from the empty context to the longest."""
    width = int(symbol.max()) + 1
    runs = counts["run"].to_numpy()
    whole = sum(symbol[(runs >> 8 * k) & 255].astype(np.int64) * width**k for k in range(ORDER + 1))
    of = pc.index_in(counts["lang"], pa.array(languages)).to_numpy().astype(np.int64)
    times = counts["times"].to_numpy().astype(np.float64)
    costs = np.full((len(languages), 1, width), 8.0)  # below the empty context, every byte costs the same
    context = np.zeros(1, np.int64)  # the longest known context for the last 0, 1, ... symbols
    for order in range(ORDER + 1):
        space = width**order
        table = whole % (space * width)
        before = table // width
        total = np.bincount(before, times, space)
        kept = np.flatnonzero(total >= LEAST_SEEN) if order else np.zeros(1, np.int64)
        number = np.full(space, -1)
        number[kept] = np.arange(len(kept))
        shorter = np.tile(context, width) if order else context
        inside = number[before] >= 0
        cell = (of * len(kept) + number[before]) * width + table % width
        count = np.bincount(cell[inside], times[inside], len(languages) * len(kept) * width)
        count = count.reshape(len(languages), len(kept), width)
        distinct = (count > 0).sum(2, keepdims=True)
        size = count.sum(2, keepdims=True) + distinct
        below = costs[:, shorter[kept]]
        with np.errstate(divide="ignore", invalid="ignore"):
            own = np.where(count > 0, np.log2(size / count), np.log2(size / distinct) + below)
        own = np.where(size > 0, own, below)
        context = np.where(number >= 0, number + costs.shape[1], shorter) if order else np.ones(1, np.int64)
        costs = np.concatenate([costs, own], axis=1)
    return ContextTrees(languages, symbol, context.astype(np.int32), costs.reshape(len(languages), -1).astype(np.float32))


def predicted(docs: DataFrame, model: ContextTrees, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to documents, from their ``text`` alone.

    ``score`` is the probability of the language given the text, all languages
    being as likely beforehand.  A text that is null or has no letter is
    ``und`` with score 0, as is every text when no language was learned.  Ties
    go to the first language by name.  Columns of these names are replaced.
    ``keep`` names the input columns to return (all, if not given).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in keep or docs.columns if c not in ("lang_pred", "score", "bits_per_byte")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in (part for whole in batches for part in slices(whole, whole.column(whole.num_columns - 2))):
            raw, bounds = text_bytes(batch.column(batch.num_columns - 2))
            known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool)
            if trees.languages:
                bits = trees.bits(raw, bounds)
                best = bits.argmin(1)
                least = bits.min(1)
                score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                names = np.where(known, np.array(trees.languages, object)[best], UNDETERMINED)
            else:
                least, score = np.full(batch.num_rows, np.nan), np.zeros(batch.num_rows)
                names = np.full(batch.num_rows, UNDETERMINED, object)
            score = np.where(names != UNDETERMINED, score, 0.0)
            density = np.where(known, least / np.maximum(np.diff(bounds), 1), np.nan)
            added = [pa.array(names, pa.string()), pa.array(score), pa.array(density, mask=np.isnan(density))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *added], names=[*kept, "lang_pred", "score", "bits_per_byte"])

    source = docs.select(*map(quoted, kept), F.lower("text").alias("_text"), lettered().alias("_lettered"))
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("bits_per_byte", DoubleType())]
    return source.mapInArrow(scored, StructType([*docs.select(*map(quoted, kept)).schema, *added]))


def lettered() -> Column:
    """Whether the text has a letter."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def in_known_languages(docs: DataFrame, most_bits: float = 8.0) -> DataFrame:
    """The documents, unchanged, whose text is in one of the languages learned from them.

    Texts without letters go, and those that the best language codes in more
    than ``most_bits`` bits a byte, which is no better than knowing none.
    Where no document names its language, none is unknown: all texts with letters
    stay.
    """
    model = learned(docs)
    if not model.languages:
        return docs.where(lettered())
    rows = docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("row"), "text")
    found = predicted(rows, model, keep=["row"])
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") <= most_bits))
    return known.select("row.*")


def held_out() -> Column:
    """The quarter of documents that teaches nothing, told by a checksum of the number."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out for measuring."""
    docs = load(spark, tables_dir, "documents").withColumn("held_out", held_out())
    model = learned(docs.where("not held_out"))
    return predicted(docs, model, keep=["doc_id", "held_out"])
