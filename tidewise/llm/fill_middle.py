"""Fill-in-the-middle training texts.

A text is cut into three parts at unit borders (lines, say) and its parts are
put into an order in which a model sees what stands before and after the middle
before it writes the middle.  One match of the repeated unit finds all borders:
the matcher keeps the end of every repetition.

Where a text is cut, and whether it is, depends only on its number and a seed,
so a repeated run, or a task run again, gives the same texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tidewise.llm.storage import load, quoted
from tidewise.llm.words import slices

#: A line with its line feed, or the rest of a text that ends without one.
LINE = r"[^\n]*\n|[^\n]+"

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: The columns added to the documents.
SCHEMA = pa.schema(
    {"fim_text": pa.string(), "form": pa.string(), "n_units": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
)


@dataclass(frozen=True)
class Marks:
    """What stands before each part of a rearranged text.

    Every mark must be told apart wherever it stands: none begins another one,
    and no mark's first character occurs again in any of them.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = [self.prefix, self.suffix, self.middle]
        if not all(marks):
            raise ValueError("a mark is empty")
        begins_other = any(b.startswith(a) for a, b in permutations(marks, 2))
        if begins_other or any(a[0] in b[1:] for a in marks for b in marks):
            raise ValueError(f"marks may be mistaken for each other: {marks}")


def rearranged(
    docs: DataFrame,
    unit: str = LINE,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    marks: Marks = Marks(),
) -> DataFrame:
    """Add the text to train on, its form, the number of units and the length of two parts.

    ``docs`` has ``doc_id`` and ``text``; other columns stay as they are, but for
    those of the names added here, which are replaced.  ``unit`` is a pattern of
    the ``regex`` library.  ``percent`` of the texts are rearranged,
    ``suffix_first_percent`` of these with the suffix before the prefix
    (``spm``, else ``psm``).  All other texts stay whole (``plain``), as do
    empty ones, those that hold a mark and those that are not units from start
    to end (these have null units); their part lengths are null.  A null text
    is an empty one.  Rows that share a ``doc_id`` draw the same numbers.
    """
    added = SCHEMA.names
    kept = [quoted(c).alias(c) for c in docs.columns if c not in added]
    border = f"((?>{unit}))*+"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = regex.compile(border)
        for batch in batches:
            for part in slices(batch, batch.column(0).field("text")):
                made = []
                for number, text in zip(part.column(0).field("doc_id").to_pylist(), part.column(0).field("text").to_pylist()):
                    found = units.fullmatch(text or "")
                    made.append(one(number, text or "", found and [0, *found.ends(1)]))
                yield pa.record_batch([part.column(0), *pa.RecordBatch.from_pylist(made, SCHEMA).columns], ["row", *added])

    def one(number: int | None, text: str, ends: list[int] | None) -> dict:
        row = {"fim_text": text, "form": PLAIN, "n_units": None if ends is None else len(ends) - 1}
        drawn = hashlib.sha256(f"{seed}:{number}".encode()).hexdigest()
        one_cut, other_cut, chosen, order = (int(drawn[k : k + 8], 16) for k in (0, 8, 16, 24))
        marked = any(m in text for m in (marks.prefix, marks.suffix, marks.middle))
        if not text or ends is None or marked or chosen % 100 >= percent:
            return row
        start, end = sorted((ends[one_cut % len(ends)], ends[other_cut % len(ends)]))
        before, middle, after = marks.prefix + text[:start], marks.middle + text[start:end], marks.suffix + text[end:]
        if order % 100 < suffix_first_percent:
            row |= {"form": SUFFIX_FIRST, "fim_text": after + before + middle}
        else:
            row |= {"form": PREFIX_FIRST, "fim_text": before + after + middle}
        return row | {"prefix_chars": start, "middle_chars": end - start}

    rows = docs.select(F.struct(*kept).alias("row"))
    return rows.mapInArrow(cut, StructType([*rows.schema, *from_arrow_schema(SCHEMA)])).select("row.*", *added)


def restored(fim_text: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that ``fim_text`` was made from."""

    def between(start: str, end: str) -> Column:
        return F.split_part(F.split_part(fim_text, F.lit(start), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part(fim_text, F.lit(marks.middle), F.lit(2))
    return (
        F.when(form == PREFIX_FIRST, F.concat(between(marks.prefix, marks.suffix), middle, between(marks.suffix, marks.middle)))
        .when(form == SUFFIX_FIRST, F.concat(between(marks.prefix, marks.middle), middle, between(marks.suffix, marks.prefix)))
        .otherwise(fim_text)
    )


def fill_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut by lines, with digests of the text to train on and of the text rebuilt from it."""
    made = rearranged(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("fim_text"), F.col("form")), 256).alias("restored_sha256"),
    )
