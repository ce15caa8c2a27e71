"""Fill-in-the-middle texts against a plain rebuild by hand, on texts made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tidewise.llm.fill_middle import Marks, rearranged, restored

TEXTS = [
    "one\ntwo\nthree\n", "no line feed", "ends\nwithout", "\n\n\n", "a\r\nb\rc\n", "", None, "holds <S> itself\nx",
    "accents é\nand 🙂 faces\n" * 3, "long line " * 30_000, "x\n" * 50_000, "<\nP>\n<<S\n>M>",
]


def plain_rebuild(number: int, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"7:{number}".encode()).hexdigest()
    h = [int(drawn[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return text, "plain", len(lines), None, None
    i, j = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    before, middle, after = "".join(lines[:i]), "".join(lines[i:j]), "".join(lines[j:])
    if h[3] % 100 < 50:
        return f"<S>{after}<P>{before}<M>{middle}", "spm", len(lines), len(before), len(middle)
    return f"<P>{before}<S>{after}<M>{middle}", "psm", len(lines), len(before), len(middle)


def test_texts_equal_a_plain_rebuild_and_come_back(spark):
    rows = [(k, text) for k, text in enumerate(TEXTS * 8)] + [(0, TEXTS[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = rearranged(docs).withColumn("back", restored(F.col("fim_text"), F.col("form"))).collect()
    assert len(found) == len(rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r["fim_text"], r["form"], r["n_units"], r["prefix_chars"], r["middle_chars"]) == plain_rebuild(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")


def test_other_units_marks_and_shares(spark):
    docs = spark.createDataFrame([(k, "ab cd ef gh") for k in range(200)] + [(900, " starts blank")], "doc_id long, text string")
    marks = Marks("<|pre|>", "<|suf|>", "<|mid|>")
    found = rearranged(docs, unit=r"\w+\s*", percent=50, suffix_first_percent=0, marks=marks)
    back = found.select("*", restored(F.col("fim_text"), F.col("form"), marks).alias("back")).collect()
    assert all(r["back"] == r["text"] for r in back)
    forms = [r["form"] for r in back]
    assert 70 < forms.count("psm") < 130 and forms.count("psm") + forms.count("plain") == 201
    odd = next(r for r in back if r["doc_id"] == 900)
    assert (odd["form"], odd["n_units"]) == ("plain", None)


def test_marks_that_may_be_mistaken_are_refused():
    for marks in [("<P>", "<P>", "<M>"), ("<", "<S>", "<M>"), ("", "<S>", "<M>"), ("aba", "c", "d")]:
        with pytest.raises(ValueError):
            Marks(*marks)


def test_extra_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb\n", 5, "x", "y", None)], "doc_id long, text string, form int, `a.b` string, row string, none int")
    found = rearranged(docs)
    assert found.columns == ["doc_id", "text", "a.b", "row", "none", "fim_text", "form", "n_units", "prefix_chars", "middle_chars"]
    assert found.first()["row"] == "y" and found.first()["n_units"] == 2
    assert rearranged(docs.limit(0)).count() == 0
