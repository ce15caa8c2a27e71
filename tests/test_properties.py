"""Generated inputs checked against plain-Python statements of the same rules.

Each test draws a batch of examples with hypothesis (derandomized, so runs are
repeatable), evaluates them in one Spark job and compares row by row.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewise import tables
from tidewise.operators import clicks as click_ops
from tidewise.operators import text as text_ops

SETTINGS = settings(max_examples=15, derandomize=True, deadline=None,
                    suppress_health_check=list(HealthCheck))

_TEXT_ALPHABET = st.sampled_from(
    list("abcxyzHACKSPAMhackspam ßﬁ\t\n\r\x0b\x0c\x00\x1f") + ["\xa0", "​", "\U0001F600", "é", "İ"]
)


def python_normalize(value):
    text = "" if value is None else value
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    out, prev_space = [], False
    for ch in text[start:end]:
        if ch in " \t\n\x0b\x0c\r":
            if not prev_space:
                out.append(" ")
            prev_space = True
        else:
            out.append(ch)
            prev_space = False
    return "".join(out).upper()


def python_valid(norm):
    units = sum(2 if ord(c) > 0xFFFF else 1 for c in norm)
    return norm != "" and units <= 100 and not any(w in norm for w in ("HACK", "SPAM", "XXX"))


def _topic(spark, values):
    rows = [(0, i, None, "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, tables.TOPIC_SCHEMA)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(_TEXT_ALPHABET, max_size=120)), min_size=50, max_size=80))
def test_text_rules(spark, values):
    got = {r.topic_offset: (r.value, r.route) for r in text_ops.text_routing(_topic(spark, values)).collect()}
    for i, v in enumerate(values):
        norm = python_normalize(v)
        assert got[i] == (norm, "clean" if python_valid(norm) else "dead_letter"), repr(v)


_NUMBER = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["NaN", "-Infinity", "+Infinity", "nan", "inf", "35d", "0x1p5", "-0x1.8p1", "1e2", ".5",
                     "5.", "", " 31 ", "n/a", "3,5", "1e", "0x1p", "+-1", "1_0", "\t30.5\r"]),
)


def python_long(value):
    if value is None:
        return None
    body = value[1:] if value[:1] in "+-" else value
    if not body or not all(c.isdecimal() for c in body):
        return None
    number = int(value[0] + "".join(str(int(c)) for c in body) if value[:1] in "+-" else "".join(str(int(c)) for c in body))
    return number if -(2**63) <= number < 2**63 else None


@SETTINGS
@given(values=st.lists(st.one_of(
    st.none(),
    st.integers(-(2**64), 2**64).map(str),
    st.text(st.sampled_from(list("0123456789+- .eE") + ["٣", "０", "x"]), max_size=22),
), min_size=50, max_size=80))
def test_count_rules(spark, values):
    got = {r.topic_offset: r["count"] for r in click_ops.click_count_parse(_topic(spark, values)).collect()}
    for i, v in enumerate(values):
        assert got.get(i) == python_long(v), repr(v)


def python_float_or_none(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def python_int32_or_none(text):
    if text is None:
        return None
    try:
        value = int(text)
    except ValueError:
        return None
    return value if -(2**31) <= value < 2**31 else None


_SALE_NUMBER = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-(2**33), 2**33).map(str),
    st.text(st.sampled_from(list("0123456789+-._eE ,\t\xa0٣")), max_size=14),
    st.lists(st.sampled_from(["nan", "inf", "ity", "N/A", "+", "-", " ", "1", "_", "INF", "Infinity"]), max_size=4).map("".join),
)


@SETTINGS
@given(values=st.lists(st.tuples(_SALE_NUMBER, _SALE_NUMBER), min_size=60, max_size=90))
def test_sales_numbers_follow_python(spark, values):
    from pyspark.sql import functions as F

    from tidewise.functions.numbers import python_float, python_int32

    df = spark.createDataFrame([(i, p, q) for i, (p, q) in enumerate(values)], "i int, p string, q string")
    got = {r.i: (r.fp, r.iq) for r in df.select("i", python_float(F.col("p")).alias("fp"),
                                                   python_int32(F.col("q")).alias("iq")).collect()}
    for i, (p, q) in enumerate(values):
        fp, iq = got[i]
        expected = python_float_or_none(p)
        if expected is None or fp is None:
            assert fp is None and expected is None, repr(p)
        else:
            assert (math.isnan(fp) and math.isnan(expected)) or fp == expected, repr(p)
        assert iq == python_int32_or_none(q), repr(q)
