"""Text expressions: trimming, white-space folding, upper-casing and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters removed from both ends by a Java-style trim: U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

#: A run of ASCII white space as Java's ``\s`` sees it: space, tab, LF,
#: vertical tab, form feed, CR.  No-break and zero-width spaces are not in it.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def java_trim(col: Column) -> Column:
    """Remove leading and trailing characters U+0000..U+0020 (controls and space)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def collapse_whitespace(col: Column) -> Column:
    """Replace every run of ASCII white space with one space."""
    return F.regexp_replace(col, ASCII_WHITESPACE_RUN, " ")


def normalize_text(col: Column) -> Column:
    """Null to '', trim, fold white space, then upper-case without locale rules.

    Spark's ``upper`` applies the full Unicode case mapping ('ß' becomes 'SS',
    the ligature 'ﬁ' becomes 'FI').  The result is never null.
    """
    return F.upper(collapse_whitespace(java_trim(F.coalesce(col, F.lit("")))))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()`` counts it.

    Characters outside the Basic Multilingual Plane (emoji) count 2.
    """
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def contains_any(col: Column, words: list[str]) -> Column:
    """True when ``col`` contains any of ``words`` as a substring."""
    test = F.lit(False)
    for word in words:
        test = test | col.contains(word)
    return test
