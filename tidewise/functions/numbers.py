"""Validation and parsing of numbers written as text.

Three grammars are needed: Java's ``Double.parseDouble`` (weather readings),
Java's ``Long.parseLong`` (published click counts) and Python's ``float`` and
``int`` (sales files).  Each is a regular expression test followed by a
``try_cast``, so a value either parses exactly or yields null; nothing leaves
the JVM.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java floating-point literal accepted by Double.parseDouble, after trimming:
# decimal with optional exponent, or hexadecimal with binary exponent, each
# with an optional type suffix; or NaN / Infinity, optionally signed.
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?("
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
    r"|NaN|Infinity"
    r")\z"
)

# Optional single sign then one or more ASCII digits (after mapping other
# decimal digits to ASCII), as Long.parseLong and Integer.parseInt accept.
SIGNED_DIGITS_PATTERN = r"^[+-]?[0-9]+\z"

# Python float() text after stripping: optional sign, then inf / infinity /
# nan in any case, or a decimal with optional point and exponent whose digit
# runs may be grouped by single underscores.
_DIGITPART = r"[0-9](_?[0-9])*"
PYTHON_FLOAT_PATTERN = (
    r"^[+-]?("
    r"(?i:infinity|inf|nan)"
    rf"|(({_DIGITPART})?\.{_DIGITPART}|{_DIGITPART}\.?)([eE][+-]?{_DIGITPART})?"
    r")\z"
)

# Python int() text after stripping: optional sign, digits grouped by single
# underscores.
PYTHON_INT_PATTERN = rf"^[+-]?{_DIGITPART}\z"


@lru_cache(maxsize=1)
def unicode_decimal_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII digit, as two strings.

    Built from the Unicode database (category Nd) rather than written out;
    used with ``translate`` so that, like Java and Python, digits of any script
    carry their digit value.
    """
    source, target = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.digit(ch)))
    return "".join(source), "".join(target)


@lru_cache(maxsize=1)
def python_whitespace() -> str:
    """Characters Python's ``str.strip()`` removes, from the ``isspace`` rule."""
    return "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def ascii_digits(col: Column) -> Column:
    """Map decimal digits of every script to ASCII digits."""
    source, target = unicode_decimal_digits()
    return F.translate(col, source, target)


def python_strip(col: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.btrim(col, F.lit(python_whitespace()))


def java_double(text: Column) -> Column:
    """Parse trimmed text as Java's ``Double.parseDouble``; null when it would throw."""
    return F.when(text.rlike(JAVA_DOUBLE_PATTERN), text.try_cast("double"))


def java_long(text: Column) -> Column:
    """Parse text as Java's ``Long.parseLong``; null when it would throw.

    No white space is allowed; any Unicode decimal digit counts; the value
    must fit the signed 64-bit range.
    """
    digits = ascii_digits(text)
    return F.when(digits.rlike(SIGNED_DIGITS_PATTERN), digits.try_cast("long"))


def python_float(text: Column) -> Column:
    """Parse text as Python's ``float()``; null when it would raise."""
    stripped = ascii_digits(python_strip(text))
    return F.when(
        stripped.rlike(PYTHON_FLOAT_PATTERN),
        F.regexp_replace(stripped, "_", "").try_cast("double"),
    )


def python_int32(text: Column) -> Column:
    """Parse text as Python's ``int()``, then require the signed 32-bit range."""
    stripped = ascii_digits(python_strip(text))
    return F.when(
        stripped.rlike(PYTHON_INT_PATTERN),
        F.regexp_replace(stripped, "_", "").try_cast("int"),
    )
