"""Free-text cleaning and routing.

Messages are normalised (null to '', Java-style trim, white space folded,
upper-cased) and then checked: a message is clean when it is not empty, at
most 100 UTF-16 code units long and free of the forbidden words.  Everything
is a column expression, so the same code runs on a batch table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewise.functions.text import contains_any, normalize_text, utf16_length
from tidewise.functions.time import utc_date
from tidewise.operators.rows import keep_computed

#: Words that send a message to the dead letter, matched as substrings of the
#: upper-cased text.
FORBIDDEN_WORDS = ["HACK", "SPAM", "XXX"]
#: Longest clean message, in UTF-16 code units.
MAX_LENGTH = 100

CLEAN = "clean"
DEAD_LETTER = "dead_letter"

_COLUMNS = ["topic_partition", "topic_offset", "key"]


def is_valid(normalized: Column, max_length: int = MAX_LENGTH, words: list[str] = FORBIDDEN_WORDS) -> Column:
    """Validity of already normalised text; never null for non-null input."""
    return (normalized != "") & (utf16_length(normalized) <= max_length) & ~contains_any(normalized, words)


def text_normalize(messages: DataFrame) -> DataFrame:
    """Every record with its value normalised; position and key unchanged."""
    return messages.select(*_COLUMNS, normalize_text(F.col("value")).alias("value"))


def text_routing(messages: DataFrame) -> DataFrame:
    """Every record, normalised, with ``route`` 'clean' or 'dead_letter'."""
    normalized = text_normalize(messages)
    route = F.when(is_valid(F.col("value")), F.lit(CLEAN)).otherwise(F.lit(DEAD_LETTER))
    return normalized.withColumn("route", route)


def _routed(messages: DataFrame, clean: bool) -> DataFrame:
    columns = [F.col(c) for c in _COLUMNS] + [normalize_text(F.col("value")).alias("value")]
    wanted = (lambda r: is_valid(r["value"])) if clean else (lambda r: ~is_valid(r["value"]))
    return keep_computed(messages, columns, wanted)


def text_clean_route(messages: DataFrame) -> DataFrame:
    """Normalised records that pass validation."""
    return _routed(messages, clean=True)


def text_dead_letter_route(messages: DataFrame) -> DataFrame:
    """Normalised records that fail validation (the exact complement of clean)."""
    return _routed(messages, clean=False)


def text_route_counts(messages: DataFrame) -> DataFrame:
    """Clean and dead-letter counts per exact key (null key one group)."""
    routed = text_routing(messages)
    clean = (F.col("route") == CLEAN).cast("long")
    return routed.groupBy("key").agg(
        F.sum(clean).alias("nb_clean"), F.sum(1 - clean).alias("nb_dead_letter")
    )


#: Dead-letter reasons, in the order the rules are tried.
EMPTY, TOO_LONG, FORBIDDEN = "empty", "too_long", "forbidden_word"


def rejection_reason(normalized: Column, max_length: int = MAX_LENGTH, words: list[str] = FORBIDDEN_WORDS) -> Column:
    """The first rule normalised text breaks, or null when it is clean."""
    return (
        F.when(normalized == "", F.lit(EMPTY))
        .when(utf16_length(normalized) > max_length, F.lit(TOO_LONG))
        .when(contains_any(normalized, words), F.lit(FORBIDDEN))
    )


def text_dead_letter_reasons(messages: DataFrame) -> DataFrame:
    """Dead-letter records with the rule that rejected them: 'empty',
    'too_long' or 'forbidden_word' (the first that applies)."""
    columns = [F.col(c) for c in _COLUMNS] + [normalize_text(F.col("value")).alias("value")]
    rejected = keep_computed(messages, columns, lambda r: ~is_valid(r["value"]))
    return rejected.withColumn("reason", rejection_reason(F.col("value")))


def text_rejection_trend(messages: DataFrame) -> DataFrame:
    """Clean and dead-letter counts per message key and UTC day of the producer
    time, to catch a source that starts sending bad text."""
    valid = is_valid(normalize_text(F.col("value"))).cast("long")
    flagged = messages.select("key", utc_date(F.col("event_time")).alias("day"), valid.alias("ok"))
    return flagged.groupBy("key", "day").agg(
        F.sum("ok").alias("nb_clean"), F.sum(1 - F.col("ok")).alias("nb_dead_letter")
    )
