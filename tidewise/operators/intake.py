"""Accounts of the records taken in from a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def intake_account(records: DataFrame) -> DataFrame:
    """Per topic partition: its records, repeats, first and last offset, and the offsets missing in between.

    ``records`` has ``topic_partition`` and ``topic_offset``.
    """
    offsets = records.groupBy("topic_partition", "topic_offset").agg(F.count(F.lit(1)).alias("times"))
    exact = "decimal(20,0)"
    first, last, found = F.min("topic_offset"), F.max("topic_offset"), F.count(F.lit(1))
    return offsets.groupBy("topic_partition").agg(
        found.alias("nb_records"),
        F.sum(F.col("times") - 1).alias("nb_repeats"),
        first.alias("first_offset"),
        last.alias("last_offset"),
        (last.cast(exact) - first.cast(exact) + 1 - found.cast(exact)).cast(exact).alias("nb_missing"),
    )
