"""Text cleaning jobs over the ``text_messages`` topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise import session, tables
from tidewise.operators import text as ops
from tidewise.streaming import runs
from tidewise.streaming.sinks import read_written, write_and_read_batch
from tidewise.streaming.topics import Topic, read_topic, write_records


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.TEXT_MESSAGES, spread=True)


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.text_normalize(_messages(spark, tables_dir))


def text_clean_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.text_clean_route(_messages(spark, tables_dir))


def text_dead_letter_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.text_dead_letter_route(_messages(spark, tables_dir))


def text_dead_letter_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.text_dead_letter_reasons(_messages(spark, tables_dir))


def text_rejection_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.text_rejection_trend(_messages(spark, tables_dir))


def text_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.text_route_counts(_messages(spark, tables_dir))


def start_text_routing(
    spark: SparkSession,
    source: Topic,
    output_dir: str,
    checkpoint_dir: str,
    trigger: str | None = runs.CONTINUOUS_TRIGGER,
):
    """Start the routing stream: read the topic once, write clean and dead-letter
    records in one pass to ``output_dir/route=clean`` and
    ``output_dir/route=dead_letter`` (exactly once, through the file sink's log)."""
    routed = ops.text_routing(read_topic(spark, source))
    writer = (
        routed.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("route")
        .outputMode("append")
    )
    return runs.with_trigger(writer, trigger).start()


def text_routing(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Route the topic's records as a stream, run once over what is available,
    and return every routed record."""
    root = output_dir or session.work_dir(spark, "text-routing")
    source = Topic("text-input", path=tables.table_path(tables_dir, tables.TEXT_MESSAGES))
    runs.run_to_end(start_text_routing(spark, source, f"{root}/topics", f"{root}/checkpoint", trigger=None))
    return read_written(
        spark, f"{root}/topics", "topic_partition int, topic_offset long, key string, value string, route string"
    )


def start_text_publishing(
    spark: SparkSession,
    source: Topic,
    clean: Topic,
    dead_letter: Topic,
    root: str,
    trigger: str | None = runs.CONTINUOUS_TRIGGER,
):
    """Start the routing stream with two topics as its outputs, at a broker or as files.

    Each batch is cleaned once, kept below ``root`` and published from there.
    """

    def per_batch(routed: DataFrame, batch_id: int) -> None:
        written = write_and_read_batch(routed.select("key", "value", "route"), f"{root}/routed", batch_id)
        for route, topic in (("clean", clean), ("dead_letter", dead_letter)):
            write_records(written.where(F.col("route") == route).drop("route"), topic, batch_id)

    writer = (
        ops.text_routing(read_topic(spark, source))
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(per_batch)
    )
    return runs.with_trigger(writer, trigger).start()


# DuckDB statements of the same results.  DuckDB upper-cases with single code
# point mappings, so the multi-letter mappings found in messages (sharp s and
# the Latin ligatures) are applied first.
_FULL_CASE = [("ß", "SS"), ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"), ("ﬃ", "FFI"), ("ﬄ", "FFL"), ("ﬅ", "ST"), ("ﬆ", "ST")]


def _normalize_sql(col: str) -> str:
    text = f"coalesce({col}, '')"
    text = f"regexp_replace({text}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    text = f"regexp_replace({text}, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')"
    for src, dst in _FULL_CASE:
        text = f"replace({text}, '{src}', '{dst}')"
    return f"upper({text})"


_VALID = (
    "(v <> '' AND length(v) + length(regexp_replace(v, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) <= 100 "
    "AND NOT (contains(v, 'HACK') OR contains(v, 'SPAM') OR contains(v, 'XXX')))"
)
_NORMALIZED = (
    f"SELECT topic_partition, topic_offset, key, {_normalize_sql('value')} AS v FROM text_messages"
)
TEXT_NORMALIZE_SQL = f"SELECT topic_partition, topic_offset, key, v AS value FROM ({_NORMALIZED})"
TEXT_CLEAN_ROUTE_SQL = TEXT_NORMALIZE_SQL + f" WHERE {_VALID}"
TEXT_DEAD_LETTER_ROUTE_SQL = TEXT_NORMALIZE_SQL + f" WHERE NOT {_VALID}"
TEXT_ROUTING_SQL = (
    "SELECT topic_partition, topic_offset, key, v AS value, "
    f"CASE WHEN {_VALID} THEN 'clean' ELSE 'dead_letter' END AS route FROM ({_NORMALIZED})"
)
TEXT_ROUTE_COUNTS_SQL = (
    "SELECT key, CAST(sum(CASE WHEN route = 'clean' THEN 1 ELSE 0 END) AS BIGINT) AS nb_clean, "
    "CAST(sum(CASE WHEN route = 'clean' THEN 0 ELSE 1 END) AS BIGINT) AS nb_dead_letter "
    f"FROM ({TEXT_ROUTING_SQL}) GROUP BY key"
)
TEXT_DEAD_LETTER_REASONS_SQL = (
    "SELECT topic_partition, topic_offset, key, v AS value, CASE WHEN v = '' THEN 'empty' "
    "WHEN length(v) + length(regexp_replace(v, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) > 100 THEN 'too_long' "
    f"ELSE 'forbidden_word' END AS reason FROM ({_NORMALIZED}) WHERE NOT {_VALID}"
)
TEXT_REJECTION_TREND_SQL = (
    "SELECT key, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, "
    f"CAST(sum(CASE WHEN {_VALID} THEN 1 ELSE 0 END) AS BIGINT) AS nb_clean, "
    f"CAST(sum(CASE WHEN {_VALID} THEN 0 ELSE 1 END) AS BIGINT) AS nb_dead_letter "
    f"FROM (SELECT key, event_time, {_normalize_sql('value')} AS v FROM text_messages) GROUP BY 1, 2"
)
