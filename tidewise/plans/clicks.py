"""Click jobs over ``click_events`` (the click topic) and
``click_count_messages`` (the published count topic).

The streaming job counts clicks per user (update mode, no watermark), and
after each micro-batch appends the changed counts to a changelog and
publishes them as decimal text to the count topic.  The current count of a
user is its newest changelog row: an aggregate with a partial step, so no
per-batch rewrite of a table that grows with the number of users.  The displayed total is then read back from that topic: the last valid
published count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise import session, tables
from tidewise.operators import clicks as ops
from tidewise.streaming import runs
from tidewise.streaming.sinks import latest_per_key, read_batches, write_and_read_batch
from tidewise.streaming.topics import Topic, read_published, read_topic, write_records


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.CLICK_EVENTS)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.CLICK_COUNT_MESSAGES, spread=True)


def click_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.click_running_counts(_events(spark, tables_dir))


CLICK_RUNNING_COUNTS_SQL = (
    "SELECT key, count(*) AS count FROM click_events "
    "WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key"
)


def click_counts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.click_counts_per_day(_events(spark, tables_dir))


CLICK_COUNTS_PER_DAY_SQL = (
    "SELECT key, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS nb_clicks "
    "FROM click_events WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2"
)


def click_count_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.click_count_publish(ops.click_running_counts(_events(spark, tables_dir)))


CLICK_COUNT_PUBLISH_SQL = (
    f"SELECT key, CAST(count AS VARCHAR) AS value FROM ({CLICK_RUNNING_COUNTS_SQL})"
)


def click_events_publish(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish one (user, 'click') record per click event to the click topic and
    return the published records."""
    topic = Topic("clicks", path=topic_dir or session.work_dir(spark, "clicks-topic"))
    write_records(ops.click_events_publish(_events(spark, tables_dir)), topic, 0)
    return read_published(spark, topic).select("key", "value")


def click_count_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.click_count_parse(_messages(spark, tables_dir))


def click_count_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.click_count_rejects(_messages(spark, tables_dir))


def latest_click_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_click_count(ops.click_count_parse(_messages(spark, tables_dir)))


def latest_click_count_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_click_count_per_key(ops.click_count_parse(_messages(spark, tables_dir)))


def summed_latest_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.summed_latest_click_counts(ops.click_count_parse(_messages(spark, tables_dir)))


_COUNT = "key string, count long"


class ClickOutputs:
    """Outputs of one click-counting deployment: folders, and the topic of published
    counts (a folder too, unless one is given)."""

    def __init__(self, root: str, published: Topic | None = None):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.changelog = f"{self.root}/changelog"
        self.published = published or Topic("click-counts", path=f"{self.root}/click-counts")
        self.display = f"{self.root}/total-clicks"


def start_click_counting(
    spark: SparkSession,
    source: Topic,
    outputs: ClickOutputs,
    trigger: str | None = runs.CLICK_TRIGGER,
    max_files_per_trigger: int | None = None,
):
    """Start the click-counting stream (see the module docstring)."""
    counts = ops.click_running_counts(read_topic(spark, source, max_files_per_trigger))

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        written = write_and_read_batch(changed, outputs.changelog, batch_id)
        write_records(ops.click_count_publish(written), outputs.published, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(per_batch)
    return runs.start(spark, writer, trigger, outputs.checkpoint)


def published_counts(spark: SparkSession, outputs: ClickOutputs) -> DataFrame:
    """The count topic as records, positioned by batch and key."""
    published = read_published(spark, outputs.published)
    return published.select(
        F.col("batch").cast("int").alias("topic_partition"),
        F.lit(0).cast("long").alias("topic_offset"),
        F.lit(None).cast("timestamp").alias("event_time"),
        "key",
        "value",
    )


def display_total(spark: SparkSession, outputs: ClickOutputs) -> DataFrame:
    """The displayed total: the last valid count read back from the count topic
    (later batch wins; within a batch, the greatest key), or 0."""
    valid = ops.click_count_parse(published_counts(spark, outputs))
    last = F.max_by(F.col("count"), F.struct("topic_partition", "key"))
    total = valid.agg(F.coalesce(last, F.lit(0)).cast("long").alias("totalClicks"))
    total.write.mode("overwrite").parquet(outputs.display)
    rejects = ops.click_count_rejects(published_counts(spark, outputs))
    rejects.write.mode("overwrite").parquet(f"{outputs.root}/rejected-counts")
    return spark.read.parquet(outputs.display)


def final_counts(spark: SparkSession, outputs: ClickOutputs) -> DataFrame:
    """The current count of every user: its newest changelog row."""
    return latest_per_key(read_batches(spark, outputs.changelog, _COUNT), ["key"], ["count"])


def click_analysis(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count clicks from the click topic as a stream, publish the counts, keep the
    displayed total, and return the final count per user."""
    outputs = ClickOutputs(output_dir or session.work_dir(spark, "click-analysis"))
    source = Topic("clicks", path=tables.table_path(tables_dir, tables.CLICK_EVENTS))
    runs.run_to_end(start_click_counting(spark, source, outputs, trigger=None))
    display_total(spark, outputs)
    return final_counts(spark, outputs)


CLICK_ANALYSIS_SQL = CLICK_RUNNING_COUNTS_SQL


def click_counts_changelog(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The update stream of click counts: per batch, each changed user's new count."""
    outputs = ClickOutputs(output_dir or session.work_dir(spark, "click-changelog"))
    source = Topic("clicks", path=tables.table_path(tables_dir, tables.CLICK_EVENTS))
    runs.run_to_end(start_click_counting(spark, source, outputs, trigger=None))
    return read_batches(spark, outputs.changelog, _COUNT).select("batch_id", "key", "count")


def click_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits to the site: first and last click, and number of clicks."""
    return ops.click_sessions(tables.load(spark, tables_dir, tables.CLICK_EVENTS))


CLICK_SESSIONS_SQL = """
WITH clicks AS (
  SELECT key, event_time, CASE WHEN event_time - lag(event_time) OVER w <= INTERVAL 30 MINUTE
    THEN 0 ELSE 1 END AS begins
  FROM click_events WHERE key IS NOT NULL AND value IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY event_time)),
visits AS (
  SELECT *, sum(begins) OVER (PARTITION BY key ORDER BY event_time) AS visit FROM clicks)
SELECT key, min(event_time) AS first_click, max(event_time) AS last_click, count(*) AS nb_clicks
FROM visits GROUP BY key, visit
"""


def click_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's clicks in the topic against the count last published for them."""
    return ops.click_count_audit(click_running_counts(spark, tables_dir), latest_click_count_per_key(spark, tables_dir))


# DuckDB statements over the published count topic.  A valid value is an
# optional sign and decimal digits of any script within the 64-bit range; the
# Unicode digit mapping is applied the same way as in the job.
def _valid_counts_sql() -> str:
    from tidewise.functions.numbers import unicode_decimal_digits

    source, target = unicode_decimal_digits()
    digits = f"translate(value, '{source}', '{target}')"
    return (
        "SELECT topic_partition, topic_offset, event_time, key, "
        f"CASE WHEN regexp_full_match({digits}, '[+-]?[0-9]+') THEN TRY_CAST({digits} AS BIGINT) END AS count, "
        "value FROM click_count_messages"
    )


_PARSED = _valid_counts_sql()
CLICK_COUNT_PARSE_SQL = (
    f"SELECT topic_partition, topic_offset, event_time, key, count FROM ({_PARSED}) WHERE count IS NOT NULL"
)
CLICK_COUNT_REJECTS_SQL = (
    f"SELECT topic_partition, topic_offset, event_time, key, value FROM ({_PARSED}) WHERE count IS NULL"
)
LATEST_CLICK_COUNT_SQL = (
    "SELECT coalesce((SELECT count FROM (" + CLICK_COUNT_PARSE_SQL + ") "
    "ORDER BY event_time DESC, topic_partition DESC, topic_offset DESC LIMIT 1), 0) AS totalClicks"
)
LATEST_CLICK_COUNT_PER_KEY_SQL = (
    f"SELECT key, arg_max(count, (event_time, topic_partition, topic_offset)) AS count "
    f"FROM ({CLICK_COUNT_PARSE_SQL}) GROUP BY key"
)
SUMMED_LATEST_CLICK_COUNTS_SQL = (
    "SELECT CAST(coalesce(sum(CAST(count AS DECIMAL(38,0))), 0) AS DECIMAL(38,0)) AS total_clicks "
    f"FROM ({LATEST_CLICK_COUNT_PER_KEY_SQL}) WHERE key IS NOT NULL"
)
CLICK_COUNT_AUDIT_SQL = f"""
SELECT key, clicks, published, CASE WHEN published IS NULL THEN 'unpublished' WHEN clicks IS NULL THEN 'unknown'
  WHEN published = clicks THEN 'equal' WHEN published < clicks THEN 'behind' ELSE 'ahead' END AS status
FROM (SELECT key, count AS clicks FROM ({CLICK_RUNNING_COUNTS_SQL}))
FULL JOIN (SELECT key, count AS published FROM ({LATEST_CLICK_COUNT_PER_KEY_SQL}) WHERE key IS NOT NULL) USING (key)
"""
