"""Click counting and the published running counts.

Counting is a plain per-key count with a map-side partial step, so a key
holding a large share of all clicks ('anonymous', say) costs one partial row
per task rather than a skewed shuffle.  The displayed total is the last
valid published count (last-write-wins, not a sum), found with ``max_by`` over
the record position, which also aggregates partially.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.functions.numbers import java_long
from tidewise.functions.time import utc_date
from tidewise.operators.rows import keep_computed

#: A click that comes later than this after the user's last one begins a new visit.
VISIT_GAP = timedelta(minutes=30)

_RECORD = ["topic_partition", "topic_offset", "event_time", "key"]


def click_events_publish(events: DataFrame) -> DataFrame:
    """One ``(user, 'click')`` record per click that counts, keyed by the user."""
    return counted_clicks(events).select(F.col("key").cast("string").alias("key"), F.lit("click").alias("value"))


def counted_clicks(events: DataFrame) -> DataFrame:
    """Records that count as a click: any value, but neither key nor value null."""
    return events.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def click_running_counts(events: DataFrame) -> DataFrame:
    """All-time number of clicks per user key."""
    return counted_clicks(events).groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def click_counts_per_day(events: DataFrame) -> DataFrame:
    """Clicks per user key and UTC day of the producer time, counted as the
    running counts are (null key or value skipped, any value a click)."""
    return (
        counted_clicks(events)
        .groupBy("key", utc_date(F.col("event_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("nb_clicks"))
    )


def click_count_publish(counts: DataFrame) -> DataFrame:
    """Counts as keyed text messages: the count in plain decimal digits."""
    return counts.select("key", F.col("count").cast("string").alias("value"))


def click_count_parse(messages: DataFrame) -> DataFrame:
    """Published count messages whose value is a whole number, typed."""
    columns = [F.col(c) for c in _RECORD] + [java_long(F.col("value")).alias("count")]
    return keep_computed(messages, columns, lambda r: r["count"].isNotNull())


def click_count_rejects(messages: DataFrame) -> DataFrame:
    """Published count messages that are null or not a valid whole number."""
    return messages.where(java_long(F.col("value")).isNull()).select(*_RECORD, "value")


def record_position() -> Column:
    """Order of published records: producer time, then partition and offset."""
    return F.struct(F.col("event_time"), F.col("topic_partition"), F.col("topic_offset"))


def latest_click_count(valid: DataFrame) -> DataFrame:
    """The last valid count, whatever its key, as ``totalClicks``; 0 if none."""
    last = F.max_by(F.col("count"), record_position())
    return valid.agg(F.coalesce(last, F.lit(0)).cast("long").alias("totalClicks"))


def latest_click_count_per_key(valid: DataFrame) -> DataFrame:
    """The last valid count of each key (null key one group)."""
    return valid.groupBy("key").agg(F.max_by(F.col("count"), record_position()).alias("count"))


def summed_latest_click_counts(valid: DataFrame) -> DataFrame:
    """Sum over non-null keys of each key's latest count, exact (no overflow)."""
    latest = latest_click_count_per_key(valid).where(F.col("key").isNotNull())
    total = F.sum(F.col("count").cast("decimal(38,0)"))
    return latest.agg(F.coalesce(total, F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_clicks"))


def click_sessions(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Each user's visits: clicks that follow one another at most ``gap`` apart.

    Clicks are first counted per user and stretch of time no longer than ``gap``.
    These clicks belong together, so however busy a user is, only one row for each
    stretch is left to be put in order.
    """
    length = max(1, gap // timedelta(microseconds=1))
    time = F.unix_micros("event_time")
    parts = (
        counted_clicks(events)
        .groupBy("key", (time - F.pmod(time, F.lit(length))).alias("stretch"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("clicks"))
    )
    of_user = Window.partitionBy("key").orderBy("stretch")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(of_user))
    begins = parts.withColumn("begins", F.coalesce(since > F.lit(gap // timedelta(microseconds=1)), F.lit(True)).cast("long"))
    return (
        begins.withColumn("visit", F.sum("begins").over(of_user.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "visit")
        .agg(F.min("first").alias("first_click"), F.max("last").alias("last_click"), F.sum("clicks").alias("nb_clicks"))
        .drop("visit")
    )


def click_count_audit(counts: DataFrame, published: DataFrame) -> DataFrame:
    """Each user's counted clicks beside the count last published, and how they compare.

    Both inputs have ``key`` and ``count``, one row per user; null keys are left out.
    """
    clicks = counts.where("key is not null").select("key", F.col("count").alias("clicks"))
    latest = published.where("key is not null").select("key", F.col("count").alias("published"))
    status = (
        F.when(F.col("published").isNull(), "unpublished")
        .when(F.col("clicks").isNull(), "unknown")
        .when(F.col("published") == F.col("clicks"), "equal")
        .when(F.col("published") < F.col("clicks"), "behind")
        .otherwise("ahead")
    )
    return clicks.join(latest, "key", "full").select("key", "clicks", "published", status.alias("status"))
