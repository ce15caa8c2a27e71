"""Clicks: DuckDB comparisons, count-message grammar, last-write-wins, streams."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidewise import tables
from tidewise.operators import clicks as ops
from tidewise.plans import clicks as jobs

from .conftest import assert_same_rows, duckdb_rows, spark_rows

ORACLE_CASES = [
    (jobs.click_running_counts, jobs.CLICK_RUNNING_COUNTS_SQL),
    (jobs.click_counts_per_day, jobs.CLICK_COUNTS_PER_DAY_SQL),
    (jobs.click_count_publish, jobs.CLICK_COUNT_PUBLISH_SQL),
    (jobs.click_count_parse, jobs.CLICK_COUNT_PARSE_SQL),
    (jobs.click_count_rejects, jobs.CLICK_COUNT_REJECTS_SQL),
    (jobs.latest_click_count, jobs.LATEST_CLICK_COUNT_SQL),
    (jobs.latest_click_count_per_key, jobs.LATEST_CLICK_COUNT_PER_KEY_SQL),
    (jobs.summed_latest_click_counts, jobs.SUMMED_LATEST_CLICK_COUNTS_SQL),
    (jobs.click_analysis, jobs.CLICK_ANALYSIS_SQL),
    (jobs.click_sessions, jobs.CLICK_SESSIONS_SQL),
    (jobs.click_count_audit, jobs.CLICK_COUNT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql))


T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _topic(spark, pairs, start=0):
    rows = [(0, start + i, T0 + dt.timedelta(seconds=start + i), k, v) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, tables.TOPIC_SCHEMA)


@pytest.mark.parametrize(
    "value,expected",
    [("5", 5), ("+5", 5), ("-3", -3), ("007", 7), ("٣", 3), ("9223372036854775807", 2**63 - 1),
     ("-9223372036854775808", -(2**63)), ("9223372036854775808", None), (" 7", None), ("12 ", None),
     ("1.0", None), ("1e3", None), ("x", None), ("", None), (None, None), ("+-1", None), ("+", None)],
)
def test_count_grammar(spark, value, expected):
    df = _topic(spark, [("u", value)])
    parsed = ops.click_count_parse(df).collect()
    rejected = ops.click_count_rejects(df).collect()
    assert len(parsed) + len(rejected) == 1
    assert (parsed[0]["count"] if parsed else None) == expected


def test_running_counts_skip_null_key_or_value(spark):
    df = _topic(spark, [("u1", "click"), ("u1", "other"), ("u2", "click"), (None, "click"), ("u2", None)])
    assert sorted(map(tuple, ops.click_running_counts(df).collect())) == [("u1", 2), ("u2", 1)]


def test_latest_is_last_write_not_sum(spark):
    df = _topic(spark, [("u1", "5"), ("u2", "2"), ("u1", "x"), ("u1", " 7")])
    valid = ops.click_count_parse(df)
    assert ops.latest_click_count(valid).first().totalClicks == 2
    assert ops.latest_click_count(ops.click_count_parse(_topic(spark, []))).first().totalClicks == 0
    assert int(ops.summed_latest_click_counts(valid).first().total_clicks) == 7


def test_sum_does_not_overflow(spark):
    df = _topic(spark, [("a", "9223372036854775807"), ("b", "9223372036854775807")])
    total = ops.summed_latest_click_counts(ops.click_count_parse(df)).first().total_clicks
    assert int(total) == 2 * (2**63 - 1)


def test_publish_one_record_per_click(spark, sf001, tmp_path):
    published = jobs.click_events_publish(spark, sf001, str(tmp_path / "t"))
    clicks = tables.load(spark, sf001, tables.CLICK_EVENTS).where("key is not null and value is not null")
    assert published.count() == clicks.count()
    assert {r.value for r in published.select("value").distinct().collect()} == {"click"}


def visits_by_loop(clicks, gap):
    found = []
    for key, at in sorted(clicks):
        if found and found[-1][0] == key and at - found[-1][2] <= gap:
            found[-1][2:] = [at, found[-1][3] + 1]
        else:
            found.append([key, at, at, 1])
    return sorted(map(tuple, found))


@pytest.mark.parametrize("gap", [dt.timedelta(minutes=30), dt.timedelta(seconds=7), dt.timedelta(0)])
def test_sessions_equal_a_loop_over_sorted_clicks(spark, gap):
    draw = random.Random(2)
    clicks = [("busy", T0 + dt.timedelta(seconds=draw.randrange(90_000))) for _ in range(4000)]
    clicks += [(f"u{k % 9}", T0 + draw.randrange(60) * gap / 2 - dt.timedelta(days=20_600)) for k in range(300)]
    clicks += clicks[:50] + [("u1", T0), ("u1", T0 + gap), ("u2", T0), ("u2", T0 + gap + dt.timedelta(microseconds=1))]
    draw.shuffle(clicks)
    rows = [(0, k, at, key, "click") for k, (key, at) in enumerate(clicks)] + [(0, 0, T0, None, "click"), (0, 0, T0, "u3", None)]
    found = ops.click_sessions(spark.createDataFrame(rows, tables.TOPIC_SCHEMA), gap)
    assert_same_rows(spark_rows(found), visits_by_loop(clicks, gap))


def test_audit_names_every_status(spark):
    big = 2**63 - 1
    counts = spark.createDataFrame([("same", 5), ("late", big), ("early", 1), ("silent", 2)], "key string, count long")
    latest = spark.createDataFrame([("same", 5), ("late", -big - 1), ("early", big), ("ghost", 0), (None, 7)], "key string, count long")
    assert sorted(spark_rows(ops.click_count_audit(counts, latest))) == [
        ("early", 1, big, "ahead"), ("ghost", None, 0, "unknown"), ("late", big, -big - 1, "behind"),
        ("same", 5, 5, "equal"), ("silent", 2, None, "unpublished")]
