"""Text cleaning: DuckDB comparisons, normalisation edge cases, routing laws."""

from __future__ import annotations

import pytest

from tidewise.operators import text as ops
from tidewise.plans import text as jobs

from .conftest import assert_same_rows, duckdb_rows, spark_rows

ORACLE_CASES = [
    (jobs.text_normalize, jobs.TEXT_NORMALIZE_SQL),
    (jobs.text_clean_route, jobs.TEXT_CLEAN_ROUTE_SQL),
    (jobs.text_dead_letter_route, jobs.TEXT_DEAD_LETTER_ROUTE_SQL),
    (jobs.text_route_counts, jobs.TEXT_ROUTE_COUNTS_SQL),
    (jobs.text_rejection_trend, jobs.TEXT_REJECTION_TREND_SQL),
    (jobs.text_routing, jobs.TEXT_ROUTING_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql))


CASES = [
    ("  hello   world ", "HELLO WORLD", "clean"),
    ("\ta\n b\r\n", "A B", "clean"),
    (None, "", "dead_letter"),
    ("   ", "", "dead_letter"),
    ("\x00\x01", "", "dead_letter"),
    ("buy spam", "BUY SPAM", "dead_letter"),
    ("shack", "SHACK", "dead_letter"),
    ("antispam", "ANTISPAM", "dead_letter"),
    ("xxxl", "XXXL", "dead_letter"),
    ("s p a m", "S P A M", "clean"),
    ("a" * 100, "A" * 100, "clean"),
    ("a" * 101, "A" * 101, "dead_letter"),
    ("ß" * 50, "SS" * 50, "clean"),
    ("ß" * 51, "SS" * 51, "dead_letter"),
    ("\U0001F600" * 50, "\U0001F600" * 50, "clean"),
    ("\U0001F600" * 51, "\U0001F600" * 51, "dead_letter"),
    ("\xa0", "\xa0", "clean"),
    ("a​b", "A​B", "clean"),
    ("ﬁne", "FINE", "clean"),
    ("a\x0b\x0cb", "A B", "clean"),
]


@pytest.fixture
def routed(spark):
    rows = [(0, i, "k", None, v) for i, (v, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, key string, event_time timestamp, value string")
    return {r.topic_offset: r for r in ops.text_routing(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_normalize_and_route(routed, i):
    _, normalized, route = CASES[i]
    assert routed[i].value == normalized
    assert routed[i].route == route


def test_normalize_is_idempotent(spark, sf001):
    once = ops.text_normalize(jobs._messages(spark, sf001))
    twice = ops.text_normalize(once.withColumn("event_time", once.topic_offset))
    assert once.exceptAll(twice).count() == 0


def test_routes_partition_the_input(spark, sf001):
    total = jobs._messages(spark, sf001).count()
    clean = jobs.text_clean_route(spark, sf001).count()
    dead = jobs.text_dead_letter_route(spark, sf001).count()
    assert clean + dead == total and clean > 0 and dead > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_dead_letter_reasons_match_duckdb(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(jobs.text_dead_letter_reasons(spark, tables_dir)),
                     duckdb_rows(tables_dir, jobs.TEXT_DEAD_LETTER_REASONS_SQL))


def test_dead_letter_reason_order(spark):
    rows = [(0, 0, "k", None, None), (0, 1, "k", None, "spam" * 30), (0, 2, "k", None, "a hack")]
    df = spark.createDataFrame(rows, "topic_partition int, topic_offset bigint, key string, event_time timestamp, value string")
    got = {r.topic_offset: r.reason for r in ops.text_dead_letter_reasons(df).collect()}
    assert got == {0: "empty", 1: "too_long", 2: "forbidden_word"}
