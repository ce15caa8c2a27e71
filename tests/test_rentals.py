"""Rental study: DuckDB comparisons on the shared tables and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from tidewise import tables
from tidewise.operators import rentals as ops
from tidewise.plans import rentals as jobs

from .conftest import assert_same_rows, duckdb_rows, spark_rows

ORACLE_CASES = [
    (jobs.rental_count, jobs.RENTAL_COUNT_SQL, False),
    (jobs.long_rentals, jobs.LONG_RENTALS_SQL, False),
    (jobs.rentals_from_station, jobs.RENTALS_FROM_STATION_SQL, False),
    (jobs.total_revenue, jobs.TOTAL_REVENUE_SQL, False),
    (jobs.rentals_per_station, jobs.RENTALS_PER_STATION_SQL, False),
    (jobs.avg_duration_per_station, jobs.AVG_DURATION_PER_STATION_SQL, False),
    (jobs.station_rental_summary, jobs.STATION_RENTAL_SUMMARY_SQL, False),
    (jobs.busiest_station, jobs.BUSIEST_STATION_SQL, True),
    (jobs.rentals_with_start_hour, jobs.RENTALS_WITH_START_HOUR_SQL, False),
    (jobs.rentals_per_hour, jobs.RENTALS_PER_HOUR_SQL, True),
    (jobs.rentals_in_hours, jobs.RENTALS_IN_HOURS_SQL, False),
    (jobs.rentals_per_station_hour, jobs.RENTALS_PER_STATION_HOUR_SQL, False),
    (jobs.morning_rentals_per_station, jobs.MORNING_RENTALS_PER_STATION_SQL, False),
    (jobs.busiest_morning_station, jobs.BUSIEST_MORNING_STATION_SQL, True),
    (jobs.avg_rider_age, jobs.AVG_RIDER_AGE_SQL, False),
    (jobs.riders_per_gender, jobs.RIDERS_PER_GENDER_SQL, False),
    (jobs.rentals_with_age_group, jobs.RENTALS_WITH_AGE_GROUP_SQL, False),
    (jobs.rentals_per_age_group, jobs.RENTALS_PER_AGE_GROUP_SQL, False),
    (jobs.age_group_ranking, jobs.AGE_GROUP_RANKING_SQL, True),
    (jobs.rentals_preview, jobs.RENTALS_PREVIEW_SQL, False),
    (jobs.rentals_csv_load, jobs.RENTALS_CSV_LOAD_SQL, False),
    (jobs.rentals_sql_view, jobs.RENTALS_SQL_VIEW_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLE_CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql), ordered)


def _rentals(spark, rows):
    return spark.createDataFrame(rows, tables.RENTAL_SCHEMA)


def _row(rid, station="A", start=None, duration=10, price=1.0, age=30, gender="F"):
    start = start or dt.datetime(2026, 4, 1, 8, 0, tzinfo=dt.timezone.utc)
    return (rid, station, start, duration, price, age, gender)


def test_long_rentals_boundary(spark):
    df = _rentals(spark, [_row(1, duration=30), _row(2, duration=31), _row(3, duration=None)])
    assert [r.rental_id for r in ops.long_rentals(df).collect()] == [2]


def test_hour_window_half_open(spark):
    utc = dt.timezone.utc
    starts = [
        dt.datetime(2026, 4, 1, 6, 59, 59, tzinfo=utc),
        dt.datetime(2026, 4, 1, 7, 0, 0, tzinfo=utc),
        dt.datetime(2026, 4, 1, 11, 59, 59, tzinfo=utc),
        dt.datetime(2026, 4, 1, 12, 0, 0, tzinfo=utc),
    ]
    df = _rentals(spark, [_row(i, start=s) for i, s in enumerate(starts)])
    assert sorted(r.rental_id for r in ops.rentals_in_hours(df).collect()) == [1, 2]


def test_hour_ignores_session_time_zone(spark):
    df = _rentals(spark, [_row(1, start=dt.datetime(2026, 4, 1, 23, 30, tzinfo=dt.timezone.utc))])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert ops.rentals_with_start_hour(df).first().start_hour == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_age_groups(spark):
    ages = [18, 30, 31, 40, 41, 50, 51, 17, None, 999]
    df = _rentals(spark, [_row(i, age=a) for i, a in enumerate(ages)])
    labels = [r.age_group for r in ops.rentals_with_age_group(df).orderBy("rental_id").collect()]
    assert labels == ["18-30", "18-30", "31-40", "31-40", "41-50", "41-50", "51+", "51+", "51+", "51+"]


def test_ties_go_to_smallest_station_null_first(spark):
    df = _rentals(spark, [_row(1, "B"), _row(2, "A"), _row(3, "B"), _row(4, "A")])
    assert ops.busiest_station(df).collect()[0].start_station == "A"
    df2 = _rentals(spark, [_row(1, None), _row(2, "A")])
    assert ops.busiest_station(df2).collect()[0].start_station is None


def test_empty_table(spark):
    df = _rentals(spark, [])
    assert ops.rental_count(df).first().nb_rentals == 0
    assert ops.total_revenue(df).first().total_revenue is None
    assert ops.avg_rider_age(df).first().avg_age is None
    assert ops.busiest_station(df).count() == 0


def test_csv_round_trip_keeps_padding_and_nulls(spark, tmp_path):
    rows = [_row(1, " Station  X ", gender=" M"), _row(2, None, price=None, age=None, gender=""),
            _row(2, None, price=None, age=None, gender="")]
    df = _rentals(spark, rows)
    df.write.mode("overwrite").parquet(str(tmp_path / "bike_rentals.parquet"))
    back = jobs.rentals_csv_load(spark, str(tmp_path), str(tmp_path / "csv"))
    assert [f.dataType.simpleString() for f in back.schema.fields] == [
        "bigint", "string", "timestamp", "int", "double", "int", "string"]
    assert_same_rows(spark_rows(back), spark_rows(df))


def test_analysis_writes_every_answer(spark, sf001, tmp_path):
    summary = jobs.rentals_analysis(spark, sf001, str(tmp_path / "study")).collect()
    assert [r.question for r in summary][:3] == ["schema", "preview", "rental_count"]
    assert len(summary) == 3 + len(jobs.STUDY_QUESTIONS)
    rentals = jobs.load_rentals(spark, sf001)
    answers = dict(jobs.STUDY_QUESTIONS, preview=ops.rentals_preview, rental_count=ops.rental_count)
    for row in summary:
        written = spark_rows(spark.read.parquet(row.output_path))
        assert len(written) == row.nb_rows
        if row.question == "schema":
            assert sorted(written) == [(i, f.name, f.dataType.simpleString())
                                       for i, f in enumerate(rentals.schema.fields, 1)]
        else:
            assert_same_rows(written, spark_rows(answers[row.question](rentals)))


def test_plans_have_no_python_evaluation(spark, sf001):
    for job, _, _ in ORACLE_CASES:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_utc_date_ignores_session_time_zone(spark):
    from pyspark.sql import functions as F

    from tidewise.functions.time import utc_date

    df = spark.createDataFrame([(dt.datetime(2026, 4, 1, 23, 30, tzinfo=dt.timezone.utc),),
                                (dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r[0] for r in df.select(utc_date(F.col("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.date(2026, 4, 1), dt.date(1969, 12, 31)]


def test_line_breaks_survive_the_csv_load(spark, tmp_path):
    names = ["a\nb", "c\r\nd", 'say "x",\n', "plain", "", None]
    rows = [(k, name, None, 1, 1.5, 30, "F") for k, name in enumerate(names)]
    spark.createDataFrame(rows, tables.RENTAL_SCHEMA).write.parquet(str(tmp_path / "bike_rentals.parquet"))
    back = jobs.rentals_csv_load(spark, str(tmp_path)).orderBy("rental_id").collect()
    assert [r.start_station for r in back] == names


def test_forecast_is_better_than_the_mean(spark, sf001):
    rentals = tables.load(spark, sf001, tables.BIKE_RENTALS)
    found = jobs.rental_demand_forecast(spark, sf001).collect()
    known = [r for r in rentals.collect() if r.start_station is not None and r.start_time is not None]
    day = max(r.start_time for r in known).replace(hour=0, minute=0, second=0, microsecond=0)
    week = day - dt.timedelta(days=6)
    past = [r for r in known if r.start_time < week]
    first = min(r.start_time for r in past).replace(hour=0, minute=0, second=0, microsecond=0)
    hours = (week - first) / dt.timedelta(hours=1)
    mean, actual = Counter(r.start_station for r in past), Counter()
    for r in known:
        if r.start_time >= week:
            actual[r.start_station, r.start_time.replace(minute=0, second=0, microsecond=0)] += 1
    assert len(found) == len({(r.start_station, r.hour_start) for r in found}) == 168 * len(mean)
    assert all(r.actual_rentals == actual[r.start_station, r.hour_start] and 0 <= r.expected_rentals < math.inf for r in found)
    error = sum((r.expected_rentals - r.actual_rentals) ** 2 for r in found)
    assert error < 0.95 * sum((mean[r.start_station] / hours - r.actual_rentals) ** 2 for r in found)


def test_forecast_without_history(spark):
    at = dt.datetime(2026, 4, 1, 8, tzinfo=dt.timezone.utc)
    one = spark.createDataFrame([(1, "A", at, 1, 1.0, 30, "F"), (2, None, at - dt.timedelta(days=90), 1, 1.0, 30, "F")], tables.RENTAL_SCHEMA)
    assert ops.rental_demand_forecast(one).count() == 0
    assert ops.rental_demand_forecast(one.limit(0)).count() == 0
    short = one.union(spark.createDataFrame([(3, "B", at - dt.timedelta(days=7), 1, 1.0, 30, "F")], tables.RENTAL_SCHEMA))
    assert {r.start_station for r in ops.rental_demand_forecast(short).collect()} == {"B"}
