"""Physical plan properties: filters reach the Parquet scan, scans read only
the columns used, aggregates combine map-side, and nothing runs in Python."""

from __future__ import annotations

import pytest

from tidewise.plans import clicks, rentals, sales, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job,pushed",
    [
        (rentals.long_rentals, "GreaterThan(duration_minutes,30)"),
        (rentals.rentals_from_station, "EqualTo(start_station,Station Centre-Ville)"),
    ],
)
def test_filters_reach_the_scan(spark, sf001, job, pushed):
    assert pushed in _plan(job(spark, sf001))


@pytest.mark.parametrize(
    "job,read",
    [
        (rentals.total_revenue, "struct<price:double>"),
        (rentals.avg_rider_age, "struct<age:int>"),
        (rentals.riders_per_gender, "struct<gender:string>"),
        (clicks.click_running_counts, "struct<key:string,value:string>"),
    ],
)
def test_scans_read_only_used_columns(spark, sf001, job, read):
    assert f"ReadSchema: {read}" in _plan(job(spark, sf001))


@pytest.mark.parametrize(
    "job",
    [rentals.rentals_per_station, clicks.click_running_counts,
     clicks.latest_click_count_per_key, text.text_route_counts,
     sales.revenue_by_city],
)
def test_aggregates_combine_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "partial_" in plan


@pytest.mark.parametrize(
    "job",
    [rentals.busiest_station, rentals.busiest_morning_station, rentals.rentals_preview],
)
def test_top_k_is_bounded(spark, sf001, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, sf001))


@pytest.mark.parametrize(
    "job",
    [text.text_clean_route, clicks.click_count_parse, sales.sales_typed_rows,
     ],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
