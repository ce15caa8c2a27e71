"""Command-line entry point: job lookup and a run that writes its result."""

from __future__ import annotations

import pytest

from tidewise.__main__ import find_job, main
from tidewise.plans import rentals


def test_find_job():
    assert find_job("busiest_station") is rentals.busiest_station
    with pytest.raises(SystemExit):
        find_job("load_rentals_nonexistent")
    with pytest.raises(SystemExit):
        find_job("register_view")


def test_run_writes_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    main(["rentals_per_station", sf0001, "--output", out])
    assert spark.read.parquet(out).count() > 0
