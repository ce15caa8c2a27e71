"""Streaming plumbing: timer triggers, stop-together, RocksDB state, topic files,
keyed-table merges that survive a replayed batch."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from tidewise import tables
from tidewise.streaming import runs

T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _clicks(spark, path, users):
    rows = [(0, i, T0, u, "click") for i, u in enumerate(users)]
    spark.createDataFrame(rows, tables.TOPIC_SCHEMA).coalesce(1).write.parquet(path)


def test_run_concurrently_keeps_order_and_raises_after_all():
    import threading

    from tidewise.session import run_concurrently

    done = []
    lock = threading.Lock()

    def ok(i):
        def action():
            with lock:
                done.append(i)
            return i * i
        return action

    assert run_concurrently([ok(i) for i in range(5)]) == [0, 1, 4, 9, 16]

    def fail():
        raise ValueError("made-up failure for the test")

    done.clear()
    try:
        run_concurrently([ok(1), fail, ok(2)])
        raise AssertionError("expected a failure")
    except ValueError:
        pass
    assert sorted(done) == [1, 2]


@pytest.mark.parametrize("broken", [False, True])
def test_the_others_stop_soon_after_one_ends(spark, tmp_path, broken):
    def fail(batch, batch_id):
        raise ValueError("made-up failure for the test")

    # The rate source always has new rows, as a busy folder has.
    rate = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    busy = rate.writeStream.format("noop").trigger(processingTime="0 seconds").start()
    short = rate.writeStream.option("checkpointLocation", str(tmp_path / "c"))
    short = short.foreachBatch(fail).start() if broken else short.format("noop").start()
    if not broken:
        short.stop()
    start = time.monotonic()
    if broken:
        with pytest.raises(Exception, match="made-up failure"):
            runs.run_together([busy, short], finish_seconds=3)
    else:
        runs.run_together([busy, short], finish_seconds=3)
    assert time.monotonic() - start < 30 and not busy.isActive
