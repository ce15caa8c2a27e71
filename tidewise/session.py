"""Session settings and the shared working folder used by jobs that write files."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

#: Settings every job relies on.  Time zone: hours of day are UTC hours.
#: ANSI: a cast that cannot be made fails the job instead of yielding null.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to a running session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it has to be visible to every executor).
    In local mode, and only when it is unset, a fresh folder under the system
    temporary directory is created and registered with the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write files need a folder "
            "shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint root.

    Each call returns a different path, so repeated runs never collide and
    never need to clean up after each other.
    """
    return f"{checkpoint_root(spark)}/tidewise/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(actions: list[Callable[[], T]], max_workers: int | None = None) -> list[T]:
    """Run independent Spark actions from separate threads, so their jobs share
    the cluster at once instead of queueing; results in the given order.

    The first failure is raised after every action has finished.
    """
    if not actions:
        return []
    workers = max_workers or min(len(actions), 8)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(action) for action in actions]
        wait(futures)
    return [f.result() for f in futures]
