"""Running streaming queries: triggers, checkpoints and bounded runs."""

from __future__ import annotations

import math
import time

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Trigger intervals of the monitoring jobs.
SENSOR_TRIGGER = "10 seconds"
CLICK_TRIGGER = "1 second"
#: Start the next batch as soon as the previous one ends (a continuously fed topic).
CONTINUOUS_TRIGGER = "0 seconds"


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """A processing-time trigger every ``interval``, or, with None, one run over
    everything available now (split into batches by the source's rate limit)."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


#: What writes the checkpoint of a local folder.  The default one starts a shell command for every file.
_LOCAL_CHECKPOINTS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

#: Whether a file of checksums is written beside every file of a checkpoint.  Local folders have such files already.
_CHECKSUM_FILES = "spark.sql.streaming.checkpoint.fileChecksum.enabled"


def start(
    spark: SparkSession, writer: DataStreamWriter, trigger: str | None, checkpoint: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query with its progress and state in the folder ``checkpoint``.

    Every batch runs a task and writes state for each partition of an aggregate,
    however few rows it has: ``state_partitions`` is their number, for a query of
    many small batches with few keys.  The checkpoint keeps it.  Settings that the
    session has for other queries stay as they are.
    """
    settings = {} if state_partitions is None else {"spark.sql.shuffle.partitions": str(state_partitions)}
    manager = "spark.sql.streaming.checkpointFileManagerClass"
    folder = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    local = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    if local and spark.conf.get(manager, None) is None:
        settings[manager] = _LOCAL_CHECKPOINTS
        settings[_CHECKSUM_FILES] = "false"
    usual = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
    finally:
        for key, value in usual.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_for_files(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` for streams whose batches may take thousands of small files.

    Spark looks up the files of a batch with a task for each of them; here these are
    as many as the cluster runs at once.  A stream's source keeps to the settings of
    the session that made it, so they cannot be set for its start alone.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) and own.conf.get(key, None) != value:
            own.conf.set(key, value)
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    return own


def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish; raise its failure if any."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query


#: Seconds that the other queries have to finish their work once one has ended.
FINISH_SECONDS = 60.0


def run_together(
    queries: list[StreamingQuery], timeout_seconds: float | None = None, finish_seconds: float | None = FINISH_SECONDS
) -> None:
    """Wait until any of ``queries`` ends, then stop the others: outputs fed by
    one source start together and stop together.  Other queries of the session
    change nothing.

    After a normal end the others have ``finish_seconds`` to catch up, and stop
    earlier if they have nothing to do; None, for queries that end by themselves,
    waits for all of them.  After a failure all stop at once, and it is raised.
    ``timeout_seconds`` bounds the time until the first one ends.
    """

    def running() -> list[StreamingQuery]:
        for query in queries:
            error = query.exception()
            if error is not None:
                raise error
        return [query for query in queries if query.isActive]

    def busy(query: StreamingQuery) -> bool:
        return query.status["isTriggerActive"] or query.status["isDataAvailable"]

    try:
        end = math.inf if timeout_seconds is None else time.monotonic() + timeout_seconds
        while len(running()) == len(queries) and time.monotonic() < end:
            time.sleep(0.2)
        end = math.inf if finish_seconds is None else time.monotonic() + finish_seconds
        while time.monotonic() < end and any(finish_seconds is None or busy(query) for query in running()):
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap), for aggregates whose
    number of keys outgrows executor memory.  Set before a query first starts;
    its checkpoint then stays with that provider."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
