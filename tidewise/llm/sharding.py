"""Shards of nearly equal size by the largest differencing method.

Equal texts stay together.  Every group of them starts as a partial partition:
one part holds the group, the others nothing.  Again and again the two partial
partitions with the largest spread between their parts are combined in opposite
order, the largest part of one with the smallest of the other, until one is
left.  Blocks of groups are combined in parallel; what remains of each block is
one partial partition, and these are combined in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewise.llm.storage import load, stored

SHARDS = 8
#: Groups that one task combines, on average.
BLOCK_GROUPS = 50_000


def differenced(parts: np.ndarray) -> np.ndarray:
    """The shard of every part (across) of every partial partition (down), given their sizes.

    Each row of the result holds every shard once.
    """
    count, shards = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")
    sizes = np.take_along_axis(parts, order, 1).tolist()  # from large to small
    queue = [(s[-1] - s[0], k) for k, s in enumerate(sizes)]
    heapq.heapify(queue)
    combined = []
    while len(queue) > 1:
        a, b = heapq.heappop(queue)[1], heapq.heappop(queue)[1]
        sums = [x + y for x, y in zip(sizes[a], reversed(sizes[b]))]
        by_size = sorted(range(shards), key=sums.__getitem__, reverse=True)
        combined.append((a, b, by_size))
        new = [sums[k] for k in by_size]
        sizes[a] = sizes[b] = None
        sizes.append(new)
        heapq.heappush(queue, (new[-1] - new[0], len(sizes) - 1))
    shard: list = [None] * len(sizes)
    if shard:
        shard[-1] = list(range(shards))
    for node in range(len(sizes) - 1, count - 1, -1):  # from the last combination back to the groups
        a, b, by_size = combined[node - count]
        own = [0] * shards
        for place, k in enumerate(by_size):
            own[k] = shard[node][place]
        shard[a], shard[b], shard[node] = own, own[::-1], None
    result = np.empty((count, shards), np.int64)
    if count:
        np.put_along_axis(result, order, np.array(shard[:count]), 1)
    return result


def group_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to groups, each with a long ``key`` and its ``bytes``."""
    blocks = 1 + groups.count() // BLOCK_GROUPS

    def combine(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("other_key", "ascending")])
        parts = np.zeros((table.num_rows, shards), np.int64)
        parts[:, 0] = table["bytes"].to_numpy()
        return table.append_column("part", pa.array(differenced(parts)[:, 0]))

    fields = "key long, other_key long, bytes long, block long, part long"
    blocked = groups.withColumn("block", F.pmod("key", F.lit(blocks))).groupBy("block").applyInArrow(combine, fields)
    blocked = stored(blocked, "shard-blocks")
    # A few sums per block, that is per BLOCK_GROUPS groups.
    sums = blocked.groupBy("block", "part").agg(F.sum("bytes").alias("bytes")).collect()
    parts = np.zeros((blocks, shards), np.int64)
    for row in sums:
        parts[row["block"], row["part"]] = row["bytes"]
    places = [(b, p, int(s)) for b, row in enumerate(differenced(parts)) for p, s in enumerate(row)]
    final = groups.sparkSession.createDataFrame(places, "block long, part long, shard int")
    return blocked.join(final, ["block", "part"]).select("key", "other_key", "shard")


def numbered(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: the rows of each value of the integer column ``key`` numbered from 0 without gaps.

    Every task numbers its own rows as they are written to the work folder; the
    numbers of the tasks before it are then added.  No value's rows are gathered.
    """
    columns = df.columns
    place = columns.index(key)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
        for batch in batches:
            keys = batch.column(place).to_numpy()
            if not len(keys):
                continue
            seen = np.pad(seen, (0, max(0, int(keys.max()) + 1 - len(seen))))
            order = np.argsort(keys, kind="stable")
            ranked = keys[order]
            number = np.empty(len(keys), np.int64)
            number[order] = np.arange(len(keys)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(keys, minlength=len(seen))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(keys), task)), pa.array(number)], names=[*columns, "_task", "_number"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    rows = stored(df.mapInArrow(count, f"{fields}, _task long, _number long"), "numbered")
    sizes = rows.groupBy(key, "_task").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # over one row per task
    offsets = sizes.select(key, "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return rows.join(offsets, [key, "_task"]).select(*columns, (F.col("_before") + F.col("_number")).alias(name))


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents to shards of nearly equal bytes, equal texts to the same one.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``size`` (UTF-8 bytes plus one
    for the end of the text), ``text_crc32``, ``shard`` (from 0) and ``slot``, the place
    in the shard (from 0, without gaps).  Null counts as an empty text.  Texts are
    told apart by 128 bits of hashes.  A group larger than its share of all bytes
    fills one shard, which is then larger than the others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.xxhash64(F.lit(1), text).alias("other_key"),
    )
    rows = stored(rows, "shard-sizes")
    groups = stored(rows.groupBy("key", "other_key").agg(F.sum("size").alias("bytes")), "shard-groups")
    dealt = rows.join(group_shards(groups, shards), ["key", "other_key"]).drop("key", "other_key")
    return numbered(dealt, "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes (the law they follow is ``bytes``)."""
    dealt = sharded(load(spark, tables_dir, "documents"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
