"""File zones of the sales pipeline: landing raw CSV files and auditing a zone."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise import session
from tidewise.sources.stores import open_store


def csv_field(col: Column) -> Column:
    """A field as a CSV writer puts it: null empty, quoted (inner quotes doubled)
    only when it holds a comma, a double quote, CR or LF."""
    text = F.coalesce(col, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_line(*cols: str) -> Column:
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in cols])


def land_files(lines: DataFrame, zone: str) -> DataFrame:
    """Write ``file_name``, ``line_no``, ``line`` rows as one UTF-8 text file per file name.

    Each file is ``zone/<file_name>``, its lines in order of ``line_no`` and each
    ended by a line feed; a null line writes nothing, so that a file with no
    other line is empty.  The previous landing is replaced.  Returns
    ``file_name`` and ``size_bytes``.  A file is written by one task as its rows
    come, so its size does not matter; a task run again writes the same file.
    """
    spark = lines.sparkSession
    # Writing no rows in overwrite mode leaves an empty zone.
    lines.limit(0).select("file_name", "line").write.mode("overwrite").partitionBy("file_name").text(zone)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(zone)
        name, file, sizes = None, None, {}
        for batch in batches:
            for file_name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if file_name != name:
                    if file:
                        file.close()
                    name, file = file_name, store.open_output_stream(f"{folder}/{file_name}")
                    sizes[name] = 0
                if line is not None:
                    sizes[name] += file.write(f"{line}\n".encode())
        if file:
            file.close()
        yield pa.record_batch([pa.array(sizes.keys(), pa.string()), pa.array(sizes.values(), pa.int64())], ["file_name", "size_bytes"])

    ordered = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
    written = ordered.mapInArrow(write, "file_name string, size_bytes long")
    log = session.work_dir(spark, "landed-files")
    written.write.parquet(log)
    return spark.read.parquet(log)


#: A record of a landed file: its lines as they stand there, and its fields.
RECORD_SCHEMA = "file_name string, line_no int, line string, fields array<string>"


def read_records(spark: SparkSession, zone: str) -> DataFrame:
    """The CSV records of all files in ``zone``, with the columns of :data:`RECORD_SCHEMA`.

    ``line_no`` counts a file's records from 1, the header.  A quoted field may
    hold commas, doubled quotes and line breaks; the header is always one line.
    Blank lines after it are no records.  Files are read side by side, each as a
    stream.  Fails when the zone is missing or holds no file.
    """
    files = zone_file_sizes(spark, zone).select("path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name, rows, size = path.rsplit("/", 1)[1], [], 0
                for number, record in enumerate(_records(path), 1):
                    rows.append((name, number, record, next(csv.reader([record]), [])))
                    size += len(record)
                    if size > _BATCH_CHARACTERS:
                        yield _record_batch(rows)
                        rows, size = [], 0
                yield _record_batch(rows)

    tasks = 4 * spark.sparkContext.defaultParallelism
    return files.repartition(tasks, "path").mapInArrow(read, RECORD_SCHEMA)


_BATCH_CHARACTERS = 1 << 22


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int32(), pa.string(), pa.list_(pa.string())]
    columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
    return pa.record_batch(columns, ["file_name", "line_no", "line", "fields"])


def _records(path: str) -> Iterator[str]:
    """The records of one CSV file, without the line feeds that end them."""
    store, place = open_store(path)
    with io.TextIOWrapper(store.open_input_stream(place), "utf-8", newline="\n") as lines:
        header = next(lines, None)
        if header is None:
            return
        yield header.removesuffix("\n")
        record: list[str] = []
        quotes = 0
        for line in lines:
            record.append(line)
            quotes += line.count('"')
            if quotes % 2 == 0:  # no field is open
                text = "".join(record).removesuffix("\n")
                record, quotes = [], 0
                if text.strip("\r"):
                    yield text
        if record:
            yield "".join(record).removesuffix("\n")


def zone_file_sizes(spark: SparkSession, zone: str) -> DataFrame:
    """The ``path`` and ``size_bytes`` of every file below ``zone``, empty ones included.

    Names that begin with ``_`` or ``.`` are not data, as everywhere in Spark.
    Fails when the zone is missing or holds no file.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            store, folder = open_store(zone.rstrip("/"))
            found = store.get_file_info(pyarrow.fs.FileSelector(folder, recursive=True))
            data = [f for f in found if f.is_file and not f.base_name.startswith(("_", "."))]
            paths = [zone.rstrip("/") + f.path[len(folder) :] for f in data]
            yield pa.record_batch([pa.array(paths, pa.string()), pa.array([f.size for f in data], pa.int64())], ["path", "size_bytes"])

    # Spark's own file sources pass over empty files.
    files = spark.range(1, numPartitions=1).mapInArrow(listed, "path string, size_bytes long")
    if files.isEmpty():
        raise FileNotFoundError(f"zone {zone} holds no file")
    return files
