"""Single-document outputs: a JSON object of key to total, and text reports.

Both hold one line per key of an aggregate (a city, a product), so they are
written by one task: the input is already reduced to one row per key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _json_string(col: Column) -> Column:
    # JSON-escaped string literal, non-ASCII characters kept as themselves.
    listed = F.to_json(F.array(col))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def json_object_lines(df: DataFrame, key: str, value: str, order: list[Column]) -> DataFrame:
    """The lines of ``{key: value, ...}`` indented by 4, entries in ``order``.

    Returns ``line_no``, ``line``.  Values are written as JSON numbers.
    """
    w = Window.orderBy(*order)
    entries = df.select(
        F.row_number().over(w).alias("n"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("total"),
        F.concat(
            F.lit("    "), _json_string(F.col(key)), F.lit(": "), F.col(value).cast("string")
        ).alias("entry"),
    )
    body = entries.select(
        (F.col("n") + 1).cast("int").alias("line_no"),
        F.when(F.col("n") < F.col("total"), F.concat("entry", F.lit(","))).otherwise(F.col("entry")).alias("line"),
    )
    spark = df.sparkSession
    braces = spark.createDataFrame([(1, "{"), (2**31 - 1, "}")], "line_no int, line string")
    return braces.unionByName(body)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` ordered by ``line_no`` as one UTF-8 text file under ``path``."""
    (
        lines.repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text document back as ``line_no`` (from 1) and ``line``."""
    doc = spark.read.text(path, wholetext=True)
    return doc.select(F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\n"))).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), F.col("col").alias("line")
    )


def write_json_totals(df: DataFrame, key: str, value: str, order: list[Column], path: str) -> None:
    """Write ``df`` as one JSON object mapping ``key`` to ``value`` (``{}`` when
    there is no key, as an indenting JSON writer prints an empty object)."""
    if df.isEmpty():
        lines = df.sparkSession.createDataFrame([(1, "{}")], "line_no int, line string")
    else:
        lines = json_object_lines(df, key, value, order)
    write_lines(lines, path)


def read_json_totals(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read a JSON object of key to number back as rows (``key``, ``value``); fails if it is none."""
    doc = spark.read.text(path, wholetext=True)
    pairs = F.explode(F.from_json(F.col("value"), "map<string,double>", {"mode": "FAILFAST"}))
    return doc.select(pairs).select(F.col("key").alias(key), F.col("value").alias(value))


def load_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Replace the content of the analytic table ``name`` with ``df``.

    With ``location`` the table's files live there; otherwise in the session's
    warehouse.  Returns the table as loaded.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def load_days(df: DataFrame, name: str, days: list[date], location: str) -> None:
    """Replace the given ``days`` of the table ``name``, stored by ``day``, with the rows of ``df``.

    Other days stay as they are.  A day without rows keeps one row that is null
    but for the day, which takes the place of its earlier rows and shows that it
    was loaded; :func:`loaded_days` leaves these out.  The table is made below
    ``location`` if it does not exist.
    """
    spark = df.sparkSession
    asked = spark.createDataFrame([(day,) for day in days], "day date")
    columns = [c for c in df.columns if c != "day"]
    rows = asked.join(df, "day", "left").select(*columns, "day").repartition("day")
    if spark.catalog.tableExists(name):
        # Writing into a table heeds only the session's setting, not one of the writer.
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "dynamic")
        try:
            rows.write.insertInto(name, overwrite=True)
        finally:
            spark.conf.set(setting, before)
    else:
        rows.write.format("parquet").partitionBy("day").option("path", location).saveAsTable(name)


def loaded_days(spark: SparkSession, name: str, key: str) -> DataFrame:
    """The rows of all days loaded by :func:`load_days`; ``key`` is never null in them."""
    return spark.table(name).where(F.col(key).isNotNull())
