"""Sales pipeline operators: header checks, typed lines, file acceptance, totals, reports.

A landed sales file stands or falls whole: it is accepted when its header is
exactly :data:`tidewise.tables.SALES_HEADER` and every data line carries a
valid price and quantity.  Acceptance is computed as one small row per file
(an aggregate with a map-side partial step, so a file holding a large share
of the lines does not skew a shuffle) and joined back to the lines; Spark
broadcasts the per-file side when its measured size allows, else it
sort-merge joins.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.functions.formatting import report_amount
from tidewise.functions.numbers import python_float, python_int32
from tidewise.functions.text import java_trim
from tidewise.operators.rows import keep_computed
from tidewise.tables import SALES_HEADER

#: Columns of the clean zone, in file order.
CLEAN_COLUMNS = ["id_vente", "ville", "produit", "prix", "quantite", "montant"]

#: Report wording: title of the city report and its underline length.
CITY_REPORT_TITLE = "Rapport Big Data"
CITY_REPORT_RULE = 16
#: Combined report wording: title, underline length and section titles.
COMBINED_REPORT_TITLE = "Rapport final du pipeline parallele"
COMBINED_REPORT_RULE = 34
CITY_SECTION_TITLE = "Chiffre d'affaires par ville"
PRODUCT_SECTION_TITLE = "Chiffre d'affaires par produit"

# A comma outside double quotes: followed by an even number of quotes.
_UNQUOTED_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*\\z)'


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, '^"(.*)"\\z', 1), '""', '"')
    return F.when(field.rlike('^"(.*)"\\z'), inner).otherwise(field)


def header_fields(header: Column) -> Column:
    """Split a CSV header line at commas outside quotes and unquote each field."""
    return F.transform(F.split(header, _UNQUOTED_COMMA), _unquote)


def header_ok(header: Column, expected: list[str] = SALES_HEADER) -> Column:
    """True when the header's fields are exactly ``expected``; false for null."""
    wanted = F.array(*[F.lit(name) for name in expected])
    return F.coalesce(header_fields(header) == wanted, F.lit(False))


def sales_header_check(sale_files: DataFrame) -> DataFrame:
    """One row per file with its stored header and whether it is acceptable."""
    return sale_files.select(
        "file_id", "file_name", "header", header_ok(F.col("header")).alias("header_ok")
    )


def parse_lines(sale_rows: DataFrame) -> DataFrame:
    """Type price and quantity as Python's float() and int() would; null if invalid."""
    return sale_rows.select(
        "file_id",
        "line_no",
        "id_vente",
        "ville",
        "produit",
        python_float(F.col("prix")).alias("prix"),
        python_int32(F.col("quantite")).alias("quantite"),
    )


def file_acceptance(sale_files: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """One row per file: header check, number of bad lines, accepted, reason.

    reason is 'empty' (no header), 'header' (wrong header), 'number' (a line
    with an invalid price or quantity) or null for an accepted file.
    """
    typed = parse_lines(sale_rows)
    bad = typed.groupBy("file_id").agg(
        F.sum((F.col("prix").isNull() | F.col("quantite").isNull()).cast("long")).alias("bad_lines")
    )
    checked = sale_files.select(
        "file_id", "file_name", "landed_at", "header", header_ok(F.col("header")).alias("header_ok")
    )
    bad_lines = F.coalesce(F.col("bad_lines"), F.lit(0)).cast("long")
    reason = (
        F.when(F.col("header").isNull(), F.lit("empty"))
        .when(~F.col("header_ok"), F.lit("header"))
        .when(bad_lines > 0, F.lit("number"))
    )
    return checked.join(bad, "file_id", "left").select(
        "file_id",
        "file_name",
        "landed_at",
        "header_ok",
        bad_lines.alias("bad_lines"),
        reason.alias("reason"),
        reason.isNull().alias("accepted"),
    )


def record_rows(records: DataFrame) -> DataFrame:
    """The data lines among the CSV ``records`` of sales files, with their fields by position.

    ``file_id`` is the file's name.  A field that a short line lacks is null.
    """
    fields = [F.get("fields", F.lit(k)).alias(name) for k, name in enumerate(SALES_HEADER)]
    return records.where("line_no > 1").select(F.col("file_name").alias("file_id"), "line_no", *fields)


def sales_file_outcomes(files: DataFrame, records: DataFrame) -> DataFrame:
    """Whether each sales file was taken in, its number of data lines and the revenue it brought.

    ``files`` has the ``file_name`` of every file, ``records`` their CSV records.
    ``status`` is 'accepted' or why the file was rejected whole: 'empty',
    'header' or 'number'.  Only an accepted file has a ``total_montant``.
    """
    wanted = F.array(*[F.lit(name) for name in SALES_HEADER])
    headers = records.where("line_no = 1").select(F.col("file_name").alias("file_id"), (F.col("fields") == wanted).alias("header_ok"))
    lines = with_amount(parse_lines(record_rows(records))).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("prix").isNull() | F.col("quantite").isNull(), 1)).alias("bad_rows"),
        F.sum("montant").alias("total"),
    )
    status = (
        F.when(F.col("header_ok").isNull(), "empty")
        .when(~F.col("header_ok"), "header")
        .when(F.col("bad_rows") > 0, "number")
        .otherwise("accepted")
    )
    named = files.select(F.col("file_name").alias("file_id"))
    return named.join(headers, "file_id", "left").join(lines, "file_id", "left").select(
        F.col("file_id").alias("file_name"),
        status.alias("status"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("nb_rows"),
        F.when(status == "accepted", F.coalesce("total", F.lit(0.0))).alias("total_montant"),
    )


def sales_rejected_files(sale_files: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """Files rejected whole, with the reason and, for 'number', the bad line count."""
    acceptance = file_acceptance(sale_files, sale_rows)
    return acceptance.where(~F.col("accepted")).select(
        "file_id",
        "file_name",
        "reason",
        F.when(F.col("reason") == "number", F.col("bad_lines")).otherwise(F.lit(0)).cast("long").alias("bad_rows"),
    )


def sales_rejected_lines(sale_files: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """The lines that got their file rejected for a bad number, with the raw
    field values and which of them is invalid ('prix', 'quantite' or 'both')."""
    rejected = file_acceptance(sale_files, sale_rows).where(F.col("reason") == "number").select(
        "file_id", "file_name"
    )
    bad_prix = python_float(F.col("prix")).isNull()
    bad_quantite = python_int32(F.col("quantite")).isNull()
    bad_field = (
        F.when(bad_prix & bad_quantite, F.lit("both"))
        .when(bad_prix, F.lit("prix"))
        .when(bad_quantite, F.lit("quantite"))
    )
    columns = [F.col(c) for c in ("file_id", "line_no", "prix", "quantite")] + [bad_field.alias("bad_field")]
    bad_lines = keep_computed(sale_rows, columns, lambda r: r["bad_field"].isNotNull())
    return bad_lines.join(rejected, "file_id").select(
        "file_id", "file_name", "line_no", "prix", "quantite", "bad_field"
    )


def accepted_lines(sale_files: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """Typed lines of accepted files, with the file's landing time for ordering."""
    accepted = file_acceptance(sale_files, sale_rows).where("accepted").select("file_id", "landed_at")
    return parse_lines(sale_rows).join(accepted, "file_id")


def sales_typed_rows(sale_files: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """Lines of accepted files with numeric price and quantity."""
    return accepted_lines(sale_files, sale_rows).select(
        "file_id", "line_no", "id_vente", "ville", "produit", "prix", "quantite"
    )


def with_amount(lines: DataFrame) -> DataFrame:
    """Append ``montant = prix * quantite`` (double precision); no line is dropped."""
    return lines.withColumn("montant", F.col("prix") * F.col("quantite"))


def sales_with_amount(sale_files: DataFrame, sale_rows: DataFrame) -> DataFrame:
    return with_amount(sales_typed_rows(sale_files, sale_rows))


def latest_versions(lines: DataFrame) -> DataFrame:
    """The last of the lines with the same sale number, in landing order; lines without a number all stay."""
    numbered = F.coalesce(F.col("id_vente") != "", F.lit(False))
    last = F.max_by(F.struct(*lines.columns), first_seen()).alias("line")
    return lines.where(numbered).groupBy("id_vente").agg(last).select("line.*").unionByName(lines.where(~numbered))


def name_spellings(lines: DataFrame, column: str) -> DataFrame:
    """Each name that ``column`` holds (null as '') and the one ``spelling`` that it gets.

    A name is trimmed of control characters and blanks and put into the Unicode
    form that has one character for a letter with its accent.  Of names that then
    differ only in case, the one on most lines wins, ties by code point.
    """

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    # Spark has no function for this form, so it is applied to each name once.
    names = lines.groupBy(F.coalesce(column, F.lit("")).alias("name")).agg(F.count(F.lit(1)).alias("lines"))
    cleaned = names.withColumn("clean", composed(java_trim(F.col("name"))))
    counted = cleaned.groupBy("clean").agg(F.sum("lines").alias("lines")).withColumn("same", F.lower("clean"))
    best = Window.partitionBy("same").orderBy(F.desc("lines"), "clean")
    spelled = counted.select("clean", F.first("clean").over(best).alias("spelling"))
    return cleaned.join(spelled, "clean").select("name", "spelling")


def with_spelling(lines: DataFrame, column: str) -> DataFrame:
    """``lines`` with the names in ``column`` replaced by their spelling."""
    spellings = name_spellings(lines, column).select(F.col("name").alias("_name"), F.col("spelling").alias("_spelling"))
    joined = lines.join(spellings, F.coalesce(column, F.lit("")) == F.col("_name"))
    return joined.withColumn(column, F.col("_spelling")).drop("_name", "_spelling")


def first_seen() -> Column:
    """Position of a line in landing order: file landing time, file id, line."""
    return F.struct(F.col("landed_at"), F.col("file_id"), F.col("line_no"))


def totals_by(lines: DataFrame, key: str) -> DataFrame:
    """Sum of ``montant`` per exact ``key`` value (null as ''), with the first
    appearance of the key in landing order."""
    return (
        with_amount(lines)
        .groupBy(F.coalesce(F.col(key), F.lit("")).alias(key))
        .agg(F.sum("montant").alias("total_montant"), F.min(first_seen()).alias("first_seen"))
    )


def totals_side_by_side(lines: DataFrame) -> DataFrame:
    """City and product totals from one pass: ``section``, ``name``,
    ``total_montant``, ``first_seen``.  Grouping sets expand each line once per
    section before the partial aggregation, so the input is read once."""
    amounts = with_amount(lines).select(
        F.coalesce(F.col("ville"), F.lit("")).alias("ville"),
        F.coalesce(F.col("produit"), F.lit("")).alias("produit"),
        "montant",
        first_seen().alias("seen"),
    )
    grouped = amounts.groupingSets([["ville"], ["produit"]], "ville", "produit").agg(
        F.sum("montant").alias("total_montant"),
        F.min("seen").alias("first_seen"),
        F.grouping("ville").alias("_g_ville"),
    )
    by_city = F.col("_g_ville") == 0
    return grouped.select(
        F.when(by_city, F.lit("ville")).otherwise(F.lit("produit")).alias("section"),
        F.when(by_city, F.col("ville")).otherwise(F.col("produit")).alias("name"),
        "total_montant",
        "first_seen",
    )


def _entry_line(name: str) -> Column:
    return F.concat(F.col(name), F.lit(" : "), report_amount(F.col("total_montant")), F.lit(" DH"))


def _numbered(lines: DataFrame) -> DataFrame:
    # A report holds one line per key, so numbering it in one partition is cheap.
    order = Window.orderBy(F.col("part"), F.col("first_seen").asc_nulls_first())
    return lines.select(F.row_number().over(order).cast("int").alias("line_no"), "line")


def city_report(city_totals: DataFrame) -> DataFrame:
    """Report lines: title, underline, blank, then '<ville> : <total> DH' per city
    in order of first appearance.  Columns ``line_no``, ``line``."""
    entries = city_totals.select(
        F.lit(10).alias("part"), "first_seen", _entry_line("ville").alias("line")
    )
    head = _head_lines(entries, [CITY_REPORT_TITLE, "=" * CITY_REPORT_RULE, ""])
    return _numbered(head.unionByName(entries))


def _head_lines(entries: DataFrame, texts: list[str], start: int = 0) -> DataFrame:
    spark = entries.sparkSession
    kind = entries.schema["first_seen"].dataType
    rows = [(start + i, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"part int, first_seen {kind.simpleString()}, line string")


def combined_report(side_by_side: DataFrame) -> DataFrame:
    """Two-section report: cities, then products, each in order of first appearance."""
    entries = side_by_side.select(
        F.when(F.col("section") == "ville", F.lit(10)).otherwise(F.lit(30)).alias("part"),
        "first_seen",
        _entry_line("name").alias("line"),
    )
    head = _head_lines(
        entries, [COMBINED_REPORT_TITLE, "=" * COMBINED_REPORT_RULE, "", CITY_SECTION_TITLE]
    )
    middle = _head_lines(entries, ["", PRODUCT_SECTION_TITLE], start=20)
    return _numbered(head.unionByName(entries).unionByName(middle))
