"""Sales pipeline jobs over ``sale_files`` (one row per landed file, with its
header line) and ``sale_rows`` (the data lines of those files)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise import session, tables
from tidewise.functions.time import utc_date
from tidewise.operators import sales as ops
from tidewise.sources import csv as csv_io
from tidewise.sources import documents, zones

#: Default name of the analytic table the city totals are loaded into.
CITY_TOTALS_TABLE = "revenue_by_city_totals"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        tables.load(spark, tables_dir, tables.SALE_FILES),
        tables.load(spark, tables_dir, tables.SALE_ROWS, spread=True),
    )


def raw_zone_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with its size, zero-byte files included; fails when the
    zone holds no file at all."""
    files = tables.load(spark, tables_dir, tables.SALE_FILES)
    if files.isEmpty():
        raise FileNotFoundError("the raw zone holds no file")
    return files.select("file_id", "file_name", "size_bytes")


RAW_ZONE_AUDIT_SQL = "SELECT file_id, file_name, size_bytes FROM sale_files"


def sales_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sales_header_check(tables.load(spark, tables_dir, tables.SALE_FILES))


def sales_typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sales_typed_rows(*_inputs(spark, tables_dir))


def sales_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sales_rejected_files(*_inputs(spark, tables_dir))


def sales_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sales_rejected_lines(*_inputs(spark, tables_dir))


def sales_with_amount(
    spark: SparkSession, tables_dir: str, clean_zone: str | None = None
) -> DataFrame:
    """Typed lines with their amount; the clean zone is written as header CSV
    with the columns of :data:`~tidewise.operators.sales.CLEAN_COLUMNS`."""
    enriched = ops.sales_with_amount(*_inputs(spark, tables_dir))
    target = clean_zone or session.work_dir(spark, "sales-clean")
    csv_io.write_csv(enriched.select(*ops.CLEAN_COLUMNS), target)
    return enriched


#: Types of the clean zone's columns when it is read back.
CLEAN_TYPES = {
    "id_vente": "string",
    "ville": "string",
    "produit": "string",
    "prix": "double",
    "quantite": "int",
    "montant": "double",
}


def read_clean_zone(spark: SparkSession, clean_zone: str) -> DataFrame:
    """Read the clean zone back by header name with strict casts: a number that
    does not parse fails the job (ANSI cast) rather than becoming null."""
    raw = spark.read.option("header", "true").option("escape", '"').csv(clean_zone)
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in CLEAN_TYPES.items()])


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per exact city value (null as '') over the lines of accepted files."""
    lines = ops.accepted_lines(*_inputs(spark, tables_dir))
    return ops.totals_by(lines, "ville").select("ville", "total_montant")


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per exact product value (null as '') over the lines of accepted files."""
    lines = ops.accepted_lines(*_inputs(spark, tables_dir))
    return ops.totals_by(lines, "produit").select("produit", "total_montant")


def city_totals_json(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the city totals as one JSON object (report order) and read it back."""
    target = path or session.work_dir(spark, "city-totals-json")
    totals = ops.totals_by(ops.accepted_lines(*_inputs(spark, tables_dir)), "ville")
    documents.write_json_totals(totals, "ville", "total_montant", [F.col("first_seen")], target)
    return documents.read_json_totals(spark, target, "ville", "total_montant")


def revenue_results_load(
    spark: SparkSession,
    tables_dir: str,
    table_name: str = CITY_TOTALS_TABLE,
    location: str | None = None,
) -> DataFrame:
    """Replace the analytic table of city totals and return its content."""
    totals = revenue_by_city(spark, tables_dir)
    target = location or session.work_dir(spark, "city-totals-table")
    return documents.load_table(totals, table_name, target)


def revenue_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the city revenue report as one UTF-8 text file; return its lines."""
    totals = ops.totals_by(ops.accepted_lines(*_inputs(spark, tables_dir)), "ville")
    report = ops.city_report(totals)
    target = path or session.work_dir(spark, "revenue-report")
    documents.write_lines(report, target)
    return documents.read_lines(spark, target)


def combined_revenue_report(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Write the two-section (city, product) report; return its lines."""
    both = ops.totals_side_by_side(ops.accepted_lines(*_inputs(spark, tables_dir)))
    target = path or session.work_dir(spark, "combined-report")
    documents.write_lines(ops.combined_report(both), target)
    return documents.read_lines(spark, target)


def landed_lines(sale_files: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """The lines of every landed file: the stored header as line 1, then each data
    line rebuilt as CSV.  A file without header is empty: it has one null line."""
    header = sale_files.select("file_name", F.lit(1).alias("line_no"), F.col("header").alias("line"))
    named = sale_files.where(F.col("header").isNotNull())
    body = sale_rows.join(named.select("file_id", "file_name"), "file_id").select(
        "file_name", "line_no", zones.csv_line(*tables.SALES_HEADER).alias("line")
    )
    return header.unionByName(body)


def sales_raw_landing(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Land each sales file under its own name in the raw zone (replacing the
    previous landing) and return the lines as read back from there."""
    target = zone or session.work_dir(spark, "sales-raw")
    zones.land_files(landed_lines(*_inputs(spark, tables_dir)), target)
    return zones.read_records(spark, target).select("file_name", "line_no", "line")


def take_in_folder(spark: SparkSession, zone: str, clean_zone: str) -> DataFrame:
    """Run the sales job on a folder of CSV files: write the clean lines of accepted
    files to ``clean_zone`` and return each file's outcome.

    Files stand or fall whole.  The job fails when the folder is missing or
    holds no file.
    """
    files = zones.zone_file_sizes(spark, zone).select(F.element_at(F.split("path", "/"), -1).alias("file_name"))
    records = _stage(zones.read_records(spark, zone).drop("line"), session.work_dir(spark, "sales-records"))
    outcomes = _stage(ops.sales_file_outcomes(files, records), session.work_dir(spark, "sales-outcomes"))
    accepted = outcomes.where("status = 'accepted'").select(F.col("file_name").alias("file_id"))
    clean = ops.with_amount(ops.parse_lines(ops.record_rows(records))).join(accepted, "file_id")
    csv_io.write_csv(clean.select(*ops.CLEAN_COLUMNS), clean_zone)
    return outcomes


def sales_folder_etl(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the sales files below ``output_dir`` and run the sales job on that folder alone:
    for every file, whether it was taken in and what revenue it brought."""
    root = output_dir or session.work_dir(spark, "sales-folder")
    zones.land_files(landed_lines(*_inputs(spark, tables_dir)), f"{root}/raw")
    return take_in_folder(spark, f"{root}/raw", f"{root}/clean")


def _stage(df: DataFrame, path: str) -> DataFrame:
    # Cut the lineage: later steps read the written table, not the whole plan again.
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def sales_etl(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    table_name: str = CITY_TOTALS_TABLE,
) -> DataFrame:
    """Land, audit, check, type and enrich the sales files, then total revenue per
    city and deliver it as a JSON document, a loaded table and a text report.

    Each file is accepted or rejected whole; a rejected file is listed with its
    reason and contributes nothing.  Outputs go below ``output_dir``:
    ``raw/``, ``file_sizes/``, ``header_check/``, ``rejected/``, ``clean/``,
    ``city_totals.json/``, ``table/``, ``report/``.  Returns the city totals.
    """
    root = output_dir or session.work_dir(spark, "sales-etl")
    sale_files, sale_rows = _inputs(spark, tables_dir)

    zones.land_files(landed_lines(sale_files, sale_rows), f"{root}/raw")
    sizes = zones.zone_file_sizes(spark, f"{root}/raw")
    acceptance = _stage(ops.file_acceptance(sale_files, sale_rows), f"{root}/acceptance")
    rejected = acceptance.where(~F.col("accepted")).select(
        "file_id", "file_name", "reason",
        F.when(F.col("reason") == "number", F.col("bad_lines")).otherwise(F.lit(0)).alias("bad_rows"),
    )
    accepted = acceptance.where("accepted").select("file_id", "landed_at")
    clean = _stage(
        ops.with_amount(ops.parse_lines(sale_rows).join(accepted, "file_id")), f"{root}/clean_typed"
    )
    totals = _stage(ops.totals_by(clean, "ville"), f"{root}/city_totals")
    order = [F.col("first_seen")]
    session.run_concurrently([
        lambda: sizes.write.mode("overwrite").parquet(f"{root}/file_sizes"),
        lambda: ops.sales_header_check(sale_files).write.mode("overwrite").parquet(f"{root}/header_check"),
        lambda: rejected.write.mode("overwrite").parquet(f"{root}/rejected"),
        lambda: csv_io.write_csv(clean.select(*ops.CLEAN_COLUMNS), f"{root}/clean"),
        lambda: documents.write_json_totals(totals, "ville", "total_montant", order, f"{root}/city_totals.json"),
        lambda: documents.load_table(totals.select("ville", "total_montant"), table_name, f"{root}/table"),
        lambda: documents.write_lines(ops.city_report(totals), f"{root}/report"),
    ])
    return totals.select("ville", "total_montant")


def sales_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted sales with one row per sale number and one spelling per city and product."""
    lines = ops.latest_versions(ops.with_amount(ops.accepted_lines(*_inputs(spark, tables_dir))))
    kept = _stage(lines, session.work_dir(spark, "sales-register"))
    return ops.with_spelling(ops.with_spelling(kept, "ville"), "produit").select(
        "file_id", "line_no", "id_vente", "ville", "produit", "prix", "quantite", "montant"
    )


def load_sales_days(spark: SparkSession, tables_dir: str, days: list[date], table_name: str, location: str) -> None:
    """Load the revenue per city of the given UTC days of landing into a table, replacing exactly these days."""
    sale_files, sale_rows = _inputs(spark, tables_dir)
    landed = utc_date(F.col("landed_at"))
    files = sale_files.where(landed.isin(days))
    # Only the lines of these days' files are parsed.
    lines = ops.accepted_lines(files, sale_rows.join(files.select("file_id"), "file_id", "left_semi"))
    totals = (
        ops.with_amount(lines)
        .groupBy(landed.alias("day"), F.coalesce("ville", F.lit("")).alias("ville"))
        .agg(F.sum("montant").alias("total_montant"))
    )
    documents.load_days(totals, table_name, days, location)


def sales_daily_load(spark: SparkSession, tables_dir: str, table_name: str | None = None) -> DataFrame:
    """Load revenue per city for all days, then the last day once more, as after a late
    correction; the table's content.  Without ``table_name`` a new table is made."""
    location = session.work_dir(spark, "revenue-per-day")
    name = table_name or f"revenue_per_day_{location.rsplit('-', 1)[1]}"
    files = tables.load(spark, tables_dir, tables.SALE_FILES)
    days = sorted(row[0] for row in files.select(utc_date(F.col("landed_at"))).distinct().collect())
    load_sales_days(spark, tables_dir, days, name, location)
    load_sales_days(spark, tables_dir, days[-1:], name, location)
    return documents.loaded_days(spark, name, "ville").select("day", "ville", "total_montant")


def sales_breakdown(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean sales to revenue per city and per product in one pass, each written as
    a JSON document, plus the two-section report.  Returns ``section`` ('ville'
    or 'produit'), ``name`` and ``total_montant``."""
    root = output_dir or session.work_dir(spark, "sales-breakdown")
    clean = _stage(ops.accepted_lines(*_inputs(spark, tables_dir)), f"{root}/clean_typed")
    csv_io.write_csv(ops.with_amount(clean).select(*ops.CLEAN_COLUMNS), f"{root}/clean")
    zones.zone_file_sizes(spark, f"{root}/clean")

    both = _stage(ops.totals_side_by_side(clean), f"{root}/totals")
    order = [F.col("first_seen")]

    def document(section: str, name: str):
        part = both.where(F.col("section") == section)
        return lambda: documents.write_json_totals(part, "name", "total_montant", order, f"{root}/{name}")

    session.run_concurrently([
        document("ville", "city_totals.json"),
        document("produit", "product_totals.json"),
        lambda: documents.write_lines(ops.combined_report(both), f"{root}/report"),
    ])
    return both.select("section", "name", "total_montant")


# DuckDB statements of the same results.  The header test unquotes fields that
# hold no comma; the number tests follow Python's float() and int() grammar
# over ASCII digits.
_STRIP = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
_FLOAT_RE = (
    r"[+-]?((?i:infinity|inf|nan)|(([0-9](_?[0-9])*)?\.[0-9](_?[0-9])*|[0-9](_?[0-9])*\.?)"
    r"([eE][+-]?[0-9](_?[0-9])*)?)"
)
_INT_RE = r"[+-]?[0-9](_?[0-9])*"
_P = _STRIP.format("prix")
_Q = _STRIP.format("quantite")

_SALES_CTES = f"""
WITH parsed AS (
  SELECT file_id, line_no, id_vente, ville, produit,
    CASE WHEN regexp_full_match({_P}, '{_FLOAT_RE}')
         THEN TRY_CAST(replace({_P}, '_', '') AS DOUBLE) END AS prix,
    CASE WHEN regexp_full_match({_Q}, '{_INT_RE}')
         THEN TRY_CAST(replace({_Q}, '_', '') AS INTEGER) END AS quantite
  FROM sale_rows),
checked AS (
  SELECT *, coalesce(string_split(regexp_replace(header, '"([^",]*)"', '\\1', 'g'), ',')
            = ['id_vente', 'ville', 'produit', 'prix', 'quantite'], false) AS header_ok
  FROM sale_files),
bad AS (
  SELECT file_id, count(*) FILTER (WHERE prix IS NULL OR quantite IS NULL) AS bad_lines
  FROM parsed GROUP BY file_id),
acceptance AS (
  SELECT checked.*, coalesce(bad.bad_lines, 0) AS bad_lines,
    CASE WHEN header IS NULL THEN 'empty' WHEN NOT header_ok THEN 'header'
         WHEN coalesce(bad.bad_lines, 0) > 0 THEN 'number' END AS reason
  FROM checked LEFT JOIN bad USING (file_id)),
accepted AS (
  SELECT p.*, p.prix * p.quantite AS montant, v.landed_at
  FROM parsed p JOIN acceptance v USING (file_id) WHERE v.reason IS NULL)
"""

SALES_HEADER_CHECK_SQL = _SALES_CTES + "SELECT file_id, file_name, header, header_ok FROM checked"
SALES_TYPED_ROWS_SQL = (
    _SALES_CTES
    + "SELECT file_id, line_no, id_vente, ville, produit, prix, quantite FROM accepted"
)
SALES_WITH_AMOUNT_SQL = (
    _SALES_CTES
    + "SELECT file_id, line_no, id_vente, ville, produit, prix, quantite, montant FROM accepted"
)
SALES_REJECTED_FILES_SQL = (
    _SALES_CTES
    + "SELECT file_id, file_name, reason, CAST(CASE WHEN reason = 'number' THEN bad_lines ELSE 0 END "
    "AS BIGINT) AS bad_rows FROM acceptance WHERE reason IS NOT NULL"
)
SALES_REJECTED_LINES_SQL = (
    _SALES_CTES
    + "SELECT p.file_id, a.file_name, p.line_no, r.prix, r.quantite, CASE WHEN p.prix IS NULL AND "
    "p.quantite IS NULL THEN 'both' WHEN p.prix IS NULL THEN 'prix' ELSE 'quantite' END AS bad_field "
    "FROM parsed p JOIN sale_rows r USING (file_id, line_no) JOIN acceptance a USING (file_id) "
    "WHERE a.reason = 'number' AND (p.prix IS NULL OR p.quantite IS NULL)"
)
REVENUE_BY_CITY_SQL = (
    _SALES_CTES
    + "SELECT coalesce(ville, '') AS ville, sum(montant) AS total_montant FROM accepted GROUP BY 1"
)
REVENUE_BY_PRODUCT_SQL = (
    _SALES_CTES
    + "SELECT coalesce(produit, '') AS produit, sum(montant) AS total_montant FROM accepted GROUP BY 1"
)
SALES_BREAKDOWN_SQL = (
    _SALES_CTES
    + "SELECT 'ville' AS section, coalesce(ville, '') AS name, sum(montant) AS total_montant "
    "FROM accepted GROUP BY 2 UNION ALL "
    "SELECT 'produit', coalesce(produit, ''), sum(montant) FROM accepted GROUP BY 2"
)
SALES_FOLDER_ETL_SQL = (
    _SALES_CTES
    + "SELECT a.file_name, coalesce(reason, 'accepted') AS status, CASE WHEN a.header IS NULL THEN 0 "
    "ELSE coalesce(n, 0) END AS nb_rows, CASE WHEN reason IS NULL THEN coalesce(total, 0.0) END AS total_montant "
    "FROM acceptance a LEFT JOIN (SELECT file_id, count(*) AS n, sum(prix * quantite) AS total FROM parsed "
    "GROUP BY file_id) USING (file_id)"
)
SALES_DAILY_LOAD_SQL = (
    _SALES_CTES
    + "SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(ville, '') AS ville, "
    "sum(montant) AS total_montant FROM accepted GROUP BY 1, 2"
)
_CLEAN_NAME = "nfc_normalize(regexp_replace(coalesce({0}, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '', 'g'))"


def _spelling_sql(column: str) -> str:
    return (
        f"SELECT arg_min(name, (-n, name)) AS {column}, lower(name) AS {column}_key FROM "
        f"(SELECT {column} AS name, count(*) AS n FROM clean GROUP BY 1) GROUP BY 2"
    )


SALES_REGISTER_SQL = (
    _SALES_CTES
    + f""", latest AS (
  SELECT * FROM accepted QUALIFY coalesce(id_vente, '') = '' OR row_number() OVER (
    PARTITION BY id_vente ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1),
clean AS (
  SELECT * REPLACE ({_CLEAN_NAME.format('ville')} AS ville, {_CLEAN_NAME.format('produit')} AS produit) FROM latest)
SELECT file_id, line_no, id_vente, v.ville, p.produit, prix, quantite, montant
FROM clean c JOIN ({_spelling_sql('ville')}) v ON lower(c.ville) = ville_key
JOIN ({_spelling_sql('produit')}) p ON lower(c.produit) = produit_key"""
)
CITY_TOTALS_JSON_SQL = REVENUE_BY_CITY_SQL
REVENUE_RESULTS_LOAD_SQL = REVENUE_BY_CITY_SQL
SALES_ETL_SQL = REVENUE_BY_CITY_SQL

_AMOUNT = (
    "CASE WHEN isnan(t) THEN 'nan' WHEN isinf(t) AND t > 0 THEN 'inf' WHEN isinf(t) THEN '-inf' "
    "ELSE regexp_replace(CAST(CAST(t AS DECIMAL(38, 2)) AS VARCHAR), '0$', '') END"
)


def _entries_sql(key: str, part: int) -> str:
    return (
        f"SELECT {part} AS part, landed_at, file_id, line_no, name || ' : ' || "
        f"{_AMOUNT.replace('t', 'total')} || ' DH' AS line FROM ("
        f"SELECT coalesce({key}, '') AS name, sum(montant) OVER w AS total, landed_at, file_id, "
        f"line_no, row_number() OVER (PARTITION BY coalesce({key}, '') ORDER BY landed_at, file_id, "
        f"line_no) AS rn FROM accepted WINDOW w AS (PARTITION BY coalesce({key}, ''))) WHERE rn = 1"
    )


def _report_sql(fixed: list[tuple[int, str]], sections: list[tuple[str, int]]) -> str:
    heads = " UNION ALL ".join(
        f"SELECT {p} AS part, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS file_id, "
        f"NULL::INTEGER AS line_no, '{t.replace(chr(39), chr(39) * 2)}' AS line"
        for p, t in fixed
    )
    body = " UNION ALL ".join(_entries_sql(k, p) for k, p in sections)
    return (
        _SALES_CTES
        + "SELECT CAST(row_number() OVER (ORDER BY part, landed_at NULLS FIRST, file_id, line_no) "
        f"AS INTEGER) AS line_no, line FROM ({heads} UNION ALL {body}) ORDER BY 1"
    )


REVENUE_REPORT_SQL = _report_sql(
    [(0, ops.CITY_REPORT_TITLE), (1, "=" * ops.CITY_REPORT_RULE), (2, "")], [("ville", 10)]
)
COMBINED_REVENUE_REPORT_SQL = _report_sql(
    [
        (0, ops.COMBINED_REPORT_TITLE),
        (1, "=" * ops.COMBINED_REPORT_RULE),
        (2, ""),
        (3, ops.CITY_SECTION_TITLE),
        (20, ""),
        (21, ops.PRODUCT_SECTION_TITLE),
    ],
    [("ville", 10), ("produit", 30)],
)

_CSV_FIELD = (
    "CASE WHEN regexp_matches(coalesce({0}, ''), '[,\"\\r\\n]') "
    "THEN '\"' || replace(coalesce({0}, ''), '\"', '\"\"') || '\"' ELSE coalesce({0}, '') END"
)
SALES_RAW_LANDING_SQL = (
    "SELECT file_name, 1 AS line_no, header AS line FROM sale_files WHERE header IS NOT NULL "
    "UNION ALL SELECT f.file_name, r.line_no, "
    + " || ',' || ".join(_CSV_FIELD.format(f"r.{c}") for c in tables.SALES_HEADER)
    + " FROM sale_rows r JOIN sale_files f USING (file_id) WHERE f.header IS NOT NULL"
)
