"""Sales pipeline: DuckDB comparisons, the six-sale fixture, rejection cases."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tidewise.operators import sales as ops
from tidewise.plans import sales as jobs
from tidewise.sources import documents, zones

from .conftest import assert_same_rows, duckdb_rows, spark_rows

ORACLE_CASES = [
    (jobs.raw_zone_audit, jobs.RAW_ZONE_AUDIT_SQL, False),
    (jobs.sales_header_check, jobs.SALES_HEADER_CHECK_SQL, False),
    (jobs.sales_typed_rows, jobs.SALES_TYPED_ROWS_SQL, False),
    (jobs.sales_rejected_files, jobs.SALES_REJECTED_FILES_SQL, False),
    (jobs.sales_with_amount, jobs.SALES_WITH_AMOUNT_SQL, False),
    (jobs.revenue_by_city, jobs.REVENUE_BY_CITY_SQL, False),
    (jobs.revenue_by_product, jobs.REVENUE_BY_PRODUCT_SQL, False),
    (jobs.city_totals_json, jobs.CITY_TOTALS_JSON_SQL, False),
    (jobs.revenue_results_load, jobs.REVENUE_RESULTS_LOAD_SQL, False),
    (jobs.revenue_report, jobs.REVENUE_REPORT_SQL, True),
    (jobs.combined_revenue_report, jobs.COMBINED_REVENUE_REPORT_SQL, True),
    (jobs.sales_raw_landing, jobs.SALES_RAW_LANDING_SQL, False),
    (jobs.sales_etl, jobs.SALES_ETL_SQL, False),
    (jobs.sales_breakdown, jobs.SALES_BREAKDOWN_SQL, False),
    (jobs.sales_folder_etl, jobs.SALES_FOLDER_ETL_SQL, False),
    (jobs.sales_register, jobs.SALES_REGISTER_SQL, False),
    (jobs.sales_daily_load, jobs.SALES_DAILY_LOAD_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLE_CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    actual = job(spark, tables_dir)
    if ordered:
        actual = actual.orderBy("line_no")
    assert_same_rows(spark_rows(actual), duckdb_rows(tables_dir, sql), ordered)


HEADER = "id_vente,ville,produit,prix,quantite"
T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

# The six sales of the original pipeline's inline data.
SIX_SALES = [
    ("1", "Casablanca", "PC", "8000", "2"),
    ("2", "Rabat", "Clavier", "300", "5"),
    ("3", "Marrakech", "Souris", "150", "10"),
    ("4", "Casablanca", "Ecran", "2500", "3"),
    ("5", "Tanger", "PC", "8500", "1"),
    ("6", "Rabat", "Ecran", "2300", "2"),
]


def _tables(spark, tmp_path, files, rows):
    spark.createDataFrame(
        files, "file_id bigint, file_name string, landed_at timestamp, size_bytes bigint, header string"
    ).write.mode("overwrite").parquet(str(tmp_path / "sale_files.parquet"))
    spark.createDataFrame(
        rows,
        "file_id bigint, line_no int, id_vente string, ville string, produit string, "
        "prix string, quantite string",
    ).write.mode("overwrite").parquet(str(tmp_path / "sale_rows.parquet"))
    return str(tmp_path)


@pytest.fixture
def six(spark, tmp_path):
    rows = [(1, i + 2, *sale) for i, sale in enumerate(SIX_SALES)]
    return _tables(spark, tmp_path, [(1, "ventes.csv", T0, 200, HEADER)], rows)


def test_six_sales_amounts(spark, six):
    got = {r.id_vente: r.montant for r in jobs.sales_with_amount(spark, six).collect()}
    assert got == {"1": 16000.0, "2": 1500.0, "3": 1500.0, "4": 7500.0, "5": 8500.0, "6": 4600.0}


def test_six_sales_city_report(spark, six):
    lines = [r.line for r in jobs.revenue_report(spark, six).orderBy("line_no").collect()]
    assert lines == [
        "Rapport Big Data", "=" * 16, "",
        "Casablanca : 23500.0 DH", "Rabat : 6100.0 DH", "Marrakech : 1500.0 DH", "Tanger : 8500.0 DH",
    ]


def test_six_sales_combined_report(spark, six):
    lines = [r.line for r in jobs.combined_revenue_report(spark, six).orderBy("line_no").collect()]
    assert lines == [
        "Rapport final du pipeline parallele", "=" * 34, "", "Chiffre d'affaires par ville",
        "Casablanca : 23500.0 DH", "Rabat : 6100.0 DH", "Marrakech : 1500.0 DH", "Tanger : 8500.0 DH",
        "", "Chiffre d'affaires par produit",
        "PC : 24500.0 DH", "Clavier : 1500.0 DH", "Souris : 1500.0 DH", "Ecran : 12100.0 DH",
    ]


def test_json_document_is_python_style(spark, six, tmp_path):
    target = str(tmp_path / "doc")
    back = jobs.city_totals_json(spark, six, target)
    assert {r.ville: r.total_montant for r in back.collect()} == {
        "Casablanca": 23500.0, "Rabat": 6100.0, "Marrakech": 1500.0, "Tanger": 8500.0}
    part = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(part) == 1
    text = open(os.path.join(target, part[0]), encoding="utf-8").read()
    assert list(json.loads(text)) == ["Casablanca", "Rabat", "Marrakech", "Tanger"]
    assert text.splitlines()[1] == '    "Casablanca": 23500.0,'


@pytest.mark.parametrize(
    "header,prix,quantite,reason",
    [
        ("id_vente,ville,produit,quantite,prix", "1", "1", "header"),
        ("ID_VENTE,ville,produit,prix,quantite", "1", "1", "header"),
        (HEADER + ",extra", "1", "1", "header"),
        ("id_vente,ville,produit,prix", "1", "1", "header"),
        ("﻿" + HEADER, "1", "1", "header"),
        (None, "1", "1", "empty"),
        (HEADER, "", "1", "number"),
        (HEADER, "abc", "1", "number"),
        (HEADER, "12,50", "1", "number"),
        (HEADER, "1", "2.0", "number"),
        (HEADER, "1", None, "number"),
        (HEADER, "1", "3000000000", "number"),
    ],
)
def test_rejections(spark, tmp_path, header, prix, quantite, reason):
    files = [(1, "good.csv", T0, 10, HEADER), (2, "bad.csv", T0, 10, header)]
    rows = [(1, 2, "1", "Fès", "PC", "10", "1"), (2, 2, "2", "Fès", "PC", prix, quantite),
            (2, 3, "3", "Fès", "PC", "5", "1")]
    tdir = _tables(spark, tmp_path, files, rows)
    rejected = jobs.sales_rejected_files(spark, tdir).collect()
    assert [(r.file_id, r.reason, r.bad_rows) for r in rejected] == [
        (2, reason, 1 if reason == "number" else 0)]
    assert [r.total_montant for r in jobs.revenue_by_city(spark, tdir).collect()] == [10.0]


@pytest.mark.parametrize(
    "prix,quantite,expected",
    [(" 12.5 ", " 2 ", 25.0), ("1_000", "1", 1000.0), ("+5", "-3", -15.0), ("1e3", "007", 7000.0),
     (".5", "2", 1.0), ("5.", "2", 10.0), ("٣", "٢", 6.0)],
)
def test_python_number_grammar(spark, tmp_path, prix, quantite, expected):
    tdir = _tables(spark, tmp_path, [(1, "f.csv", T0, 1, HEADER)],
                   [(1, 2, "1", "A", "P", prix, quantite)])
    assert [r.montant for r in jobs.sales_with_amount(spark, tdir, str(tmp_path / "c")).collect()] == [expected]


def test_quoted_header_is_accepted(spark):
    df = spark.createDataFrame([('"id_vente","ville",produit,"prix",quantite',)], "header string")
    assert df.select(ops.header_ok(F.col("header"))).first()[0] is True


def test_landing_writes_each_file_under_its_name(spark, six, tmp_path):
    zone = str(tmp_path / "raw")
    lines = jobs.sales_raw_landing(spark, six, zone)
    assert lines.count() == 7
    assert [name for name in os.listdir(zone) if name[0] not in "._"] == ["ventes.csv"]
    back = open(os.path.join(zone, "ventes.csv"), encoding="utf-8").read().split("\n")
    assert back[0] == HEADER and len(back) == 8 and back[-1] == ""


def test_table_load_replaces(spark, six, tmp_path):
    jobs.revenue_results_load(spark, six, "city_totals_test", str(tmp_path / "t1"))
    again = jobs.revenue_results_load(spark, six, "city_totals_test", str(tmp_path / "t2"))
    assert again.count() == 4


def test_etl_outputs(spark, six, tmp_path):
    root = str(tmp_path / "etl")
    totals = jobs.sales_etl(spark, six, root, "etl_test_totals")
    assert {r.ville for r in totals.collect()} == {"Casablanca", "Rabat", "Marrakech", "Tanger"}
    for sub in ("raw", "file_sizes", "header_check", "rejected", "clean", "city_totals.json", "table", "report"):
        assert os.path.isdir(os.path.join(root, sub)), sub
    clean = spark.read.option("header", True).csv(os.path.join(root, "clean"))
    assert clean.columns == ops.CLEAN_COLUMNS


def test_empty_zone_fails(spark, tmp_path):
    tdir = _tables(spark, tmp_path, [], [])
    with pytest.raises(FileNotFoundError):
        jobs.raw_zone_audit(spark, tdir)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rejected_lines_match_duckdb(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(spark_rows(jobs.sales_rejected_lines(spark, tables_dir)),
                     duckdb_rows(tables_dir, jobs.SALES_REJECTED_LINES_SQL))


def test_clean_zone_reads_back_typed(spark, six, tmp_path):
    zone = str(tmp_path / "clean")
    enriched = jobs.sales_with_amount(spark, six, zone)
    back = jobs.read_clean_zone(spark, zone)
    assert_same_rows(spark_rows(back), spark_rows(enriched.select(*ops.CLEAN_COLUMNS)))


def test_clean_zone_bad_number_fails(spark, tmp_path):
    zone = tmp_path / "bad"
    zone.mkdir()
    (zone / "part-0.csv").write_text("id_vente,ville,produit,prix,quantite,montant\n1,A,P,abc,2,3.0\n")
    with pytest.raises(Exception):
        jobs.read_clean_zone(spark, str(zone)).collect()


def test_zone_audit_fails_on_missing_or_empty_zone(spark, tmp_path):
    with pytest.raises(Exception):
        zones.zone_file_sizes(spark, str(tmp_path / "missing"))
    (tmp_path / "empty").mkdir()
    with pytest.raises(Exception):
        zones.zone_file_sizes(spark, str(tmp_path / "empty"))


def test_zone_audit_reports_landed_sizes(spark, six, tmp_path):
    zone = str(tmp_path / "raw")
    jobs.sales_raw_landing(spark, six, zone)
    sizes = zones.zone_file_sizes(spark, zone).collect()
    assert len(sizes) == 1 and sizes[0].size_bytes > len(HEADER)


def test_json_document_without_keys(spark, tmp_path):
    tdir = _tables(spark, tmp_path, [(1, "f.csv", T0, 1, "bad,header")], [(1, 2, "1", "A", "P", "1", "1")])
    target = str(tmp_path / "doc")
    assert jobs.city_totals_json(spark, tdir, target).count() == 0
    part = [f for f in os.listdir(target) if f.startswith("part-")][0]
    assert open(os.path.join(target, part), encoding="utf-8").read() == "{}\n"


def test_landing_replaces_and_keeps_empty_files_and_line_breaks(spark, tmp_path):
    files = [(1, "a b.csv", T0, 1, HEADER), (2, "void.csv", T0, 0, None), (3, "bare.csv", T0, 1, HEADER)]
    fields = ["one\ntwo", 'say "x", "y"', "tab\t", "\r\n", None]
    tdir = _tables(spark, tmp_path, files, [(1, 3, *fields), (1, 2, *SIX_SALES[0]), (2, 2, *SIX_SALES[1])])
    zone = tmp_path / "raw"
    zone.mkdir()
    (zone / "old.csv").write_text("from the last landing")
    lines = jobs.sales_raw_landing(spark, tdir, str(zone)).collect()
    assert sorted(name for name in os.listdir(zone) if name[0] not in "._") == ["a b.csv", "bare.csv", "void.csv"]
    assert (zone / "void.csv").stat().st_size == 0
    assert_same_rows([tuple(r) for r in lines], duckdb_rows(tdir, jobs.SALES_RAW_LANDING_SQL))
    records = {(r.file_name, r.line_no): r.fields for r in zones.read_records(spark, str(zone)).collect()}
    assert records["a b.csv", 3] == [f or "" for f in fields] and records["bare.csv", 1] == HEADER.split(",")


def test_folder_job_reads_only_the_folder(spark, tmp_path):
    zone = tmp_path / "in"
    zone.mkdir()
    # Files made up for the test, as other programs write them.
    (zone / "quoted.csv").write_text('"id_vente",ville,produit,prix,quantite\r\n1,"A\nB","P,1",2.5,4\r\n\r\n1,A,P,1,1', newline="")
    (zone / "short.csv").write_text(HEADER + "\n1,A,P,1\n")
    (zone / "bom.csv").write_text("\ufeff" + HEADER + "\n1,A,P,1,1\n", encoding="utf-8")
    (zone / "bare.csv").write_text(HEADER)
    (zone / "void.csv").write_text("")
    found = {r.file_name: tuple(r)[1:] for r in jobs.take_in_folder(spark, str(zone), str(tmp_path / "clean")).collect()}
    assert found == {"quoted.csv": ("accepted", 2, 11.0), "short.csv": ("number", 1, None), "bom.csv": ("header", 1, None),
                     "bare.csv": ("accepted", 0, 0.0), "void.csv": ("empty", 0, None)}
    clean = spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / "clean"))
    assert clean.columns == ops.CLEAN_COLUMNS and {r.ville for r in clean.collect()} == {"A\nB", "A"}
    for missing in ("nowhere", "clean/none"):
        with pytest.raises(Exception):
            jobs.take_in_folder(spark, str(tmp_path / missing), str(tmp_path / "out"))


def test_register_keeps_last_versions_and_one_spelling(spark, tmp_path):
    files = [(1, "late.csv", T0 + dt.timedelta(days=1), 1, HEADER), (2, "early.csv", T0, 1, HEADER), (3, "tie.csv", T0 + dt.timedelta(days=1), 1, HEADER)]
    rows = [(2, 2, "7", "Rabat", "PC", "1", "1"), (1, 2, "7", "Rabat", "PC", "2", "1"), (3, 2, "7", "RABAT ", "pc", "3", "1"),
            (1, 3, "", "Fe\u0300s", "PC", "4", "1"), (1, 4, None, "F\u00e8s", None, "5", "1"), (1, 5, "", "f\u00e8s", " ", "6", "1"), (1, 6, "8", "rabat", "Pc", "7", "1")]
    tdir = _tables(spark, tmp_path, files, rows)
    found = {(r.file_id, r.line_no): (r.ville, r.produit, r.prix) for r in jobs.sales_register(spark, tdir).collect()}
    assert found == {(3, 2): ("RABAT", "PC", 3.0), (1, 3): ("F\u00e8s", "PC", 4.0), (1, 4): ("F\u00e8s", "", 5.0),
                     (1, 5): ("F\u00e8s", "", 6.0), (1, 6): ("RABAT", "PC", 7.0)}
    assert_same_rows(spark_rows(jobs.sales_register(spark, tdir)), duckdb_rows(tdir, jobs.SALES_REGISTER_SQL))


def test_a_day_loaded_again_replaces_only_itself(spark, tmp_path):
    later = T0 + dt.timedelta(days=1)
    files = [(1, "a.csv", T0, 1, HEADER), (2, "b.csv", later, 1, HEADER)]
    tdir = _tables(spark, tmp_path, files, [(1, 2, *SIX_SALES[0]), (2, 2, *SIX_SALES[1]), (2, 3, *SIX_SALES[4])])
    days, table = [T0.date(), later.date()], "daily_revenue_test"

    def content():
        return {(str(r.day), r.ville): r.total_montant for r in documents.loaded_days(spark, table, "ville").collect()}

    jobs.load_sales_days(spark, tdir, days, table, str(tmp_path / "days"))
    assert content() == {("2026-04-01", "Casablanca"): 16000.0, ("2026-04-02", "Rabat"): 1500.0, ("2026-04-02", "Tanger"): 8500.0}
    _tables(spark, tmp_path, files, [(1, 2, *SIX_SALES[2]), (2, 2, *SIX_SALES[1])])
    jobs.load_sales_days(spark, tdir, days[1:], table, str(tmp_path / "days"))
    assert content() == {("2026-04-01", "Casablanca"): 16000.0, ("2026-04-02", "Rabat"): 1500.0}
    _tables(spark, tmp_path, files[:1], [(1, 2, *SIX_SALES[2])])
    jobs.load_sales_days(spark, tdir, days[1:], table, str(tmp_path / "days"))
    assert content() == {("2026-04-01", "Casablanca"): 16000.0}
