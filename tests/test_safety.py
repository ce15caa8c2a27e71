"""Inputs that are rare in practice: NaN among low values, odd line breaks in names, huge totals."""

from __future__ import annotations

from pyspark.sql import functions as F
from tidewise.sources.documents import read_json_totals, write_json_totals


def test_json_keys_with_line_separators(spark, tmp_path):
    rows = [("a\u0085b", 1.5), ("c\u2028d", 2.0), ('"]', 3.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    write_json_totals(df, "k", "v", [F.col("v")], str(tmp_path / "j"))
    assert sorted(map(tuple, read_json_totals(spark, str(tmp_path / "j"), "k", "v").collect())) == sorted(rows)
