import math

import pytest

from munipanel.operators.audit import BLANKS, MISSING_VALUE_CHECKS, MISSING, NULLS
from tests.compare import get_physical_plan, collect_rows


def collect_reports(df):
    return {
        name: collect_rows(check.report(df))
        for name, check in MISSING_VALUE_CHECKS.items()
    }


def test_missing_count_includes_nulls_and_blanks(frame):
    df = frame(
        [(text, 1) for text in (None, "", " ", "\t", "x")], "text string, n long"
    )
    assert collect_reports(df) == {
        "nulls": [("text", 1, 5, 20.0)],
        "blanks": [("text", 3, 5, 60.0)],
        "missing": [("text", 4, 5, 80.0), ("n", 0, 5, 0.0)],
    }


def test_empty_table_has_zero_counts_and_null_percentages(frame):
    expected = {"nulls": [], "blanks": [], "missing": [("text", 0, 0, None)]}
    assert collect_reports(frame([], "text string")) == expected


def test_nan_and_nested_values_are_not_missing_and_column_names_are_preserved(frame):
    df = frame(
        [(math.nan, [], {"x": None})], "a double, b array<string>, c struct<x: string>"
    )
    column_names = ["a.b", "cells", "odd `name`"]
    assert collect_reports(df.toDF(*column_names)) == {
        "nulls": [],
        "blanks": [],
        "missing": [(name, 0, 1, 0.0) for name in column_names],
    }


def test_report_sorts_by_count_descending_then_column_name(frame):
    df = frame(
        [(None, None, None), (1, None, 1)] + [(1, 1, 1)] * 30, "c long, b long, a long"
    )
    assert collect_rows(NULLS.report(df, 2)) == [("b", 2, 32, 6.25), ("a", 1, 32, 3.12)]
    with pytest.raises(ValueError, match="negative"):
        MISSING.report(df, -1)


def test_report_handles_wide_table(spark):
    df = spark.range(300).selectExpr(
        *(f"if(id < {n}, ' ', 'x') AS c{n}" for n in range(300))
    )
    assert collect_rows(MISSING.report(df, 1)) == [("c299", 299, 300, 99.67)]


def test_blank_audit_reads_only_string_columns(spark, small_dir):
    plan = get_physical_plan(
        BLANKS.report(spark.read.parquet(f"{small_dir}/populacao.parquet"))
    )
    assert "ReadSchema: struct<id_municipio:string>" in plan
