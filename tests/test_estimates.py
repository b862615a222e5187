"""Tests that approximate queries stay within their stated error bounds of the exact results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from munipanel.operators.impute import approximate_medians
from munipanel.operators.sketches import find_frequent_values
from munipanel.plans.benefits import aggregate_monthly_approx
from munipanel.plans.features import COLUMNS, MEASURES
from munipanel.plans.source_quality import LARGE_SOURCES
from munipanel.queries import beneficiaries, benefits, employment, features, quality
from munipanel.queries.statements import load_statement
from tests.compare import assert_rows_equal, connect_duckdb, is_same, collect_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_result(data_dir, name, select="SELECT * FROM result"):
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH result AS ({load_statement(name)}) {select}")
        .fetchall()
    )


def is_within_tolerance(estimate, exact, share=0.05, slack=1):
    return abs(estimate - exact) <= max(share * exact, slack)


def is_approximate_median(median, values):
    sorted_values = sorted(
        (float(v) for v in values if v is not None), key=lambda v: (math.isnan(v), v)
    )
    if not sorted_values:
        return median is None
    allowed = sorted_values[
        math.ceil(0.49 * len(sorted_values)) - 1 : math.ceil(0.51 * len(sorted_values))
    ]
    return any(is_same(float(median), value) for value in allowed)


def test_monthly_beneficiaries(spark, data_dir):
    estimates = benefits.approx_benefits_monthly(spark, data_dir).collect()
    exact_rows = query_exact_result(
        data_dir,
        "payments_valid",
        "SELECT id_municipio, ano, mes, count(DISTINCT beneficiario_id), count(*), sum(valor_pago) "
        "FROM result GROUP BY ALL",
    )
    assert_rows_equal(
        [row[:3] + row[4:] for row in estimates],
        [row[:3] + row[4:] for row in exact_rows],
    )
    exact_counts = {row[:3]: row[3] for row in exact_rows}
    assert all(
        row[3] >= 1 and is_within_tolerance(row[3], exact_counts[row[:3]])
        for row in estimates
    )


def test_monthly_beneficiaries_of_large_municipalities(spark):
    payments_df = spark.range(600_000).selectExpr(
        "string(id % 3) AS id_municipio",
        "2024L AS ano",
        "1L AS mes",
        "string(id % 300000) AS beneficiario_id",
        "1D AS valor_pago",
    )
    estimates = [
        row.beneficiarios_estimados
        for row in aggregate_monthly_approx(payments_df).collect()
    ]
    assert len(estimates) == 3 and all(
        is_within_tolerance(estimate, 100_000) for estimate in estimates
    )


def test_rolling_twelve_month_distinct_beneficiaries(spark, data_dir):
    estimates = collect_rows(benefits.approx_beneficiary_reach(spark, data_dir))
    exact_rows = query_exact_result(
        data_dir,
        "payments_dated",
        """SELECT id_uf, m.ano, m.mes, count(DISTINCT paid_for), count(DISTINCT beneficiario_id)
        FROM (SELECT DISTINCT left(id_municipio, 2) AS id_uf, ano, mes FROM result) m
        JOIN result p ON id_uf = left(id_municipio, 2)
            AND (m.ano - p.ano) * 12 + m.mes - p.mes BETWEEN 0 AND 11
        GROUP BY ALL""",
    )
    assert_rows_equal([row[:4] for row in estimates], [row[:4] for row in exact_rows])
    exact_counts = {row[:3]: row[4] for row in exact_rows}
    assert all(is_within_tolerance(row[4], exact_counts[row[:3]]) for row in estimates)


def test_wage_quantiles(spark, data_dir):
    estimates = collect_rows(employment.approx_wage_quantiles(spark, data_dir))
    exact_rows = query_exact_result(
        data_dir,
        "movements_valid",
        "SELECT id_municipio, ano, count(*), list_sort(list(salario_mensal)) "
        "FROM result WHERE isfinite(salario_mensal) GROUP BY ALL",
    )
    assert_rows_equal([row[:3] for row in estimates], [row[:3] for row in exact_rows])
    wages = {row[:2]: row[3] for row in exact_rows}
    for code, year, count, *quantiles in estimates:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            assert (
                value
                in wages[code, year][
                    min_rank - 1 : math.ceil((probability + 0.01) * count)
                ]
            )


def test_column_profile(spark, data_dir):
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(quality.approx_column_profile(spark, data_dir))
    }
    connection = connect_duckdb(data_dir)
    for table in LARGE_SOURCES:
        for column, data_type, *_ in connection.sql(f"DESCRIBE {table}").fetchall():
            max_length_expr = (
                f"max(length({column}))" if data_type == "VARCHAR" else "NULL"
            )
            sql = f"SELECT count({column}), {max_length_expr}, count(DISTINCT {column}) FROM {table}"
            (expected,) = connection.sql(sql).fetchall()
            actual = profile.pop((table, column))
            assert actual[:2] == expected[:2] and is_within_tolerance(
                actual[2], expected[2], slack=0
            )
    assert not profile


def test_frequent_identifiers(spark, data_dir):
    estimates = collect_rows(beneficiaries.frequent_identifiers(spark, data_dir))
    for id_type in ("cpf", "nis"):
        sql = f"SELECT {id_type}, count(*) FROM result WHERE {id_type} IS NOT NULL GROUP BY ALL"
        counts = Counter(dict(query_exact_result(data_dir, "payments_typed", sql)))
        assert_frequent_values(
            [row[1:] for row in estimates if row[0] == id_type], counts, 0.001
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(frame):
    values = [str(n) for n in range(60_000)] + ["hot"] * 40_000
    values += [
        f"near {frequency}"
        for frequency in range(300, 1800, 100)
        for _ in range(frequency)
    ]
    random.Random(5).shuffle(values)
    df = frame(
        [("g", value) for value in [*values, None]], "g string, v string"
    ).repartition(16)
    estimates = collect_rows(find_frequent_values(df, ["g"], "v", 0.01).drop("g"))
    assert_frequent_values(estimates, Counter(values), 0.01)


def assert_frequent_values(estimates, counts, share):
    threshold = counts.total() * share
    assert {value for value, n in counts.items() if n >= threshold} <= {
        row[0] for row in estimates
    }
    for value, estimate, total in estimates:
        assert total == counts.total() and counts[value] >= threshold / 2
        assert 0 <= estimate - counts[value] <= threshold / 2


def test_feature_medians_and_clean_table_imputation(spark, data_dir):
    source_rows = {
        row[:3]: row
        for row in query_exact_result(data_dir, "feature_table_full_rebuild")
    }
    medians = {
        row[0]: row[1:]
        for row in collect_rows(features.feature_medians(spark, data_dir))
    }
    cleaned_rows = collect_rows(features.clean_table_publish(spark, data_dir))
    assert list(medians) == MEASURES

    for name in MEASURES:
        index = COLUMNS.index(name)
        values = [row[index] for row in source_rows.values() if row[index] is not None]
        imputed = [
            row[index] for row in cleaned_rows if source_rows[row[:3]][index] is None
        ]
        assert medians[name][0] == len(values) and is_approximate_median(
            medians[name][1], values
        )
        assert len(set(map(repr, imputed))) <= 1 and all(
            is_approximate_median(value, values) for value in imputed
        )
    rows_without_imputation = [
        [
            None if old is None else new
            for new, old in zip(row, source_rows[row[:3]], strict=True)
        ]
        for row in cleaned_rows
    ]
    assert_rows_equal(rows_without_imputation, source_rows.values())


def test_median_when_row_count_exceeds_sketch_capacity(spark):
    permuted_df = spark.range(300_007).select((F.col("id") * 7919 % 300_007).alias("n"))
    assert is_within_tolerance(
        approximate_medians(permuted_df, ["n"])["n"], 150_003, share=0.002
    )
