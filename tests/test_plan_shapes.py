"""Test the physical plan properties that the queries rely on to scale."""

import re
from datetime import date

import pytest

from munipanel.functions.periods import lookback_range
from munipanel.plans import features, payments
from munipanel.queries import named_queries
from munipanel.queries.inputs import feature_sources
from tests.compare import get_physical_plan


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("payments_valid", 3, 0),
        ("benefits_monthly", 3, 2),
        ("approx_benefits_monthly", 3, 1),
        ("benefits_revision_history", 3, 3),
        ("beneficiary_spells", 3, 2),
        ("employment_monthly", 1, 1),
        ("missing_audit", 1, 1),
        ("feature_key_dropout", 7, 1),
        ("frequent_identifiers", 3, 2),
    ],
)
def test_plan_has_expected_scans_and_shuffles_and_no_python_udfs(
    spark, small_dir, name, scans, shuffles
):
    plan = get_physical_plan(named_queries()[name](spark, small_dir))
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (scans, shuffles)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_scans_use_lookback_predicate_pushdown_and_column_pruning(spark, small_dir):
    lookback = lookback_range(date(2025, 1, 15), 2, features.YEAR_END)
    plan = get_physical_plan(
        features.build(feature_sources(spark, small_dir), lookback)
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\], ReadSchema", plan))
    for column in ("ano_referencia", "ano_competencia", "ano"):
        assert f"GreaterThanOrEqual({column},2024)" in pushed_filters
    assert (
        "EqualTo(mes_referencia,12)" in pushed_filters
        and "EqualTo(mes,12)" in pushed_filters
    )
    assert not re.search("nome_favorecido|cbo_2002|id_aluno", plan)


def test_lookback_prunes_period_partitions(spark, small_dir, tmp_path):
    source_df = feature_sources(spark, small_dir)["bpc"]
    source_df.write.partitionBy("ano_referencia").parquet(f"{tmp_path}/bpc")
    sources = {"bpc": spark.read.parquet(f"{tmp_path}/bpc")}
    plan = get_physical_plan(
        payments.get_valid_payments(
            sources, lookback_range(date(2025, 1, 15), 2).contains, ["bpc"]
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*ano_referencia#\d+ >= 2024", plan)


def test_discontinued_programme_is_scanned_only_when_within_lookback(spark, small_dir):
    query = named_queries()["benefits_lookback_window"]
    assert "bolsa_familia_antigo" not in get_physical_plan(query(spark, small_dir))
    assert "bolsa_familia_antigo" in get_physical_plan(
        query(spark, small_dir, lookback_months=48)
    )


def test_top_ten_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        named_queries()["benefit_rate_top_municipalities"](spark, small_dir)
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
