from datetime import date

from pyspark.sql import functions as F

from munipanel.functions.keys import MONTH_KEY, YEAR_KEY
from munipanel.plans import coverage, economy, education, features, payments, validation
from munipanel.queries.inputs import feature_sources
from tests.compare import assert_rows_equal
from tests.samples import EXAMPLE_FEATURES


def test_builds_expected_features_from_example_sources(worked):
    assert_rows_equal(features.build(worked), EXAMPLE_FEATURES)


def test_all_months_includes_non_december_months_with_payments_and_movements(worked):
    non_december_df = features.build(worked, features.ALL_MONTHS).filter("mes <> 12")
    assert_rows_equal(
        non_december_df.select(*MONTH_KEY),
        [("3550308", 2021, 11), ("3550308", 2022, 6)],
    )


def test_forward_fill_keeps_rows_without_lookahead(worked):
    df = features.build_forward_filled(worked).filter(
        "id_municipio = '3550308' and mes = 12"
    )
    assert_rows_equal(
        df.select("ano", "taxa_alfabetizacao"), [(2020, None), (2021, 60), (2022, 60)]
    )


def test_common_date_range_of_example_sources(worked):
    date_range_df = coverage.get_common_date_range(coverage.get_date_ranges(worked))
    assert_rows_equal(date_range_df, [(date(2021, 1, 1), date(2022, 12, 1))])


def test_non_overlapping_date_ranges_return_no_benefits(worked):
    sources = {**worked, "caged": worked["caged"].filter("ano = '2020'")}
    date_range_df = coverage.get_common_date_range(coverage.get_date_ranges(sources))
    assert_rows_equal(date_range_df, [(date(2021, 1, 1), date(2020, 12, 1))])
    assert coverage.get_benefits_in_common_period(sources).isEmpty()


def test_feature_rows_match_included_keys_and_fall_in_common_date_range(
    spark, awkward_dir
):
    sources = feature_sources(spark, awkward_dir)
    rows = features.build(sources).collect()
    start_date, end_date = coverage.get_common_date_range(
        coverage.get_date_ranges(sources)
    ).first()
    assert rows and all(start_date <= row.data_referencia <= end_date for row in rows)
    included_keys_df = (
        coverage.compute_key_coverage(sources).filter("incluido").select(*YEAR_KEY)
    )
    assert_rows_equal(included_keys_df, [(row.id_municipio, row.ano) for row in rows])


def test_string_and_typed_sources_produce_same_rows(spark, small_dir):
    typed_sources = feature_sources(spark, small_dir)
    string_sources = {
        name: df.select(*(F.col(column).cast("string") for column in df.columns))
        for name, df in typed_sources.items()
    }
    assert_rows_equal(
        payments.get_unified_payments(string_sources),
        payments.get_unified_payments(typed_sources),
    )
    assert_rows_equal(features.build(string_sources), features.build(typed_sources))


def test_score_is_counted_once_per_matching_state_literacy_row(frame):
    sources = {
        "proficiencia": frame(
            [("1", "X", 2021, 100.0), ("1", "Y", 2021, 400.0)],
            "id_municipio string, sigla_uf string, ano long, proficiencia double",
        ),
        "uf_taxa_alfabetizacao": frame(
            [("X", 2021, 60.0), ("X", 2021, None)],
            "sigla_uf string, ano long, taxa_alfabetizacao double",
        ),
    }
    assert_rows_equal(education.annual(sources), [("1", 2021, 200, 60)])


def test_max_gdp_per_capita_handles_all_sign_combinations(worked, frame):
    value_sets = [[2.0, 8.0], [-2.0, -8.0], [-4.0, 0.0, 2.0], [0.0], [None]]
    cases = [(gdps, populations) for gdps in value_sets for populations in value_sets]

    def make_source_df(index, column):
        rows = [
            ("35", year, value)
            for year, case in enumerate(cases)
            for value in case[index]
        ]
        return frame(rows, f"id_municipio string, ano long, {column} double")

    sources = {
        **worked,
        "pib": make_source_df(0, "pib"),
        "populacao": make_source_df(1, "populacao"),
    }
    expected = (
        economy.compute_gdp_per_capita(sources).groupBy(*YEAR_KEY).max("pib_per_capita")
    )
    assert_rows_equal(economy.aggregate_annual(sources).drop("indice_gini"), expected)


def test_validation_counts_violations_per_rule(frame):
    valid_row = EXAMPLE_FEATURES[1]
    rows = [
        valid_row,
        valid_row,
        valid_row,
        (None, 2021, 13, *valid_row[3:]),
        ("35", *valid_row[1:9], 1.5, *valid_row[10:]),
    ]
    df = frame([(*row, None) for row in rows], features.SCHEMA)
    assert_rows_equal(
        validation.count_violations(df).filter("qtd_violacoes > 0"),
        [
            ("chave_repetida", 2, 5),
            ("chave_invalida", 1, 5),
            ("data_divergente", 1, 5),
            ("codigo_fora_do_padrao", 1, 5),
            ("gini_fora_da_escala", 1, 5),
        ],
    )
