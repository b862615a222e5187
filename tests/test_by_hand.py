"""Query tests on small synthetic inputs, with expected results computed by hand instead of by SQL."""

import math
from collections import defaultdict
from datetime import UTC, date, datetime

import pytest

from munipanel.operators.moments import compute_correlations
from munipanel.plans import drift, features, payments, validation
from munipanel.queries import named_queries
from munipanel.sources.catalog import Catalog
from munipanel.sources.schemas import LANDING_SCHEMAS, OLD_BOLSA_FAMILIA, to_ddl
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import EXAMPLE_FEATURES

SCHEMAS = LANDING_SCHEMAS | {
    "populacao": "id_municipio string, ano long, populacao double",
    "pib": "id_municipio string, ano string, pib string",
    "gini": "id_uf string, ano string, gini_pib string",
    "uf_taxa_alfabetizacao": "sigla_uf string, ano long, taxa_alfabetizacao double",
    "proficiencia": (
        "id_municipio string, ano long, serie long, disciplina string, id_aluno long, "
        "id_escola long, proficiencia double, peso_aluno double, sigla_uf string"
    ),
}


def make_payment(
    code, year, month, cpf, amount=None, booked=(None, None), nis=None, state=None
):
    return code, year, month, *booked, cpf, nis, amount, state


def stringify_rows(*rows):
    return [
        tuple(None if value is None else str(value) for value in row) for row in rows
    ]


@pytest.fixture
def run(spark, frame, tmp_path, monkeypatch):
    """Run a named query on the given rows. Short rows are null-padded; omitted sources are empty."""

    def run_query(name, **tables):
        def fake_read(_catalog, source):
            num_columns = SCHEMAS[source].count(",") + 1
            rows = [
                (*row, *[None] * num_columns)[:num_columns]
                for row in tables.get(source, [])
            ]
            return frame(rows, SCHEMAS[source])

        monkeypatch.setattr(Catalog, "read", fake_read)
        return named_queries()[name](spark, str(tmp_path))

    return run_query


@pytest.fixture
def feature_rows(frame):
    """Build a feature table from (code, year, values) tuples. Unspecified measures are null."""

    def make_features_df(*rows):
        def build_row(code, year, values):
            key = dict(
                zip(
                    features.KEY_TYPES, [code, year, 12, date(year, 12, 1)], strict=True
                )
            )
            return [
                defaultdict(lambda: None, key | values)[name]
                for name in features.COLUMNS
            ]

        return frame([build_row(*row) for row in rows], features.SCHEMA)

    return make_features_df


def test_benefits_by_programme(run):
    result = run(
        "benefits_by_programme",
        bolsa_familia_antigo=stringify_rows(
            make_payment("a", 2021, 1, "x", 1), make_payment("a", 2021, 1, "x", 1)
        ),
        novo_bolsa_familia=[
            make_payment("a", 2021, 1, "y"),
            make_payment("b", 2021, 1, "x", 8),
        ],
        bpc=[make_payment("a", 2021, 1, "x", 4), make_payment("a", 2021, 1, "z")],
    )
    assert_rows_equal(
        result,
        [
            ("a", 2021, 1, 1, 1, 2, 2, None, 4, 1, 3),
            ("b", 2021, 1, 0, 1, 0, None, 8, None, 0, 1),
        ],
    )


def test_benefits_rollup_counts_distinct_beneficiaries_per_level(run):
    rows = [make_payment("111", 2021, 1, "x", 1), make_payment("111", 2021, 2, "x", 2)]
    rows += [make_payment("112", 2021, 3, "x", 4)]
    assert_rows_equal(
        run(
            "benefits_rollup",
            bpc=[
                *rows,
                make_payment("2", 2021, 1, "x"),
                make_payment("2", 2021, 1, "y"),
            ],
        ),
        [
            ("municipio", "11", "111", 2021, 2, 1, 3),
            ("municipio", "11", "112", 2021, 1, 1, 4),
            ("municipio", "2", "2", 2021, 2, 2, None),
            ("uf", "11", None, 2021, 3, 1, 7),
            ("uf", "2", None, 2021, 2, 2, None),
            ("pais", None, None, 2021, 5, 2, 7),
        ],
    )


def test_benefits_trends_use_calendar_month_windows(run):
    rows = [
        make_payment("a", 2020, 1, "x", 1),
        make_payment("a", 2020, 1, "y", 2),
        make_payment("a", 2020, 2, "x", 4),
    ]
    assert_rows_equal(
        run(
            "benefits_trends",
            bpc=[
                *rows,
                make_payment("a", 2021, 1, "x", 8),
                make_payment("a", 2022, 2, "x"),
            ],
        ),
        [
            ("a", 2020, 1, 2, None, None, 1, 3),
            ("a", 2020, 2, 1, 2, None, 2, 7),
            ("a", 2021, 1, 1, None, -0.5, 2, 12),
            ("a", 2022, 2, 1, None, None, 1, None),
        ],
    )


def test_benefits_revision_history_keeps_unchanged_versions(run):
    bookings = [("x", None, 1), ("x", 2, 3), ("y", 4, 3), ("y", None, 4), ("z", 8, 13)]
    rows = [
        make_payment("a", 2021, 1, cpf, amount, (2021, month))
        for cpf, amount, month in bookings
    ]
    assert_rows_equal(
        run("benefits_revision_history", bpc=rows),
        [
            ("a", 2021, 1, date(2021, 1, 1), date(2021, 3, 1), 1, None),
            ("a", 2021, 1, date(2021, 3, 1), date(2021, 4, 1), 2, 6),
            ("a", 2021, 1, date(2021, 4, 1), None, 2, 6),
        ],
    )


def test_benefits_yearly_resolved_uses_identity_links_from_invalid_payments(run):
    rows = [
        make_payment("a", 2021, 1, "12"),
        make_payment("a", 2021, 2, None, nis="34"),
        make_payment("a", 2021, 3, "56"),
    ]
    link_row = make_payment(None, 1999, 13, "12", nis="34")
    placeholder_row = make_payment("b", 2021, 1, "000")
    result = run(
        "benefits_yearly_resolved",
        bpc=[*rows, link_row, placeholder_row, placeholder_row],
    )
    assert_rows_equal(result, [("a", 2021, 3, 2, 0), ("b", 2021, 1, 0, 2)])


def test_cohort_retention_counts_returning_beneficiaries(run):
    months = {
        "x": [(2020, 12), (2020, 12), (2021, 2)],
        "y": [(2020, 12)],
        "z": [(2021, 2)],
    }
    rows = [make_payment(cpf, *month, cpf) for cpf in months for month in months[cpf]]
    assert_rows_equal(
        run("beneficiary_cohort_retention", bpc=[*rows, make_payment("a", 0, 1, "x")]),
        [
            (date(2020, 12, 1), 0, 2, 2, 1),
            (date(2020, 12, 1), 2, 1, 2, 0.5),
            (date(2021, 2, 1), 0, 1, 1, 1),
        ],
    )


def test_adjusted_employment_accumulates_across_years(run):
    result = run(
        "employment_adjusted_monthly",
        caged=[
            ("a", 2020, 12, 1),
            ("a", 2020, 12, 1),
            ("a", 2021, 2, None),
            ("a", 2021, 0, 1),
        ],
        caged_fora_prazo=[("a", 2020, 12, -1)],
        caged_excluida=[("a", 2021, 1, -1)],
    )
    expected = [
        (2020, 12, 2, -1, 0, 1, 1),
        (2021, 1, 0, 0, -1, 1, 2),
        (2021, 2, 0, 0, 0, 0, 2),
    ]
    assert_rows_equal(result.drop("id_municipio"), expected)


def test_employment_by_sector_groups_null_and_blank_sectors_together(run):
    movements = [(1, 10, " A\t"), (1, 0, "A"), (-1, None, "A"), (2, 99, "A")]
    movements += [(-1, 7, None), (1, 3, " ")]
    rows = [
        ("110", 2021, 1, sign, wage, None, sector) for sign, wage, sector in movements
    ]
    assert_rows_equal(
        run(
            "employment_by_sector", caged=[*rows, ("110", 2021, 1, None, 5, None, "a")]
        ),
        [
            ("11", "A", 2021, 2, 1, 3, 5, None),
            ("11", None, 2021, 1, 1, 0, 3, 7),
            ("11", "a", 2021, 0, 0, None, None, None),
        ],
    )


def test_unmatched_cancellations_compare_nulls_as_equal(run):
    reported_once = ("a", 2021, 1, 1, 10.0)
    reported_twice = ("a", 2021, 1, 1, None)
    unreported = ("a", 2021, 1, -1, 10.0)
    result = run(
        "unmatched_cancellations",
        caged=[reported_once, reported_twice],
        caged_fora_prazo=[reported_twice],
        caged_excluida=[
            reported_once,
            reported_once,
            reported_twice,
            reported_twice,
            unreported,
        ],
    )
    actual = result.select(
        "saldo_movimentacao", "salario_mensal", "qtd_exclusoes", "qtd_movimentos"
    )
    assert_rows_equal(actual, [(1, 10, 2, 1), (-1, 10, 1, 0)])


def test_wage_outliers_exclude_values_on_iqr_bounds(run):
    wages = [3, 4, 10, 10, 11, 11, 12, 12, 12, 18, 19, 19, math.inf, math.nan, None]
    rows = [("a", 2021, 1, 1, wage) for wage in wages] + [
        ("a", 2021, 1, 1, 900, None, "B")
    ]
    expected = [("a", 2021, 1, None, wage, 10, 12) for wage in (3, 19, 19)]
    assert_rows_equal(run("wage_outliers", caged=rows), expected)


def test_state_gini(run):
    gdp_rows = [("041", 1), ("042", 3), ("042", 2), ("043", 8)]
    gdp_rows += [("044", 0), ("045", "n/a"), ("5", 7)]
    result = run(
        "state_gdp_gini",
        pib=stringify_rows(*((code, 2021, value) for code, value in gdp_rows)),
        gini=stringify_rows(("004", 2021, 0.25), (4, 2021, 0.5), (5, 2021, 0.75)),
    )
    assert_rows_equal(
        result, [("04", 2021, 3, (2 + 7 + 5) / 36, 0.5), ("5", 2021, 1, 0, None)]
    )


def test_education_by_subject_weighted_mean_uses_only_positive_weights(run):
    scores = [
        (1, 1, 100, 3),
        (1, 1, 100, 3),
        (2, 1, 200, 2),
        (3, 2, 400, 0),
        (4, None, None, 9),
    ]
    rows = [("a", 2021, 5, "LP", *score) for score in scores]
    assert_rows_equal(
        run(
            "education_by_subject",
            proficiencia=[*rows, ("a", 2021, None, "lp", None, 1, 50)],
        ),
        [("a", 2021, 5, "LP", 4, 2, 200, 125), ("a", 2021, None, "lp", 0, 1, 50, None)],
    )


def test_key_spine_requires_only_key_presence_in_each_source(run):
    keys = [
        ("", 2021, 12),
        ("a", 2021, 12),
        ("a", 2021, 11),
        ("a ", 2021, 12),
        ("b", 2021, 12),
    ]
    result = run(
        "common_key_spine",
        bpc=[
            *(make_payment(*key, "x") for key in keys[:4] * 2),
            make_payment("b", 2021, 12, " "),
        ],
        caged=[*keys, ("c", 2021, 12)],
        populacao=[(code, 2021) for code in ("", "a", "a", "b", "c")],
    )
    assert_rows_equal(result, keys[:2])


def test_series_gaps_span_year_boundaries(run):
    result = run(
        "monthly_series_gaps",
        bpc=[
            make_payment("a", *month, "x")
            for month in [(2020, 11), (2021, 2), (2021, 3), (10000, 1)]
        ],
        caged=[("a", 2021, 1), ("a", 2021, 3), ("b", 2021, 9)],
    )
    assert_rows_equal(
        result,
        [
            ("beneficios", "a", date(2020, 12, 1), date(2021, 1, 1), 2),
            ("caged", "a", date(2021, 2, 1), date(2021, 2, 1), 1),
        ],
    )


def test_worst_columns_rank_by_missing_rate_then_count_then_name(run):
    result = run(
        "sources_worst_columns",
        pib=[("a", "n/a", None), ("\xa0", "1", "1"), ("b", "1", "")] * 2,
        populacao=[(None, 2021, math.nan), ("a", 2021, 1), ("a", None, 1)],
    )
    assert collect_rows(result)[:7] == [
        ("pib", "pib", 4, 6, 66.67),
        ("pib", "id_municipio", 2, 6, 33.33),
        ("populacao", "ano", 1, 3, 33.33),
        ("populacao", "id_municipio", 1, 3, 33.33),
        ("pib", "ano", 0, 6, 0),
        ("populacao", "populacao", 0, 3, 0),
        (OLD_BOLSA_FAMILIA, "ano_competencia", 0, 0, None),
    ]
    assert result.count() == 30


def test_missing_by_month_groups_invalid_booking_months_under_null(run):
    bookings = [
        (" ", (2021, 5)),
        ("n/a", (2021, 5)),
        (None, (2021, 13)),
        ("", (None, 1)),
    ]
    result = run(
        "missing_by_month",
        bpc=[make_payment("a", 1, 1, cpf, booked=period) for cpf, period in bookings],
    )
    assert result.count() == 20
    assert_rows_equal(
        result.filter("coluna = 'cpf_favorecido'").drop("coluna"),
        [("bpc", date(2021, 5, 1), 1, 2, 50), ("bpc", None, 2, 2, 100)],
    )


def test_numeric_parse_failures_depend_on_target_type(run):
    values = [None, "", "\t", " 07 ", "1.5E+09", "1,5", "-", str(2**63)]
    result = run(
        "unreadable_number_audit", pib=[("a", value, value) for value in values]
    )
    assert result.count() == 10
    expected = [("pib", "ano", 8, 1, 2, 4, 1), ("pib", "pib", 8, 1, 2, 2, 3)]
    assert_rows_equal(result.filter("total_linhas > 0"), expected)


def test_payment_delays_exclude_invalid_periods_without_fallback(run):
    bookings = [(1, (2020, 11)), (2, (2020, 12)), (2, (2020, 12))]
    bookings += [(None, (2022, 1)), (9, (2021, 0))]
    rows = [make_payment(None, 2020, 12, None, *booking) for booking in bookings]
    result = run(
        "payment_lateness",
        bpc=[*rows, make_payment("a", None, None, "x", 9, (2021, 1))],
    )
    assert_rows_equal(
        result.drop("programa"), [(-1, 1, 1, 0.25), (0, 2, 4, 0.75), (13, 1, None, 1)]
    )


def test_declaration_delays_are_computed_per_table(run):
    def make_declaration(sign, year, month):
        return "a", 2020, 12, sign, *[None] * 7, year, month

    late_rows = [
        make_declaration(1, 2021, 1),
        make_declaration(1, 2021, 1),
        make_declaration(-1, 2021, 3),
        make_declaration(1, None, 1),
    ]
    result = run(
        "declaration_lateness", caged_fora_prazo=late_rows, caged_excluida=late_rows[2:]
    )
    assert_rows_equal(
        result,
        [
            ("caged_fora_prazo", 1, 2, 2, 2 / 3),
            ("caged_fora_prazo", 3, 1, -1, 1),
            ("caged_excluida", 3, 1, -1, 1),
        ],
    )


def test_duplicate_annual_keys_compare_parsed_numeric_values(run):
    result = run(
        "annual_key_conflicts",
        populacao=[
            ("", 2021),
            ("", 2021),
            (None, 2021, 1),
            (None, 2021, 2),
            ("a", 2021, 1),
        ],
        pib=[("a", "2021", "1000"), ("a", " 2021", "1E3"), ("a", "2021", "n/a")],
        gini=[("4", "2021", "0.5"), ("004", "2021", "0.25")],
        uf_taxa_alfabetizacao=[("AA", 2021, 1), ("aa", 2021, 2)],
    )
    assert_rows_equal(
        result,
        [
            ("populacao", "", 2021, 2, 0, None, None),
            ("pib", "a", 2021, 3, 1, 1000, 1000),
            ("gini", "04", 2021, 2, 2, 0.25, 0.5),
        ],
    )


def test_municipality_code_audit_breaks_ties_by_state_ascending(run):
    states = ["aa", "aa", "BB", "BB", " ", " ", " ", None]
    result = run(
        "municipality_code_audit",
        bpc=[make_payment("a", None, None, None, state=state) for state in states],
        caged=[("a ",), (None,)],
        populacao=[("a", 2020), ("a", 2021), ("b", 2021)],
    )
    assert_rows_equal(result, [("a", 8, True, "BB", 2), ("a ", 1, False, None, 0)])


def test_latest_rows_break_ties_by_code_point(spark, worked_dir, feature_rows):
    df = feature_rows(
        *((code, 2022, {}) for code in ["é", "b", "B", ""]), ("a", 2021, {})
    )
    older_df = feature_rows(("", 2020, {}), ("z", 2021, {}))
    latest_rows = features.get_latest_rows(df.union(older_df)).collect()
    assert [row.id_municipio for row in latest_rows] == ["", "B", "b", "é", "a"]

    timestamp = datetime(2025, 1, 15, 12, tzinfo=UTC)
    below_limit_df = named_queries()["latest_feature_rows"](spark, worked_dir)
    assert_rows_equal(below_limit_df, [(*row, timestamp) for row in EXAMPLE_FEATURES])


def test_correlations_use_pairwise_complete_rows(frame):
    rows = [(1, 1, 5), (2, 3, 5), (3, 2, 5), (4, math.inf, None), (None, 9, math.nan)]
    result = compute_correlations(
        frame(rows, "c double, a double, b double"), ["c", "a", "b"]
    )
    assert_rows_equal(
        result, [("a", "c", 3, 0.5), ("a", "b", 3, None), ("b", "c", 3, None)]
    )


def test_state_weighted_means_use_only_positive_populations(feature_rows):
    df = feature_rows(
        (
            "111",
            2021,
            {"quantidade_beneficiarios": 1, "populacao": 1, "pib_per_capita": 10},
        ),
        (
            "112",
            2021,
            {"quantidade_beneficiarios": 2, "populacao": 3, "pib_per_capita": 30},
        ),
        (
            "113",
            2021,
            {"populacao": 0, "pib_per_capita": 99, "proficiencia_media": 200},
        ),
        ("114", 2021, {"populacao": 6, "valor_pago": 5, features.BENEFIT_RATE: 7}),
    )
    assert_rows_equal(
        features.aggregate_by_state(df),
        [("11", 2021, 12, 4, 3, 5, None, 10, 25, 7, None)],
    )


def test_top_by_benefit_rate_breaks_ties_by_code_and_skips_nulls(feature_rows):
    rates = {f"11{letter}": 5 for letter in "abcdefghijk"} | {
        "11z": 6,
        "110": None,
        "2": 1,
    }
    df = feature_rows(
        *((code, 2021, {features.BENEFIT_RATE: rate}) for code, rate in rates.items())
    )
    ranked_df = features.top_by_benefit_rate(df).select(
        "id_uf", "posicao", "id_municipio"
    )
    expected = [
        ("11", rank, f"11{letter}") for rank, letter in enumerate("zabcdefghi", 1)
    ]
    assert_rows_equal(ranked_df, [*expected, ("2", 1, "2")])


def test_each_validation_rule_is_triggered_independently(feature_rows):
    invalid_values_by_rule = {
        "chave_invalida": {"mes": 13, "data_referencia": None},
        "codigo_fora_do_padrao": {"id_municipio": "1100015\n"},
        "data_divergente": {"data_referencia": date(2021, 11, 1)},
        "taxa_divergente": {
            "quantidade_beneficiarios": 1,
            "populacao": 1000,
            features.BENEFIT_RATE: 2,
        },
        "medida_nao_finita": {"media_salario_mensal": math.nan},
        "mais_beneficiarios_que_habitantes": {
            "quantidade_beneficiarios": 2,
            "populacao": 1,
        },
        "valor_pago_negativo": {"valor_pago": -0.01},
        "gini_fora_da_escala": {"indice_gini": 1.01},
        "proficiencia_fora_da_escala": {"proficiencia_media": 501},
        "alfabetizacao_fora_da_escala": {"taxa_alfabetizacao": -1},
    }
    # Give each rule a distinct violation count so that mixing up two rules fails the test.
    counts = dict(zip(invalid_values_by_rule, range(2, 99), strict=False))
    invalid_values = [
        invalid_values_by_rule[rule]
        for rule, count in counts.items()
        for _ in range(count)
    ]
    boundary_row = (
        "0000000",
        2021,
        {"indice_gini": 1, "proficiencia_media": 0, "valor_pago": 0},
    )
    rows = [boundary_row] * 2 + [
        ("1100015", 1900 + n, values) for n, values in enumerate(invalid_values)
    ]
    counts[validation.DUPLICATE_KEY_RULE] = 1
    expected = [(rule, count, len(rows)) for rule, count in counts.items()]
    assert_rows_equal(validation.count_violations(feature_rows(*rows)), expected)


def test_drift_is_ks_statistic_between_consecutive_years(feature_rows):
    amounts = {
        2018: [1, 2, 2, 4],
        2019: [2, 3, 5, None, math.nan],
        2020: [5, 2.0000001, 3],
        2021: [None, math.inf],
        2023: [1],
    }
    rows = [
        ("a", year, {"valor_pago": amount})
        for year in amounts
        for amount in amounts[year]
    ]
    result = drift.compute_yearly_drift(feature_rows(*rows))
    assert result.count() == 30
    assert_rows_equal(
        result.filter("coluna = 'valor_pago'").drop("coluna"),
        [
            (2019, 3, 4, 3 / 4 - 1 / 3, 20, 0),
            (2020, 3, 3, 0, 0, 20),
            (2021, 0, 3, None, 50, 0),
        ],
    )


def test_indicators_as_of_join_uses_latest_december_before_payment(frame, feature_rows):
    features_df = feature_rows(
        ("a", 2020, {"populacao": 1}), ("a", 2022, {}), ("", 2020, {})
    )
    dec_2020 = date(2020, 12, 1)
    dec_2022 = date(2022, 12, 1)
    expected = [
        ("a", -5, 1, None, None),
        ("a", 2020, 12, None, None),
        *[("a", 2021, 1, dec_2020, 1)] * 2,
        ("a", 2022, 12, dec_2020, 1),
        ("a", 2023, 1, dec_2022, None),
        ("a", 2**62, 1, dec_2022, None),
        ("a ", 2023, 1, None, None),
        ("", 2023, 1, dec_2020, None),
    ]
    payments_df = frame(
        [("bpc", *row[:3], "x", None) for row in expected], to_ddl(payments.VALID_TYPES)
    )
    result = features.with_indicators(payments_df, features_df)
    actual = result.select(
        "id_municipio", "ano", "mes", "data_indicadores", "populacao"
    )
    assert_rows_equal(actual, expected)
