"""Test the closed-form models against in-memory NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from munipanel.models import fixed_effects, linear
from munipanel.plans.benefits import BENEFIT_RATE
from tests.compare import assert_rows_equal


def filter_finite_rows(df, columns):
    pdf = df.toPandas()
    return pdf[np.isfinite(pdf[columns].astype(float)).all(axis=1)]


def fit_slope_with_dummies(pdf):
    dummies = [
        pd.get_dummies(pdf[name]) for name in ("id_municipio", "data_referencia")
    ]
    design_matrix = np.column_stack(
        [pdf.saldo_emprego * 1000 / pdf.populacao, *dummies]
    ).astype(float)
    return float(np.linalg.lstsq(design_matrix, pdf[BENEFIT_RATE])[0][0])


@pytest.fixture(params=["panel", "awkward_panel"])
def table(request):
    return request.getfixturevalue(request.param)


def test_rate_regression_matches_numpy_least_squares(table):
    pdf = filter_finite_rows(table, [*linear.REGRESSORS, BENEFIT_RATE])
    design_matrix = np.column_stack([np.ones(len(pdf)), pdf[linear.REGRESSORS]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, pdf[BENEFIT_RATE])
    r2 = float(1 - rss / (pdf[BENEFIT_RATE].var(ddof=0) * len(pdf)))
    terms = zip(["intercepto", *linear.REGRESSORS], coefficients.tolist(), strict=True)
    assert_rows_equal(
        linear.fit_rate_regression(table), [(*term, len(pdf), r2) for term in terms]
    )


@pytest.mark.parametrize(
    "gini", ["0.1D", "3 * proficiencia_media - saldo_emprego", "double(null)"]
)
def test_rank_deficient_fit_returns_null_coefficients(panel, gini):
    fit_df = linear.fit_rate_regression(panel.withColumn("indice_gini", F.expr(gini)))
    assert_rows_equal(fit_df.select("coeficiente", "r2"), [(None, None)] * 7)


def test_constant_target_returns_intercept_and_null_r2(panel):
    fit_df = linear.fit_rate_regression(panel.withColumn(BENEFIT_RATE, F.lit(0.1)))
    assert_rows_equal(
        fit_df.select("coeficiente", "r2"), [(0.1, None)] + [(0, None)] * 6
    )


def test_development_index_matches_first_principal_component(table):
    december_df = table.where("mes = 12")
    pdf = filter_finite_rows(december_df, linear.DEVELOPMENT_MEASURES)
    values = pdf[linear.DEVELOPMENT_MEASURES]
    standardised = (values - values.mean()) / values.std()
    _, singular_values, (loadings, *_) = np.linalg.svd(
        standardised, full_matrices=False
    )
    scores = standardised @ loadings * np.sign(loadings[0])
    explained_variance = float(singular_values[0] ** 2 / (singular_values**2).sum())
    expected = [
        (*row, explained_variance)
        for row in zip(pdf.id_municipio, pdf.ano, scores, strict=True)
    ]
    assert_rows_equal(linear.compute_development_index(december_df), expected)


def test_development_index_is_null_for_zero_variance(panel):
    constant_df = panel.withColumns(
        dict.fromkeys(linear.DEVELOPMENT_MEASURES, F.lit(0.1))
    )
    index_df = linear.compute_development_index(constant_df).select(
        "indice", "variancia_explicada"
    )
    assert_rows_equal(index_df.distinct(), [(None, None)])
    assert linear.compute_development_index(panel.limit(0)).isEmpty()


def test_fixed_effects_match_dummy_variable_regression(table):
    pdf = filter_finite_rows(table, ["saldo_emprego", "populacao"]).query(
        "populacao > 0"
    )
    counts = len(pdf), pdf.id_municipio.nunique(), pdf.data_referencia.nunique()
    assert_rows_equal(
        fixed_effects.estimate_employment_effect(table),
        [(fit_slope_with_dummies(pdf), *counts)],
    )


def test_fixed_effects_handle_staggered_panel(panel):
    start_month = F.pmod(F.hash("id_municipio"), 10) + 1
    staggered_df = panel.where(
        (F.col("ano") == 2022) & F.col("mes").between(start_month, start_month + 2)
    )
    pdf = filter_finite_rows(staggered_df, ["saldo_emprego", "populacao"]).query(
        "populacao > 0"
    )
    fit_df = fixed_effects.estimate_employment_effect(staggered_df)
    assert_rows_equal(fit_df.select("coeficiente"), [(fit_slope_with_dummies(pdf),)])


def test_slope_is_null_when_regressor_is_collinear_with_fixed_effects(panel):
    net_jobs = F.hash("id_municipio") % 7 + F.col("mes") * F.col("ano") % 11
    collinear_df = panel.withColumns(
        {
            "saldo_emprego": net_jobs,
            "populacao": F.lit(3000.0),
            BENEFIT_RATE: F.lit(1.0),
        }
    )
    assert (
        fixed_effects.estimate_employment_effect(collinear_df).first().coeficiente
        is None
    )
    assert_rows_equal(
        fixed_effects.estimate_employment_effect(panel.limit(0)), [(None, 0, 0, 0)]
    )
