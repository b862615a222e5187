"""Test that the trained models beat their baselines on held-out data without data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from munipanel.functions.keys import MONTH_KEY
from munipanel.models import caseload, chained, clusters, exit_risk, forecast, wages
from munipanel.models.linear import DEVELOPMENT_MEASURES
from munipanel.plans.features import MEASURES, BENEFIT_RATE
from munipanel.queries import benefits, models
from munipanel.queries.inputs import payment_sources, valid_movements
from munipanel.sources.schemas import PAYMENT_TYPES, PROGRAMMES, to_ddl
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def until_june(spark, medium_dir):
    """Return the payment sources filtered to months up to and including June 2024."""
    year, month = (
        F.coalesce(f"{part}_referencia", f"{part}_competencia").try_cast("long")
        for part in ("ano", "mes")
    )
    sources = payment_sources(spark, medium_dir)
    return {
        name: df.where(year * 100 + month <= 202406) for name, df in sources.items()
    }


def assert_measures_imputed(pdf):
    """Assert that all measures are finite, except for a null rate where the population is zero."""
    assert pdf[BENEFIT_RATE].isna().equals(pdf.populacao == 0)
    assert np.isfinite(pdf[MEASURES].fillna({BENEFIT_RATE: 0})).all(axis=None)


def test_caseload_beats_median_baseline_without_leakage(panel, tmp_path):
    predictions_df = caseload.train_and_score(panel, f"{tmp_path}/model")
    scored_pdf = predictions_df.toPandas()
    panel_pdf = panel.toPandas()
    actual = scored_pdf.quantidade_beneficiarios
    median = panel_pdf.query("ano < 2024")[MEASURES[0]].median()
    assert len(scored_pdf) == (panel_pdf.ano >= 2024).sum()
    assert (scored_pdf.quantidade_prevista - actual).abs().mean() <= 0.6 * (
        median - actual
    ).abs().mean()

    factor = F.when(F.col("ano") >= 2024, 50).otherwise(1)
    perturbed_df = panel.withColumns(
        {name: F.col(name) * factor for name in MEASURES[:2]}
    )
    rescored_df = caseload.train_and_score(perturbed_df, f"{tmp_path}/again")
    assert_rows_equal(rescored_df.drop(MEASURES[0]), predictions_df.drop(MEASURES[0]))


def test_forecast_beats_naive_baseline_without_leakage(spark, medium_dir, until_june):
    result_df = models.benefits_paid_forecast(spark, medium_dir)
    pdf = result_df.toPandas()
    monthly_pdf = (
        benefits.benefits_monthly(spark, medium_dir)
        .toPandas()
        .sort_values(["ano", "mes"])
    )
    history_pdf = monthly_pdf.dropna().query("202307 <= ano * 100 + mes <= 202406")
    last_paid = history_pdf.groupby("id_municipio").valor_pago.last()
    assert_rows_equal(
        pdf[MONTH_KEY].values,
        [(c, 2024, m) for c in last_paid.index for m in range(7, 13)],
    )

    actual = pdf[MONTH_KEY].merge(monthly_pdf, how="left").valor_pago
    np.testing.assert_allclose(pdf.valor_pago, actual)
    naive_error = (pdf.id_municipio.map(last_paid) - actual).abs().sum()
    assert (pdf.valor_previsto - actual).abs().sum() <= naive_error
    no_holdout_df = forecast.forecast_spending(until_june)
    assert_rows_equal(no_holdout_df.drop("valor_pago"), result_df.drop("valor_pago"))


def test_wage_estimates_beat_median_baseline_without_leakage(spark, medium_dir):
    movements_df = valid_movements(spark, medium_dir)
    pdf = wages.impute_wages(movements_df).toPandas()
    assert len(pdf) == movements_df.count()
    assert pdf.salario_preenchido.equals(
        pdf.salario_mensal.fillna(pdf.salario_estimado)
    )
    median = pdf.query("ano < 2024 and salario_mensal > 0").salario_mensal.median()
    holdout_pdf = pdf.query("ano >= 2024 and salario_mensal > 0")
    error = (holdout_pdf.salario_estimado - holdout_pdf.salario_mensal).abs().median()
    assert error <= 0.65 * (median - holdout_pdf.salario_mensal).abs().median()

    masked_df = movements_df.withColumn(
        "salario_mensal", F.expr("if(ano < 2024, salario_mensal, 1D)")
    )
    rescored_pdf = wages.impute_wages(masked_df).toPandas()
    np.testing.assert_allclose(
        np.sort(rescored_pdf.salario_estimado), np.sort(pdf.salario_estimado)
    )


def test_exit_risk_meets_auc_and_calibration_thresholds(spark, medium_dir, until_june):
    result_df = models.beneficiary_exit_risk(spark, medium_dir)
    pdf = result_df.toPandas()
    payments_df = benefits.payments_valid(spark, medium_dir).where(
        "programa = 'novo_bolsa_familia'"
    )
    june_ids, december_ids = (
        set(
            payments_df.where(f"ano = 2024 and mes = {month}")
            .toPandas()
            .beneficiario_id
        )
        for month in (6, 12)
    )
    assert_rows_equal(
        result_df.select("beneficiario_id", "saiu"),
        [(p, p not in december_ids) for p in june_ids],
    )

    exited_scores, retained_scores = (
        pdf.probabilidade_saida[mask].values for mask in (pdf.saiu, ~pdf.saiu)
    )
    assert (np.sign(exited_scores[:, None] - retained_scores).mean() + 1) / 2 >= 0.63
    assert abs(pdf.probabilidade_saida.mean() - pdf.saiu.mean()) <= 0.06
    assert_rows_equal(exit_risk.score_exit_risk(until_june), result_df.drop("saiu"))


def test_clusters_are_compact_and_non_empty(panel):
    december_df = panel.where("mes = 12")
    latest_pdf = (
        december_df.toPandas().dropna(subset=DEVELOPMENT_MEASURES).sort_values("ano")
    )
    latest_pdf = latest_pdf.groupby("id_municipio").tail(1)
    clustered_pdf = clusters.municipality_types(december_df).toPandas()
    pdf = latest_pdf.merge(clustered_pdf)
    assert len(pdf) == len(latest_pdf) == len(clustered_pdf) and set(pdf.grupo) == set(
        range(5)
    )

    points = pdf[DEVELOPMENT_MEASURES].pipe(
        lambda values: (values - values.mean()) / values.std()
    )
    centroids = points.groupby(pdf.grupo).mean().values
    distances = ((points.values[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.grupo).all()
    assert distances.min(axis=1).sum() <= 0.5 * (points.values**2).sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(panel):
    indicator = (F.col("id_municipio") < "7").cast("double")
    two_points_df = panel.withColumns(dict.fromkeys(DEVELOPMENT_MEASURES, indicator))
    clustered_df = clusters.municipality_types(two_points_df)
    assert clustered_df.select(indicator, "grupo").distinct().count() == 2
    assert clustered_df.select("grupo").distinct().count() == 2


def test_chained_imputation_beats_median_baseline_and_preserves_correlations(panel):
    masked_columns = ["valor_pago", "populacao", "quantidade_beneficiarios"]
    mask_exprs = {
        name: F.when(F.hash(F.lit(name), *MONTH_KEY) % 5 != 0, F.col(name))
        for name in masked_columns
    }
    masked_df = panel.withColumns(mask_exprs)
    original_pdf, masked_pdf, imputed_pdf = (
        df.toPandas().set_index(MONTH_KEY).sort_index()
        for df in (panel, masked_df, chained.chained_impute(masked_df))
    )
    is_missing = masked_pdf[MEASURES].isna()
    zero_population = imputed_pdf.populacao == 0
    assert_measures_imputed(imputed_pdf)
    assert ((imputed_pdf[MEASURES] == masked_pdf[MEASURES]) | is_missing).all(axis=None)
    assert (
        zero_population.any()
        and (
            imputed_pdf.qtd_imputados == is_missing.sum(axis=1) - zero_population
        ).all()
    )
    expected_rate = imputed_pdf.quantidade_beneficiarios * 1000 / imputed_pdf.populacao
    np.testing.assert_allclose(
        imputed_pdf[BENEFIT_RATE][~zero_population],
        expected_rate[~zero_population],
        rtol=1e-12,
    )
    for name in masked_columns:
        error = (imputed_pdf[name] - original_pdf[name])[is_missing[name]].abs().mean()
        assert (
            error
            <= 0.5
            * (masked_pdf[name].median() - original_pdf[name])[is_missing[name]]
            .abs()
            .mean()
        )
    np.testing.assert_allclose(
        imputed_pdf[masked_columns].corr(),
        original_pdf[masked_columns].corr(),
        atol=0.05,
    )


def test_chained_imputation_handles_all_null_and_constant_measures(panel):
    constant = F.when(F.col("mes") > 1, 0.1)
    df = panel.withColumns(
        {"indice_gini": constant, "pib_per_capita": F.expr("double(null)")}
    )
    imputed_df = chained.chained_impute(df)
    assert imputed_df.drop("qtd_imputados").dtypes == df.dtypes
    assert_rows_equal(
        imputed_df.select("indice_gini", "pib_per_capita").distinct(), [(0.1, None)]
    )
    assert_measures_imputed(imputed_df.toPandas().assign(pib_per_capita=1.0))


def test_fit_raises_when_not_converged(panel, monkeypatch):
    for model, fit in [
        (chained, chained.chained_impute),
        (clusters, clusters.municipality_types),
    ]:
        monkeypatch.setattr(model, "MAX_ITERATIONS", 1)
        with pytest.raises(ArithmeticError, match="still changed"):
            fit(panel)


def test_forecast_learns_growth_from_earlier_years(frame):
    # Synthetic series that grows by 2% a month, with only one observation in its last twelve months.
    months = [*range(30), 53]
    rows = [
        ("a", 2020 + n // 12, n % 12 + 1, None, None, "x", None, 100 * 1.02**n)
        for n in months
    ]
    payments_df = frame([(*row, None, None) for row in rows], to_ddl(PAYMENT_TYPES))
    sources = {
        name: payments_df if name == "bpc" else payments_df.limit(0)
        for name in PROGRAMMES
    }
    predicted = (
        forecast.forecast_spending(sources).orderBy("mes").toPandas().valor_previsto
    )
    np.testing.assert_allclose(predicted, 100 * 1.02 ** np.arange(54, 60))


def test_exit_profile_covers_full_payment_history(frame):
    # Synthetic payments, including one from years earlier and two for the same month.
    months = [(2015, 1), (2023, 12), (2023, 12), (2024, 1), (2024, 6)]
    schema = "ano long, mes long, beneficiario_id string, cpf_favorecido string, valor_pago double"
    profiles_df = exit_risk.build_profiles(
        frame([(*month, "x", "x", 1.0) for month in months], schema)
    )
    assert_rows_equal(
        profiles_df.select("tenure", "paid_ever", "paid_3", "left"),
        [
            (1, 1.0, 1 / 3, True),
            (108, 2 / 108, 1 / 3, False),
            (109, 3 / 109, 2 / 3, True),
            (114, 4 / 114, 1 / 3, True),
        ],
    )


@pytest.mark.parametrize(
    ("query", "column", "low", "high"),
    [
        (models.beneficiary_count_model, "quantidade_prevista", 0, 1e3),
        (models.benefits_paid_forecast, "valor_previsto", -1e6, 1e6),
        (models.wage_model_impute, "salario_estimado", 1, 1e6),
        (models.beneficiary_exit_risk, "probabilidade_saida", 0, 1),
        (models.municipality_clusters, "grupo", 0, 4),
        (models.clean_table_chained_impute, "qtd_imputados", 0, 10),
    ],
)
def test_models_handle_edge_case_and_empty_sources(
    spark, awkward_dir, empty_dir, query, column, low, high
):
    result_df = query(spark, awkward_dir)
    empty_df = query(spark, empty_dir)
    values = result_df.toPandas()[column]
    assert len(values) and values.between(low, high).all()
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


def test_scoring_handles_empty_training_set(spark, panel, small_dir, tmp_path):
    counts_df = caseload.train_and_score(
        panel.where("ano >= 2024"), f"{tmp_path}/model"
    )
    assert_rows_equal(counts_df.select("quantidade_prevista").distinct(), [(0,)])
    estimates_df = wages.impute_wages(
        valid_movements(spark, small_dir).where("ano >= 2024")
    )
    assert_rows_equal(estimates_df.select("salario_estimado").distinct(), [(None,)])
