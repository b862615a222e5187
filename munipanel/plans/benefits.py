"""Benefit aggregates by region and period. ``payments`` always comes from ``get_valid_payments``.

Exact distinct counts shuffle by region and beneficiary, never by region alone, so a municipality
with a large share of all payments does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions.keys import MONTH_KEY, YEAR_KEY, key_month_number, state_code
from munipanel.functions.numbers import per_thousand
from munipanel.functions.periods import ALL_MONTHS, is_valid_year, month_number_to_date
from munipanel.operators.distinct import count_distinct_by_month
from munipanel.operators.sketches import distinct_sketch
from munipanel.sources.schemas import BPC, NEW_BOLSA_FAMILIA, OLD_BOLSA_FAMILIA

BENEFIT_RATE = "beneficiarios_por_1000_habitantes"

PROGRAMME_SUFFIXES = {
    OLD_BOLSA_FAMILIA: "antigo",
    NEW_BOLSA_FAMILIA: "novo",
    BPC: "bpc",
}


def aggregate_monthly(
    payments: DataFrame, months: Sequence[int] = ALL_MONTHS
) -> DataFrame:
    """Count distinct beneficiaries and sum the amount paid per municipality and month."""
    aggregates = {"valor_pago": (F.sum, F.col("valor_pago"))}
    return count_distinct_by_month(
        payments,
        ["id_municipio"],
        "beneficiario_id",
        "quantidade_beneficiarios",
        aggregates,
        months,
    )


def benefit_rate() -> Column:
    """Return an expression for beneficiaries per 1,000 inhabitants."""
    return per_thousand(F.col("quantidade_beneficiarios"), F.col("populacao")).alias(
        BENEFIT_RATE
    )


def with_benefit_rate(totals: DataFrame, population: DataFrame) -> DataFrame:
    """Add the year's ``populacao`` and the rate to ``aggregate_monthly`` totals; null if unknown."""
    return totals.join(population, YEAR_KEY, "left").select(
        *totals.columns, "populacao", benefit_rate()
    )


def aggregate_by_programme(payments: DataFrame) -> DataFrame:
    """Pivot municipality-month beneficiaries and spending by programme, with an overlap count."""
    suffixes = list(PROGRAMME_SUFFIXES.values())
    aggregates = []
    for programme, suffix in PROGRAMME_SUFFIXES.items():
        in_programme = F.col("programa") == programme
        aggregates.append(
            F.max(in_programme.cast("long")).alias(f"beneficiarios_{suffix}")
        )
        aggregates.append(
            F.sum(F.when(in_programme, F.col("valor_pago"))).alias(f"valor_{suffix}")
        )
    per_beneficiary = payments.groupBy(*MONTH_KEY, "beneficiario_id").agg(*aggregates)

    flag_cols = [f"beneficiarios_{suffix}" for suffix in suffixes]
    amount_cols = [f"valor_{suffix}" for suffix in suffixes]
    return per_beneficiary.groupBy(*MONTH_KEY).agg(
        *(F.sum(name).alias(name) for name in flag_cols + amount_cols),
        F.count_if(sum(map(F.col, flag_cols)) > 1).alias("beneficiarios_multiplos"),
        F.count("*").alias("quantidade_beneficiarios"),
    )


def build_yearly_rollup(payments: DataFrame) -> DataFrame:
    """Roll up yearly totals and distinct beneficiaries by municipality, state and country."""
    # Pre-aggregate per beneficiary, because the grouping sets triple the row count.
    per_beneficiary = payments.groupBy(*YEAR_KEY, "beneficiario_id").agg(
        F.count("*").alias("qtd_pagamentos"), F.sum("valor_pago").alias("valor_pago")
    )
    grouping_sets = [["ano", "id_uf", "id_municipio"], ["ano", "id_uf"], ["ano"]]
    totals = (
        per_beneficiary.select("*", state_code())
        .groupingSets(grouping_sets, "id_uf", "id_municipio", "ano")
        .agg(
            F.sum("qtd_pagamentos").alias("qtd_pagamentos"),
            F.count_distinct("beneficiario_id").alias("quantidade_beneficiarios"),
            F.sum("valor_pago").alias("valor_pago"),
        )
    )
    level = (
        F.when(F.col("id_municipio").isNotNull(), "municipio")
        .when(F.col("id_uf").isNotNull(), "uf")
        .otherwise("pais")
    )
    return totals.select(level.alias("nivel"), "*")


def compute_trends(totals: DataFrame) -> DataFrame:
    """Compute prior-month count, YoY growth and 12-month spending from ``aggregate_monthly``.

    Offsets are calendar months, so a gap in a series gives null instead of an older value.
    """
    series_window = Window.partitionBy("id_municipio").orderBy("month")
    trailing_year_window = series_window.rangeBetween(-11, 0)
    beneficiary_count = F.col("quantidade_beneficiarios")

    def get_lagged_count(months: int) -> Column:
        return F.max(beneficiary_count).over(
            series_window.rangeBetween(-months, -months)
        )

    prior_year_count = get_lagged_count(12)
    valid_df = totals.filter(is_valid_year(F.col("ano"))).select(
        "*", key_month_number()
    )
    return valid_df.select(
        *MONTH_KEY,
        beneficiary_count,
        get_lagged_count(1).alias("quantidade_mes_anterior"),
        F.try_divide(beneficiary_count - prior_year_count, prior_year_count).alias(
            "variacao_anual"
        ),
        F.count("*").over(trailing_year_window).alias("meses_presentes"),
        F.sum("valor_pago").over(trailing_year_window).alias("valor_pago_12_meses"),
    )


def build_revision_history(payments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of municipality-month totals, versioned by booking month.

    The cumulative distinct count is a running sum of the beneficiaries first booked in each month.
    A single pass computes both each beneficiary's first booking and each booking month's amount.
    """
    booked_payments = payments.filter(F.col("booked").isNotNull()).withColumn(
        "version", F.col("booked")
    )
    grouping_sets = [[*MONTH_KEY, "beneficiario_id"], [*MONTH_KEY, "booked"]]
    changes = booked_payments.groupingSets(
        grouping_sets, *MONTH_KEY, "beneficiario_id", "booked"
    ).agg(F.min("version").alias("version"), F.sum("valor_pago").alias("amount"))
    per_version = changes.groupBy(*MONTH_KEY, "version").agg(
        F.count("beneficiario_id").alias("new_people"),
        F.sum(F.when(F.col("beneficiario_id").isNull(), F.col("amount"))).alias(
            "amount"
        ),
    )
    version_window = Window.partitionBy(*MONTH_KEY).orderBy("version")
    return per_version.select(
        *MONTH_KEY,
        month_number_to_date(F.col("version")).alias("valido_de"),
        F.lead(month_number_to_date(F.col("version")))
        .over(version_window)
        .alias("valido_ate"),
        F.sum("new_people").over(version_window).alias("quantidade_beneficiarios"),
        F.sum("amount").over(version_window).alias("valor_pago"),
    )


def aggregate_monthly_approx(payments: DataFrame) -> DataFrame:
    """Like ``aggregate_monthly``, but estimate beneficiaries so only HLL sketches are shuffled."""
    estimated_count = F.hll_sketch_estimate(distinct_sketch(F.col("beneficiario_id")))
    return payments.groupBy(*MONTH_KEY).agg(
        F.least(estimated_count, F.count("*")).alias("beneficiarios_estimados"),
        F.count("*").alias("qtd_pagamentos"),
        F.sum("valor_pago").alias("valor_pago"),
    )


def build_reach_sketches(payments: DataFrame) -> DataFrame:
    """Build an HLL sketch, ``resumo``, of the beneficiaries in each state and month."""
    return (
        payments.filter(is_valid_year(F.col("ano")))
        .groupBy(state_code(), "ano", "mes")
        .agg(distinct_sketch(F.col("beneficiario_id")).alias("resumo"))
    )


def estimate_rolling_reach(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate each state's rolling distinct beneficiary count from ``build_reach_sketches``."""
    if months < 1:
        raise ValueError(f"a span holds at least one month, not {months}")
    rolling_window = (
        Window.partitionBy("id_uf").orderBy("month").rangeBetween(1 - months, 0)
    )
    return sketches.select("*", key_month_number()).select(
        "id_uf",
        "ano",
        "mes",
        F.count("*").over(rolling_window).alias("meses_presentes"),
        F.hll_sketch_estimate(F.hll_union_agg("resumo").over(rolling_window)).alias(
            "alcance_estimado"
        ),
    )
