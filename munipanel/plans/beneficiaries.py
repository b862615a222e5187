"""Longitudinal beneficiary analysis. ``payments`` is always the result of ``get_valid_payments``.

Payments are aggregated to one row per beneficiary and year before any window is applied, so a
placeholder ID shared by millions of payments does not skew the window partitions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions import month_sets
from munipanel.functions.keys import MONTH_KEY, YEAR_KEY, key_month_number
from munipanel.functions.periods import (
    ALL_MONTHS,
    is_valid_year,
    month_number,
    single_month_range,
    month_number_to_date,
)
from munipanel.operators.distinct import count_distinct_by_month
from munipanel.operators.series import with_run_id
from munipanel.plans.payments import get_valid_payments
from munipanel.sources.catalog import Sources
from munipanel.sources.schemas import NEW_BOLSA_FAMILIA, OLD_BOLSA_FAMILIA

LAST_OLD_MONTH = date(2021, 10, 1)
FIRST_NEW_MONTH = date(2021, 11, 1)


def compute_programme_transition(
    sources: Sources,
    old_month: date = LAST_OLD_MONTH,
    new_month: date = FIRST_NEW_MONTH,
) -> DataFrame:
    """Classify beneficiaries as retained, dropped or added from the old programme to the new."""
    old_payments = get_valid_payments(
        sources, single_month_range(old_month).contains, [OLD_BOLSA_FAMILIA]
    )
    new_payments = get_valid_payments(
        sources, single_month_range(new_month).contains, [NEW_BOLSA_FAMILIA]
    )
    is_old = F.col("programa") == OLD_BOLSA_FAMILIA
    status = (
        F.when(F.every(is_old), "saiu")
        .when(F.some(is_old), "mantido")
        .otherwise("entrou")
    )
    return (
        old_payments.unionByName(new_payments)
        .groupBy("beneficiario_id")
        .agg(
            status.alias("situacao"),
            F.sum(F.when(is_old, F.col("valor_pago"))).alias("valor_antigo"),
            F.sum(F.when(~is_old, F.col("valor_pago"))).alias("valor_novo"),
        )
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find beneficiaries paid more than once by the same programme for the same month."""
    group_cols = ["programa", "beneficiario_id"]
    aggregates = {
        "qtd_pagamentos": (F.sum, F.lit(1)),
        "valor_total": (F.sum, F.col("valor_pago")),
        "maior_parcela": (F.max, F.col("valor_pago")),
    }
    monthly_totals = count_distinct_by_month(
        payments, group_cols, "id_municipio", "qtd_municipios", aggregates
    )
    return monthly_totals.filter(F.col("qtd_pagamentos") > 1).select(
        *group_cols,
        "ano",
        "mes",
        "qtd_pagamentos",
        "qtd_municipios",
        "valor_total",
        "maior_parcela",
    )


def compute_benefit_spells(payments: DataFrame) -> DataFrame:
    """Return each beneficiary's consecutive-month runs on any benefit, with length and amount."""
    month, paid_months = F.col("mes"), F.col("paid")
    monthly_amounts = [
        F.sum(F.when(month == m, F.col("valor_pago"))) for m in ALL_MONTHS
    ]
    person_years = _aggregate_person_years(
        payments, [], F.array(*monthly_amounts).alias("amounts")
    )

    # Find the runs within each year first, then merge them across year boundaries.
    run_length = month_sets.run_length(paid_months, month)
    yearly_runs = month_sets.explode_months(
        person_years, month_sets.run_starts(paid_months)
    ).select(
        "beneficiario_id",
        key_month_number(),
        run_length.alias("length"),
        _array_sum(F.slice("amounts", month, run_length)).alias("amount"),
    )
    return (
        with_run_id(yearly_runs, ["beneficiario_id"], "month", "length")
        .groupBy("beneficiario_id", "run")
        .agg(
            month_number_to_date(F.min("month")).alias("data_inicio"),
            month_number_to_date(F.min("month") + F.sum("length") - 1).alias(
                "data_fim"
            ),
            F.sum("length").alias("qtd_meses"),
            F.sum("amount").alias("valor_pago"),
        )
        .drop("run")
    )


def count_entries_and_exits(payments: DataFrame) -> DataFrame:
    """Count total, retained, new, returning and exiting beneficiaries per municipality-month."""
    year = F.col("ano")
    month = F.col("mes")
    paid_months = F.col("paid")
    history_window = Window.partitionBy("id_municipio", "beneficiario_id").orderBy(
        "ano"
    )

    def get_paid_months(year_offset: int) -> Column:
        is_target_year = (
            F.lead(year, year_offset).over(history_window) == year + year_offset
        )
        return F.when(
            is_target_year, F.lead(paid_months, year_offset).over(history_window)
        ).otherwise(0)

    person_years = _aggregate_person_years(payments, ["id_municipio"]).select(
        *YEAR_KEY,
        paid_months,
        F.lag(year).over(history_window).isNull().alias("first_year"),
        month_sets.months_with_previous(paid_months, get_paid_months(-1)).alias(
            "after_a_payment"
        ),
        month_sets.months_with_next(paid_months, get_paid_months(1)).alias(
            "before_a_payment"
        ),
    )
    is_retained = month_sets.has_month(F.col("after_a_payment"), month)
    is_new = F.col("first_year") & (month == month_sets.first_month(paid_months))
    is_paid_next_month = month_sets.has_month(F.col("before_a_payment"), month)
    return (
        month_sets.explode_months(person_years, paid_months)
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("quantidade_beneficiarios"),
            F.count_if(is_retained).alias("qtd_mantidos"),
            F.count_if(is_new).alias("qtd_novos"),
            F.count_if(~is_retained & ~is_new).alias("qtd_retornos"),
            F.count_if(~is_paid_next_month).alias("qtd_saidas"),
        )
    )


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly retention rates for cohorts defined by the first month paid for."""
    first_paid_in_year = month_number(
        F.col("ano"), month_sets.first_month(F.col("paid"))
    )
    cohort_month = F.min(first_paid_in_year).over(Window.partitionBy("beneficiario_id"))
    person_years = _aggregate_person_years(payments, []).withColumn(
        "intake", cohort_month
    )
    active_counts = (
        month_sets.explode_months(person_years, F.col("paid"))
        .groupBy("intake", key_month_number())
        .agg(F.count("*").alias("qtd_ativos"))
    )
    # All members are active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("qtd_ativos").over(Window.partitionBy("intake"))
    return active_counts.select(
        month_number_to_date(F.col("intake")).alias("coorte"),
        (F.col("month") - F.col("intake")).alias("meses_decorridos"),
        "qtd_ativos",
        cohort_size.alias("tamanho_coorte"),
        (F.col("qtd_ativos") / cohort_size).alias("taxa_retencao"),
    )


def compute_migration_flows(payments: DataFrame) -> DataFrame:
    """Count yearly moves between municipalities, ignoring months paid in more than one of them."""
    months_by_municipality = payments.groupBy("beneficiario_id", *YEAR_KEY).agg(
        _collect_paid_months()
    )

    def infer_residence(month: int) -> Column:
        municipality = F.when(
            month_sets.has_month(F.col("paid"), F.lit(month)), F.col("id_municipio")
        )
        return F.when(F.count(municipality) == 1, F.max(municipality))

    residence_sequences = months_by_municipality.groupBy("beneficiario_id", "ano").agg(
        F.array_compact(F.array(*map(infer_residence, ALL_MONTHS))).alias("route")
    )
    changes = F.filter(
        "route", lambda municipality, i: ~municipality.eqNullSafe(F.get("route", i - 1))
    )
    residences = residence_sequences.select(
        "beneficiario_id", "ano", F.posexplode(changes).alias("step", "place")
    )
    history_window = Window.partitionBy("beneficiario_id").orderBy("ano", "step")
    return (
        residences.withColumn("municipio_origem", F.lag("place").over(history_window))
        .filter(F.col("municipio_origem") != F.col("place"))
        .groupBy("ano", "municipio_origem", F.col("place").alias("municipio_destino"))
        .agg(
            F.count("*").alias("qtd_mudancas"),
            F.count_distinct("beneficiario_id").alias("quantidade_beneficiarios"),
        )
    )


def _aggregate_person_years(
    payments: DataFrame, group_cols: list[str], *extra_aggregates: Column
) -> DataFrame:
    valid_df = payments.filter(is_valid_year(F.col("ano")))
    return valid_df.groupBy(*group_cols, "beneficiario_id", "ano").agg(
        _collect_paid_months(), *extra_aggregates
    )


def _collect_paid_months() -> Column:
    return month_sets.collect_months(F.col("mes")).alias("paid")


def _array_sum(amounts: Column) -> Column:
    """Sum an array, ignoring nulls. Return null if every element is null."""
    initial_value = F.lit(None).cast("double")
    return F.aggregate(
        amounts, initial_value, lambda acc, x: F.coalesce(acc + x, acc, x)
    )
