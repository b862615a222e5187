"""Data quality reports on the raw sources, including rows the build would silently drop or merge."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions.numbers import as_double, as_integer
from munipanel.functions.periods import month_number, month_number_to_date
from munipanel.functions.text import as_text, is_blank
from munipanel.operators import audit
from munipanel.operators.frames import literal_frame, union_by_name
from munipanel.plans import economy, education, payments
from munipanel.sources.catalog import Catalog, Sources
from munipanel.sources.schemas import (
    CAGED_CANCELLED,
    CAGED_LATE,
    OLD_BOLSA_FAMILIA,
    CAGED_ON_TIME,
    PAYMENT_NUMERIC_TYPES,
    PROGRAMMES,
)

logger = logging.getLogger(__name__)

LARGE_SOURCES = (*PROGRAMMES, CAGED_ON_TIME, "proficiencia")

# Numeric columns stored as strings, with the types they are cast to.
NUMERIC_TEXT_COLUMNS = {
    OLD_BOLSA_FAMILIA: PAYMENT_NUMERIC_TYPES,
    "pib": {"ano": "long", "pib": "double"},
    "gini": {"id_uf": "long", "ano": "long", "gini_pib": "double"},
}


def build_inventory(catalog: Catalog, category: str | None = None) -> DataFrame:
    """Count the rows and columns of all sources, or those in ``category``, and warn on empty ones."""
    stats_df = union_by_name(
        df.agg(
            F.lit(catalog.entry(name).category).alias("categoria"),
            F.lit(name).alias("tabela"),
            F.count("*").alias("total_linhas"),
            F.lit(len(df.columns)).cast("long").alias("total_colunas"),
            F.lit(sum(map(audit.is_text, df.schema)))
            .cast("long")
            .alias("colunas_texto"),
            (F.count("*") == 0).alias("vazia"),
        )
        for name, df in catalog.read_all(*catalog.names(category)).items()
    )
    stats_rows = stats_df.collect()
    for row in stats_rows:
        if row.vazia:
            logger.warning("source %s is empty", row.tabela)
    return literal_frame(catalog.spark, stats_rows, stats_df.schema.toDDL())


def audit_numeric_text(sources: Sources) -> DataFrame:
    """Count null, blank, malformed and parseable values in each of ``NUMERIC_TEXT_COLUMNS``."""
    return union_by_name(
        audit.audit_numeric_columns(name, sources[name], types)
        for name, types in NUMERIC_TEXT_COLUMNS.items()
    )


def count_missing_by_booking_month(sources: Sources) -> DataFrame:
    """Count missing values per programme, booking month and column to detect bad monthly loads."""
    booking_month = payments.booking_month().alias("booked")
    counts = union_by_name(
        audit.MISSING.counts(
            sources[name], by=[F.lit(name).alias("programa"), booking_month]
        )
        for name in PROGRAMMES
    )
    return counts.select(
        "programa",
        month_number_to_date(F.col("booked")).alias("competencia"),
        "coluna",
        "qtd_ausentes",
        "total_linhas",
        audit.MISSING.share(),
    )


def reconcile_payments(sources: Sources) -> DataFrame:
    """Count and sum payments by programme and rejection reason, including valid payments."""
    return (
        payments.union_programmes(
            sources, payments.rejection_reason(), as_double("valor_parcela")
        )
        .groupBy("programa", "motivo")
        .agg(
            F.count("*").alias("qtd_linhas"),
            F.sum("valor_parcela").alias("valor_total"),
        )
    )


def payment_lateness(sources: Sources) -> DataFrame:
    """Compute the booking delay distribution in months, with the share each lookback would cover."""
    delays = payments.union_programmes(
        sources,
        _delay_in_months(since="_referencia", until="_competencia"),
        as_double("valor_parcela"),
    )
    total_amount = F.sum("valor_parcela").alias("valor_total")
    return _compute_delay_distribution(
        delays, "programa", "qtd_pagamentos", total_amount
    )


def declaration_lateness(sources: Sources) -> DataFrame:
    """Compute declaration and cancellation delays in months, to show when net jobs become final."""
    columns = [
        _delay_in_months(since="", until="_declaracao"),
        as_integer("saldo_movimentacao"),
    ]
    delays = union_by_name(
        sources[name].select(F.lit(name).alias("tabela"), *columns)
        for name in (CAGED_LATE, CAGED_CANCELLED)
    )
    net_jobs = F.sum("saldo_movimentacao").alias("saldo_total")
    return _compute_delay_distribution(delays, "tabela", "qtd_declaracoes", net_jobs)


def annual_key_conflicts(sources: Sources) -> DataFrame:
    """Find duplicate keys in the annual sources, with their counts and value ranges."""
    annual_sources = {
        "populacao": economy.parse_population(sources),
        "pib": economy.parse_gdp(sources),
        "gini": economy.parse_gini(sources),
        "uf_taxa_alfabetizacao": education.parse_literacy(sources),
    }
    return (
        union_by_name(
            df.toDF("codigo", "ano", "value").withColumn("tabela", F.lit(name))
            for name, df in annual_sources.items()
        )
        .dropna(subset=["codigo", "ano"])
        .groupBy("tabela", "codigo", "ano")
        .agg(
            F.count("*").alias("qtd_linhas"),
            F.count_distinct("value").alias("qtd_valores"),
            F.min("value").alias("minimo"),
            F.max("value").alias("maximo"),
        )
        .filter(F.col("qtd_linhas") > 1)
    )


def audit_municipality_codes(sources: Sources) -> DataFrame:
    """Report each large-source code's most frequent state and whether it has a population record."""
    state = F.when(~is_blank(as_text("sigla_uf")), as_text("sigla_uf")).alias(
        "sigla_uf"
    )
    state_counts = (
        union_by_name(
            sources[name].select(as_text("id_municipio"), state)
            for name in LARGE_SOURCES
        )
        .filter(F.col("id_municipio").isNotNull())
        .groupBy("id_municipio", "sigla_uf")
        .count()
    )
    non_null_count = F.when(F.col("sigla_uf").isNotNull(), F.col("count")).otherwise(0)
    code_stats = state_counts.groupBy("id_municipio").agg(
        F.sum("count").alias("qtd_linhas"),
        F.min(F.struct(-non_null_count, "sigla_uf"))["sigla_uf"].alias("sigla_uf"),
        (F.sum(non_null_count) - F.max(non_null_count)).alias("qtd_divergentes"),
    )
    known_codes = sources["populacao"].select(
        as_text("id_municipio"), F.lit(True).alias("known")
    )
    return code_stats.join(known_codes.distinct(), "id_municipio", "left").select(
        "id_municipio",
        "qtd_linhas",
        F.col("known").isNotNull().alias("conhecido"),
        "sigla_uf",
        "qtd_divergentes",
    )


def _delay_in_months(since: str, until: str) -> Column:
    """Return the months between two periods, each given by its year and month column suffix."""
    start_month, end_month = (
        month_number(as_integer(f"ano{suffix}"), as_integer(f"mes{suffix}"))
        for suffix in (since, until)
    )
    return (end_month - start_month).alias("atraso_meses")


def _compute_delay_distribution(
    delays: DataFrame, source_col: str, count_col: str, total_expr: Column
) -> DataFrame:
    delay_counts = (
        delays.filter(F.col("atraso_meses").isNotNull())
        .groupBy(source_col, "atraso_meses")
        .agg(F.count("*").alias(count_col), total_expr)
    )
    source_window = Window.partitionBy(source_col)
    cumulative_count = F.sum(count_col).over(source_window.orderBy("atraso_meses"))
    return delay_counts.withColumn(
        "fracao_acumulada", cumulative_count / F.sum(count_col).over(source_window)
    )
