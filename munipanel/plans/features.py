"""The feature table: one row per municipality and month, with ten measures from nine sources."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import MONTH_KEY, YEAR_KEY, reference_date, state_code
from munipanel.functions.numbers import weighted_mean
from munipanel.functions.periods import DECEMBER, MonthRange
from munipanel.operators.impute import fill_with_group_medians
from munipanel.operators.ranking import top_n_per_group
from munipanel.operators.series import join_as_of_forward_fill, join_as_of_strict
from munipanel.plans import benefits, economy, education, employment, payments
from munipanel.plans.benefits import BENEFIT_RATE
from munipanel.sources.catalog import Sources
from munipanel.sources.schemas import CAGED_ON_TIME, to_ddl

# The feature table's ten measures and their types, in column order.
MEASURE_TYPES = {
    "quantidade_beneficiarios": "long",
    "valor_pago": "double",
    "saldo_emprego": "long",
    "media_salario_mensal": "double",
    "pib_per_capita": "double",
    "indice_gini": "double",
    "populacao": "double",
    "beneficiarios_por_1000_habitantes": "double",
    "proficiencia_media": "double",
    "taxa_alfabetizacao": "double",
}
KEY_TYPES = {
    "id_municipio": "string",
    "ano": "long",
    "mes": "long",
    "data_referencia": "date",
}
UPDATED_AT = "atualizado_em"

MEASURES = list(MEASURE_TYPES)
DATA_COLUMNS = [*KEY_TYPES, *MEASURES]
COLUMNS = [*DATA_COLUMNS, UPDATED_AT]
SCHEMA = to_ddl(KEY_TYPES | MEASURE_TYPES | {UPDATED_AT: "timestamp"})

# Population is a year-end value, so by default the table contains only December rows.
YEAR_END = (DECEMBER,)
DECEMBER_ONLY = MonthRange(months=YEAR_END)
ALL_MONTHS = MonthRange()

PREVIEW_ROWS = 5

# Totals that differ by no more than half a cent are treated as equal.
AMOUNT_TOLERANCE = 0.005


def build(sources: Sources, month_range: MonthRange = DECEMBER_ONLY) -> DataFrame:
    """Build feature rows for the months in ``month_range`` covered by all five subject areas.

    The range is pushed down to the source scans, so other months are never aggregated. Every source
    is aggregated to its join key first, which avoids join skew. No load timestamp is added.
    """
    return join_measures(
        build_monthly_measures(sources, month_range),
        build_annual_measures(sources, month_range),
    )


def build_monthly_measures(sources: Sources, month_range: MonthRange) -> DataFrame:
    """Inner-join the benefit and employment measures on municipality and month."""
    monthly_benefits = benefits.aggregate_monthly(
        payments.get_valid_payments(sources, month_range.contains), month_range.months
    )
    monthly_employment = employment.monthly(
        employment.get_valid_movements(sources[CAGED_ON_TIME], month_range.contains)
    )
    return monthly_benefits.join(monthly_employment, MONTH_KEY)


def build_annual_measures(sources: Sources, month_range: MonthRange) -> DataFrame:
    """Inner-join the population, economy and education measures on municipality and year."""
    joined = economy.aggregate_annual_with_population(sources).join(
        education.annual(sources), YEAR_KEY
    )
    return joined.filter(
        F.col("ano").between(month_range.first.year, month_range.last.year)
    )


def join_measures(monthly_df: DataFrame, annual_df: DataFrame) -> DataFrame:
    """Join monthly measures to the same year's annual measures, dropping unmatched months."""
    return _finish(monthly_df.join(annual_df, YEAR_KEY))


def build_forward_filled(
    sources: Sources, month_range: MonthRange = ALL_MONTHS
) -> DataFrame:
    """Like ``build``, but forward-fill missing annual measures from the latest earlier year."""
    annual_dfs = [
        economy.deduplicate_population(sources),
        economy.aggregate_annual(sources),
        education.annual(sources),
    ]
    return _finish(
        join_as_of_forward_fill(
            build_monthly_measures(sources, month_range),
            annual_dfs,
            "id_municipio",
            "ano",
        )
    )


def stamped(rows: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the load timestamp, which defaults to the current time."""
    return rows.withColumn(
        UPDATED_AT, F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    )


def get_latest_rows(features: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the ``n`` rows with the latest reference dates, to preview the table after a load."""
    return features.orderBy(F.desc("data_referencia"), "id_municipio").limit(n)


def stale_rows(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find keys in ``rebuilt`` that are missing from ``stored`` or have different benefit totals."""
    stored_totals = stored.select(
        *MONTH_KEY,
        F.lit(True).alias("stored"),
        F.col("quantidade_beneficiarios").alias("quantidade_armazenada"),
        F.col("valor_pago").alias("valor_armazenado"),
    )
    amount = F.col("valor_pago")
    stored_amount = F.col("valor_armazenado")
    same_count = F.col("quantidade_beneficiarios").eqNullSafe(
        F.col("quantidade_armazenada")
    )
    same_amount = amount.eqNullSafe(stored_amount) | (
        F.abs(amount - stored_amount) <= AMOUNT_TOLERANCE
    )
    status = (
        F.when(F.col("stored").isNull(), "ausente")
        .when(same_count & same_amount, None)
        .otherwise("desatualizada")
    )
    return (
        rebuilt.join(stored_totals, MONTH_KEY, "left")
        .select(
            *MONTH_KEY,
            status.alias("situacao"),
            "quantidade_armazenada",
            "valor_armazenado",
            "quantidade_beneficiarios",
            "valor_pago",
        )
        .filter(F.col("situacao").isNotNull())
    )


def aggregate_by_state(features: DataFrame) -> DataFrame:
    """Roll up to states, summing additive measures and weighting per-capita ones by population."""
    additive_cols = [
        "quantidade_beneficiarios",
        "valor_pago",
        "saldo_emprego",
        "populacao",
    ]
    per_capita_cols = ["pib_per_capita", BENEFIT_RATE, "proficiencia_media"]
    return features.groupBy(state_code(), "ano", "mes").agg(
        F.count("*").alias("qtd_municipios"),
        *(F.sum(name).alias(name) for name in additive_cols),
        *(
            weighted_mean(F.col(name), F.col("populacao")).alias(name)
            for name in per_capita_cols
        ),
    )


def top_by_benefit_rate(features: DataFrame, n: int = 10) -> DataFrame:
    """Return each state-year's top ``n`` municipalities by benefit rate from a December table."""
    candidates = features.filter(F.col(BENEFIT_RATE).isNotNull()).select(
        "*", state_code()
    )
    sort_order = [F.desc(BENEFIT_RATE), F.asc("id_municipio")]
    return top_n_per_group(
        candidates, ["id_uf", "ano"], sort_order, n, "posicao"
    ).select(
        "id_uf",
        "ano",
        "posicao",
        "id_municipio",
        "quantidade_beneficiarios",
        "populacao",
        BENEFIT_RATE,
    )


def impute_state_medians(features: DataFrame) -> DataFrame:
    """Impute null measures with the state-year median, falling back to the global median."""
    with_state = features.select(*DATA_COLUMNS, state_code())
    imputed = fill_with_group_medians(
        with_state, MEASURES, ["id_uf", "ano"], "qtd_imputados"
    )
    return imputed.drop("id_uf")


def with_indicators(valid_payments: DataFrame, features: DataFrame) -> DataFrame:
    """As-of join each valid payment to its municipality's latest indicators from an earlier month.

    All indicators come from one stored ``features`` row, dated ``data_indicadores``, and are null
    if none matches. No future data can leak in, so they are safe for beneficiary-level models.
    """
    indicator_cols = ["data_indicadores", *MEASURES[MEASURES.index("saldo_emprego") :]]
    indicators = features.withColumnRenamed(
        "data_referencia", indicator_cols[0]
    ).select(MONTH_KEY + indicator_cols)
    joined = join_as_of_strict(
        valid_payments, indicators, "id_municipio", ["ano", "mes"]
    )
    return joined.select(*payments.VALID_COLUMNS, *indicator_cols)


def _finish(rows: DataFrame) -> DataFrame:
    return rows.select("*", reference_date(), benefits.benefit_rate()).select(
        *DATA_COLUMNS
    )
