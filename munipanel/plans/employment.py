"""Net jobs and wages from hires and dismissals.

``movements`` is always the result of ``get_valid_movements``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions.keys import MONTH_KEY, YEAR_KEY, has_month_key, state_code
from munipanel.functions.numbers import is_finite
from munipanel.functions.periods import PeriodFilter
from munipanel.functions.text import trim_to_null
from munipanel.operators.frames import union_by_name
from munipanel.operators.impute import exact_medians, fill_nulls
from munipanel.operators.joins import LookupTable
from munipanel.operators.ranking import compute_exact_quantiles
from munipanel.sources.catalog import Sources
from munipanel.sources.schemas import (
    CAGED_CANCELLED,
    EMPLOYMENT_SOURCES,
    CAGED_LATE,
    MOVEMENT_TYPES,
    CAGED_ON_TIME,
)

WAGE = "salario_mensal"
IMPUTED_COLUMNS = [WAGE, "idade", "horas_contratuais"]

# A wage is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
OUTLIER_FENCE = 3.0

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def cast_columns(source: DataFrame) -> DataFrame:
    """Cast the known columns present in an employment source to their expected types."""
    column_types = {
        name: dtype for name, dtype in MOVEMENT_TYPES.items() if name in source.columns
    }
    return source.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )


def get_valid_movements(
    source: DataFrame, period: PeriodFilter | None = None
) -> DataFrame:
    """Return typed movements that have a valid key, optionally filtered by ``period``."""
    valid_df = cast_columns(source).filter(has_month_key())
    return (
        valid_df
        if period is None
        else valid_df.filter(period(F.col("ano"), F.col("mes")))
    )


def monthly(movements: DataFrame) -> DataFrame:
    """Compute net jobs and the mean wage across hires and dismissals per municipality-month."""
    return movements.groupBy(*MONTH_KEY).agg(*monthly_aggregates())


def monthly_aggregates() -> list[Column]:
    """Return the aggregate expressions used by ``monthly``."""
    return [
        F.sum("saldo_movimentacao").alias("saldo_emprego"),
        F.avg(WAGE).alias("media_salario_mensal"),
    ]


def compute_adjusted_totals(sources: Sources) -> DataFrame:
    """Compute monthly net jobs, adding late declarations and subtracting cancellations.

    This is a single aggregation over the three sources, so it also supports streaming DataFrames.
    """
    all_movements = union_by_name(
        get_valid_movements(sources[name]).select(
            *MONTH_KEY, "saldo_movimentacao", F.lit(name).alias("book")
        )
        for name in EMPLOYMENT_SOURCES
    )

    def sum_net_jobs(source_name: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("book") == source_name, F.col("saldo_movimentacao")))
        )

    return all_movements.groupBy(*MONTH_KEY).agg(
        F.count_if(F.col("book") != CAGED_CANCELLED).alias("qtd_movimentos"),
        F.count_if(F.col("book") == CAGED_CANCELLED).alias("qtd_exclusoes"),
        sum_net_jobs(CAGED_ON_TIME).alias("saldo_no_prazo"),
        sum_net_jobs(CAGED_LATE).alias("saldo_fora_prazo"),
        sum_net_jobs(CAGED_CANCELLED).alias("saldo_excluido"),
        (
            sum_net_jobs(CAGED_ON_TIME)
            + sum_net_jobs(CAGED_LATE)
            - sum_net_jobs(CAGED_CANCELLED)
        ).alias("saldo_ajustado"),
    )


def compute_adjusted_series(sources: Sources) -> DataFrame:
    """Return the ``compute_adjusted_totals`` balances with a running total per municipality."""
    cumulative_window = Window.partitionBy("id_municipio").orderBy("ano", "mes")
    return (
        compute_adjusted_totals(sources)
        .drop("qtd_movimentos", "qtd_exclusoes")
        .withColumn("saldo_acumulado", F.sum("saldo_ajustado").over(cumulative_window))
    )


def unmatched_cancellations(sources: Sources) -> DataFrame:
    """Find movements cancelled more often than declared, which distort ``compute_adjusted_totals``.

    There is no worker ID, so cancellations are matched to movements by null-safe equality on every
    column. Only movements with at least one cancellation are counted.
    """
    join_key = F.struct(*MOVEMENT_TYPES).alias("movement")
    cancelled = LookupTable(
        cast_columns(sources[CAGED_CANCELLED])
        .groupBy(join_key)
        .agg(F.count("*").alias("qtd_exclusoes")),
        "movement",
    )
    declared = union_by_name(
        cast_columns(sources[name]).select(join_key)
        for name in (CAGED_ON_TIME, CAGED_LATE)
    )
    match_counts = cancelled.join(declared, "semi").groupBy("movement").count()
    return (
        cancelled.rows.join(match_counts, "movement", "left")
        .select(
            "movement.*", "qtd_exclusoes", F.zeroifnull("count").alias("qtd_movimentos")
        )
        .filter(F.col("qtd_exclusoes") > F.col("qtd_movimentos"))
    )


def aggregate_by_sector(movements: DataFrame) -> DataFrame:
    """Compute hire and dismissal counts and their mean wages per state, sector and year."""
    is_hire = F.col("saldo_movimentacao") == 1
    is_dismissal = F.col("saldo_movimentacao") == -1
    sector = trim_to_null(F.col("cnae_2_secao")).alias("cnae_2_secao")
    return movements.groupBy(state_code(), sector, "ano").agg(
        F.count_if(is_hire).alias("qtd_admissoes"),
        F.count_if(is_dismissal).alias("qtd_desligamentos"),
        F.sum("saldo_movimentacao").alias("saldo_emprego"),
        F.avg(F.when(is_hire, F.col(WAGE))).alias("salario_admissao"),
        F.avg(F.when(is_dismissal, F.col(WAGE))).alias("salario_desligamento"),
    )


def impute_medians(source: DataFrame) -> DataFrame:
    """Return valid movements, imputing null wages, ages and hours with exact source-wide medians."""
    typed_df = cast_columns(source).select(
        *MONTH_KEY, "saldo_movimentacao", *IMPUTED_COLUMNS
    )
    return fill_nulls(typed_df, exact_medians(typed_df, IMPUTED_COLUMNS)).filter(
        has_month_key()
    )


def wage_outliers(
    movements: DataFrame, iqr_multiplier: float = OUTLIER_FENCE
) -> DataFrame:
    """Find movements with outlier wages by the IQR rule, using exact year-sector quartiles."""
    # A struct join key is null-safe per field, so a null sector still matches its quartiles.
    wages = movements.filter(is_finite(F.col(WAGE))).select(
        *MONTH_KEY, "cnae_2_secao", WAGE
    )
    join_key = F.struct("ano", "cnae_2_secao").alias("peers")
    quartiles = compute_exact_quantiles(
        wages, ["ano", "cnae_2_secao"], WAGE, {"quartil_1": 0.25, "quartil_3": 0.75}
    ).select(join_key, "quartil_1", "quartil_3")

    wage = F.col(WAGE)
    q1 = F.col("quartil_1")
    q3 = F.col("quartil_3")
    margin = iqr_multiplier * (q3 - q1)
    joined = (
        LookupTable(quartiles, "peers")
        .join(wages.select("*", join_key), "inner")
        .drop("peers")
    )
    return joined.filter((wage < q1 - margin) | (wage > q3 + margin))


def estimate_wage_quantiles(movements: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 wage per municipality and year, using one sketch per group."""
    quantiles = F.percentile_approx(WAGE, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        movements.filter(is_finite(F.col(WAGE)))
        .groupBy(*YEAR_KEY)
        .agg(
            F.count("*").alias("qtd_salarios"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ),
        )
    )
