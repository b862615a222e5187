"""Key and date coverage of each subject area, and the resulting feature table exclusions.

Coverage depends only on keys, so no measures or distinct beneficiary counts are needed to find it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import (
    MONTH_KEY,
    YEAR_KEY,
    has_year_key,
    reference_date,
    key_month_number,
)
from munipanel.functions.month_sets import collect_months, explode_months
from munipanel.functions.periods import (
    DECEMBER,
    MonthRange,
    is_valid_year,
    month_number,
    month_number_to_date,
)
from munipanel.operators.frames import union_by_name
from munipanel.operators.series import find_gaps
from munipanel.plans import benefits, economy, education, employment, payments
from munipanel.sources.catalog import Sources
from munipanel.sources.schemas import CAGED_ON_TIME


def build_key_spine(sources: Sources) -> DataFrame:
    """Return the December municipality-month keys shared by benefits, employment and population."""

    def is_december(_year: Column, month: Column) -> Column:
        return month == DECEMBER

    area_dfs = {
        "paid": payments.get_valid_payments(sources, is_december),
        "moved": employment.get_valid_movements(sources[CAGED_ON_TIME], is_december),
        "counted": economy.parse_population(sources).filter(has_year_key()),
    }
    common_keys = _build_presence_flags(area_dfs).filter(F.least(*area_dfs))
    return common_keys.select(*YEAR_KEY, F.lit(DECEMBER).cast("long").alias("mes"))


def compute_key_coverage(sources: Sources) -> DataFrame:
    """For each municipality-year in any area, flag the areas with the required feature inputs."""
    area_dfs = {
        "tem_beneficios": payments.get_valid_payments(sources),
        "tem_emprego": employment.get_valid_movements(sources[CAGED_ON_TIME]),
        "tem_populacao": economy.parse_population(sources).filter(has_year_key()),
        "tem_economia": economy.parse_gdp(sources).filter(has_year_key()),
        "tem_educacao": education.parse_scores(sources),
    }
    presence_flags = _build_presence_flags(area_dfs).filter(is_valid_year(F.col("ano")))
    return presence_flags.withColumn("incluido", F.least(*area_dfs))


def get_date_ranges(sources: Sources) -> DataFrame:
    """Return the first and last month of each of the five subject areas; null for an empty area."""
    benefits_range = _get_date_range(
        "beneficios", payments.get_valid_payments(sources), F.col("mes"), F.col("mes")
    )
    return union_by_name([benefits_range, *_get_non_benefit_date_ranges(sources)])


def get_common_date_range(date_ranges: DataFrame) -> DataFrame:
    """Reduce ``get_date_ranges`` to its latest start and earliest end; null if any area is empty."""
    all_areas_present = F.count("data_inicio") == F.count("*")
    return date_ranges.agg(
        F.when(all_areas_present, F.max("data_inicio")).alias("data_inicio"),
        F.when(all_areas_present, F.min("data_fim")).alias("data_fim"),
    )


def get_benefits_in_common_period(sources: Sources) -> DataFrame:
    """Return monthly benefits within the date range covered by all five subject areas.

    Benefits always fall within their own date range, so the other four areas determine the bounds.
    The bounds are pushed down as literals, so payments are scanned only once.
    """
    start_date, end_date = get_common_date_range(
        union_by_name(_get_non_benefit_date_ranges(sources))
    ).first()
    if start_date is None or start_date > end_date:
        payments_in_range = payments.get_valid_payments(sources).limit(0)
    else:
        payments_in_range = payments.get_valid_payments(
            sources, MonthRange(start_date, end_date).contains
        )
    return benefits.aggregate_monthly(payments_in_range).select(
        *MONTH_KEY, reference_date(), "quantidade_beneficiarios", "valor_pago"
    )


def find_series_gaps(sources: Sources) -> DataFrame:
    """Find ranges of missing months in each municipality's benefits and employment series."""
    area_dfs = {
        "beneficios": payments.get_valid_payments(sources),
        "caged": employment.get_valid_movements(sources[CAGED_ON_TIME]),
    }
    months_by_year = (
        union_by_name(
            df.select(F.lit(area).alias("fonte"), *MONTH_KEY)
            for area, df in area_dfs.items()
        )
        .groupBy("fonte", *YEAR_KEY)
        .agg(collect_months(F.col("mes")).alias("months"))
        .filter(is_valid_year(F.col("ano")))
    )
    observed_months = explode_months(months_by_year, F.col("months")).select(
        "*", key_month_number()
    )
    return find_gaps(observed_months, ["fonte", "id_municipio"], "month").select(
        "fonte",
        "id_municipio",
        month_number_to_date(F.col("first")).alias("data_inicio"),
        month_number_to_date(F.col("last")).alias("data_fim"),
        (F.col("last") - F.col("first") + 1).alias("qtd_meses"),
    )


def _build_presence_flags(area_dfs: dict[str, DataFrame]) -> DataFrame:
    """Flag the areas present in each municipality-year. Monthly areas require a December row."""

    def is_qualifying_row(df: DataFrame) -> Column:
        return F.col("mes") == DECEMBER if "mes" in df.columns else F.lit(True)

    flagged_keys = union_by_name(
        df.select(*YEAR_KEY, is_qualifying_row(df).alias(area))
        for area, df in area_dfs.items()
    )
    flags = [F.some(F.col(area).eqNullSafe(True)).alias(area) for area in area_dfs]
    return flagged_keys.groupBy(*YEAR_KEY).agg(*flags)


def _get_non_benefit_date_ranges(sources: Sources) -> list[DataFrame]:
    month = F.col("mes")
    january = F.lit(1)
    december = F.lit(DECEMBER)
    return [
        _get_date_range(
            "caged",
            employment.get_valid_movements(sources[CAGED_ON_TIME]),
            month,
            month,
        ),
        _get_date_range(
            "populacao", economy.parse_population(sources), december, december
        ),
        _get_date_range("pib", economy.parse_gdp(sources), january, december),
        _get_date_range("educacao", education.parse_scores(sources), january, december),
    ]


def _get_date_range(
    area: str, df: DataFrame, first_month: Column, last_month: Column
) -> DataFrame:
    year = F.col("ano")
    return df.filter(has_year_key()).agg(
        F.lit(area).alias("fonte"),
        month_number_to_date(F.min(month_number(year, first_month))).alias(
            "data_inicio"
        ),
        month_number_to_date(F.max(month_number(year, last_month))).alias("data_fim"),
    )
