"""Queries on payments and benefit aggregates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from munipanel.functions.keys import MONTH_KEY, reference_date
from munipanel.functions.periods import lookback_range
from munipanel.jobs.payments import write_beneficiary_sketches
from munipanel.jobs.refresh import DEFAULT_LOOKBACK_MONTHS
from munipanel.plans import benefits, economy, payments
from munipanel.queries.inputs import AS_OF, unified_payments, valid_payments
from munipanel.sources.catalog import Catalog
from munipanel.sources.csv import export_csv, read_csv
from munipanel.sources.schemas import NEW_BOLSA_FAMILIA, PROGRAMMES
from munipanel.sources.scratch import create_scratch_folder


def payments_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments from the three programmes in a common schema."""
    return unified_payments(spark, data_dir).select(*payments.UNIFIED_COLUMNS)


def payments_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that have a municipality, a period and a beneficiary."""
    return valid_payments(spark, data_dir).select(*payments.VALID_COLUMNS)


def payments_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw rows of the new Bolsa Familia to CSV and read them back."""
    raw_df = Catalog(spark, data_dir).read(NEW_BOLSA_FAMILIA)
    folder = export_csv(raw_df, create_scratch_folder(spark, "payments-csv"))
    return read_csv(spark, folder, raw_df.schema) if folder else raw_df.limit(0)


def benefits_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct beneficiary count and total paid per municipality and month."""
    return benefits.aggregate_monthly(valid_payments(spark, data_dir))


def benefits_lookback_window(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
) -> DataFrame:
    """Return monthly benefits and the rate per 1,000 inhabitants within the lookback window."""
    sources = Catalog(spark, data_dir).read_all(*PROGRAMMES, "populacao")
    period_filter = lookback_range(as_of, lookback_months).contains
    pruned_sources = payments.prune_inactive_programmes(sources, period_filter)
    monthly_df = benefits.aggregate_monthly(
        payments.get_valid_payments(pruned_sources, period_filter)
    )
    dated_df = monthly_df.select(
        *MONTH_KEY, reference_date(), "quantidade_beneficiarios", "valor_pago"
    )
    return benefits.with_benefit_rate(dated_df, economy.deduplicate_population(sources))


def benefits_by_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beneficiaries and spending by programme, and programme overlap, per municipality-month."""
    return benefits.aggregate_by_programme(valid_payments(spark, data_dir))


def benefits_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly beneficiaries and spending to municipality, state and national level."""
    return benefits.build_yearly_rollup(valid_payments(spark, data_dir))


def benefits_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly beneficiaries with a one-month lag, YoY growth and rolling 12-month spending."""
    return benefits.compute_trends(
        benefits.aggregate_monthly(valid_payments(spark, data_dir))
    )


def benefits_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality-month's benefit totals as of every booking month."""
    return benefits.build_revision_history(valid_payments(spark, data_dir))


def approx_benefits_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly benefits with approximate distinct beneficiary counts."""
    return benefits.aggregate_monthly_approx(valid_payments(spark, data_dir))


def approx_beneficiary_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 12-month distinct beneficiaries per state from stored monthly sketches."""
    path = create_scratch_folder(spark, "reach")
    return benefits.estimate_rolling_reach(
        write_beneficiary_sketches(valid_payments(spark, data_dir), path)
    )
