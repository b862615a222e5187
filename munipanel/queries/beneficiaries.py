"""Queries that track individual beneficiaries and their identifiers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from munipanel.plans import beneficiaries, identity
from munipanel.queries.inputs import unified_payments, valid_payments
from munipanel.sources.catalog import Catalog
from munipanel.sources.schemas import NEW_BOLSA_FAMILIA, OLD_BOLSA_FAMILIA


def programme_transition(
    spark: SparkSession,
    data_dir: str,
    old_month: date = beneficiaries.LAST_OLD_MONTH,
    new_month: date = beneficiaries.FIRST_NEW_MONTH,
) -> DataFrame:
    """Report beneficiaries retained, dropped or added between the old and new Bolsa Familia."""
    sources = Catalog(spark, data_dir).read_all(OLD_BOLSA_FAMILIA, NEW_BOLSA_FAMILIA)
    return beneficiaries.compute_programme_transition(sources, old_month, new_month)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beneficiaries paid more than once by the same programme for the same month."""
    return beneficiaries.find_duplicate_payments(valid_payments(spark, data_dir))


def beneficiary_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beneficiary's spells of consecutive paid months, with duration and amount."""
    return beneficiaries.compute_benefit_spells(valid_payments(spark, data_dir))


def beneficiary_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, new, returning and exiting beneficiaries per municipality and month."""
    return beneficiaries.count_entries_and_exits(valid_payments(spark, data_dir))


def beneficiary_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's retention rate in subsequent months."""
    return beneficiaries.compute_cohort_retention(valid_payments(spark, data_dir))


def beneficiary_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly beneficiary migration flows between municipalities."""
    return beneficiaries.compute_migration_flows(valid_payments(spark, data_dir))


def frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CPFs and NISs that account for at least 0.1% of the values of their type."""
    return identity.frequent_identifiers(unified_payments(spark, data_dir))


def beneficiary_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each CPF and NIS to a person ID."""
    return identity.resolve(unified_payments(spark, data_dir))


def benefits_yearly_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct beneficiaries per municipality and year, before and after entity resolution."""
    return identity.count_yearly_beneficiaries(unified_payments(spark, data_dir))
