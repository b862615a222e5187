"""Queries that audit the raw sources."""

from pyspark.sql import DataFrame, SparkSession

from munipanel.jobs.payments import quarantine_rejects
from munipanel.operators import audit
from munipanel.plans import source_quality
from munipanel.queries.inputs import feature_sources, payment_sources
from munipanel.sources.catalog import Catalog
from munipanel.sources.schemas import (
    CAGED_CANCELLED,
    CAGED_LATE,
    NEW_BOLSA_FAMILIA,
    OLD_BOLSA_FAMILIA,
)
from munipanel.sources.scratch import create_scratch_folder


def source_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's row and column counts and whether it is empty."""
    return source_quality.build_inventory(Catalog(spark, data_dir))


def null_audit(
    spark: SparkSession, data_dir: str, source: str = NEW_BOLSA_FAMILIA
) -> DataFrame:
    """List a source's columns that contain nulls, by descending null count."""
    return audit.NULLS.report(Catalog(spark, data_dir).read(source))


def blank_audit(
    spark: SparkSession, data_dir: str, source: str = OLD_BOLSA_FAMILIA
) -> DataFrame:
    """List a source's string columns that contain blanks, by descending blank count."""
    return audit.BLANKS.report(Catalog(spark, data_dir).read(source))


def missing_audit(
    spark: SparkSession, data_dir: str, source: str = NEW_BOLSA_FAMILIA
) -> DataFrame:
    """Report the rate of null or blank values in each column of a source."""
    return audit.MISSING.report(Catalog(spark, data_dir).read(source))


def sources_worst_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of all nine feature sources by missing rate."""
    return audit.rank_columns_by_missing_rate(feature_sources(spark, data_dir))


def missing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per programme, booking month and payment column."""
    return source_quality.count_missing_by_booking_month(
        payment_sources(spark, data_dir)
    )


def unreadable_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, malformed and parseable values in numeric columns stored as strings."""
    sources = Catalog(spark, data_dir).read_all(*source_quality.NUMERIC_TEXT_COLUMNS)
    return source_quality.audit_numeric_text(sources)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the large sources' columns: populated count, approximate cardinality and max length."""
    return audit.profile_columns(
        Catalog(spark, data_dir).read_all(*source_quality.LARGE_SOURCES)
    )


def payment_rejects_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected payments and return counts and amounts by programme and rejection reason."""
    sources = payment_sources(spark, data_dir)
    return quarantine_rejects(spark, sources, create_scratch_folder(spark, "rejects"))


def payment_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of payment booking delays, for sizing the lookback window."""
    return source_quality.payment_lateness(payment_sources(spark, data_dir))


def declaration_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report declaration and cancellation delays, to show when net jobs become final."""
    return source_quality.declaration_lateness(
        Catalog(spark, data_dir).read_all(CAGED_LATE, CAGED_CANCELLED)
    )


def annual_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the annual sources, which the build would collapse to one value."""
    sources = Catalog(spark, data_dir).read_all(
        "populacao", "pib", "gini", "uf_taxa_alfabetizacao"
    )
    return source_quality.annual_key_conflicts(sources)


def municipality_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each municipality code for a population record and for conflicting state values."""
    sources = Catalog(spark, data_dir).read_all(
        *source_quality.LARGE_SOURCES, "populacao"
    )
    return source_quality.audit_municipality_codes(sources)
