"""Inputs shared by multiple queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from munipanel.plans import employment, features, payments
from munipanel.sources.catalog import Catalog, Sources
from munipanel.sources.schemas import FEATURE_SOURCES, CAGED_ON_TIME, PROGRAMMES

# Queries default to a fixed timestamp for reproducible results. Jobs default to the current time.
LOADED_AT = datetime(2025, 1, 15, 12, tzinfo=UTC)
AS_OF = LOADED_AT.date()


def feature_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the nine sources of the feature table."""
    return Catalog(spark, data_dir).read_all(*FEATURE_SOURCES)


def payment_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the three benefit programme sources."""
    return Catalog(spark, data_dir).read_all(*PROGRAMMES)


def unified_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments, conformed to a common schema."""
    return payments.get_unified_payments(payment_sources(spark, data_dir))


def valid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that pass validation."""
    return payments.get_valid_payments(payment_sources(spark, data_dir))


def valid_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hires and dismissals that were declared on time and have a valid key."""
    return employment.get_valid_movements(Catalog(spark, data_dir).read(CAGED_ON_TIME))


def december_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature rows for December of each year."""
    return features.build(feature_sources(spark, data_dir), features.DECEMBER_ONLY)


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature rows for all months."""
    return features.build(feature_sources(spark, data_dir), features.ALL_MONTHS)
