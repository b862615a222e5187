"""Queries on the geographic and temporal coverage of the sources."""

from pyspark.sql import DataFrame, SparkSession

from munipanel.plans import coverage
from munipanel.queries.inputs import feature_sources
from munipanel.sources.catalog import Catalog
from munipanel.sources.schemas import CAGED_ON_TIME, PROGRAMMES


def common_key_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipality-month keys common to benefits, employment and population."""
    return coverage.build_key_spine(
        Catalog(spark, data_dir).read_all(*PROGRAMMES, CAGED_ON_TIME, "populacao")
    )


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last month of each of the five subject areas."""
    return coverage.get_date_ranges(feature_sources(spark, data_dir))


def common_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range covered by all five subject areas."""
    return coverage.get_common_date_range(
        coverage.get_date_ranges(feature_sources(spark, data_dir))
    )


def benefits_in_common_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly benefits within the date range covered by all five subject areas."""
    return coverage.get_benefits_in_common_period(feature_sources(spark, data_dir))


def feature_key_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which missing source, if any, excludes each municipality-year from the feature table."""
    return coverage.compute_key_coverage(feature_sources(spark, data_dir))


def monthly_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each municipality's monthly benefits and employment time series."""
    return coverage.find_series_gaps(
        Catalog(spark, data_dir).read_all(*PROGRAMMES, CAGED_ON_TIME)
    )
