"""Queries on hires, dismissals and wages."""

from pyspark.sql import DataFrame, SparkSession

from munipanel.plans import employment
from munipanel.queries.inputs import valid_movements
from munipanel.sources.catalog import Catalog
from munipanel.sources.schemas import EMPLOYMENT_SOURCES, CAGED_ON_TIME


def employment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net jobs and the mean wage per municipality and month."""
    return employment.monthly(valid_movements(spark, data_dir))


def employment_adjusted_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and cumulative net jobs, adjusted for late declarations and cancellations."""
    return employment.compute_adjusted_series(
        Catalog(spark, data_dir).read_all(*EMPLOYMENT_SOURCES)
    )


def unmatched_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements with more cancellations than declarations."""
    sources = Catalog(spark, data_dir).read_all(*EMPLOYMENT_SOURCES)
    return employment.unmatched_cancellations(sources)


def employment_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hires, dismissals and their wages by state, sector and year."""
    return employment.aggregate_by_sector(valid_movements(spark, data_dir))


def employment_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid movements with missing wages, ages and hours imputed using exact medians."""
    return employment.impute_medians(Catalog(spark, data_dir).read(CAGED_ON_TIME))


def wage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wage outliers that distort the mean wage."""
    return employment.wage_outliers(valid_movements(spark, data_dir))


def approx_wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper wage quantiles per municipality and year."""
    return employment.estimate_wage_quantiles(valid_movements(spark, data_dir))
