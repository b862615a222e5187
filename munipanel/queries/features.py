"""Queries that build, clean and summarise the feature table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from munipanel.functions.periods import ALL_MONTHS
from munipanel.jobs import clean, refresh
from munipanel.jobs.export import read_export
from munipanel.plans import drift, features, validation
from munipanel.queries.inputs import (
    LOADED_AT,
    december_features,
    feature_sources,
    monthly_features,
    valid_payments,
)
from munipanel.sources.scratch import StagedResult, materialize, create_scratch_folder
from munipanel.sources.tables import StoredTable


def feature_table_full_rebuild(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Rebuild the feature table for December of each year, write it and read it back."""
    table = _create_scratch_table(spark)
    refresh.rebuild(feature_sources(spark, data_dir), table, loaded_at=loaded_at)
    return table.read()


def feature_table_all_months(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Rebuild the feature table for all months, write it and read it back."""
    table = _create_scratch_table(spark)
    refresh.rebuild(
        feature_sources(spark, data_dir), table, months=ALL_MONTHS, loaded_at=loaded_at
    )
    return table.read()


def feature_table_rebuild_and_extract(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Rebuild the feature table, export it to CSV and read the export back."""
    sources = feature_sources(spark, data_dir)
    report = refresh.refresh(
        sources, _create_scratch_table(spark), refresh.FULL, loaded_at=loaded_at
    )
    return read_export(spark, report.export_folder)


def feature_table_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly features, forward-filling annual indicators that are not yet published."""
    return features.build_forward_filled(feature_sources(spark, data_dir))


def latest_feature_rows(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Return the five latest rows of the feature table."""
    return features.get_latest_rows(
        features.stamped(december_features(spark, data_dir), loaded_at)
    )


def feature_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each key, consistency and range rule in the stored monthly table."""
    return validation.count_violations(feature_table_all_months(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year drift in each measure's distribution and null rate."""
    return drift.compute_yearly_drift(monthly_features(spark, data_dir))


def payments_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid payment with its municipality's indicators from the latest prior December."""
    with StagedResult(december_features(spark, data_dir)) as staged_features:
        return features.with_indicators(
            valid_payments(spark, data_dir), staged_features.rows
        )


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate global median of each of the ten measures."""
    return clean.median_report(december_features(spark, data_dir))


def clean_table_publish(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Publish the clean feature table, with null measures median-imputed, and read it back."""
    target = _create_scratch_table(spark)
    clean.publish_clean(feature_table_full_rebuild(spark, data_dir, loaded_at), target)
    return target.read()


def clean_table_state_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null measures in the monthly features with the median for their state and year."""
    return features.impute_state_medians(materialize(monthly_features(spark, data_dir)))


def build_audit_clean_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, audit and clean the features, reporting missing values per column before and after."""
    sources = feature_sources(spark, data_dir)
    return clean.build_audit_clean(
        sources, _create_scratch_table(spark), _create_scratch_table(spark)
    )


def state_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly features to state level."""
    return features.aggregate_by_state(monthly_features(spark, data_dir))


def benefit_rate_top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities by benefit rate for each state and year."""
    return features.top_by_benefit_rate(december_features(spark, data_dir))


def _create_scratch_table(spark: SparkSession) -> StoredTable:
    return refresh.feature_table(
        spark, f"{create_scratch_folder(spark, 'features')}/table"
    )
