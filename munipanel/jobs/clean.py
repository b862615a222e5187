"""Publish an imputed copy of the feature table for tools that can't handle nulls."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import has_month_key
from munipanel.jobs.refresh import rebuild
from munipanel.operators import audit
from munipanel.operators.impute import (
    approximate_median,
    approximate_medians,
    fill_nulls,
)
from munipanel.plans import features
from munipanel.sources.catalog import Sources
from munipanel.sources.scratch import materialize
from munipanel.sources.tables import StoredTable

logger = logging.getLogger(__name__)


def median_report(df: DataFrame) -> DataFrame:
    """Return each measure's non-null count and the approximate median used for imputation."""
    metrics = {
        "qtd_valores": lambda column, _: F.count(column),
        "mediana": lambda column, _: approximate_median(column),
    }
    return audit.compute_column_metrics(df.select(*features.MEASURES), metrics).drop(
        "total_linhas"
    )


def publish_clean(source_df: DataFrame, target: StoredTable) -> None:
    """Overwrite ``target`` with ``source_df``, imputing null measures with table-wide medians.

    Rows with an invalid key count towards the medians and are then dropped.
    """
    medians = approximate_medians(source_df, features.MEASURES)
    logger.info("filling the nulls of %s with %s", target.path, medians)
    target.replace(
        fill_nulls(source_df.select(*features.COLUMNS), medians).filter(has_month_key())
    )


def audit_folder(table: StoredTable) -> str:
    """Return the path of the sibling folder that stores a table's audits."""
    return f"{table.path}_audits"


def build_audit_clean(
    sources: Sources,
    table: StoredTable,
    clean_table: StoredTable,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Rebuild and audit the table, publish the clean table and compare their missing-value counts.

    The audits are written as the tables ``nulls``, ``blanks`` and ``missing`` in ``audit_folder``.
    """
    rebuild(sources, table, loaded_at=loaded_at)
    features_df = table.read()
    missing_before_df = materialize(audit.count_missing_by_column(features_df))
    for name, check in audit.MISSING_VALUE_CHECKS.items():
        StoredTable(table.spark, f"{audit_folder(table)}/{name}").replace(
            check.worst(missing_before_df)
        )
    logger.info("stored the audits of %s in %s", table.path, audit_folder(table))

    publish_clean(features_df, clean_table)
    missing_after_df = audit.count_missing_by_column(clean_table.read()).select(
        "coluna", F.col("qtd_ausentes").alias("qtd_ausentes_limpa")
    )
    return missing_before_df.join(missing_after_df, "coluna")
