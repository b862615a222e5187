"""Refresh jobs for the feature table: full rebuild, incremental upsert and backfill.

Each job commits in a single final step. A failed job leaves the table unchanged and is safe to
retry.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.functions.periods import MonthRange, lookback_range
from munipanel.jobs.export import export_features
from munipanel.jobs.running_totals import MONTHLY_LAYOUT
from munipanel.plans import features, payments
from munipanel.sources.catalog import Sources
from munipanel.sources.named import open_table
from munipanel.sources.scratch import StagedResult
from munipanel.sources.tables import MissingTableError, StoredTable

logger = logging.getLogger(__name__)

FULL, INCREMENTAL, AUTO = MODES = ("full", "incremental", "auto")
DEFAULT_LOOKBACK_MONTHS = 2


@dataclass(frozen=True)
class RefreshReport:
    """Summary of a refresh, including the resulting table contents."""

    mode: str
    rows: DataFrame
    row_count: int
    export_folder: str | None


def feature_table(spark: SparkSession, target: str) -> StoredTable:
    """Open a table by path or catalog name, partitioned by date and clustered by municipality."""
    return open_table(spark, target, MONTHLY_LAYOUT)


def rebuild(
    sources: Sources,
    table: StoredTable,
    *,
    months: tuple[int, ...] = features.YEAR_END,
    loaded_at: datetime | None = None,
) -> None:
    """Overwrite the table with features for the given ``months`` of every year."""
    table.replace(
        features.stamped(features.build(sources, MonthRange(months=months)), loaded_at)
    )


def upsert_recent(
    sources: Sources,
    table: StoredTable,
    *,
    lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
    as_of: date | None = None,
    months: tuple[int, ...] = features.YEAR_END,
    loaded_at: datetime | None = None,
) -> None:
    """Recompute and upsert the months in the lookback window from ``as_of`` (default: today).

    Older rows are not updated, even if late-arriving payments made them stale. No rows are deleted.
    """
    _validate_partial_refresh(table, months)
    month_range = lookback_range(
        as_of or datetime.now(UTC).date(), lookback_months, months
    )
    with StagedResult(_build_feature_rows(sources, month_range, loaded_at)) as updates:
        table.upsert(updates.rows)


def backfill(
    sources: Sources,
    table: StoredTable,
    start_date: date,
    end_date: date,
    *,
    months: tuple[int, ...] = features.YEAR_END,
    loaded_at: datetime | None = None,
) -> None:
    """Rebuild the partitions in an inclusive date range, dropping keys no longer in the sources."""
    month_range = MonthRange(start_date, end_date, months)
    _validate_partial_refresh(table, months)
    table.replace_partitions(
        _build_feature_rows(sources, month_range, loaded_at),
        lambda partition: start_date
        <= date.fromisoformat(partition["data_referencia"])
        <= end_date,
    )


def find_stale_rows(
    sources: Sources, stored_df: DataFrame, months: tuple[int, ...] = features.YEAR_END
) -> DataFrame:
    """Return the rows a ``rebuild`` would insert or update, to check if a backfill is needed."""
    return features.stale_rows(
        stored_df, features.build(sources, MonthRange(months=months))
    )


def refresh(
    sources: Sources,
    table: StoredTable,
    mode: str = AUTO,
    *,
    lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
    as_of: date | None = None,
    months: tuple[int, ...] = features.YEAR_END,
    loaded_at: datetime | None = None,
    export_csv: bool = True,
    csv_path: str | None = None,
    max_rows: int = 0,
) -> RefreshReport:
    """Refresh the table, log its row count and latest rows, and optionally export it to CSV.

    ``full`` rebuilds the table and ``incremental`` upserts the lookback window. ``auto`` upserts if
    the table exists and rebuilds otherwise. ``csv_path`` defaults to ``<table.path>_csv``.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
    if mode == AUTO:
        mode = INCREMENTAL if table.exists() else FULL

    if mode == FULL:
        rebuild(sources, table, months=months, loaded_at=loaded_at)
    else:
        upsert_recent(
            sources,
            table,
            lookback_months=lookback_months,
            as_of=as_of,
            months=months,
            loaded_at=loaded_at,
        )

    features_df = table.read()
    row_count = _log_table_summary(
        features_df, f"{table.path} after the {mode} refresh"
    )
    export_folder = None
    if export_csv and row_count:
        export_folder = export_features(
            features_df, csv_path or f"{table.path}_csv", max_rows
        )
    return RefreshReport(mode, features_df, row_count, export_folder)


def _build_feature_rows(
    sources: Sources, month_range: MonthRange, loaded_at: datetime | None
) -> DataFrame:
    pruned_sources = payments.prune_inactive_programmes(sources, month_range.contains)
    return features.stamped(features.build(pruned_sources, month_range), loaded_at)


def _validate_partial_refresh(table: StoredTable, months: tuple[int, ...]) -> None:
    """Check that the table exists and that no stored month would be skipped or dropped."""
    if not table.exists():
        raise MissingTableError(
            f"there is no table to refresh at {table.path}; build it in full"
        )
    if not table.read().filter(~F.month("data_referencia").isin(*months)).isEmpty():
        raise ValueError(
            f"{table.path} holds other months than {months}; refresh them all"
        )


def _log_table_summary(df: DataFrame, label: str) -> int:
    row_count = df.count()
    if row_count == 0:
        logger.warning(
            "%s is empty; check that the sources overlap in place and time", label
        )
        return 0
    logger.info("%s holds %d rows; the newest are:", label, row_count)
    for row in features.get_latest_rows(df).select(F.to_json(F.struct("*"))).collect():
        logger.info("  %s", row[0])
    return row_count
