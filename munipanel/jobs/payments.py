"""Jobs that maintain the tables derived only from payments."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.functions.keys import MONTH_KEY
from munipanel.jobs.running_totals import MONTHLY_LAYOUT, RunningTotals
from munipanel.plans import benefits, source_quality
from munipanel.plans.features import stamped
from munipanel.plans.payments import (
    get_rejected_payments,
    get_valid_payments,
    with_resolved_period,
)
from munipanel.sources.batches import BATCH_ID_COLUMN
from munipanel.sources.catalog import Sources
from munipanel.sources.named import open_table
from munipanel.sources.tables import TableLayout, StoredTable

logger = logging.getLogger(__name__)

REJECTS_LAYOUT = TableLayout(partition_by=["programa"])
SUMMARY_LAYOUT = TableLayout(
    key=["id_uf", "ano", "mes"], partition_by=["ano"], cluster_by=["id_uf"]
)

EVENT_COLUMNS = [*MONTH_KEY, "beneficiario_id", "valor_pago"]


def quarantine_rejects(spark: SparkSession, sources: Sources, target: str) -> DataFrame:
    """Quarantine payments that fail key validation, and reconcile payment counts and amounts."""
    open_table(spark, target, REJECTS_LAYOUT).replace(get_rejected_payments(sources))
    return source_quality.reconcile_payments(sources)


def write_partitioned_by_period(source_df: DataFrame, path: str) -> None:
    """Copy a payment source to a new Parquet folder, typed and partitioned by reference month.

    A catalog that points to the copy builds the same feature table, and lookbacks and backfills
    benefit from partition pruning. This matters most for sources that store periods as strings.
    """
    partition_cols = ["ano_referencia", "mes_referencia"]
    with_resolved_period(source_df).hint(
        "rebalance", *partition_cols
    ).write.partitionBy(partition_cols).parquet(path)


def monthly_table(spark: SparkSession, target: str) -> StoredTable:
    """Open the monthly benefits table, partitioned by month."""
    return open_table(spark, target, MONTHLY_LAYOUT)


def write_monthly_benefits(
    sources: Sources, table: StoredTable, loaded_at: datetime | None = None
) -> None:
    """Overwrite the monthly benefits table with the totals of all valid payments, as batch 0."""
    _timestamped_running_totals(table, loaded_at).replace(
        get_valid_payments(sources).select(*EVENT_COLUMNS)
    )


def apply_batch(
    batch: Sources, batch_id: int, table: StoredTable, loaded_at: datetime | None = None
) -> None:
    """Incrementally update every municipality-month that has a valid payment in ``batch``.

    Historical payments are not read. Batch ids increase from 1, and each batch must succeed before
    the next is applied. Reapplying the latest batch is idempotent; earlier batches are rejected.
    """
    latest_batch_id = table.read().agg(F.max(BATCH_ID_COLUMN)).first()[0] or 0
    if batch_id < max(latest_batch_id, 1):
        raise ValueError(
            f"{table.path} already includes batch {latest_batch_id}, so {batch_id} is too low"
        )
    if batch_id == latest_batch_id:
        logger.warning(
            "%s already includes batch %d; it won't count again", table.path, batch_id
        )
    _timestamped_running_totals(table, loaded_at).add(
        get_valid_payments(batch).select(*EVENT_COLUMNS), batch_id
    )


def write_beneficiary_sketches(payments_df: DataFrame, path: str) -> DataFrame:
    """Write a sketch of each state-month's beneficiaries and return the stored sketches."""
    table = StoredTable(payments_df.sparkSession, path, SUMMARY_LAYOUT)
    table.replace(benefits.build_reach_sketches(payments_df))
    return table.read()


def _timestamped_running_totals(
    table: StoredTable, loaded_at: datetime | None
) -> RunningTotals:
    return RunningTotals(table, partial(stamped, loaded_at=loaded_at))
