"""Streaming jobs for employment records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from munipanel.functions.keys import MONTH_KEY, reference_date
from munipanel.jobs.running_totals import MONTHLY_LAYOUT
from munipanel.operators import audit
from munipanel.operators.frames import create_empty_df
from munipanel.plans import employment
from munipanel.sources.catalog import Catalog
from munipanel.sources.named import open_table
from munipanel.sources.schemas import EMPLOYMENT_SOURCES, CAGED_ON_TIME
from munipanel.sources.scratch import StagedResult
from munipanel.streaming.runner import StreamSettings, start, start_foreach_batch


def adjusted_jobs(
    catalog: Catalog, path: str, settings: StreamSettings
) -> list[StreamingQuery]:
    """Upsert monthly net job totals as movements, late declarations and cancellations arrive.

    Cancellations are subtracted without being joined to their movements, so they may arrive first.
    """
    streams = catalog.read_streams(EMPLOYMENT_SOURCES, settings.files_per_batch)
    totals_df = employment.compute_adjusted_totals(streams).select(
        *MONTH_KEY,
        "qtd_movimentos",
        "qtd_exclusoes",
        "saldo_ajustado",
        reference_date()
    )
    table = open_table(catalog.spark, path, MONTHLY_LAYOUT)
    if not table.exists():
        table.replace(create_empty_df(catalog.spark, totals_df.schema))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # The rows are running totals, not increments, so replaying a batch is idempotent.
        with StagedResult(batch_df, catalog.spark) as staged:
            table.upsert(staged.rows)

    return [start_foreach_batch(totals_df, upsert_batch, settings, "employment")]


def running_audit(
    catalog: Catalog, path: str, settings: StreamSettings
) -> list[StreamingQuery]:
    """Maintain a report of cumulative null and blank counts for each movement column."""
    movements_df = catalog.read_streams([CAGED_ON_TIME], settings.files_per_batch)[
        CAGED_ON_TIME
    ]
    table = open_table(catalog.spark, path)
    if not table.exists():
        table.replace(
            _build_missing_value_report(
                create_empty_df(catalog.spark, movements_df.schema)
            )
        )
    writer = _build_missing_value_report(movements_df).writeStream.outputMode(
        "complete"
    )
    writer = writer.foreachBatch(lambda report_df, _batch_id: table.replace(report_df))
    return [start(catalog.spark, writer, settings, "audit")]


def _build_missing_value_report(df: DataFrame) -> DataFrame:
    return audit.count_missing_by_column(df).select(
        "coluna", "total_linhas", "qtd_nulls", "qtd_vazios", audit.MISSING.share()
    )
