"""Maintain the feature table from streams instead of reprocessing a lookback window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from munipanel.functions.keys import MONTH_KEY
from munipanel.functions.periods import MonthRange
from munipanel.jobs.payments import EVENT_COLUMNS, monthly_table
from munipanel.jobs.refresh import feature_table
from munipanel.jobs.running_totals import (
    BENEFICIARY_COUNT_COLUMN,
    RunningTotals,
    drop_metadata_columns,
)
from munipanel.operators.frames import create_empty_df, literal_frame, union_by_name
from munipanel.plans import employment, features, payments
from munipanel.sources.catalog import Catalog
from munipanel.sources.schemas import ANNUAL_SOURCES, CAGED_ON_TIME, PROGRAMMES
from munipanel.sources.scratch import StagedResult, materialize
from munipanel.streaming.runner import StreamSettings, start_foreach_batch


def maintain(
    catalog: Catalog,
    path: str,
    settings: StreamSettings,
    span: MonthRange = features.DECEMBER_ONLY,
) -> list[StreamingQuery]:
    """Upsert the feature rows affected by incoming payments and movements, with no lateness limit.

    Both streams feed the same running totals, which avoids a stream-stream join. A key is written
    once it has both payments and movements. The annual sources are read once, at stream startup.
    """
    annual_df = materialize(
        features.build_annual_measures(catalog.read_all(*ANNUAL_SOURCES), span)
    )
    streams = catalog.read_streams(
        [*PROGRAMMES, CAGED_ON_TIME], settings.files_per_batch
    )
    movements_df = employment.get_valid_movements(
        streams[CAGED_ON_TIME], span.contains
    ).select(
        *MONTH_KEY,
        F.col("saldo_movimentacao").alias("saldo_emprego"),
        F.col(employment.WAGE).alias("wage_sum"),
        F.isnotnull(employment.WAGE).cast("long").alias("wages"),
        F.lit(1).alias("moves"),
    )
    events_df = union_by_name(
        [
            payments.get_valid_payments(streams, span.contains).select(*EVENT_COLUMNS),
            movements_df,
        ]
    )

    table = feature_table(catalog.spark, path)
    totals = RunningTotals(monthly_table(catalog.spark, f"{table.path}/_totals"))

    def build_feature_updates(batch_id: int) -> DataFrame:
        monthly_df = (
            drop_metadata_columns(totals.changed_by(batch_id))
            .filter((F.col(BENEFICIARY_COUNT_COLUMN) > 0) & (F.col("moves") > 0))
            .withColumn("media_salario_mensal", F.try_divide("wage_sum", "wages"))
        )
        return features.stamped(features.join_measures(monthly_df, annual_df))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(batch_df, batch_id)
        with StagedResult(build_feature_updates(batch_id)) as staged:
            table.upsert(staged.rows)

    if not table.exists():
        table.replace(literal_frame(catalog.spark, [], features.SCHEMA))
    if not totals.people.table.exists():
        totals.replace(create_empty_df(catalog.spark, events_df.schema))
    return [
        start_foreach_batch(
            events_df, upsert_batch, settings, "features", totals.people
        )
    ]
