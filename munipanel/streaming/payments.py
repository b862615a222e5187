"""Streaming jobs for the three payment programmes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from munipanel.functions.keys import reference_date, key_month_number
from munipanel.functions.periods import is_valid_year, month_number_to_date
from munipanel.jobs.payments import EVENT_COLUMNS, monthly_table
from munipanel.jobs.running_totals import RunningTotals
from munipanel.operators.frames import create_empty_df
from munipanel.plans import benefits, economy, payments
from munipanel.sources.batches import BATCH_ID_COLUMN, BatchedTable
from munipanel.sources.catalog import Catalog
from munipanel.sources.schemas import PROGRAMMES, to_ddl
from munipanel.sources.scratch import StagedResult, materialize
from munipanel.streaming.runner import StreamSettings, start, start_foreach_batch


def ingest(
    catalog: Catalog, path: str, settings: StreamSettings
) -> list[StreamingQuery]:
    """Append valid payments to ``path/valid`` and rejected payments to ``path/quarantine``.

    Valid payments are partitioned by month. Both outputs use Spark's Parquet file sink, whose
    metadata log provides exactly-once semantics.
    """
    streams = catalog.read_streams(PROGRAMMES, settings.files_per_batch)
    valid_df = payments.get_valid_payments(streams).select(
        *payments.VALID_COLUMNS, reference_date()
    )
    valid_df = valid_df.hint("rebalance", "data_referencia")
    rejected_df = payments.get_rejected_payments(streams).hint("rebalance", "programa")
    writers = {
        "valid": valid_df.writeStream.format("parquet").partitionBy("data_referencia"),
        "quarantine": rejected_df.writeStream.format("parquet").partitionBy("programa"),
    }
    return [
        start(catalog.spark, writer.option("path", f"{path}/{name}"), settings, name)
        for name, writer in writers.items()
    ]


def read_ingested_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid payments that ``ingest`` has written so far."""
    schema = to_ddl(payments.VALID_TYPES | {"data_referencia": "date"})
    return (
        spark.read.schema(schema)
        .parquet(f"{path}/valid")
        .select(*payments.VALID_COLUMNS)
    )


def monthly_benefits(
    catalog: Catalog, path: str, settings: StreamSettings
) -> list[StreamingQuery]:
    """Maintain a table of exact monthly beneficiary counts, spending and the rate per 1,000.

    Population is read once, at stream startup.
    """
    population_df = materialize(
        economy.deduplicate_population(catalog.read_all("populacao"))
    )
    valid_df = payments.get_valid_payments(
        catalog.read_streams(PROGRAMMES, settings.files_per_batch)
    )
    events_df = valid_df.select(*EVENT_COLUMNS)
    totals = RunningTotals(
        monthly_table(catalog.spark, path),
        lambda updates_df: benefits.with_benefit_rate(updates_df, population_df).drop(
            "populacao"
        ),
    )
    if not totals.people.table.exists():
        totals.replace(create_empty_df(catalog.spark, events_df.schema))
    return [
        start_foreach_batch(events_df, totals.add, settings, "benefits", totals.people)
    ]


def register(
    catalog: Catalog, path: str, settings: StreamSettings
) -> list[StreamingQuery]:
    """Maintain a register of each beneficiary's current municipality and payment history.

    All aggregates are independent of arrival order. A beneficiary's state stores only distinct
    payment months, so its size is bounded by the number of valid months. Each batch writes only
    the beneficiaries it updates. Read the result with ``read_beneficiary_register``.
    """
    valid_df = payments.get_valid_payments(
        catalog.read_streams(PROGRAMMES, settings.files_per_batch)
    )
    with_month_df = valid_df.filter(is_valid_year(F.col("ano"))).select(
        "*", key_month_number()
    )
    latest_first_key = F.struct(-F.col("month"), "id_municipio")
    beneficiaries_df = with_month_df.groupBy("beneficiario_id").agg(
        F.min(latest_first_key)["id_municipio"].alias("id_municipio"),
        month_number_to_date(F.min("month")).alias("primeiro_mes"),
        month_number_to_date(F.max("month")).alias("ultimo_mes"),
        F.size(F.collect_set("month")).cast("long").alias("qtd_meses"),
        F.sum("valor_pago").alias("valor_pago"),
    )
    table = _open_register_table(catalog.spark, path)
    if not table.table.exists():
        table.replace(create_empty_df(catalog.spark, beneficiaries_df.schema), 0)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it was already written, since that updates the state store.
        with StagedResult(batch_df, catalog.spark) as staged:
            table.append(staged.rows, batch_id)

    return [
        start_foreach_batch(beneficiaries_df, append_batch, settings, "register", table)
    ]


def read_beneficiary_register(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest record that ``register`` has written for each beneficiary."""
    return _open_register_table(spark, path).read()


def _open_register_table(spark: SparkSession, path: str) -> BatchedTable:
    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_record = F.max_by(F.struct("*"), BATCH_ID_COLUMN).alias("entry")
        return (
            df.groupBy("beneficiario_id")
            .agg(latest_record)
            .select("entry.*")
            .drop(BATCH_ID_COLUMN)
        )

    return BatchedTable(spark, path, get_latest_records, cluster_by=["beneficiario_id"])
