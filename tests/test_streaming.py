"""Test that streaming and batch results match regardless of arrival order, batching and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from munipanel.jobs.running_totals import drop_metadata_columns
from munipanel.queries.statements import load_statement
from munipanel.session import session_settings
from munipanel.sources.catalog import Catalog
from munipanel.sources.named import read_table
from munipanel.sources.schemas import LANDING_SCHEMAS, PROGRAMMES
from munipanel.streaming import employment, features, payments
from munipanel.streaming.runner import STATE_STORE_DEFAULTS, StreamSettings, await_all
from tests import samples
from tests.compare import assert_matches_sql, assert_rows_equal

NUM_BATCHES = 3
SECONDS_PER_YEAR = 366 * 24 * 3600


class FileStreamSource:
    """A landing directory that receives the edge-case tables in batches of randomly ordered rows.

    Each batch's file modification times are a year older than the previous batch's, to simulate moved files.
    """

    def __init__(self, spark, source_dir: Path) -> None:
        self.tables = samples.make_edge_case_tables()
        self.folder = source_dir
        self.result = f"{source_dir}/result"
        self.checkpoint = f"{source_dir}/checkpoint"
        samples.write(
            {n: t for n, t in self.tables.items() if n not in LANDING_SCHEMAS},
            source_dir,
        )
        for name in LANDING_SCHEMAS:
            (source_dir / f"{name}.parquet").mkdir()
        self.catalog = Catalog(spark, str(source_dir))

    def deliver(self, *batch_ids: int) -> None:
        for name in LANDING_SCHEMAS:
            table = self.tables[name]
            row_indices = random.Random(name).sample(range(len(table)), len(table))
            for batch_id in batch_ids:
                path = self.folder / f"{name}.parquet" / f"{batch_id}.parquet"
                pq.write_table(table.take(row_indices[batch_id::NUM_BATCHES]), path)
                os.utime(path, (time.time() - batch_id * SECONDS_PER_YEAR,) * 2)

    def run(self, job) -> list:
        settings = StreamSettings(
            self.checkpoint, files_per_batch=1, state_partitions=2
        )
        streams = job(self.catalog, self.result, settings)
        await_all(streams)
        return streams

    def replay(self, job) -> str:
        """Run two batches, delete the last commit to simulate a crash after the write, and restart."""
        for batch_id in (0, 1):
            self.deliver(batch_id)
            self.run(job)
        commits = list(Path(self.checkpoint).glob("*/commits/*1*"))
        assert commits
        for commit in commits:
            commit.unlink()
        self.deliver(2)
        for stream in self.run(job):
            assert [batch.batchId for batch in stream.recentProgress][:2] == [1, 2]
        return self.result


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


def build_select_query(
    columns: str, statement_name: str, condition: str = "TRUE"
) -> str:
    return f"SELECT {columns} FROM ({load_statement(statement_name)}) WHERE {condition}"


ADJUSTED_EMPLOYMENT_SQL = build_select_query(
    "id_municipio, ano, mes, qtd_movimentos, qtd_exclusoes, saldo_ajustado",
    "employment_ledger",
)


def test_ingest_writes_every_payment_exactly_once(spark, inbox, awkward_dir):
    valid_df = payments.read_ingested_payments(spark, inbox.replay(payments.ingest))
    assert_matches_sql(valid_df, load_statement("payments_valid"), awkward_dir)
    quarantined_count = spark.read.parquet(f"{inbox.result}/quarantine").count()
    assert valid_df.count() + quarantined_count == sum(
        len(inbox.tables[name]) for name in PROGRAMMES
    )


def test_ingest_splits_large_month_partition_across_tasks(spark, inbox):
    inbox.deliver(*range(NUM_BATCHES))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        await_all(
            payments.ingest(
                inbox.catalog, inbox.result, StreamSettings(inbox.checkpoint)
            )
        )
    assert (
        len(list(Path(inbox.result).glob("valid/data_referencia=2023-12-01/*.parquet")))
        > 1
    )


def test_monthly_benefits_match_batch_result(spark, inbox, awkward_dir):
    result_df = drop_metadata_columns(
        read_table(spark, inbox.replay(payments.monthly_benefits))
    )
    assert_matches_sql(
        result_df,
        build_select_query("* EXCLUDE (populacao)", "benefits_with_rate"),
        awkward_dir,
    )


def test_beneficiary_register_matches_batch_result(spark, inbox, awkward_dir):
    result_df = payments.read_beneficiary_register(
        spark, inbox.replay(payments.register)
    )
    assert_matches_sql(result_df, load_statement("beneficiary_register"), awkward_dir)


def test_feature_table_matches_batch_result(spark, inbox, awkward_dir):
    result_df = read_table(spark, inbox.replay(features.maintain))
    actual_df = result_df.filter("atualizado_em is not null").drop("atualizado_em")
    expected_sql = build_select_query(
        "* EXCLUDE (atualizado_em)", "feature_table_full_rebuild"
    )
    assert_matches_sql(actual_df, expected_sql, awkward_dir)


def test_running_audit_starts_at_zero_and_matches_batch_result(
    spark, inbox, awkward_dir
):
    inbox.run(employment.running_audit)
    assert_rows_equal(
        read_table(spark, inbox.result).drop("coluna"), [(0, 0, 0, None)] * 11
    )
    result_df = read_table(spark, inbox.replay(employment.running_audit))
    missing_pct_expr = "qtd_ausentes / total_linhas * 100 AS percentual_ausentes"
    columns = f"coluna, total_linhas, qtd_nulls, qtd_vazios, {missing_pct_expr}"
    assert_matches_sql(
        result_df,
        build_select_query(columns, "source_gaps", "tabela = 'caged'"),
        awkward_dir,
    )


def test_adjusted_jobs_match_batch_result(spark, inbox, awkward_dir):
    result_df = drop_metadata_columns(
        read_table(spark, inbox.replay(employment.adjusted_jobs))
    )
    assert_matches_sql(result_df, ADJUSTED_EMPLOYMENT_SQL, awkward_dir)


def test_benefits_stream_reads_each_file_once_and_rejects_new_checkpoint(inbox):
    inbox.deliver(0)
    (stream,) = inbox.run(payments.monthly_benefits)
    source_row_count = sum(
        len(inbox.tables[name][::NUM_BATCHES]) for name in PROGRAMMES
    )
    assert (
        0
        < sum(batch.numInputRows for batch in stream.recentProgress)
        <= source_row_count
    )
    assert not stream.recentProgress[0].stateOperators

    inbox.checkpoint += "-new"
    with pytest.raises(ValueError, match="was not filled from"):
        inbox.run(payments.monthly_benefits)


def test_small_batch_writes_only_changed_beneficiaries(inbox):
    inbox.deliver(0)
    inbox.run(payments.register)
    existing_files = set(Path(inbox.result).rglob("*.parquet"))
    pq.write_table(
        inbox.tables["bpc"].slice(0, 5), inbox.folder / "bpc.parquet" / "small.parquet"
    )
    inbox.run(payments.register)
    new_files = set(Path(inbox.result).rglob("*.parquet")) - existing_files
    existing_count, written_count = (
        sum(pq.read_metadata(f).num_rows for f in files)
        for files in (existing_files, new_files)
    )
    assert 0 < written_count <= 5 < existing_count


def test_stream_preserves_session_settings(spark, inbox):
    inbox.run(employment.adjusted_jobs)
    assert read_table(spark, inbox.result).isEmpty()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_DEFAULTS)
