"""Test quarantining rejected payments and upserting monthly benefits, using synthetic data."""

import re
from datetime import UTC, date, datetime

import pytest

from munipanel.functions.periods import lookback_range
from munipanel.jobs import payments as jobs
from munipanel.jobs.running_totals import drop_metadata_columns
from munipanel.plans import benefits, payments
from munipanel.queries.inputs import payment_sources
from munipanel.sources import batches
from munipanel.sources.named import read_table
from munipanel.sources.schemas import (
    OLD_BOLSA_FAMILIA,
    PAYMENT_TYPES,
    PROGRAMMES,
    to_ddl,
)
from munipanel.sources.scratch import StagedResult
from tests.compare import assert_rows_equal, get_physical_plan

THEN = datetime(2024, 12, 31, tzinfo=UTC)
NOW = datetime(2025, 1, 15, tzinfo=UTC)

EXISTING_ROWS = [
    ("a", 2020, 1, "x", 1.0),
    ("b", 2020, 1, "x", 2.0),
    ("a", 2**40, 2, "x", 4.0),
]
BATCH_ROWS = [
    ("a", 2020, 1, "x", 8.0),
    ("a", 2020, 1, "y", None),
    ("c", 2025, 1, "x", None),
    ("a", -7, 2, "x", 16.0),
]
EXPECTED_AFTER_BATCH = [
    ("a", 2020, 1, 2, 9, NOW),
    ("b", 2020, 1, 1, 2, THEN),
    ("a", 2**40, 2, 1, 4, THEN),
    ("c", 2025, 1, 1, None, NOW),
    ("a", -7, 2, 1, 16, NOW),
]


@pytest.fixture
def sources(frame):
    def make_sources(records):
        rows = [
            (*key, None, None, beneficiary, None, amount, None, None)
            for *key, beneficiary, amount in records
        ]
        return {
            name: frame(rows * (name == "bpc"), to_ddl(PAYMENT_TYPES))
            for name in PROGRAMMES
        }

    return make_sources


@pytest.fixture
def table(spark, sources, tmp_path):
    """Return a monthly table built from ``EXISTING_ROWS``, with its source files already deleted."""
    target = jobs.monthly_table(spark, str(tmp_path))
    initial_sources = sources(EXISTING_ROWS)
    with StagedResult(initial_sources["bpc"]) as staged:
        jobs.write_monthly_benefits(
            initial_sources | {"bpc": staged.rows}, target, THEN
        )
    return target


def test_rejected_payments_are_quarantined_with_raw_values_and_reason(
    spark, worked, tmp_path
):
    totals_df = jobs.quarantine_rejects(spark, worked, str(tmp_path))
    assert sum(row.qtd_linhas for row in totals_df.collect()) == 14
    quarantined_df = read_table(spark, str(tmp_path))
    assert_rows_equal(
        quarantined_df.select("programa", "motivo", "ano_referencia", "cpf_favorecido"),
        [
            ("bolsa_familia_antigo", "sem_ano", "n/a", "c8"),
            ("novo_bolsa_familia", "sem_identidade", "2021", " "),
            ("novo_bolsa_familia", "mes_invalido", "2021", "c9"),
            ("bpc", "sem_municipio", "2021", "c4"),
        ],
    )


def test_apply_batch_is_idempotent_and_upserts_only_affected_keys(sources, table):
    for batch_id, rows in [(1, BATCH_ROWS), (1, BATCH_ROWS), (2, [])]:
        jobs.apply_batch(sources(rows), batch_id, table, NOW)
        assert_rows_equal(drop_metadata_columns(table.read()), EXPECTED_AFTER_BATCH)
    assert len(table.partitions()) == 3
    with pytest.raises(ValueError, match="too low"):
        jobs.apply_batch(sources(BATCH_ROWS), 0, table, NOW)


def test_batch_can_be_retried_after_failure_between_writes(sources, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(batches.BatchedTable, "append", lambda *_: 1 / 0)
        jobs.apply_batch(sources(BATCH_ROWS), 1, table, NOW)
    jobs.apply_batch(sources(BATCH_ROWS), 1, table, NOW)
    jobs.apply_batch(sources([("a", 2020, 1, "y", None)]), 2, table, NOW)
    assert_rows_equal(drop_metadata_columns(table.read()), EXPECTED_AFTER_BATCH)


def test_summary_compaction_preserves_exact_counts(sources, table, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    new_batches = [
        [("a", 2020, 1 + n % 2, "y", 1.0), ("a", 2**40, n, "x", 1.0)]
        for n in (1, 2, 3, 4)
    ]
    for batch_id, batch in enumerate(new_batches, start=1):
        jobs.apply_batch(sources(batch), batch_id, table)
    expected_df = benefits.aggregate_monthly(
        payments.get_valid_payments(sources(sum(new_batches, EXISTING_ROWS)))
    )
    assert_rows_equal(table.read().select(*expected_df.columns), expected_df)


def test_partitioned_copy_returns_same_payments_with_partition_pruning(
    spark, awkward_dir, tmp_path
):
    raw = payment_sources(spark, awkward_dir)
    jobs.write_partitioned_by_period(raw[OLD_BOLSA_FAMILIA], f"{tmp_path}/copy")
    partitioned = {OLD_BOLSA_FAMILIA: spark.read.parquet(f"{tmp_path}/copy")}
    in_lookback = lookback_range(date(2025, 1, 15), 12).contains
    actual_df, expected_df = (
        payments.get_valid_payments(inputs, in_lookback, [OLD_BOLSA_FAMILIA])
        for inputs in (partitioned, raw)
    )
    assert_rows_equal(actual_df, expected_df)
    assert re.search(
        r"PartitionFilters: \[[^\]]*ano_referencia#\d+ >= 2024",
        get_physical_plan(actual_df),
    )
