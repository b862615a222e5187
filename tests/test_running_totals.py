"""Test the I/O and results of adding a batch to running totals, using synthetic payments."""

import pytest

from munipanel.jobs.payments import monthly_table
from munipanel.jobs.running_totals import RunningTotals, drop_metadata_columns
from munipanel.session import session_settings
from tests.compare import assert_rows_equal
from tests.metrics import recorded_tasks

SCHEMA = (
    "id_municipio string, ano long, mes long, beneficiario_id string, valor_pago double"
)
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

LARGE_ROW_COUNT = 600
MANY_BENEFICIARIES = [("a", 2020, 1, f"p{n}", 1.0) for n in range(LARGE_ROW_COUNT)]
MANY_MONTHS = [
    (f"m{n // 12}", 2020, n % 12 + 1, "p0", 1.0) for n in range(LARGE_ROW_COUNT)
]


@pytest.fixture
def totals(spark, frame, tmp_path):
    running_totals = RunningTotals(monthly_table(spark, f"{tmp_path}/totals"))
    running_totals.replace(frame([("a", 2020, 1, "p0", 1.0)], SCHEMA))
    return running_totals


@pytest.fixture
def passes(spark, frame, totals, tmp_path):
    """Return a function that adds a batch and counts file records read, in units of ``LARGE_ROW_COUNT``."""

    def add_batch_and_count_scans(rows) -> int:
        with recorded_tasks(spark, tmp_path / "log") as tasks:
            totals.add(frame(rows, SCHEMA), 1)
        return (
            sum(task["Input Metrics"]["Records Read"] for task in tasks)
            // LARGE_ROW_COUNT
        )

    return add_batch_and_count_scans


def test_monthly_sum_update_does_not_scan_beneficiaries(totals, passes):
    assert 0 < passes(MANY_BENEFICIARIES) <= 4
    assert_rows_equal(
        drop_metadata_columns(totals.table.read()),
        [("a", 2020, 1, LARGE_ROW_COUNT, LARGE_ROW_COUNT + 1)],
    )


def test_beneficiary_update_does_not_scan_monthly_sums(totals, passes):
    assert 0 < passes(MANY_MONTHS) <= 5
    expected = [(*key, 1, amount) for *key, _, amount in MANY_MONTHS]
    assert_rows_equal(drop_metadata_columns(totals.changed_by(1)), expected)


def test_large_batch_is_scanned_once_to_find_new_beneficiaries(spark, totals, passes):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "100"}):
        # The other two scans count and write the new beneficiaries.
        assert 0 < passes(MANY_BENEFICIARIES) <= 3
    assert_rows_equal(
        drop_metadata_columns(totals.table.read()),
        [("a", 2020, 1, LARGE_ROW_COUNT, LARGE_ROW_COUNT + 1)],
    )


def test_small_batch_does_not_shuffle_unaffected_beneficiaries(
    spark, frame, totals, tmp_path
):
    totals.replace(frame(MANY_BENEFICIARIES, SCHEMA))
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        totals.add(
            frame(
                [("a", 2020, 1, beneficiary, 1.0) for beneficiary in ("p0", "new")],
                SCHEMA,
            ),
            1,
        )
    shuffled_count = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert 0 < shuffled_count < LARGE_ROW_COUNT
    assert_rows_equal(
        drop_metadata_columns(totals.table.read()),
        [("a", 2020, 1, LARGE_ROW_COUNT + 1, LARGE_ROW_COUNT + 2)],
    )


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_handles_nulls_duplicates_invalid_years_and_empty_batches(
    spark, frame, totals, limit
):
    null_id_rows = [("a", 2020, 1, None, 2.0), ("b", 2021, 3, None, None)]
    duplicate_rows = [("a", 2020, 2, "p0", 4.0), ("", -7, 2, "", None)] * 2
    known_id_rows = [
        *(("a", 2020, month, "p0", None) for month in (1, 2, 3)),
        ("", -7, 2, "", None),
    ]
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        for batch_id, rows in enumerate(
            [null_id_rows, [], duplicate_rows, known_id_rows, known_id_rows], start=1
        ):
            totals.add(frame(rows, SCHEMA), batch_id)
    assert_rows_equal(
        drop_metadata_columns(totals.table.read()),
        [
            ("a", 2020, 1, 1, 3.0),
            ("a", 2020, 2, 1, 8.0),
            ("a", 2020, 3, 1, None),
            ("b", 2021, 3, 0, None),
            ("", -7, 2, 1, None),
        ],
    )
    assert_rows_equal(
        totals.people.read(), [("a", 2020, "p0", 2020, 0b111), ("", -7, "", 0, 0b10)]
    )
