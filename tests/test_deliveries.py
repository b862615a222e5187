"""Tests for loading CSV deliveries. Payments are synthetic; some files are deliberately malformed."""

import pytest

from munipanel.jobs.deliveries import DELIVERY_KEY, Delivery, DeliveryLedger
from munipanel.session import session_settings
from munipanel.sources.schemas import PAYMENT_TYPES
from tests.compare import assert_rows_equal
from tests.metrics import recorded_tasks

HEADER = ",".join(PAYMENT_TYPES)


@pytest.fixture
def ledger(spark, tmp_path):
    return DeliveryLedger(spark, f"{tmp_path}/ledger")


@pytest.fixture
def deliver(tmp_path):
    def write_delivery(lines, name="01", version=1, line_end="\n") -> Delivery:
        path = tmp_path / f"{name}-{version}.csv"
        path.write_bytes("".join(line + line_end for line in lines).encode())
        return Delivery("bpc", name, str(path), version, line_end)

    return write_delivery


def make_payment_csv_lines(*amounts):
    return [HEADER, *(f"1,2021,1,2021,1,1,1,{amount},AA,A" for amount in amounts)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unparseable_rows_are_quarantined_with_raw_values(ledger, deliver, line_end):
    lines = [
        HEADER,
        '007, 2021 ,13, ,,01, 2 ,1.5,AA,"A\nB"',
        '008,n/a,1,2021,1,,,"1,5",,C',
    ]
    ledger.load([deliver(lines, line_end=line_end)])
    accepted_df, quarantined_df = (
        t.read().drop(*DELIVERY_KEY) for t in (ledger.accepted, ledger.quarantine)
    )
    assert_rows_equal(
        accepted_df, [("007", 2021, 13, None, None, "01", " 2 ", 1.5, "AA", "A\nB")]
    )
    assert_rows_equal(
        quarantined_df, [("008", "n/a", "1", "2021", "1", None, None, "1,5", None, "C")]
    )


@pytest.mark.parametrize(
    "lines",
    [
        [HEADER.replace("cpf", "other"), "1,2021,1,2021,1,1,1,1,AA,A"],
        [HEADER.removesuffix(",nome_favorecido"), "1,2021,1,2021,1,1,1,1,AA"],
        [HEADER, "1,2021,1"],
    ],
)
def test_schema_mismatch_fails_entire_load(ledger, deliver, lines):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ledger.load(
            [deliver(make_payment_csv_lines(1, "junk"), "good"), deliver(lines)]
        )
    assert all(
        t.read().isEmpty()
        for t in (ledger.accepted, ledger.quarantine, ledger.versions)
    )


def test_load_is_incremental_idempotent_and_keeps_latest_version(ledger, deliver):
    first = deliver(make_payment_csv_lines(1, 1, "junk"))
    second = deliver(make_payment_csv_lines("junk"), "02")
    ledger.load([first, first])
    ledger.load([second, first])
    assert_rows_equal(
        ledger.report(), [("bpc", "01", 1, 2, 1, 2.0), ("bpc", "02", 1, 0, 1, None)]
    )

    unchanged_files = [
        path for path in ledger.quarantine.read().inputFiles() if "entrega=02" in path
    ]
    ledger.load(
        [
            deliver(make_payment_csv_lines(7), version=3),
            deliver(make_payment_csv_lines(5), version=2),
        ]
    )
    ledger.load([first, Delivery("bpc", "01", "/never/opened", version=3)])
    assert_rows_equal(
        ledger.report(), [("bpc", "01", 3, 1, 0, 7.0), ("bpc", "02", 1, 0, 1, None)]
    )
    assert ledger.quarantine.read().inputFiles() == unchanged_files


def test_load_can_be_retried_after_version_upsert_fails(ledger, deliver, monkeypatch):
    delivery = deliver(make_payment_csv_lines(1, "junk"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ledger.versions, "upsert", lambda _: 1 / 0)
        ledger.load([delivery])
    ledger.load([delivery])
    assert_rows_equal(ledger.report(), [("bpc", "01", 1, 1, 1, 1.0)])


def test_write_tasks_do_not_buffer_rows(spark, ledger, deliver, tmp_path):
    names = ["01", "02", "03"]
    lines = make_payment_csv_lines(*[1, "junk"] * 50)
    # With this setting Spark would pack the files of all three deliveries into one task.
    with (
        session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}),
        recorded_tasks(spark, tmp_path / "log") as tasks,
    ):
        ledger.load(deliver(lines, name) for name in names)
    write_tasks = [
        task for task in tasks if task["Output Metrics"]["Records Written"] >= 50
    ]
    assert {task["Peak Execution Memory"] for task in write_tasks} == {0}
    assert max(task["Input Metrics"]["Records Read"] for task in write_tasks) == 100
    assert_rows_equal(
        ledger.report(), [("bpc", name, 1, 50, 50, 50.0) for name in names]
    )


def test_null_and_duplicate_rows_are_kept_and_empty_correction_clears_delivery(
    ledger, deliver
):
    edge_case_lines = [*make_payment_csv_lines("", "junk", "junk"), *[",,,,,,,,,"] * 2]
    ledger.load(
        [
            deliver(edge_case_lines),
            deliver(edge_case_lines, "02"),
            deliver(make_payment_csv_lines(), "03"),
        ]
    )
    assert_rows_equal(
        ledger.report(), [("bpc", name, 1, 3, 2, None) for name in ("01", "02")]
    )
    ledger.load([deliver(make_payment_csv_lines(), version=2)])
    assert_rows_equal(ledger.report(), [("bpc", "02", 1, 3, 2, None)])


def test_load_preserves_session_config(spark, ledger, deliver):
    original_conf = spark.conf.getAll
    ledger.load([deliver(make_payment_csv_lines(1))])
    assert spark.conf.getAll == original_conf


def test_delivery_name_must_be_valid_directory_name():
    with pytest.raises(ValueError, match="only letters"):
        Delivery("bpc", "a/b", "anywhere")
