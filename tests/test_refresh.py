import logging
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from munipanel.functions.periods import ALL_MONTHS
from munipanel.jobs import clean, refresh
from munipanel.jobs.export import export_features, read_export
from munipanel.plans import features
from munipanel.sources.named import read_table
from munipanel.sources.tables import MissingTableError, StoredTable
from tests.compare import assert_rows_equal
from tests.samples import EXAMPLE_FEATURES

THEN = datetime(2023, 1, 1, tzinfo=UTC)
NOW = datetime(2023, 2, 1, tzinfo=UTC)

# Rows from a previous load: outdated values in both years, and a key no longer in the sources.
OLD_2021, OLD_2022 = (
    (*row[:4], 9, 9.0, *row[6:], THEN) for row in EXAMPLE_FEATURES[1:]
)
STALE_2021 = ("gone", *OLD_2021[1:])
EXISTING_ROWS = [OLD_2021, STALE_2021, OLD_2022]
*NEW_2021, NEW_2022 = REBUILT = [(*row, NOW) for row in EXAMPLE_FEATURES]


@pytest.fixture
def absent(spark, tmp_path):
    return refresh.feature_table(spark, f"{tmp_path}/absent")


@pytest.fixture
def table(spark, frame, tmp_path):
    target = refresh.feature_table(spark, f"{tmp_path}/table")
    target.replace(frame(EXISTING_ROWS, features.SCHEMA))
    return target


def test_lookback_includes_month_only_if_first_day_is_in_range(worked, table):
    refresh.upsert_recent(worked, table, as_of=date(2023, 2, 2), loaded_at=NOW)
    assert_rows_equal(table.read(), EXISTING_ROWS)
    refresh.upsert_recent(worked, table, as_of=date(2023, 2, 1), loaded_at=NOW)
    assert_rows_equal(table.read(), [OLD_2021, STALE_2021, NEW_2022])


def test_interrupted_refresh_leaves_table_unchanged_and_can_be_retried(
    spark, worked, table
):
    class FailingTable(StoredTable):
        def write_files(self, df, path):
            super().write_files(df.filter("ano = 2021"), path)
            raise InterruptedError

    options = {"lookback_months": 24, "as_of": NOW.date(), "loaded_at": NOW}
    with pytest.raises(InterruptedError):
        refresh.upsert_recent(
            worked, FailingTable(spark, table.path, table.layout), **options
        )
    assert_rows_equal(table.read(), EXISTING_ROWS)
    refresh.upsert_recent(worked, table, **options)
    assert_rows_equal(table.read(), [*REBUILT, STALE_2021])


def test_backfill_overwrites_range_and_deletes_keys_missing_from_source(worked, table):
    refresh.backfill(worked, table, date(2021, 1, 1), date(2021, 12, 1), loaded_at=NOW)
    assert_rows_equal(table.read(), [*NEW_2021, OLD_2022])
    with pytest.raises(ValueError, match="before it starts"):
        refresh.backfill(worked, table, date(2022, 1, 1), date(2021, 12, 1))


def test_december_only_refresh_rejects_monthly_table(worked, absent):
    refresh.rebuild(worked, absent, months=ALL_MONTHS)
    with pytest.raises(ValueError, match="other months"):
        refresh.backfill(worked, absent, date(2021, 1, 1), date(2022, 12, 1))
    with pytest.raises(ValueError, match="other months"):
        refresh.upsert_recent(worked, absent)
    assert absent.read().count() == 5


def test_find_stale_rows_reports_missing_and_outdated_rows(worked, frame):
    row_within_tolerance = (*NEW_2022[:5], 500.004, *NEW_2022[6:])
    existing_df = frame([OLD_2021, STALE_2021, row_within_tolerance], features.SCHEMA)
    assert_rows_equal(
        refresh.find_stale_rows(worked, existing_df),
        [
            ("3304557", 2021, 12, "ausente", None, None, 1, None),
            ("3550308", 2021, 12, "desatualizada", 9, 9, 2, 1350),
        ],
    )


def test_auto_mode_rebuilds_then_upserts_and_exports_by_default(
    spark, worked, absent, caplog
):
    caplog.set_level(logging.INFO, "munipanel")
    first_run = refresh.refresh(worked, absent, loaded_at=NOW)
    assert (first_run.mode, first_run.row_count) == ("full", 3)
    assert_rows_equal(read_export(spark, first_run.export_folder), REBUILT)
    assert "holds 3 rows" in caplog.text and "2022-12-01" in caplog.text

    second_run = refresh.refresh(worked, absent, export_csv=False)
    assert (second_run.mode, second_run.row_count, second_run.export_folder) == (
        "incremental",
        3,
        None,
    )


def test_invalid_requests_fail_before_writing(worked, absent, tmp_path):
    with pytest.raises(MissingTableError):
        refresh.refresh(worked, absent, "incremental")
    with pytest.raises(ValueError, match="unknown mode"):
        refresh.refresh(worked, absent, "fast")
    assert not any(tmp_path.iterdir())


def test_empty_table_logs_warning_and_skips_export(worked, absent, caplog):
    report = refresh.refresh({**worked, "caged": worked["caged"].limit(0)}, absent)
    assert (report.row_count, report.export_folder) == (0, None)
    assert "is empty" in caplog.text


def test_load_timestamp_defaults_to_current_time(spark):
    started_at = datetime.now(UTC)
    loaded_at = (
        features.stamped(spark.range(1)).toArrow()[features.UPDATED_AT][0].as_py()
    )
    assert started_at <= loaded_at <= datetime.now(UTC)


@pytest.mark.parametrize(("cap", "kept"), [(0, 3), (2, 2), (99, 3)])
def test_export_selects_feature_columns_and_limits_rows_in_key_order(
    spark, frame, tmp_path, cap, kept
):
    df = frame(REBUILT[::-1], features.SCHEMA).withColumn("extra", F.lit(1))
    assert_rows_equal(
        read_export(spark, export_features(df, str(tmp_path), cap)), REBUILT[:kept]
    )


def test_clean_table_fills_nulls_and_preserves_timestamps(frame, absent):
    clean.publish_clean(frame(REBUILT, features.SCHEMA), absent)
    first, second, third = REBUILT
    imputed_row = (*first[:5], 500, -1, 1200, 20, 0.7, 0, 0.25, 220, 50, NOW)
    assert_rows_equal(absent.read(), [imputed_row, second, (*third[:13], 50, NOW)])


def test_medians_are_computed_before_dropping_invalid_keys(frame, absent):
    def make_row(municipality_id, month, amount):
        return (municipality_id, 2022, month, *NEW_2022[3:5], amount, *NEW_2022[6:])

    rows = [
        make_row("a", 12, 1.0),
        make_row("", 12, None),
        make_row("c", 13, 9.0),
        make_row(None, 12, 9.0),
    ]
    clean.publish_clean(frame(rows, features.SCHEMA), absent)
    assert_rows_equal(absent.read(), [make_row("a", 12, 1.0), make_row("", 12, 9.0)])


def test_full_run_writes_three_audit_reports_and_imputes_nulls(
    spark, worked, table, absent
):
    summary_df = clean.build_audit_clean(worked, table, absent, NOW)
    columns_with_nulls = [
        "valor_pago",
        "pib_per_capita",
        "indice_gini",
        features.BENEFIT_RATE,
        "taxa_alfabetizacao",
    ]
    null_counts = {name: int(name in columns_with_nulls) for name in features.COLUMNS}
    assert_rows_equal(
        summary_df,
        [(name, 3, count, 0, count, 0) for name, count in null_counts.items()],
    )

    expected_missing = [
        (name, count, 3, 33.33 * count) for name, count in null_counts.items()
    ]
    expected_reports = {
        "missing": expected_missing,
        "nulls": [row for row in expected_missing if row[1]],
        "blanks": [],
    }
    for name, rows in expected_reports.items():
        assert_rows_equal(
            read_table(spark, f"{clean.audit_folder(table)}/{name}"), rows
        )
