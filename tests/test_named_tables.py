from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from munipanel.cli import main
from munipanel.jobs import refresh
from munipanel.plans import features
from munipanel.sources.named import NamedTable, open_table, read_table
from munipanel.sources.tables import IncompatibleTargetError, TableLayout
from tests.compare import assert_rows_equal, get_physical_plan
from tests.test_refresh import (
    EXISTING_ROWS,
    STALE_2021,
    NEW_2021,
    NEW_2022,
    NOW,
    OLD_2021,
    REBUILT,
)


@pytest.fixture
def database(spark, tmp_path):
    spark.sql(f"CREATE DATABASE {tmp_path.name} LOCATION '{tmp_path}/with space'")
    return tmp_path.name


def test_spark_sql_reads_latest_committed_load(spark, frame, worked, database):
    name = f"{database}.features"
    table = refresh.feature_table(spark, name)
    table.replace(frame(EXISTING_ROWS, features.SCHEMA))
    assert spark.table(name).dtypes == table.read().dtypes

    refresh.upsert_recent(worked, table, as_of=NOW.date(), loaded_at=NOW)
    assert_rows_equal(spark.table(name), [OLD_2021, STALE_2021, NEW_2022])
    with pytest.raises(PySparkException, match="broken"):
        table.replace(
            table.read().withColumn(
                "valor_pago", F.raise_error("broken").cast("double")
            )
        )
    assert_rows_equal(spark.table(name), [OLD_2021, STALE_2021, NEW_2022])
    refresh.backfill(worked, table, date(2021, 1, 1), date(2021, 12, 1), loaded_at=NOW)
    assert_rows_equal(spark.table(name), REBUILT)
    refresh.rebuild(
        worked | {"caged": worked["caged"].filter("ano = 2021")}, table, loaded_at=NOW
    )
    assert_rows_equal(spark.table(name), NEW_2021)

    partition_df = spark.sql(
        f"SELECT * FROM {name} WHERE data_referencia = '2021-12-01'"
    )
    assert "PartitionFilters: [isnotnull(data_referencia" in get_physical_plan(
        partition_df
    )
    assert (
        sum(not entry.isTemporary for entry in spark.catalog.listTables(database)) == 2
    )


def test_cli_accepts_table_names(spark, worked_dir, database):
    name = f"{database}.features"
    main(f"refresh --sources {worked_dir} --target {name} --no-export-csv".split())
    main(f"clean --source-table {name} --target-table {name}_clean".split())
    assert (
        spark.table(f"{name}_clean").dropna().count() == 3 and not Path(name).exists()
    )
    with pytest.raises(SystemExit, match="its source"):
        main(f"clean --source-table {name} --target-table {name}".split())


@pytest.mark.parametrize("partition_by", [(), ("label",), ("label", "day")])
def test_partition_layouts_handle_special_values_and_empty_input(
    spark, frame, database, partition_by
):
    table = open_table(
        spark, f"{database}.rows", TableLayout(partition_by=partition_by)
    )
    for rows in ([("it's a/b=c%", date(2024, 1, 1), 1), (None, None, 2)], []):
        table.replace(frame(rows, "label string, day date, number long"))
        assert_rows_equal(spark.table(table.name), rows)


def test_table_can_be_read_and_reregistered_after_view_is_dropped(spark, database):
    table = open_table(spark, f"{database}.numbers")
    table.replace(spark.range(3))
    spark.sql(f"DROP VIEW {table.name}")
    assert read_table(spark, table.name).count() == 3
    NamedTable(spark, table.name).register()
    assert spark.table(table.name).count() == 3


def test_rejects_incompatible_targets_and_invalid_names(spark, database, tmp_path):
    spark.range(3).write.saveAsTable(f"{database}.theirs")
    spark.range(3).write.parquet(f"{tmp_path}/with space/unregistered")
    for name in ("theirs", "unregistered"):
        with pytest.raises(IncompatibleTargetError):
            open_table(spark, f"{database}.{name}").replace(spark.range(1))
    assert spark.table(f"{database}.theirs").count() == 3
    with pytest.raises(ValueError, match="neither a path"):
        open_table(spark, "no such; name")
