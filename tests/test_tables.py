from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from munipanel.session import session_settings
from munipanel.sources.named import read_table
from munipanel.sources.tables import (
    IncompatibleTargetError,
    TableLayout,
    MissingTableError,
    DuplicateKeyError,
    StoredTable,
)
from tests.compare import assert_rows_equal

SCHEMA = "code string, day date, amount double"
LAYOUT = TableLayout(key=["code", "day"], partition_by=["day"], cluster_by=["code"])
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
INITIAL_ROWS = [("a", JAN, 1.0), ("b", JAN, 2.0), ("a", FEB, 3.0)]


@pytest.fixture
def table(spark, frame, tmp_path):
    stored_table = StoredTable(spark, f"{tmp_path}/table", LAYOUT)
    stored_table.replace(frame(INITIAL_ROWS, SCHEMA))
    return stored_table


def test_replace_drops_old_partitions_and_preserves_reader_snapshot(table, frame):
    snapshot_df = table.read()
    table.replace(frame([("c", MAR, 4.0)], SCHEMA))
    assert_rows_equal(table.read(), [("c", MAR, 4.0)])
    assert_rows_equal(snapshot_df, INITIAL_ROWS)


def test_read_reuses_dataframe_until_another_writer_commits(spark, table, frame):
    assert table.read() is table.read()
    StoredTable(spark, table.path, LAYOUT).upsert(frame([("c", MAR, 4.0)], SCHEMA))
    assert_rows_equal(table.read(), [*INITIAL_ROWS, ("c", MAR, 4.0)])


def test_empty_table_preserves_schema(table, frame):
    table.replace(frame([], SCHEMA))
    assert table.read().dtypes == frame([], SCHEMA).dtypes
    assert table.read().isEmpty()


def test_failed_replace_leaves_table_unchanged(table):
    with pytest.raises(PySparkException, match="broken source"):
        table.replace(
            table.read().withColumn(
                "amount", F.raise_error("broken source").cast("int")
            )
        )
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_upsert_overwrites_even_with_nulls_inserts_and_never_deletes(table, frame):
    february_files = {path for path in table.read().inputFiles() if str(FEB) in path}
    for _ in range(2):
        table.upsert(
            frame([("b", JAN, None), ("c", JAN, 5.0), ("a", MAR, 6.0)], SCHEMA)
        )
        assert_rows_equal(
            table.read(),
            [
                ("a", JAN, 1.0),
                ("b", JAN, None),
                ("c", JAN, 5.0),
                ("a", FEB, 3.0),
                ("a", MAR, 6.0),
            ],
        )
    assert february_files and february_files <= set(table.read().inputFiles())


def test_upsert_handles_min_date_and_null_partitions(table, frame):
    table.upsert(
        frame([(code, day, 1.0) for code in "ab" for day in (date.min, None)], SCHEMA)
    )
    table.upsert(frame([("a", date.min, 2.0), ("c", None, 2.0)], SCHEMA))
    min_date_rows = [("a", date.min, 2.0), ("b", date.min, 1.0)]
    null_date_rows = [("a", None, 1.0), ("b", None, 1.0), ("c", None, 2.0)]
    assert_rows_equal(table.read(), INITIAL_ROWS + min_date_rows + null_date_rows)


def test_invalid_or_empty_upsert_writes_nothing(table, frame, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(DuplicateKeyError):
        table.upsert(frame([("c", JAN, 1.0), ("c", JAN, 1.0)], SCHEMA))
    with pytest.raises(ValueError, match="holds the columns"):
        table.upsert(frame([("c", JAN, 1)], "code string, day date, amount long"))
    table.upsert(frame([], SCHEMA))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_replace_rejects_target_with_incompatible_data(spark, table, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/plain")
    (tmp_path / "file").write_text("someone else's")
    for name in ("plain", "file"):
        with pytest.raises(IncompatibleTargetError):
            StoredTable(spark, f"{tmp_path}/{name}", LAYOUT).replace(table.read())
    assert read_table(spark, f"{tmp_path}/plain").columns == ["id"]


def test_replace_partitions_preserves_unmatched_partitions(table, frame):
    table.replace_partitions(
        frame([("c", MAR, 4.0)], SCHEMA), lambda part: part["day"] >= str(FEB)
    )
    assert_rows_equal(table.read(), [("a", JAN, 1.0), ("b", JAN, 2.0), ("c", MAR, 4.0)])


def test_concurrent_write_conflict_fails_and_preserves_first_commit(
    spark, table, frame
):
    class ConflictingWriteTable(StoredTable):
        def write_files(self, df, folder):
            super().write_files(df, folder)
            table.upsert(frame([("quick", JAN, 0.0)], SCHEMA))

    with pytest.raises(FileExistsError):
        ConflictingWriteTable(spark, table.path, LAYOUT).upsert(
            frame([("slow", JAN, 0.0)], SCHEMA)
        )
    assert_rows_equal(table.read(), [*INITIAL_ROWS, ("quick", JAN, 0.0)])


def test_unused_folders_lists_superseded_partitions_and_loads(table, frame):
    assert table.unused_folders() == []
    table.upsert(frame([("a", FEB, 9.0)], SCHEMA))
    (unused_folder,) = table.unused_folders()
    assert "load_id=000001" in unused_folder and unused_folder.endswith(f"day={FEB}")
    table.replace(frame(INITIAL_ROWS, SCHEMA))
    load_folders = table.unused_folders()
    assert len(load_folders) == 2
    assert not any(
        folder in path for folder in load_folders for path in table.read().inputFiles()
    )


def test_large_partition_is_computed_once_and_split_into_sorted_files(spark, table):
    observation = Observation()
    source_df = spark.range(5000, numPartitions=8).observe(
        observation, F.count("*").alias("rows")
    )
    df = source_df.select(F.md5(F.col("id").cast("string")), F.lit(JAN), F.lit(1.0))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k"}
    ):
        table.replace(df.toDF("code", "day", "amount"))
    codes_per_file = sorted(
        pq.ParquetFile(urlparse(path).path).read()["code"].to_pylist()
        for path in table.read().inputFiles()
    )
    assert len(codes_per_file) > 1 and all(
        codes == sorted(codes) for codes in codes_per_file
    )
    assert observation.get["rows"] == sum(map(len, codes_per_file)) == 5000


def test_read_table_resolves_stored_tables_parquet_paths_and_views(
    spark, table, tmp_path
):
    table.read().write.parquet(f"{tmp_path}/plain")
    table.read().createOrReplaceTempView("a_view")
    for name in (table.path, f"{tmp_path}/plain", "a_view"):
        assert_rows_equal(read_table(spark, name), INITIAL_ROWS)
    for name in (f"{tmp_path}/absent", "absent"):
        with pytest.raises(MissingTableError):
            read_table(spark, name)
