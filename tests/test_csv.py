import csv
import math
from datetime import UTC, date, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from munipanel.sources.csv import export_csv, read_csv, list_superseded_exports
from munipanel.sources.files import Location
from tests.compare import assert_rows_equal
from tests.samples import EDGE_CASE_TEXTS


def test_short_strings_round_trip_except_empty_becomes_null(spark, frame, tmp_path):
    alphabet = 'a ,"\\\n\r\t#\xa0😀\x00'
    texts = [
        "".join(chars) for size in range(5) for chars in product(alphabet, repeat=size)
    ]
    df = frame([(text, None, text) for text in texts], "a string, b string, c string")
    export_dir = export_csv(df, str(tmp_path))
    expected = [(text or None, None, text or None) for text in texts]
    assert_rows_equal(read_csv(spark, export_dir, df.schema), expected)


def test_export_is_readable_by_python_csv_reader(frame, tmp_path):
    rows = [(text, None, "", text) for text in EDGE_CASE_TEXTS]
    export_dir = export_csv(
        frame(rows, "a string, b string, c string, d string"), str(tmp_path)
    )
    records = []
    for part_file in Path(export_dir).glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == ["a", "b", "c", "d"]
        records += data_rows
    assert_rows_equal(records, [(text, "", "", text) for text in EDGE_CASE_TEXTS])


def test_typed_values_round_trip(spark, frame, tmp_path):
    timestamp = datetime(2025, 1, 15, 12, 0, 0, 123456, tzinfo=UTC)
    rows = [
        (2**62, x, date.min, timestamp)
        for x in (0.1, 1e-300, math.nan, math.inf, -math.inf)
    ]
    df = frame([*rows, (None,) * 4], "n long, x double, day date, moment timestamp")
    assert_rows_equal(read_csv(spark, export_csv(df, str(tmp_path)), df.schema), df)


def read_ids_with_plain_spark(spark, export_dir):
    return sorted(
        row.id
        for row in spark.read.csv(str(export_dir), "id long", header=True).collect()
    )


def test_only_successful_non_empty_export_replaces_previous(spark, tmp_path, caplog):
    path = str(tmp_path)
    assert export_csv(spark.range(5), path) == export_csv(spark.range(2), path) == path
    assert read_ids_with_plain_spark(spark, path) == [0, 1]

    failing_expr = F.when(F.col("id") < 9, F.col("id")).otherwise(
        F.raise_error("broken row")
    )
    with pytest.raises(PySparkException, match="broken row"):
        export_csv(
            spark.range(10, numPartitions=1).select(failing_expr.alias("id")), path
        )
    assert export_csv(spark.range(0), path) is None and "no rows" in caplog.text
    assert read_ids_with_plain_spark(spark, path) == [0, 1]
    (superseded_dir,) = list_superseded_exports(spark, path)
    assert read_ids_with_plain_spark(spark, superseded_dir) == [0, 1, 2, 3, 4]


def test_export_preserves_unrelated_files(spark, tmp_path):
    unrelated_files = [
        "notes.txt",
        "part-00000.csv",
        "export-000001-by-hand.csv",
        "_SUCCESS",
    ]
    for name in unrelated_files:
        (tmp_path / name).write_text(name)
    for size in (5, 2):
        export_csv(spark.range(size), str(tmp_path))
    assert [
        (tmp_path / name).read_text() for name in unrelated_files
    ] == unrelated_files


def test_failed_export_swap_is_rolled_back(spark, tmp_path, monkeypatch):
    original_move_to = Location.move_to

    def fail_on_new_success_marker(source, target):
        if target.path.endswith("_export-000002-_SUCCESS"):
            raise PermissionError(target.path)
        original_move_to(source, target)

    export_csv(spark.range(5), str(tmp_path))
    monkeypatch.setattr(Location, "move_to", fail_on_new_success_marker)
    with pytest.raises(PermissionError):
        export_csv(spark.range(2), str(tmp_path))
    assert read_ids_with_plain_spark(spark, tmp_path) == [0, 1, 2, 3, 4]
    export_csv(spark.range(3), str(tmp_path))
    assert read_ids_with_plain_spark(spark, tmp_path) == [0, 1, 2]


def test_empty_dataframe_writes_no_files(spark, tmp_path):
    assert export_csv(spark.range(0), str(tmp_path)) is None
    assert not any(tmp_path.iterdir())
