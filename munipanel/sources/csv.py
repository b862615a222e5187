"""CSV I/O that preserves every character: UTF-8, a header, commas, and quotes escaped by doubling.

Nulls and empty strings are both written as an empty field and read back as null.
"""

import logging
import re
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from munipanel.sources.files import Location

logger = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Each export is staged in its own subfolder here, hidden from readers of the export path. Its files
# are then moved to the export path, prefixed with the subfolder name, and moved back when replaced.
_STAGING_FOLDER = "_exports"
_EXPORT_PATTERN = "export-" + "[0-9]" * 6
_SUCCESS_MARKER = "_SUCCESS"
_PUBLISHED_FILE_PATTERN = re.compile(
    r"_?(export-\d{6})-(_SUCCESS|part-\d+-[0-9a-f-]{36}-c\d+\.csv)"
)

# Multiline CSV is not splittable: each file is read by a single task, so cap its size.
ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV files, each with a header. ``folder`` must not already exist."""
    writer = df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(*partition_by).csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    line_sep: str = "\n",
    files: str = "*",
) -> DataFrame:
    """Read the CSV files at ``path`` that match the ``files`` glob.

    Fails if a header or record doesn't match ``schema``.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, lineSep=line_sep, pathGlobFilter=files
    )
    return reader.csv(path, schema, enforceSchema=False, mode="FAILFAST")


def export_csv(df: DataFrame, path: str) -> str | None:
    """Publish ``df`` as CSV part files directly under ``path`` and return that path.

    The previous export stays in place until the new one is fully written, so it survives a failed
    export. The ``_export-*_SUCCESS`` marker is absent only while the part files are swapped.
    Unrelated files are left untouched. If ``df`` is empty, do nothing and return None.
    """
    if df.isEmpty():
        logger.warning("there are no rows to export, so %s stays as it is", path)
        return None
    root = Location(df.sparkSession, path)
    last_id = (root / _STAGING_FOLDER).last(_EXPORT_PATTERN)
    export_id = (
        f"export-{int(last_id.removeprefix('export-')) + 1 if last_id else 1:06d}"
    )
    staging = root / _STAGING_FOLDER / export_id
    write_csv(df, staging.path)

    published = filter(
        None, map(_PUBLISHED_FILE_PATTERN.fullmatch, root.glob("*export-*"))
    )
    moves = [
        (root / match[0], root / _STAGING_FOLDER / match[1] / match[2])
        for match in published
    ]
    moves += [
        (staging / part, root / f"{export_id}-{part}")
        for part in staging.glob("part-*.csv")
    ]
    moves += [(staging / _SUCCESS_MARKER, root / f"_{export_id}-{_SUCCESS_MARKER}")]
    with ExitStack() as rollback:
        for source, target in moves:
            source.move_to(target)
            rollback.callback(target.move_to, source)
        rollback.pop_all()
    logger.info("published %s in %s", export_id, root.path)
    return root.path


def list_superseded_exports(spark: SparkSession, path: str) -> list[str]:
    """List the folders of replaced and failed exports that a retention job may delete."""
    root = Location(spark, path)
    marker = root.last(f"_{_EXPORT_PATTERN}-{_SUCCESS_MARKER}")
    current_id = _PUBLISHED_FILE_PATTERN.fullmatch(marker)[1] if marker else ""
    export_ids = (root / _STAGING_FOLDER).glob(_EXPORT_PATTERN)
    return [
        f"{root.path}/{_STAGING_FOLDER}/{export_id}"
        for export_id in export_ids
        if export_id < current_id
    ]
