"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Files there outlive any executor, so losing one never loses an intermediate result.
"""

import re
import tempfile
from collections.abc import Sequence
from functools import cache, cached_property
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from munipanel.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _local_scratch_root(spark)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder, to be deleted on application exit."""
    return TemporaryFolder(spark, shared_folder(spark), label).path


class StagedResult:
    """A DataFrame eagerly written to the shared folder as Parquet and read back as ``rows``.

    Unlike a checkpoint, the files give Spark accurate size statistics for planning later joins.
    The ``partition_by`` columns come last in ``rows``, and filters on them prune partitions.
    Calling ``close`` or exiting the context manager deletes the files.
    """

    def __init__(
        self,
        rows: DataFrame,
        spark: SparkSession | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        spark = spark or rows.sparkSession
        self._folder = TemporaryFolder(spark, shared_folder(spark), "stage")
        rows.write.parquet(
            f"{self._folder.path}/rows", partitionBy=partition_by or None
        )
        self.rows = spark.read.schema(rows.schema).parquet(f"{self._folder.path}/rows")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.close()

    @cached_property
    def size(self) -> int:
        """The total size of the staged files in bytes."""
        return self._folder.size()

    @cached_property
    def count(self) -> int:
        """The row count, read from the Parquet footers."""
        return self.rows.count()

    def close(self) -> None:
        """Delete the staged files. DataFrames derived from ``rows`` can no longer be evaluated."""
        self._folder.close()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a ``StagedResult`` retained until application exit, and read it back.

    Use this for an intermediate result that the caller's returned plan reads more than once.
    """
    return StagedResult(rows).rows


@cache
def _local_scratch_root(spark: SparkSession) -> str:
    return TemporaryFolder(
        spark, f"file:{Path(tempfile.gettempdir()).resolve()}", "munipanel"
    ).path
