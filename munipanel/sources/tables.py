"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones are committed, and Spark has
no ``MERGE`` for it. Each write therefore goes to a new load folder and is then committed by a small
snapshot manifest in ``_editions``, which maps each partition to the load that contains it::

    TABLE/_loads/load_id=000001-5f0c.../data_referencia=2023-12-01/part-....parquet
    TABLE/_loads/load_id=000002-91ab.../data_referencia=2024-12-01/part-....parquet
    TABLE/_editions/000002.json

Readers use the latest snapshot. They never see uncommitted files from an aborted run, and an
existing DataFrame stays pinned to the snapshot it was opened on. This module deletes nothing:
``unused_folders`` lists what a retention job may remove. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from munipanel.operators.frames import create_empty_df
from munipanel.sources.files import Location

logger = logging.getLogger(__name__)


class MissingTableError(FileNotFoundError):
    """Raised when an operation requires a table that has not been written yet."""


class DuplicateKeyError(ValueError):
    """Raised when the rows to upsert contain duplicate keys."""


class IncompatibleTargetError(FileExistsError):
    """Raised when a target already contains something other than a ``StoredTable``."""


@dataclass(frozen=True)
class TableLayout:
    """A table's key, partitioning and clustering. The key must determine the partition values."""

    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()


@dataclass(frozen=True)
class _Snapshot:
    number: int
    schema: StructType
    load_of_partition: dict[str, str]


class StoredTable:
    """A versioned Parquet table at ``path``. ``layout`` is only needed for writes."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout or TableLayout()
        self._loads = Location(spark, path) / "_loads"
        self._editions = Location(spark, path) / "_editions"
        self._opened: tuple[_Snapshot, DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return self._newest_number() > 0

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._read(self._newest())

    def partitions(self) -> list[dict[str, str]]:
        """Return each partition's column values, as encoded in its folder path."""
        return [*map(_parse_partition_values, self._newest().load_of_partition)]

    def replace(self, df: DataFrame) -> None:
        """Create or overwrite the table with ``df``. Fails if the path contains unrelated data."""
        location = Location(self.spark, self.path)
        if location.is_file() or location.last("[^_.]*"):
            raise IncompatibleTargetError(f"{self.path} already holds other data")
        self._publish(self._newest_number() + 1, df, kept={})

    def replace_partitions(
        self, df: DataFrame, predicate: Callable[[dict[str, str]], bool]
    ) -> None:
        """Replace the partitions that match ``predicate`` with the partitions of ``df``.

        Other partitions are not read or written.
        """
        snapshot = self._newest()
        existing = snapshot.load_of_partition
        retained = {
            name: load
            for name, load in existing.items()
            if not predicate(_parse_partition_values(name))
        }
        self._publish(snapshot.number + 1, self._conform(df, snapshot), retained)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by key, overwriting matched rows and inserting unmatched ones.

        Only the affected partitions are read and rewritten. ``df`` is evaluated more than once,
        so the caller should materialize or cache it.
        """
        snapshot = self._newest()
        df = self._conform(df, snapshot)
        partition_filter = self._touched_partitions(df)
        if partition_filter is None:
            logger.info("there are no rows to upsert, so %s stays as it is", self.path)
            return
        unchanged_df = (
            self._read(snapshot)
            .filter(partition_filter)
            .join(df, list(self.layout.key), "anti")
        )
        merged_df = df.unionByName(unchanged_df)
        self._publish(snapshot.number + 1, merged_df, kept=snapshot.load_of_partition)

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by replaced partitions and aborted runs."""
        snapshot = self._newest()
        used = {
            f"{load}/{name}".rstrip("/")
            for name, load in snapshot.load_of_partition.items()
        }
        depth = max((folder.count("/") for folder in used), default=0)
        unused = []
        for load in self._loads.glob("load_id=*"):
            if load in snapshot.load_of_partition.values():
                unused += sorted(set(self._loads.glob(load + "/*=*" * depth)) - used)
            elif load < f"load_id={snapshot.number + 1:06d}":
                # A load with a higher version may belong to a write that is still in progress.
                unused.append(load)
        return [f"{self._loads.path}/{folder}" for folder in unused]

    def write_files(self, df: DataFrame, folder: str) -> None:
        """Write the data files of one load using the table's layout.

        Rebalancing spreads a large partition over many tasks without a sampling pass. Each file is
        sorted by the clustering columns, so readers can skip row groups using their statistics.
        """
        if self.layout.cluster_by:
            rebalanced_df = df.hint(
                "rebalance", *(self.layout.partition_by or self.layout.cluster_by)
            )
            df = rebalanced_df.sortWithinPartitions(
                *self.layout.partition_by, *self.layout.cluster_by
            )
        df.write.partitionBy(*self.layout.partition_by).parquet(folder)

    def _publish(self, version: int, df: DataFrame, kept: dict[str, str]) -> None:
        load = f"load_id={version:06d}-{uuid.uuid4().hex}"
        folder = self._loads / load
        self.write_files(df, folder.path)
        pattern = "/".join(f"{column}=*" for column in self.layout.partition_by)
        new_partitions = dict.fromkeys(folder.glob(pattern) if pattern else [""], load)
        manifest = {
            "schema": df.schema.toNullable().jsonValue(),
            "partitions": kept | new_partitions,
        }
        (self._editions / f"{version:06d}.json").create_text(
            json.dumps(manifest, indent=1)
        )
        logger.info("published edition %d of %s", version, self.path)

    def _newest_number(self) -> int:
        latest_manifest = self._editions.last("*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def _newest(self) -> _Snapshot:
        version = self._newest_number()
        if version == 0:
            raise MissingTableError(f"there is no table at {self.path}")
        manifest = json.loads((self._editions / f"{version:06d}.json").read_text())
        return _Snapshot(
            version, StructType.fromJson(manifest["schema"]), manifest["partitions"]
        )

    def _read(self, snapshot: _Snapshot) -> DataFrame:
        """Read a snapshot. Snapshots are immutable, so repeated reads reuse the file listing."""
        if self._opened is None or self._opened[0] != snapshot:
            self._opened = snapshot, self._open(snapshot)
        return self._opened[1]

    def _open(self, snapshot: _Snapshot) -> DataFrame:
        if not snapshot.load_of_partition:
            return create_empty_df(self.spark, snapshot.schema)
        base_path = self._loads.path
        folders = [
            f"{base_path}/{load}/{name}"
            for name, load in snapshot.load_of_partition.items()
        ]
        reader = self.spark.read.schema(snapshot.schema).option("basePath", base_path)
        return reader.parquet(*folders).to(snapshot.schema)

    def _conform(self, df: DataFrame, snapshot: _Snapshot) -> DataFrame:
        expected_types = {
            field.name: field.dataType.simpleString() for field in snapshot.schema
        }
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"{self.path} holds the columns {expected_types}, not {dict(df.dtypes)}"
            )
        return df.select(*expected_types)

    def _touched_partitions(self, df: DataFrame) -> Column | None:
        """Check ``df`` for duplicate keys and return its partition filter, or None if empty."""
        partition_columns = list(self.layout.partition_by)
        key_counts_df = df.groupBy(
            *dict.fromkeys([*partition_columns, *self.layout.key])
        ).count()
        # Compare as strings, which round-trip for any value; dates before the year 1000 don't.
        partition_key = F.struct(*partition_columns).cast("string")
        max_key_counts = dict(
            key_counts_df.groupBy(partition_key).agg(F.max("count")).collect()
        )
        if max(max_key_counts.values(), default=0) > 1:
            raise DuplicateKeyError(
                f"the rows for {self.path} repeat a key of {self.layout.key}"
            )
        return partition_key.isin(*max_key_counts) if max_key_counts else None


def _parse_partition_values(partition: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in partition.split("/") if segment)
