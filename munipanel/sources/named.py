"""Stored tables registered in the session catalog so that SQL can query them by name.

Each snapshot is registered as an external Parquet table with the stored table's partitioning and
folders. The table name itself is a view over the latest snapshot. Redefining a view is atomic, so
queries never see a partial load.

Wherever a table is expected, a string containing a slash is a path; any other is a table name.
"""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from munipanel.sources.files import Location
from munipanel.sources.tables import (
    IncompatibleTargetError,
    TableLayout,
    MissingTableError,
    StoredTable,
)

_TABLE_NAME_PATTERN = re.compile(r"(?:(\w+)\.)?(\w+)", re.ASCII)

# View property keys for the storage path and the current snapshot's external table.
_PATH = "munipanel.path"
_EDITION = "munipanel.edition"


class NamedTable(StoredTable):
    """A table registered as ``name`` or ``database.name``. The database is created if missing.

    ``path`` defaults to the location already registered for the name, or else to a folder under
    the database location. A name used by an unrelated table or view is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        layout: TableLayout | None = None,
        path: str | None = None,
    ) -> None:
        if not (match := _TABLE_NAME_PATTERN.fullmatch(name.lower())):
            raise ValueError(
                f"{name!r} is neither a path, which has a slash, nor a table's name"
            )
        self.spark = spark
        self._database = match[1] or spark.catalog.currentDatabase()
        self.name = f"{self._database}.{match[2]}"
        properties = self._properties()
        if properties is not None and _PATH not in properties:
            raise IncompatibleTargetError(
                f"{self.name} is already the name of another table"
            )
        path = (
            path
            or (properties or {}).get(_PATH)
            or f"{self._database_folder()}/{match[2]}"
        )
        super().__init__(spark, Location(spark, path).absolute(), layout)

    def register(self) -> None:
        """Register the latest snapshot and point the view at it. Called after every write."""
        snapshot = self._newest()
        loads_path = self._loads.path
        snapshot_table = f"{self.name}__{uuid.uuid4().hex[:12]}"
        old_properties = self._properties()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")

        create_sql = (
            f"CREATE TABLE {snapshot_table} ({snapshot.schema.toDDL()}) USING parquet"
        )
        folders = [
            f"{loads_path}/{load}/{name}"
            for name, load in snapshot.load_of_partition.items()
        ]
        if self.layout.partition_by:
            columns = ", ".join(map(_quote_identifier, self.layout.partition_by))
            self.spark.sql(
                f"{create_sql} PARTITIONED BY ({columns}) LOCATION {_quote_literal(loads_path)}"
            )
            if clauses := " ".join(map(_partition_clause, self.partitions(), folders)):
                self.spark.sql(f"ALTER TABLE {snapshot_table} ADD {clauses}")
        else:
            self.spark.sql(f"{create_sql} LOCATION {_quote_literal(folders[0])}")

        query = f"SELECT {', '.join(map(_quote_identifier, snapshot.schema.names))} FROM {snapshot_table}"
        properties_sql = f"TBLPROPERTIES ('{_PATH}' = {_quote_literal(self.path)}, '{_EDITION}' = '{snapshot_table}')"
        if old_properties is None:
            self.spark.sql(f"CREATE VIEW {self.name} {properties_sql} AS {query}")
        else:
            self.spark.sql(f"ALTER VIEW {self.name} AS {query}")
            self.spark.sql(f"ALTER VIEW {self.name} SET {properties_sql}")
            # The table is external, so this drops its catalog entry without deleting any files.
            self.spark.sql(f"DROP TABLE IF EXISTS {old_properties[_EDITION]}")

    def _publish(self, version: int, df: DataFrame, kept: dict[str, str]) -> None:
        super()._publish(version, df, kept)
        self.register()

    def _properties(self) -> dict[str, str] | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _database_folder(self) -> str:
        if self.spark.catalog.databaseExists(self._database):
            return unquote(self.spark.catalog.getDatabase(self._database).locationUri)
        return f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{self._database}.db"


def open_table(
    spark: SparkSession, target: str, layout: TableLayout | None = None
) -> StoredTable:
    """Return a writable table for ``target``, which is a path or a table name."""
    return (StoredTable if "/" in target else NamedTable)(spark, target, layout)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a ``StoredTable``, a Parquet file or folder, or any table in the session catalog."""
    stored_table = StoredTable(spark, name)
    if stored_table.exists():
        return stored_table.read()
    if Location(spark, name).exists():
        return spark.read.parquet(name)
    if "/" not in name and spark.catalog.tableExists(name):
        return spark.table(name)
    if _TABLE_NAME_PATTERN.fullmatch(name):
        # Without a metastore, catalog entries don't persist, but the files stay in the warehouse.
        return NamedTable(spark, name).read()
    raise MissingTableError(f"there is no table {name}")


def _partition_clause(values: dict[str, str], folder: str) -> str:
    spec = ", ".join(
        f"{_quote_identifier(name)} = {_quote_literal(unquote(values[name]))}"
        for name in values
    )
    return f"PARTITION ({spec}) LOCATION {_quote_literal(folder)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
