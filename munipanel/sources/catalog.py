"""The source catalog, which maps logical source names to storage locations.

A catalog is a JSON file of named entries grouped by category::

    {"pib": {"pib": {"table": "statistics.gross_product"},
             "gini": {"path": "gini", "format": "csv", "options": {"header": "true"}}}}

Names are unique across categories. Relative paths are resolved against the catalog's folder.
"""

import json
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from importlib import resources
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from munipanel.sources.files import Location
from munipanel.sources.schemas import LANDING_SCHEMAS

Sources = Mapping[str, DataFrame]

# By default a stream silently skips files modified over a week before the newest one. This can
# affect moved files, which keep their modification time.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


class CatalogError(LookupError):
    """Raised when a catalog, category or source is missing or misconfigured."""


@dataclass(frozen=True)
class CatalogEntry:
    """A source definition: either a ``table`` in the Spark catalog or files at a ``path``."""

    category: str
    name: str
    table: str | None = None
    path: str | None = None
    format: str = "parquet"
    schema: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.table is None) == (self.path is None):
            raise CatalogError(f"source {self.name!r} needs either a table or a path")


class Catalog:
    """Reads sources by their logical names.

    ``location`` is either a catalog file ending in ``.json`` or a folder that contains each source
    as ``NAME.parquet``, in which case the packaged ``catalog.json`` is used.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        catalog_location = Location(spark, location)
        if not catalog_location.exists():
            raise CatalogError(f"there is no catalog or source folder at {location}")
        if catalog_location.path.endswith(".json"):
            text = catalog_location.read_text()
            root = catalog_location.absolute().rpartition("/")[0]
        else:
            text = (resources.files(__package__) / "catalog.json").read_text()
            root = catalog_location.path

        self.spark = spark
        self._root = root
        self._entries: dict[str, CatalogEntry] = {}
        for category, source_configs in json.loads(text).items():
            for name, config in source_configs.items():
                if name in self._entries:
                    raise CatalogError(f"source {name!r} is listed in two categories")
                try:
                    self._entries[name] = CatalogEntry(category, name, **config)
                except TypeError as error:
                    raise CatalogError(
                        f"source {name!r} is wrongly described: {error}"
                    ) from error

    def names(self, category: str | None = None) -> list[str]:
        """Return the source names, optionally filtered by category."""
        if category is None:
            return list(self._entries)
        source_names = [
            name for name, entry in self._entries.items() if entry.category == category
        ]
        if not source_names:
            raise CatalogError(f"the catalog has no category {category!r}")
        return source_names

    def entry(self, name: str) -> CatalogEntry:
        """Return the catalog entry for the named source."""
        if name not in self._entries:
            raise CatalogError(f"the catalog has no source {name!r}")
        return self._entries[name]

    def read(self, name: str) -> DataFrame:
        """Read the named source without transforming its columns."""
        entry = self.entry(name)
        reader = self.spark.read.options(**entry.options)
        if entry.table:
            return reader.table(entry.table)
        return reader.load(self._path(entry), entry.format, entry.schema)

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        """Read sources concurrently, since each blocks on a file listing and a footer read."""
        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(self.read), name
                )
                for name in names
            }
        return {name: future.result() for name, future in futures.items()}

    def read_streams(
        self, names: Iterable[str], files_per_batch: int
    ) -> dict[str, DataFrame]:
        """Return a streaming DataFrame over the incoming files of each named source."""
        return {name: self._read_stream(name, files_per_batch) for name in names}

    def _read_stream(self, name: str, files_per_batch: int) -> DataFrame:
        entry = self.entry(name)
        reader = self.spark.readStream.options(
            **_UNLIMITED_FILE_AGE_OPTIONS | entry.options
        )
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if entry.table:
            return reader.table(entry.table)
        schema = entry.schema or LANDING_SCHEMAS.get(name)
        if schema is None:
            raise CatalogError(f"source {name!r} needs a schema to be read as a stream")
        return reader.load(self._path(entry), entry.format, schema)

    def _path(self, entry: CatalogEntry) -> str:
        is_absolute = entry.path.startswith("/") or urlparse(entry.path).scheme
        return entry.path if is_absolute else f"{self._root}/{entry.path}"
