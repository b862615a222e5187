"""Ingest CSV payment deliveries incrementally, appending new ones and overwriting corrected ones.

A ledger is three tables in one folder: ``accepted`` holds the typed rows of all deliveries,
``quarantine`` the raw rows with an unparseable number, and ``versions`` each delivery's current
version. ``versions`` is written last, so an interrupted load can safely be retried.
"""

import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.functions.text import is_blank
from munipanel.operators.frames import literal_frame, union_by_name
from munipanel.session import single_file_per_task, concurrent_partition_writes
from munipanel.sources.csv import read_csv
from munipanel.sources.schemas import (
    PAYMENT_NUMERIC_TYPES,
    PAYMENT_TYPES,
    PAYMENT_STRING_SCHEMA,
    to_ddl,
)
from munipanel.sources.scratch import StagedResult
from munipanel.sources.tables import TableLayout, StoredTable

logger = logging.getLogger(__name__)

DELIVERY_KEY = ["programa", "entrega"]
_KEY_SCHEMA = "programa string, entrega string"
_VERSIONS_SCHEMA = f"{_KEY_SCHEMA}, versao int"


@dataclass(frozen=True)
class Delivery:
    """One ``version`` of a programme's named delivery, stored as a CSV file or folder at ``path``."""

    programme: str
    name: str
    path: str
    version: int = 1
    line_end: str = "\n"

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[A-Za-z0-9.-][\w.-]*", part, re.ASCII) for part in self.key
        ):
            raise ValueError(
                f"{self.key} may hold only letters, digits, '.', '-' and '_'"
            )

    @property
    def key(self) -> tuple[str, str]:
        """The ``(programme, name)`` key that identifies the delivery across versions."""
        return self.programme, self.name


class DeliveryLedger:
    """A ledger of deliveries stored under ``path``, created on the first load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.accepted = StoredTable(
            spark, f"{path}/accepted", TableLayout(partition_by=DELIVERY_KEY)
        )
        self.quarantine = StoredTable(spark, f"{path}/quarantine", self.accepted.layout)
        self.versions = StoredTable(
            spark, f"{path}/versions", TableLayout(key=DELIVERY_KEY)
        )

    def load(self, deliveries: Iterable[Delivery]) -> None:
        """Load each delivery, parsing its files once and overwriting any earlier version.

        A version that isn't higher than the stored one is skipped without being read. A file whose
        columns don't match the payment schema fails the load before any rows change.
        """
        self._create_tables()
        if not (pending := self._due(deliveries)):
            return
        # Each staged file holds a single delivery, so reading one file per task avoids a sort.
        with (
            StagedResult(union_by_name(map(self._parse, pending.values()))) as parsed,
            single_file_per_task(self.spark),
            concurrent_partition_writes(self.spark, partitions=1),
        ):
            is_unparseable = _has_unparseable_number()
            for table, df in [
                (
                    self.accepted,
                    cast_numeric_columns(parsed.rows.filter(~is_unparseable)),
                ),
                (self.quarantine, parsed.rows.filter(is_unparseable)),
            ]:
                table.replace_partitions(
                    df, lambda partition: (*partition.values(),) in pending
                )
        self.versions.upsert(self._as_versions(pending.values()))

    def report(self) -> DataFrame:
        """Return each non-empty delivery's version, accepted and quarantined counts, and accepted amount."""
        is_accepted = F.col("accepted").isNotNull()
        combined_df = union_by_name(
            [
                self.accepted.read().withColumn("accepted", F.lit(True)),
                self.quarantine.read().select(*DELIVERY_KEY),
            ]
        )
        totals_df = combined_df.groupBy(*DELIVERY_KEY).agg(
            F.count_if(is_accepted).alias("qtd_aceitas"),
            F.count_if(~is_accepted).alias("qtd_quarentena"),
            F.sum("valor_parcela").alias("valor_total"),
        )
        return self.versions.read().join(totals_df, DELIVERY_KEY, "right")

    def _create_tables(self) -> None:
        for table, schema in [
            (self.accepted, f"{to_ddl(PAYMENT_TYPES)}, {_KEY_SCHEMA}"),
            (self.quarantine, f"{PAYMENT_STRING_SCHEMA}, {_KEY_SCHEMA}"),
            (self.versions, _VERSIONS_SCHEMA),
        ]:
            if not table.exists():
                table.replace(literal_frame(self.spark, [], schema))

    def _due(self, deliveries: Iterable[Delivery]) -> dict[tuple[str, str], Delivery]:
        """Return the latest version of each delivery, if it is newer than the stored version."""
        pending = {
            delivery.key: delivery
            for delivery in sorted(deliveries, key=attrgetter("version"))
        }
        incoming_df = self._as_versions(pending.values())
        for *key, stored_version in (
            self.versions.read().join(incoming_df, DELIVERY_KEY, "semi").collect()
        ):
            if stored_version >= pending[*key].version:
                logger.warning(
                    "skipping %s, as version %d is stored",
                    pending.pop((*key,)),
                    stored_version,
                )
        return pending

    def _parse(self, delivery: Delivery) -> DataFrame:
        raw_df = read_csv(
            self.spark, delivery.path, PAYMENT_STRING_SCHEMA, delivery.line_end
        )
        return raw_df.withColumns(
            dict(zip(DELIVERY_KEY, map(F.lit, delivery.key), strict=True))
        )

    def _as_versions(self, deliveries: Iterable[Delivery]) -> DataFrame:
        rows = [(*delivery.key, delivery.version) for delivery in deliveries]
        return literal_frame(self.spark, rows, _VERSIONS_SCHEMA)


def cast_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the numeric payment columns from strings; unparseable values become null."""
    return raw_df.withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in PAYMENT_NUMERIC_TYPES.items()
        }
    )


def _has_unparseable_number() -> Column:
    cast_failures = [
        F.col(name).isNotNull()
        & F.col(name).try_cast(data_type).isNull()
        & ~is_blank(F.col(name))
        for name, data_type in PAYMENT_NUMERIC_TYPES.items()
    ]
    return reduce(or_, cast_failures)
