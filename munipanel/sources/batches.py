"""Batch-partitioned tables whose append cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munipanel.sources.tables import TableLayout, StoredTable

# Partition column that holds each row's batch ID.
BATCH_ID_COLUMN = "lote"

# Every 8th batch is compacted with the previous 7, every 64th with the previous 63, and so on.
FAN_IN = 8


class BatchedTable:
    """A table partitioned by batch ID, which ``merge`` reduces to one row per key.

    Appends use tiered compaction: after n batches, each row has been rewritten about log(n) times
    and a read merges about log(n) tiers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        cluster_by: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.table = StoredTable(
            spark, path, TableLayout((), [BATCH_ID_COLUMN, *partition_by], cluster_by)
        )
        self._merge = merge

    def last_batch(self) -> int:
        """Return the ID of the latest non-empty batch, or -1 if there is none."""
        partitions = self.table.partitions() if self.table.exists() else []
        return max(
            (int(partition[BATCH_ID_COLUMN]) for partition in partitions), default=-1
        )

    def read(self) -> DataFrame:
        """Read all batches and merge them to one row per key."""
        return self._merge(self.table.read())

    def replace(self, rows: DataFrame, number: int) -> None:
        """Overwrite the table with a single batch of already merged ``rows``."""
        self.table.replace(with_batch_id(rows, number))

    def append(self, rows: DataFrame, number: int) -> None:
        """Append already merged ``rows``, unless this batch or a later one has been written."""
        if not self.table.exists():
            self.replace(rows, number)
        elif number > self.last_batch():
            tier_size = 1
            while (number + 1) % (tier_size * FAN_IN) == 0:
                tier_size *= FAN_IN
            start_id = number + 1 - tier_size
            rows = with_batch_id(rows, number)
            if tier_size > 1:
                tier_df = (
                    self.table.read()
                    .filter(F.col(BATCH_ID_COLUMN) >= start_id)
                    .unionByName(rows)
                )
                rows = with_batch_id(self._merge(tier_df), number)
            self.table.replace_partitions(
                rows, lambda partition: int(partition[BATCH_ID_COLUMN]) >= start_id
            )


def with_batch_id(rows: DataFrame, number: int) -> DataFrame:
    """Add the batch ID column, set to ``number``."""
    return rows.withColumn(BATCH_ID_COLUMN, F.lit(number).cast("long"))
