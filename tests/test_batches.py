from pyspark.sql import functions as F

from munipanel.sources import batches
from tests.compare import assert_rows_equal


def test_append_is_idempotent_and_compacts_batches_in_tiers(
    spark, frame, tmp_path, monkeypatch
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    monkeypatch.setattr(batches, "FAN_IN", 2)
    table = batches.BatchedTable(spark, str(tmp_path), sum_by_key, ["key"])
    partition_history = []
    for batch_id in (0, 1, 1, 2, 3, 0, 4, 6, 7):
        rows = [("all", 1), (f"n{batch_id % 2}", batch_id)]
        table.append(frame(rows, "key string, amount long"), batch_id)
        partition_history.append(
            sorted(
                int(partition[batches.BATCH_ID_COLUMN])
                for partition in table.table.partitions()
            )
        )
    assert partition_history == [
        [0],
        [1],
        [1],
        [1, 2],
        [3],
        [3],
        [3, 4],
        [3, 4, 6],
        [7],
    ]
    assert_rows_equal(table.read(), [("all", 7), ("n0", 12), ("n1", 11)])
