"""Joins for large tables with skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.operators.frames import union_by_name, unique_column_name
from munipanel.operators.sketches import find_frequent_values
from munipanel.sources.scratch import StagedResult

# Broadcast thresholds: maximum Parquet size and maximum row count.
BROADCAST_BYTES = 10 * 2**20
MAX_BROADCAST_ROWS = 500_000

# A key is hot if it has at least this share of the rows. Hot keys are salted across this many
# buckets, which reduces even a key present in every row to the same share per bucket.
HOT_KEY_SHARE = 0.001
NUM_SALT_BUCKETS = 1000

# Approximate maximum rows per key and side that ``join_many_to_many`` assigns to one task.
TILE_ROWS = 2000


class LookupTable(StagedResult):
    """A lookup table joined on ``key``, materialized so that its size is known.

    A small table is broadcast, which avoids shuffling the other side. Otherwise, hot keys on the
    other side are detected with a sketch and salted. Adaptive query execution alone would miss some
    skew because it measures compressed bytes, and duplicate rows compress to almost nothing.
    """

    def __init__(self, table: DataFrame, *key: str) -> None:
        super().__init__(table)
        self.key = list(key)

    @property
    def is_small(self) -> bool:
        """Whether the table is broadcast. If not, ``join`` scans its input's keys an extra time."""
        return self.size <= BROADCAST_BYTES and self.count <= MAX_BROADCAST_ROWS

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to this table with a ``left``, ``inner``, ``semi`` or ``anti`` join."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self.key, how)

        is_hot = has_hot_key(rows, self._key_hash())
        # Salt by partition ID because, unlike a random salt, it is stable across task retries.
        row_salt = F.when(is_hot, F.spark_partition_id() % NUM_SALT_BUCKETS).otherwise(
            0
        )
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
        )
        salt_col = unique_column_name("salt", rows, self.rows)
        replicated_df = self.rows.withColumn(salt_col, all_salts).hint("merge")
        return (
            rows.withColumn(salt_col, row_salt)
            .join(replicated_df, [*self.key, salt_col], how)
            .drop(salt_col)
        )

    def _key_hash(self) -> Column:
        # Equal keys must have the same hash on both sides, even if one side uses a narrower type.
        schema = self.rows.schema
        return F.xxhash64(
            *(F.col(name).try_cast(schema[name].dataType) for name in self.key)
        )


def has_hot_key(rows: DataFrame, key_hash: Column) -> Column:
    """Sketch ``rows`` and return a predicate for its hot keys (at most 2 / ``HOT_KEY_SHARE``)."""
    hot_keys_df = find_frequent_values(
        rows.select(key_hash.alias("hash")), [], "hash", HOT_KEY_SHARE
    )
    return key_hash.isin([row.hash for row in hot_keys_df.collect()])


def join_many_to_many(left_df: DataFrame, right_df: DataFrame, *key: str) -> DataFrame:
    """Inner join two materialized tables that may both have any number of rows per ``key``.

    For a skewed key, each side's rows are hashed into buckets and replicated across the other
    side's buckets, so that each bucket pair (tile) can be joined by a separate task.
    """
    sides = {"left_band": left_df, "right_band": right_df}
    tagged_keys_df = union_by_name(
        df.select(*key, F.lit(True).alias(side)) for side, df in sides.items()
    )
    bucket_counts_df = tagged_keys_df.groupBy(*key).agg(
        *(F.ceil(F.count(side) / TILE_ROWS).alias(side) for side in sides)
    )
    skewed_keys = LookupTable(
        bucket_counts_df.filter(F.col("left_band") * F.col("right_band") > 1), *key
    )

    def assign_buckets(side: str, other_side: str) -> DataFrame:
        # The scan position distinguishes duplicate rows and is stable across task retries.
        row_id_col = unique_column_name("position", sides[side])
        df = skewed_keys.join(
            sides[side].withColumn(row_id_col, F.monotonically_increasing_id())
        )
        bucket_exprs = {
            side: F.zeroifnull(F.pmod(F.xxhash64(row_id_col), side)),
            other_side: F.sequence(F.lit(0), F.zeroifnull(F.col(other_side) - 1)),
        }
        return (
            df.withColumns(bucket_exprs)
            .withColumn(other_side, F.explode(other_side))
            .drop(row_id_col)
        )

    joined_df = assign_buckets("left_band", "right_band").join(
        assign_buckets("right_band", "left_band"), [*key, *sides]
    )
    return joined_df.drop(*sides)
