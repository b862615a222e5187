"""Mergeable, bounded-size sketches for approximate aggregation without shuffling every value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
DISTINCT_SKETCH_BITS = 13

MERGE_SHARDS = 256


def distinct_sketch(values: Column) -> Column:
    """Aggregate ``values`` into a HyperLogLog sketch for distinct counting."""
    return F.hll_sketch_agg(values, DISTINCT_SKETCH_BITS)


def task_shard() -> Column:
    """Return a grouping column that assigns each partition to one of ``MERGE_SHARDS`` shards.

    Global sketches are merged within shards first, so that no single task has to merge every
    partial sketch.
    """
    return (F.spark_partition_id() % MERGE_SHARDS).alias("shard")


def find_frequent_values(
    df: DataFrame, by: Sequence[str], value_col: str, min_share: float
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of their group, in a single scan.

    Returns ``by``, ``value_col``, a frequency ``estimate`` and the group's exact non-null count as
    ``total``. There are no false negatives. Estimates never undercount, and overcount by less than
    ``min_share * total / 2``.
    """
    # The error of a frequent-items sketch is at most 3.5 / max_items_tracked of the total.
    max_items_tracked = F.lit(math.ceil(8 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    shards_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, task_shard())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(value_col), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # The constant grouping key prevents empty input from producing an unreadable sketch.
    merged_df = shards_df.groupBy(*by, F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    candidates = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    estimates_df = merged_df.select(
        *by, F.inline(candidates).alias(value_col, "estimate"), "total"
    )
    return estimates_df.filter(F.col("estimate") / F.col("total") >= min_share)
