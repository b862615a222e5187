"""Exact ranks and quantiles for groups of any size.

Both a window over a group and Spark's exact ``percentile`` process the whole group in one task.
These operators instead range-partition the rows into evenly sized slices, rank each slice
independently, and offset the ranks by the totals of the preceding slices.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from munipanel.sources.scratch import materialize

# Sort + ``limit(n)`` sends n rows from every partition to one task, so use it only for small n.
SINGLE_TASK_ROWS = 1000


def with_running_total(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight`` as ``before``, and its sum as ``total``.

    Null keys form their own group.
    """
    # Materialize so that both uses below see the same sampled partition boundaries.
    partitioned_df = materialize(
        rows.repartitionByRange(*by, *order_by).withColumns(
            {
                "_slice": F.struct(*by, F.spark_partition_id().alias("_number")),
                "_weight": weight,
            }
        )
    )
    group_window = Window.partitionBy(*(F.col("_slice")[name] for name in by))
    offsets_df = (
        partitioned_df.groupBy("_slice")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_slice",
            _preceding_weight(group_window.orderBy("_slice._number")).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    local_running_sum = _preceding_weight(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return partitioned_df.join(offsets_df, "_slice").select(
        *rows.columns, (F.col("_offset") + local_running_sum).alias("before"), "total"
    )


def compute_value_ranks(
    rows: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Rank each group's distinct non-null values.

    ``count`` is the value's frequency, ``before`` is the number of rows with a smaller value, and
    ``total`` is the group's non-null count.
    """
    counts_df = (
        rows.filter(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
    )
    return with_running_total(counts_df, by, [value_col], F.col("count"))


def compute_exact_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per group, with one column for each entry in ``probabilities``.

    For n non-null values in ascending order, quantile q is the value at position ceil(q * n).
    Groups with only null values are omitted.
    """

    def quantile(probability: float) -> Column:
        position = F.ceil(F.col("total") * F.lit(Decimal(str(probability))))
        return F.min(
            F.when(F.col("before") + F.col("count") >= position, F.col(value_col))
        )

    quantiles = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return compute_value_ranks(rows, by, value_col).groupBy(*by).agg(*quantiles)


def top_n_rows(rows: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return a materialized table's first ``n`` rows by ``order_by``. Output may be unsorted."""
    if n <= SINGLE_TASK_ROWS:
        return rows.orderBy(*order_by).limit(n)
    if n >= rows.count():
        return rows
    ranked_df = with_running_total(rows, [], order_by, F.lit(1))
    return ranked_df.filter(F.col("before") < n).select(*rows.columns)


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def _preceding_weight(ordered_window: WindowSpec) -> Column:
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("_weight").over(running_window) - F.col("_weight")
