"""Operators for time series with at most one row per entity and period.

Windows are partitioned by entity, so their size is bounded by the number of periods, regardless of
how many source rows the entity had.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from munipanel.operators.frames import union_by_name
from munipanel.operators.joins import LookupTable


def find_gaps(
    series_df: DataFrame, entity_cols: Sequence[str], period_col: str
) -> DataFrame:
    """Return the ``first`` and ``last`` missing period of each gap between observed periods."""
    previous_period = F.lag(period_col).over(
        Window.partitionBy(*entity_cols).orderBy(period_col)
    )
    gaps_df = series_df.select(
        *entity_cols,
        (previous_period + 1).alias("first"),
        (F.col(period_col) - 1).alias("last")
    )
    return gaps_df.filter(F.col("first") <= F.col("last"))


def with_run_id(
    intervals_df: DataFrame, entity_cols: Sequence[str], start_col: str, length_col: str
) -> DataFrame:
    """Add a ``run`` ID that groups an entity's contiguous intervals. Intervals must not overlap."""
    cumulative_length = F.sum(length_col).over(
        Window.partitionBy(*entity_cols).orderBy(start_col)
    )
    return intervals_df.withColumn(
        "run", F.col(start_col) + F.col(length_col) - cumulative_length
    )


def join_as_of_forward_fill(
    df: DataFrame, history_dfs: Sequence[DataFrame], entity_col: str, period_col: str
) -> DataFrame:
    """As-of join each history column's latest non-null value at or before each row's period.

    All inputs are unioned and sorted in one shuffle, which avoids join fan-out.
    """
    value_cols = [
        name
        for history_df in history_dfs
        for name in history_df.columns
        if name not in (entity_col, period_col)
    ]
    timeline_df = union_by_name([df.withColumn("_wanted", F.lit(True)), *history_dfs])
    running_window = (
        Window.partitionBy(entity_col)
        .orderBy(period_col, F.asc_nulls_first("_wanted"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_values = {
        name: F.last(name, ignorenulls=True).over(running_window) for name in value_cols
    }
    return timeline_df.withColumns(latest_values).filter("_wanted").drop("_wanted")


def join_as_of_strict(
    df: DataFrame, series_df: DataFrame, entity_col: str, period_cols: Sequence[str]
) -> DataFrame:
    """As-of join each row to the latest strictly earlier row of the materialized ``series_df``.

    Unlike in ``join_as_of_forward_fill``, ``df`` may have any number of rows per entity because it
    is never sorted by period. Only the series is, to build validity intervals that cover all time.
    """
    period = F.struct(*period_cols)
    valid_from = F.col("_since")
    valid_to = F.col("_until")
    start_dfs = [
        series_df.withColumn("_since", period).drop(*period_cols),
        series_df.select(entity_col).distinct(),
    ]
    next_start = F.lead(valid_from).over(
        Window.partitionBy(entity_col).orderBy(valid_from.asc_nulls_first())
    )
    intervals = LookupTable(
        union_by_name(start_dfs).withColumn("_until", next_start), entity_col
    )
    in_interval = (valid_from.isNull() | (valid_from < period)) & (
        valid_to.isNull() | (period <= valid_to)
    )
    return intervals.join(df).filter(in_interval).drop("_since", "_until")
