"""Exact monthly distinct counts, optimised for values that recur across months."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.functions.month_sets import collect_months, has_month
from munipanel.functions.periods import ALL_MONTHS

# An aggregate function that can merge its own partial results (e.g. sum or max), and its input.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def count_distinct_by_month(
    df: DataFrame,
    by: Sequence[str],
    distinct_col: str,
    count_name: str,
    aggregates: Mapping[str, AggregateSpec],
    months: Sequence[int] = ALL_MONTHS,
) -> DataFrame:
    """Compute the distinct count and ``aggregates`` per ``by``, ``ano`` and ``mes``.

    ``distinct_col`` must not be null, and only the given ``months`` are reported.
    ``count_distinct`` would shuffle one row per value and month. Pivoting the months into one row
    per value and year shuffles up to 12 times fewer rows. Both approaches partition a skewed group
    by value.
    """
    per_value_df = df.groupBy(*by, "ano", distinct_col).agg(
        collect_months(F.col("mes")).alias("months"),
        *(
            agg_fn(F.when(F.col("mes") == month, value)).alias(f"{name}_{month}")
            for name, (agg_fn, value) in aggregates.items()
            for month in months
        ),
    )

    def aggregate_month(month: int) -> Column:
        return F.struct(
            F.lit(month).cast("long").alias("mes"),
            F.count_if(has_month(F.col("months"), F.lit(month))).alias(count_name),
            *(
                agg_fn(F.col(f"{name}_{month}")).alias(name)
                for name, (agg_fn, _) in aggregates.items()
            ),
        )

    per_year_df = per_value_df.groupBy(*by, "ano").agg(
        F.array(*map(aggregate_month, months)).alias("figures")
    )
    return per_year_df.select(*by, "ano", F.inline("figures")).filter(
        F.col(count_name) > 0
    )
