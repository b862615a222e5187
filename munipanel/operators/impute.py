"""Median computation and null imputation for numeric columns.

Medians are not interpolated: the lower of the two middle values is used, so imputation preserves
column types. NaN is not treated as missing. It is never replaced and sorts above all numbers.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.operators.frames import exact_column
from munipanel.operators.joins import LookupTable
from munipanel.operators.ranking import compute_exact_quantiles

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def approximate_median(values: Column) -> Column:
    """Aggregate ``values`` to an approximate median as a double, using a bounded-size sketch."""
    values = values.cast("double")
    # The sketch can't order NaN, so map NaN to infinity and use counts to distinguish the two.
    sortable_values = F.nanvl(values, F.lit(math.inf))
    median = F.percentile_approx(sortable_values, 0.5, MEDIAN_ACCURACY)
    median_is_nan = (F.count_if(values == math.inf) == 0) | (
        F.count_if(F.isnan(values)) * 2 > F.count(values)
    )
    return F.when((median == math.inf) & median_is_nan, math.nan).otherwise(median)


def approximate_medians(
    table: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute the approximate global median of each column in a single scan."""
    medians = [approximate_median(exact_column(name)).alias(name) for name in columns]
    return table.agg(*medians).first().asDict()


def exact_medians(table: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact global median of each column in a single scan."""
    return compute_group_medians(table, columns, by=[]).first().asDict()


def compute_group_medians(
    table: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per group with the exact median of each column."""
    dtypes = dict(table.dtypes)
    slot_types = sorted({dtypes[name] for name in columns})

    def unpivot_column(column_index: int, name: str) -> Column:
        # All columns are ranked together. One slot per type avoids lossy casts of large integers.
        value = exact_column(name)
        slots = [
            value if dtype == dtypes[name] else F.lit(None).cast(dtype)
            for dtype in slot_types
        ]
        value_struct = F.struct(
            *(slot.alias(f"slot{index}") for index, slot in enumerate(slots))
        )
        struct_or_null = F.when(value.isNotNull(), value_struct)
        return F.struct(
            F.lit(column_index).alias("_column"), struct_or_null.alias("_value")
        )

    unpivoted_df = table.select(
        *by, F.inline(F.array(*(unpivot_column(*item) for item in enumerate(columns))))
    )
    medians_df = compute_exact_quantiles(
        unpivoted_df, [*by, "_column"], "_value", {"_median": 0.5}
    )

    def extract_median(column_index: int, name: str) -> Column:
        slot = F.col("_median")[f"slot{slot_types.index(dtypes[name])}"]
        return F.max(F.when(F.col("_column") == column_index, slot)).alias(name)

    return medians_df.groupBy(*by).agg(
        *(extract_median(*item) for item in enumerate(columns))
    )


def fill_nulls(table: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls in each named column with a constant. Unlike ``fillna``, this preserves NaN."""
    return table.withColumns(
        {
            name: F.coalesce(
                exact_column(name), F.lit(value).cast(table.schema[name].dataType)
            )
            for name, value in fill_values.items()
        }
    )


def fill_with_group_medians(
    table: DataFrame, columns: Sequence[str], by: Sequence[str], count_col: str
) -> DataFrame:
    """Impute nulls with the exact group median, falling back to the global median.

    Adds ``count_col``, the number of imputed values per row. ``table`` is scanned three times, so
    it should be stored or materialized.
    """

    def count_non_null() -> Column:
        return sum(exact_column(name).isNotNull().cast("long") for name in columns)

    medians_df = compute_group_medians(table, columns, by).select(
        *by, F.struct(*columns).alias("_medians")
    )
    joined_df = LookupTable(medians_df, *by).join(
        table.withColumn(count_col, count_non_null())
    )
    group_filled_df = joined_df.withColumns(
        {
            name: F.coalesce(exact_column(name), F.col("_medians")[name])
            for name in columns
        }
    )
    filled_df = fill_nulls(group_filled_df, exact_medians(table, columns))
    return filled_df.select(
        *table.columns, (count_non_null() - F.col(count_col)).alias(count_col)
    )
