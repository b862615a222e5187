"""Sets of months within a year, encoded as 12-bit masks with January as the lowest bit.

A standard aggregation reduces a person's payments for a year to one bitmask, so downstream
shuffles and sorts process a twelfth of the rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_months(month: Column) -> Column:
    """Aggregate month values (1 to 12) into a bitmask."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1), month.cast("int") - 1))


def has_month(mask: Column, month: Column) -> Column:
    """Return whether ``month`` is set in the bitmask."""
    return F.bit_get(mask, month - 1) == 1


def first_month(mask: Column) -> Column:
    """Return the earliest month in a non-empty bitmask."""
    return F.bit_count(mask.bitwiseXOR(mask - 1))


def months_with_previous(mask: Column, previous_year_mask: Column) -> Column:
    """Return a bitmask of months whose previous month is set, using the prior year for January."""
    return F.shiftleft(mask, 1).bitwiseOR(F.shiftright(previous_year_mask, 11))


def months_with_next(mask: Column, next_year_mask: Column) -> Column:
    """Return a bitmask of months whose next month is set, using the next year for December."""
    return F.shiftright(mask, 1).bitwiseOR(F.shiftleft(next_year_mask, 11))


def run_starts(mask: Column) -> Column:
    """Return a bitmask of the first month in each run of consecutive months."""
    return mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))


def run_length(mask: Column, start_month: Column) -> Column:
    """Count the consecutive months set in the bitmask, beginning at ``start_month``."""
    shifted_mask = F.call_function("shiftright", mask, start_month.cast("int") - 1)
    return first_month(F.bitwise_not(shifted_mask)) - 1


def explode_months(df: DataFrame, mask: Column) -> DataFrame:
    """Explode each row into one row per month in its bitmask, adding the month as ``mes``."""
    all_months = F.sequence(F.lit(1).cast("long"), F.lit(12).cast("long"))
    return df.withColumn("mes", F.explode(all_months)).filter(
        has_month(mask, F.col("mes"))
    )
