"""Incremental monthly totals and distinct beneficiary counts, without rescanning past payments.

Distinct counts are not additive, so a state table stores the months paid as a 12-bit mask per
municipality, year and beneficiary. Each batch is aggregated to the same grain, and only the bits
missing from the state table are counted and appended to it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions.keys import MONTH_KEY, YEAR_KEY, reference_date
from munipanel.functions.month_sets import collect_months, explode_months
from munipanel.functions.periods import is_valid_year
from munipanel.operators.frames import union_by_name
from munipanel.session import get_broadcast_threshold, concurrent_partition_writes
from munipanel.sources.batches import BATCH_ID_COLUMN, BatchedTable, with_batch_id
from munipanel.sources.scratch import StagedResult
from munipanel.sources.tables import TableLayout, StoredTable

# Rows with an invalid year have no reference date, so they all go to the null partition.
MONTHLY_LAYOUT = TableLayout(
    MONTH_KEY, partition_by=["data_referencia"], cluster_by=["id_municipio"]
)

BENEFICIARY_COUNT_COLUMN = "quantidade_beneficiarios"
_BENEFICIARY_YEAR_KEY = [*YEAR_KEY, "beneficiario_id"]

Finalizer = Callable[[DataFrame], DataFrame]


class RunningTotals:
    """A totals ``table`` in ``MONTHLY_LAYOUT``, with a beneficiary state table in a subdirectory.

    Events contain the month key and a nullable ``beneficiario_id``; all other columns are summed.
    ``finalizer`` adds derived columns to the totals before they are written.
    """

    def __init__(
        self, table: StoredTable, finalizer: Finalizer = lambda df: df
    ) -> None:
        self.table, self._finish = table, finalizer
        self.people = BatchedTable(
            table.spark,
            f"{table.path}/_people",
            _merge_months,
            _BENEFICIARY_YEAR_KEY,
            ["year"],
        )

    def replace(self, events: DataFrame, batch_id: int = 0) -> None:
        """Rebuild the totals and state from ``events``, recording them under ``batch_id``."""
        with self._staged(events) as aggregated:
            people = _select_beneficiary_months(aggregated.rows)
            self.table.replace(
                self._as_stored(
                    _compute_monthly_totals(aggregated.rows, people), batch_id
                )
            )
            self.people.replace(people, batch_id)

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Add a batch of events in a single scan. Batches must arrive in ``batch_id`` order.

        This is idempotent, even after a partial failure: the state table is written last, and each
        total records the last batch applied to it.
        """
        if batch_id <= self.people.last_batch():
            return
        with self._staged(events) as aggregated:
            affected_years_df = (
                _select_monthly_sums(aggregated.rows)
                .select(_partition_year())
                .distinct()
            )
            years = [row.year for row in affected_years_df.collect()]
            state_df = self.people.table.read().filter(F.col("year").isin(years))
            stored_df = self.table.read().filter(
                F.zeroifnull(F.year("data_referencia")).isin(years)
            )
            people = _select_beneficiary_months(aggregated.rows)
            if aggregated.size <= get_broadcast_threshold(self.table.spark):
                # A small batch is broadcast, which avoids shuffling unaffected beneficiaries.
                state_df = state_df.join(people, _BENEFICIARY_YEAR_KEY, "semi")
            with StagedResult(_find_new_months(people, state_df)) as new_months:
                totals = _apply_increments(
                    stored_df,
                    _compute_increments(aggregated.rows, new_months.rows),
                    batch_id,
                )
                with StagedResult(self._as_stored(totals, batch_id)) as updates:
                    self.table.upsert(updates.rows)
                self.people.append(new_months.rows, batch_id)

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the stored totals last updated by ``batch_id``."""
        return self.table.read().filter(F.col(BATCH_ID_COLUMN) == batch_id)

    def _staged(self, events: DataFrame) -> StagedResult:
        """Stage pre-aggregated events, partitioned so beneficiaries and sums scan separately."""
        aggregated_df = _preaggregate_events(events).withColumn(
            "is_sum", F.col("mes").isNotNull()
        )
        with concurrent_partition_writes(events.sparkSession, partitions=2):
            return StagedResult(
                aggregated_df, self.table.spark, partition_by=["is_sum"]
            )

    def _as_stored(self, totals: DataFrame, batch_id: int) -> DataFrame:
        return with_batch_id(
            self._finish(totals).select("*", reference_date()), batch_id
        )


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop the partition date and batch id columns from a stored monthly table."""
    return df.drop("data_referencia", BATCH_ID_COLUMN)


def _partition_year() -> Column:
    """Return the state table's partition column: the year, or 0 if it is invalid."""
    return F.when(is_valid_year(F.col("ano")), F.col("ano")).otherwise(0).alias("year")


def _preaggregate_events(events: DataFrame) -> DataFrame:
    """Compute the ``months`` bitmask per beneficiary-year and the monthly sums in one pass."""
    keys = [*MONTH_KEY, "beneficiario_id"]
    sum_exprs = [F.sum(name).alias(name) for name in events.columns if name not in keys]
    return (
        events.withColumn("month", F.col("mes"))
        .groupingSets([_BENEFICIARY_YEAR_KEY, MONTH_KEY], *keys)
        .agg(collect_months(F.col("month")).alias("months"), *sum_exprs)
    )


def _select_beneficiary_months(aggregated_df: DataFrame) -> DataFrame:
    people = aggregated_df.filter(
        ~F.col("is_sum") & F.col("beneficiario_id").isNotNull()
    )
    return people.select(*_BENEFICIARY_YEAR_KEY, _partition_year(), "months")


def _select_monthly_sums(aggregated_df: DataFrame) -> DataFrame:
    return aggregated_df.filter(F.col("is_sum")).drop(
        "beneficiario_id", "months", "is_sum"
    )


def _merge_months(people: DataFrame) -> DataFrame:
    return people.groupBy(*_BENEFICIARY_YEAR_KEY, "year").agg(
        F.bit_or("months").alias("months")
    )


def _find_new_months(people: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the months in ``people`` missing from ``state_df``, scanning and shuffling each once.

    Every state row adds a new month, so there are at most 12 state rows per beneficiary-year.
    """
    combined_df = union_by_name([people, state_df.withColumnRenamed("months", "seen")])
    seen_mask = F.bit_or("seen").over(Window.partitionBy("beneficiario_id", *YEAR_KEY))
    new_mask = F.col("months").bitwiseAND(F.bitwise_not(F.zeroifnull(seen_mask)))
    new_months_df = combined_df.select(
        *_BENEFICIARY_YEAR_KEY, _partition_year(), new_mask.alias("months")
    )
    return new_months_df.filter(F.col("months") != 0)


def _compute_increments(aggregated_df: DataFrame, people: DataFrame) -> DataFrame:
    """Return unaggregated increments: a count of 1 per beneficiary-month, plus the monthly sums."""
    counts_df = explode_months(people, F.col("months")).select(
        *MONTH_KEY, F.lit(1).alias(BENEFICIARY_COUNT_COLUMN)
    )
    return union_by_name(
        [
            counts_df,
            _select_monthly_sums(aggregated_df).withColumn(
                BENEFICIARY_COUNT_COLUMN, F.lit(0)
            ),
        ]
    )


def _compute_monthly_totals(aggregated_df: DataFrame, people: DataFrame) -> DataFrame:
    """Return the beneficiary count and event sums for each month key."""
    increments = _compute_increments(aggregated_df, people)
    return increments.groupBy(*MONTH_KEY).agg(*_sum_expressions(increments))


def _apply_increments(
    stored_df: DataFrame, increments: DataFrame, batch_id: int
) -> DataFrame:
    """Return new totals for keys in ``increments``, skipping any that already include the batch."""
    existing_df = stored_df.select(*increments.columns, BATCH_ID_COLUMN)
    has_increment = F.some(F.isnull(BATCH_ID_COLUMN))
    return (
        union_by_name([increments, existing_df])
        .groupBy(*MONTH_KEY)
        .agg(
            *_sum_expressions(increments),
            F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN),
            has_increment.alias("touched"),
        )
        .filter(F.col("touched") & (F.coalesce(BATCH_ID_COLUMN, F.lit(-1)) < batch_id))
        .select(*increments.columns)
    )


def _sum_expressions(df: DataFrame) -> list[Column]:
    return [F.sum(name).alias(name) for name in df.columns if name not in MONTH_KEY]
