"""Column-level data quality audits. Each audit scans the table once, regardless of its width."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from munipanel.functions.numbers import percentage, round_two_decimals
from munipanel.functions.text import is_blank
from munipanel.operators.frames import exact_column, literal_frame, union_by_name
from munipanel.operators.sketches import distinct_sketch, task_shard

DEFAULT_TOP_N = 30

# Builds an aggregate expression from a column and its schema field.
ColumnMetric = Callable[[Column, StructField], Column]


def is_text(column: StructField) -> bool:
    """Return whether the column has string type."""
    return isinstance(column.dataType, StringType)


def count_nulls(values: Column, _column: StructField) -> Column:
    """Count null values. NaN, blank strings and empty arrays are not null."""
    return F.count("*") - F.count(values)


def count_blanks(values: Column, column: StructField) -> Column:
    """Count empty or whitespace-only strings. The count is zero for non-string columns."""
    return F.count_if(is_blank(values)) if is_text(column) else F.lit(0).cast("long")


def count_missing(values: Column, column: StructField) -> Column:
    """Count values that are null or blank."""
    return count_nulls(values, column) + count_blanks(values, column)


def compute_column_metrics(
    df: DataFrame, metrics: Mapping[str, ColumnMetric], by: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``metrics``, returning one row per group and top-level column.

    The output columns are ``by``, ``coluna``, ``total_linhas`` and the metrics. Without ``by``, the
    whole table is one group, which is reported even if it is empty.
    """
    metric_structs = [
        F.struct(
            F.lit(column.name).alias("coluna"),
            *(
                metric(exact_column(column.name), column).alias(name)
                for name, metric in metrics.items()
            ),
        )
        for column in df.schema
    ]
    wide_df = df.groupBy(*by).agg(
        F.array(*metric_structs).alias("cells"), F.count("*").alias("total_linhas")
    )
    group_cols = wide_df.columns[: len(by)]
    return wide_df.select("*", F.inline("cells")).select(
        *group_cols, "coluna", "total_linhas", *metrics
    )


@dataclass(frozen=True)
class MissingValueCheck:
    """A missing-value check, reported as ``qtd_SUFFIX`` and ``percentual_SUFFIX``."""

    suffix: str
    measure: ColumnMetric
    lists_complete_columns: bool = False

    @property
    def count_name(self) -> str:
        """The name of this check's count column."""
        return f"qtd_{self.suffix}"

    def share(self) -> Column:
        """Return the count as a percentage of ``total_linhas``, or null if there are no rows."""
        missing_pct = percentage(F.col(self.count_name), F.col("total_linhas"))
        return missing_pct.alias(f"percentual_{self.suffix}")

    def counts(self, df: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
        """Run ``compute_column_metrics`` for this check only."""
        return compute_column_metrics(df, {self.count_name: self.measure}, by)

    def report(self, df: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
        """Report the ``top_n`` columns by missing rate, in descending order."""
        return self.worst(self.counts(df), top_n)

    def worst(
        self,
        counts_df: DataFrame,
        top_n: int = DEFAULT_TOP_N,
        labels: Sequence[str] = ("coluna",),
    ) -> DataFrame:
        """Select the ``top_n`` rows by unrounded percentage, then round it to two decimals."""
        if top_n < 0:
            raise ValueError(f"top_n can't be negative: {top_n}")
        if not self.lists_complete_columns:
            counts_df = counts_df.filter(F.col(self.count_name) > 0)
        rates_df = counts_df.select(
            *labels, self.count_name, "total_linhas", self.share()
        )
        rate_col = rates_df.columns[-1]
        ranked_df = rates_df.orderBy(
            F.desc(rate_col), F.desc(self.count_name), *labels
        ).limit(top_n)
        return ranked_df.withColumn(rate_col, round_two_decimals(F.col(rate_col)))


NULLS = MissingValueCheck("nulls", count_nulls)
BLANKS = MissingValueCheck("vazios", count_blanks)
MISSING = MissingValueCheck("ausentes", count_missing, lists_complete_columns=True)
MISSING_VALUE_CHECKS = {"nulls": NULLS, "blanks": BLANKS, "missing": MISSING}


def count_missing_by_column(df: DataFrame) -> DataFrame:
    """Compute per-column counts for all ``MISSING_VALUE_CHECKS`` in a single scan."""
    return compute_column_metrics(
        df, {check.count_name: check.measure for check in MISSING_VALUE_CHECKS.values()}
    )


def rank_columns_by_missing_rate(
    tables: Mapping[str, DataFrame], top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank columns across all ``tables`` by their percentage of missing values."""
    counts_df = union_by_name(
        _with_table_name(name, MISSING.counts(df)) for name, df in tables.items()
    )
    return MISSING.worst(counts_df, top_n, labels=("tabela", "coluna"))


def audit_numeric_columns(
    table_name: str, df: DataFrame, target_types: Mapping[str, str]
) -> DataFrame:
    """Count null, blank, unparseable and parseable values for each column in ``target_types``."""

    def count_parseable(values: Column, column: StructField) -> Column:
        return F.count(values.try_cast(target_types[column.name]))

    counts_df = compute_column_metrics(
        df.select(*target_types),
        {
            "qtd_nulls": count_nulls,
            "qtd_vazios": count_blanks,
            "qtd_legiveis": count_parseable,
        },
    )
    missing_or_parseable = (
        F.col("qtd_nulls") + F.col("qtd_vazios") + F.col("qtd_legiveis")
    )
    return _with_table_name(table_name, counts_df).select(
        "tabela",
        "coluna",
        "total_linhas",
        "qtd_nulls",
        "qtd_vazios",
        (F.col("total_linhas") - missing_or_parseable).alias("qtd_ilegiveis"),
        "qtd_legiveis",
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's non-null count, approximate distinct count and max string length."""
    shards_df = union_by_name(
        _with_table_name(name, _profile_shards(df)) for name, df in tables.items()
    )
    return shards_df.groupBy("tabela", "coluna").agg(
        F.zeroifnull(F.sum("filled")).alias("qtd_preenchidos"),
        F.max("longest").alias("maior_comprimento"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distintos_estimados"),
    )


def _profile_shards(df: DataFrame) -> DataFrame:
    """Compute each column's non-null count, HyperLogLog sketch and max string length per shard."""
    projections, metric_structs = [], []
    for index, column in enumerate(df.schema):
        values = exact_column(column.name)
        hash_col = f"hash{index}"
        length_col = f"length{index}"
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        projections.append(
            F.when(values.isNotNull(), F.xxhash64(values)).alias(hash_col)
        )
        if is_text(column):
            projections.append(F.length(values).alias(length_col))
        metric_structs.append(
            F.struct(
                F.lit(column.name).alias("coluna"),
                F.count(hash_col).alias("filled"),
                distinct_sketch(F.col(hash_col)).alias("sketch"),
                (F.max(length_col) if is_text(column) else F.lit(None))
                .cast("long")
                .alias("longest"),
            )
        )
    shards_df = (
        df.select(*projections)
        .groupBy(task_shard())
        .agg(F.array(*metric_structs).alias("cells"))
    )
    # An empty table has no shards, but its columns must still be reported.
    names_df = literal_frame(
        df.sparkSession, [[name] for name in df.columns], "coluna string"
    )
    return union_by_name([shards_df.select(F.inline("cells")), names_df])


def _with_table_name(table_name: str, report_df: DataFrame) -> DataFrame:
    return report_df.select(F.lit(table_name).alias("tabela"), "*")
