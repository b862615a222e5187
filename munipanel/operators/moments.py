"""Single-scan means, covariances and correlations for a small number of numeric columns.

These are the sufficient statistics for a linear model, and their size depends only on the number
of columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.functions.numbers import clamp, finite_or_null, is_finite
from munipanel.operators.frames import literal_frame


@dataclass(frozen=True)
class Moments:
    """Summary statistics over ``count`` rows. ``covariance`` is the population covariance."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """A mask of non-constant columns. Unlike a variance test, this has no rounding error."""
        return self.low < self.high

    @property
    def unit_scale(self) -> np.ndarray:
        """The factors that scale each column to unit variance, or 0 for constant columns."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.divide(1.0, stddev, out=np.zeros_like(stddev), where=self.varies)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, with zeros for constant columns."""
        return self.covariance * np.outer(self.unit_scale, self.unit_scale)

    def standardised(self, values: Sequence[Column]) -> list[Column]:
        """Centre the columns to zero mean and scale them by ``unit_scale``."""
        terms = zip(values, self.mean.tolist(), self.unit_scale.tolist(), strict=True)
        return [(value - mean) * scale for value, mean, scale in terms]


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows where all ``columns`` are non-null and finite."""
    for name in columns:
        df = df.filter(is_finite(F.col(name)))
    return df


def compute_moments(df: DataFrame, values: Sequence[Column]) -> Moments | None:
    """Compute moments, or return None if ``df`` is empty. Values must be finite and non-null."""
    return compute_moments_by_group(df, F.lit(0), values).get(0)


def compute_moments_by_group(
    df: DataFrame, group_key: Column, values: Sequence[Column]
) -> dict[int, Moments]:
    """Compute moments per ``group_key``, which must be a low-cardinality integer column."""
    vectors_df = df.select(
        group_key.alias("group"),
        F.array(*(value.cast("double") for value in values)).alias("all"),
    )
    # One row of the matrix per aggregation group keeps the aggregate narrow enough for codegen.
    covariances = [
        F.covar_pop("value", F.col("all")[index]) for index in range(len(values))
    ]
    matrix_rows = (
        vectors_df.select("*", F.posexplode("all").alias("position", "value"))
        .groupBy("group", "position")
        .agg(
            F.count("*"),
            F.avg("value"),
            F.array(*covariances),
            F.min("value"),
            F.max("value"),
        )
        .collect()
    )
    moments_by_group = {}
    for key, group_rows in groupby(sorted(matrix_rows), lambda row: row.group):
        _, _, counts, *statistics = zip(*group_rows, strict=True)
        moments_by_group[key] = Moments(counts[0], *map(np.array, statistics))
    return moments_by_group


def weighted_sum(values: Sequence[Column], weights: np.ndarray) -> Column:
    """Return the weighted sum of the columns."""
    return sum(
        value * weight for value, weight in zip(values, weights.tolist(), strict=True)
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations, using the rows where both columns are finite."""
    column_pairs = list(combinations(sorted(columns), 2))
    observations = [
        F.struct(F.lit(pair_id).alias("cell"), F.col(a).alias("x"), F.col(b).alias("y"))
        for pair_id, (a, b) in enumerate(column_pairs)
    ]
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    is_defined = (
        (F.min("x") < F.max("x")) & (F.min("y") < F.max("y")) & is_finite(correlation)
    )
    correlations_df = (
        df.select(
            *(
                finite_or_null(F.col(name).cast("double")).alias(name)
                for name in columns
            )
        )
        .select(F.inline(F.array(*observations)))
        .dropna()
        .groupBy("cell")
        .agg(
            F.count("*").alias("rows"),
            F.when(is_defined, clamp(correlation, -1, 1)).alias("correlacao"),
        )
    )
    pairs_df = literal_frame(
        df.sparkSession,
        [(pair_id, a, b) for pair_id, (a, b) in enumerate(column_pairs)],
        "cell int, coluna_a string, coluna_b string",
    )
    return pairs_df.join(correlations_df, "cell", "left").select(
        "coluna_a", "coluna_b", F.zeroifnull("rows").alias("qtd_pares"), "correlacao"
    )
