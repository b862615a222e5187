"""Regress benefit dependence on job creation with municipality and month fixed effects.

By the Frisch-Waugh-Lovell theorem, the slope of the full model equals the slope of the outcome on
the residualised regressor. Municipality effects can have any cardinality, so they are removed in
Spark by demeaning. In an unbalanced panel, month effects cannot also be removed by simple
demeaning, so they are estimated by conjugate gradients. Each iteration scans the cached panel once
and collects one value per month.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions.keys import key_month_number
from munipanel.functions.numbers import per_thousand, positive_or_null
from munipanel.operators.frames import literal_frame
from munipanel.plans.benefits import BENEFIT_RATE
from munipanel.sources.scratch import materialize

# Both are relative to the regressor's sum of squares.
CONVERGENCE_TOLERANCE = 1e-22
COLLINEARITY_TOLERANCE = 1e-15

RESULT_SCHEMA = (
    "coeficiente double, qtd_linhas long, qtd_municipios long, qtd_meses long"
)


def estimate_employment_effect(table: DataFrame) -> DataFrame:
    """Return one row with the slope of the benefit rate on net jobs per 1,000 and the panel size.

    The slope is null if the panel is empty or the regressor is collinear with the fixed effects.
    """
    net_job_rate = per_thousand(
        F.col("saldo_emprego"), positive_or_null(F.col("populacao"))
    )
    df = table.select(
        "id_municipio",
        key_month_number(),
        net_job_rate.alias("x"),
        F.col(BENEFIT_RATE).alias("y"),
    )
    staged_df = materialize(df.filter(F.col("x").isNotNull()))
    # AQE does not coalesce a cached plan, so use the written file count as the partition count.
    num_partitions = max(len(staged_df.inputFiles()), 1)
    panel = (
        staged_df.repartition(num_partitions, "id_municipio")
        .sortWithinPartitions("id_municipio")
        .persist()
    )
    try:
        return literal_frame(table.sparkSession, [_fit(panel)], RESULT_SCHEMA)
    finally:
        panel.unpersist()


def _fit(panel: DataFrame) -> tuple[float | None, int, int, int]:
    x = F.col("x")
    is_first_month = F.col("month") == F.min("month").over(
        Window.partitionBy("id_municipio")
    )
    monthly_stats = (
        panel.select(
            "month",
            x,
            _demean_by_municipality(x).alias("within"),
            is_first_month.alias("first"),
        )
        .groupBy("month")
        .agg(F.count("*"), F.count_if("first"), F.sum("within"), F.sum(x * x))
        .collect()
    )
    if not monthly_stats:
        return None, 0, 0, 0
    months, row_counts, first_seen_counts, demeaned_sums, sum_squares = map(
        np.array, zip(*sorted(monthly_stats), strict=True)
    )

    def lookup_month_effect(effects: np.ndarray) -> Column:
        return F.map_from_arrays(F.lit(months), F.lit(effects))[F.col("month")]

    def sum_demeaned_effects(effects: np.ndarray) -> np.ndarray:
        demeaned_df = panel.select(
            "month",
            _demean_by_municipality(lookup_month_effect(effects)).alias("effect"),
        )
        sums = demeaned_df.groupBy("month").sum("effect").collect()
        return np.array([total for _, total in sorted(sums)])

    effects = _conjugate_gradients(
        sum_demeaned_effects,
        demeaned_sums,
        row_counts,
        CONVERGENCE_TOLERANCE * sum_squares.sum(),
    )
    residuals = panel.select(
        _demean_by_municipality(x - lookup_month_effect(effects)).alias("x"),
        _demean_by_municipality(F.col("y")).alias("y"),
    )
    sum_xx, sum_xy = residuals.agg(F.sum(x * x), F.sum(x * F.col("y"))).first()
    slope = (
        sum_xy / sum_xx if sum_xx > COLLINEARITY_TOLERANCE * sum_squares.sum() else None
    )
    return slope, int(row_counts.sum()), int(first_seen_counts.sum()), len(months)


def _demean_by_municipality(value: Column) -> Column:
    """Subtract the municipality mean. The cached panel's partitioning avoids a shuffle."""
    return value - F.avg(value).over(Window.partitionBy("id_municipio"))


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(solution) = rhs`` for a positive semi-definite operator."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / preconditioner
    error = residual @ direction
    # Exact arithmetic needs at most one iteration per unknown; a well-connected panel needs a few.
    for _ in range(4 * len(rhs) + 10):
        if not error > tolerance:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / preconditioner)
        direction = residual / preconditioner + error / previous_error * direction
    raise ArithmeticError("the month effects did not converge")
