"""Forecast each municipality's benefit spending.

Spending follows a slow trend, with monthly noise from late and duplicate payments. Exponential
smoothing over the full history tracks the trend and averages out the noise, and a monthly growth
rate extrapolates the smoothed level.

Decay and growth are tuned by backtesting on historical data only: the forecast is run from the same
month of each earlier year, and the pair with the lowest absolute error across all municipalities
is selected.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import key_month_number
from munipanel.functions.numbers import is_finite
from munipanel.functions.periods import (
    MonthRange,
    add_months,
    date_to_month_number,
    month_of,
    year_of,
)
from munipanel.plans import payments
from munipanel.sources.catalog import Sources
from munipanel.sources.scratch import materialize

LAST_KNOWN_MONTH = date(2024, 6, 1)
HORIZON_MONTHS = 6

# Only forecast municipalities with a recorded amount within this many months.
ACTIVE_MONTHS = 12

# Hyperparameter grid. Decay is a month's weight relative to the following month. Ties resolve to
# the first value of each, for example when there is no earlier year to backtest on.
DECAY_RATES = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9)
GROWTH_RATES = (0.0, 0.002, -0.002, 0.005, -0.005, 0.01, -0.01, 0.02, -0.02)


def forecast_spending(
    sources: Sources, last_known: date = LAST_KNOWN_MONTH, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast spending for the months after ``last_known``, with actuals where available."""
    cutoff = date_to_month_number(last_known)
    month = F.col("month")
    amount = F.col("amount")
    period = MonthRange(last=add_months(last_known, horizon))
    point = F.struct(month, amount)
    # One row per municipality; collection sizes are bounded by the number of months.
    series = materialize(
        payments.get_valid_payments(sources, period.contains)
        .groupBy("id_municipio", key_month_number())
        .agg(F.sum("valor_pago").alias("amount"))
        .groupBy("id_municipio")
        .agg(
            F.sort_array(
                F.collect_list(F.when((month <= cutoff) & is_finite(amount), point))
            ),
            F.map_from_entries(F.collect_list(F.when(month > cutoff, point))),
        )
        .toDF("id_municipio", "history", "paid_later")
    )
    decay, growth = tune_hyperparameters(series, cutoff, horizon)
    forecast_months = F.sequence(
        F.lit(cutoff + 1).cast("long"), F.lit(cutoff + horizon)
    )
    return (
        series.filter(F.array_max("history.month") > cutoff - ACTIVE_MONTHS)
        .withColumn(
            "level", _exponentially_weighted_mean(F.col("history"), F.lit(decay))
        )
        .withColumn("month", F.explode(forecast_months))
        .select(
            "id_municipio",
            year_of(month).alias("ano"),
            month_of(month).alias("mes"),
            (F.col("level") * F.pow(1 + growth, month - cutoff)).alias(
                "valor_previsto"
            ),
            F.try_element_at("paid_later", month).alias("valor_pago"),
        )
    )


def tune_hyperparameters(
    series: DataFrame, cutoff: int, horizon: int
) -> tuple[float, float]:
    """Grid-search decay and growth by backtesting from the ``cutoff`` month of each earlier year."""
    months_ahead = F.pmod(F.col("month") - cutoff - 1, 12) + 1
    train_history = F.filter(
        "history", lambda point: point["month"] <= F.col("month") - months_ahead
    )
    backtest_df = (
        series.select("history", F.inline("history"))
        .filter((months_ahead <= horizon) & (F.size(train_history) > 0))
        .withColumn("decay", F.explode(F.lit(list(DECAY_RATES))))
        .withColumn(
            "level", _exponentially_weighted_mean(train_history, F.col("decay"))
        )
    )
    error_exprs = [
        F.sum(F.abs(F.col("level") * F.pow(1 + growth, months_ahead) - F.col("amount")))
        for growth in GROWTH_RATES
    ]
    errors_by_decay = dict(
        backtest_df.groupBy("decay").agg(F.array(*error_exprs)).collect()
    )
    # Round errors to cents so floating-point summation order cannot affect tie-breaking.
    grid_errors = {
        (decay, growth): round(error, 2)
        for decay in DECAY_RATES
        for growth, error in zip(
            GROWTH_RATES,
            errors_by_decay.get(decay, [0.0] * len(GROWTH_RATES)),
            strict=True,
        )
    }
    return min(grid_errors, key=grid_errors.get)


def _exponentially_weighted_mean(history: Column, decay: Column) -> Column:
    """Return the weighted mean of a sorted history. Weights decay monthly, including across gaps."""

    def update_state(acc: Column, point: Column) -> Column:
        weight = acc["weight"] * F.pow(decay, point["month"] - acc["month"]) + 1
        mean = acc["mean"] + (point["amount"] - acc["mean"]) / weight
        return build_state(point["month"], weight, mean)

    def build_state(month: Column, weight: Column, mean: Column) -> Column:
        return F.struct(
            month.alias("month"), weight.alias("weight"), mean.alias("mean")
        )

    return F.aggregate(
        history,
        build_state(F.lit(0).cast("long"), F.lit(0.0), F.lit(0.0)),
        update_state,
    )["mean"]
