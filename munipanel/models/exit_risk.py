"""Predict the probability that a Bolsa Família beneficiary has exited after a fixed horizon.

A logistic regression is trained on every month with a known outcome. Each example is a beneficiary
paid for that month, with point-in-time features from their full payment history and a label for
whether they were unpaid ``HORIZON_MONTHS`` later.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from munipanel.functions.keys import key_month_number
from munipanel.functions.numbers import positive_or_null
from munipanel.functions.periods import (
    MonthRange,
    add_months,
    date_to_month_number,
    single_month_range,
)
from munipanel.operators.joins import LookupTable
from munipanel.plans import payments
from munipanel.sources.catalog import Sources
from munipanel.sources.schemas import NEW_BOLSA_FAMILIA
from munipanel.sources.scratch import materialize

SCORED_MONTH = date(2024, 6, 1)
HORIZON_MONTHS = 6
RECENT_MONTHS = 6
RIDGE = 0.005

# Monthly decay of sample weights. Older cohorts count less because the programme's rules change.
COHORT_DECAY = 0.9

# Trailing window lengths. The fraction of months paid in each window is a feature.
_WINDOW_MONTHS = (3, RECENT_MONTHS, 12, 18)


def score_exit_risk(sources: Sources, month: date = SCORED_MONTH) -> DataFrame:
    """Predict ``probabilidade_saida`` for everyone paid for ``month``, without reading later data."""
    payments_df = payments.get_valid_payments(
        sources, MonthRange(last=month).contains, [NEW_BOLSA_FAMILIA]
    )
    features_df = _with_features(materialize(build_profiles(payments_df)))
    months_ago = date_to_month_number(month) - F.col("month")
    current_df = features_df.filter(months_ago == 0)
    train_df = features_df.filter(months_ago >= HORIZON_MONTHS).select(
        "features",
        F.col("left").cast("double").alias("label"),
        F.pow(COHORT_DECAY, months_ago - HORIZON_MONTHS).alias("weight"),
    )
    num_examples, num_exits = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()

    if 0 < num_exits < num_examples:
        model = LogisticRegression(regParam=RIDGE, tol=1e-4, weightCol="weight").fit(
            train_df
        )
        scored_df = model.transform(current_df)
        risk = vector_to_array(F.col("probability"))[1]
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed exit rate.
        scored_df = current_df
        risk = F.lit((num_exits + 1) / (num_examples + 2))
    return scored_df.select("beneficiario_id", risk.alias("probabilidade_saida"))


def with_outcomes(
    scores: DataFrame, sources: Sources, month: date = SCORED_MONTH
) -> DataFrame:
    """Add ``saiu``: whether the beneficiary was unpaid ``HORIZON_MONTHS`` after ``month``."""
    outcome_period = single_month_range(add_months(month, HORIZON_MONTHS))
    retained_df = payments.get_valid_payments(
        sources, outcome_period.contains, [NEW_BOLSA_FAMILIA]
    ).select("beneficiario_id", F.lit(False).alias("saiu"))
    return scores.join(retained_df.distinct(), "beneficiario_id", "left").fillna(
        {"saiu": True}
    )


def build_profiles(payments_df: DataFrame) -> DataFrame:
    """Build a point-in-time profile and ``left`` exit label per beneficiary and paid ``month``.

    Payments are first aggregated by month, so a window partition holds at most one row per month.
    """
    # An id based only on a social number (NIS) is replaced once its holder gets a tax id (CPF).
    monthly_df = payments_df.groupBy("beneficiario_id", key_month_number()).agg(
        F.avg(positive_or_null(F.col("valor_pago"))).alias("amount"),
        F.some(F.col("cpf_favorecido").isNull()).cast("double").alias("unregistered"),
    )
    window = Window.partitionBy("beneficiario_id").orderBy("month")

    def compute_paid_ratio(num_months: int) -> Column:
        return (
            F.count("*").over(window.rangeBetween(1 - num_months, 0)) / num_months
        ).alias(f"paid_{num_months}")

    tenure = F.col("month") - F.min("month").over(window) + 1
    return monthly_df.select(
        "beneficiario_id",
        "month",
        "unregistered",
        *map(compute_paid_ratio, _WINDOW_MONTHS),
        tenure.alias("tenure"),
        (F.count("*").over(window) / tenure).alias("paid_ever"),
        F.log(F.avg("amount").over(window.rangeBetween(1 - RECENT_MONTHS, 0))).alias(
            "amount"
        ),
        (
            F.count("*").over(window.rangeBetween(HORIZON_MONTHS, HORIZON_MONTHS)) == 0
        ).alias("left"),
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    # Benefit amounts are raised every year, so normalise each amount by its month's mean.
    monthly_means = LookupTable(
        profiles.groupBy("month").agg(F.avg("amount").alias("usual")), "month"
    )
    features = F.array(
        *(f"paid_{num_months}" for num_months in _WINDOW_MONTHS),
        F.log("tenure"),
        "paid_ever",
        "unregistered",
        F.col("unregistered") * F.col(f"paid_{_WINDOW_MONTHS[0]}"),
        F.zeroifnull(F.col("amount") - F.col("usual")),
    )
    return monthly_means.join(profiles).withColumn(
        "features", array_to_vector(features)
    )
