"""Impute missing wages from job and worker features.

The log wage is a linear function of year, age, hours and education, plus one offset each for
sector, occupation and state. Both parts are fitted from aggregates, so training takes two scans
and caches nothing, regardless of the number of movements and occupations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import MONTH_KEY, state_code
from munipanel.functions.numbers import clamp, positive_or_null
from munipanel.functions.text import trim_to_null
from munipanel.models.linear import fit_least_squares
from munipanel.operators.joins import LookupTable
from munipanel.operators.moments import compute_moments, weighted_sum
from munipanel.plans.employment import WAGE
from munipanel.sources.scratch import materialize

FIRST_HOLDOUT_YEAR = 2024
FEATURE_COLUMNS = [
    "cnae_2_secao",
    "cbo_2002",
    "grau_instrucao",
    "idade",
    "horas_contratuais",
]

# Sector is fitted before occupation so that a rare occupation falls back to its sector's offset.
CATEGORICAL_FEATURES = ["sector", "occupation", "state"]

# Shrinkage prior: each offset is fitted as if its group had this many extra zero-residual rows.
PRIOR_ROWS = 1.0

# Clip log residuals to limit the effect of outliers, such as hourly rates or wages 100x too large.
MAX_RESIDUAL = 1.5


@dataclass(frozen=True)
class WageModel:
    """A fitted wage model: a linear expression and an offset table per categorical feature."""

    linear_part: Column
    offsets: dict[str, LookupTable]
    log_wage_range: tuple[float, float]

    def with_estimates(self, movements_df: DataFrame) -> DataFrame:
        """Add ``salario_estimado``. Unseen sectors, occupations and states get a zero offset."""
        features_df = movements_df.withColumns(_categorical_features())
        log_wage = self.linear_part
        for feature, offset_lookup in self.offsets.items():
            features_df = offset_lookup.join(features_df)
            log_wage += F.zeroifnull(f"{feature}_offset")
        estimate = F.exp(clamp(log_wage, *self.log_wage_range))
        return features_df.select(
            *movements_df.columns, estimate.alias("salario_estimado")
        )


def fit(movements_df: DataFrame) -> WageModel | None:
    """Fit the model on movements with a finite, positive wage. Return None if there are none."""
    log_wage = F.log(positive_or_null(F.col(WAGE)))
    training_df = movements_df.filter(log_wage.isNotNull())
    numeric_features = _numeric_features()
    moments = compute_moments(training_df, [*numeric_features, log_wage])
    if moments is None:
        return None
    intercept, coefficients = fit_least_squares(moments)
    linear_part = weighted_sum(numeric_features, coefficients) + intercept

    residual = clamp(log_wage - linear_part, -MAX_RESIDUAL, MAX_RESIDUAL)
    residuals_df = materialize(
        training_df.withColumns(_categorical_features())
        .groupBy(*CATEGORICAL_FEATURES)
        .agg(F.count("*").alias("rows"), F.sum(residual).alias("unexplained"))
    )
    offsets = {}
    for feature in CATEGORICAL_FEATURES:
        offset = (F.sum("unexplained") / (F.sum("rows") + PRIOR_ROWS)).alias(
            f"{feature}_offset"
        )
        offsets[feature] = LookupTable(
            residuals_df.groupBy(feature).agg(offset), feature
        )
        updated_residual = F.col("unexplained") - F.col("rows") * F.col(
            f"{feature}_offset"
        )
        residuals_df = (
            offsets[feature]
            .join(residuals_df)
            .withColumn("unexplained", updated_residual)
        )
    return WageModel(linear_part, offsets, (moments.low[-1], moments.high[-1]))


def impute_wages(
    movements_df: DataFrame, first_holdout_year: int = FIRST_HOLDOUT_YEAR
) -> DataFrame:
    """Estimate wages and fill missing ones, training on the years before ``first_holdout_year``."""
    input_df = movements_df.select(*MONTH_KEY, *FEATURE_COLUMNS, WAGE)
    model = fit(input_df.filter(F.col("ano") < first_holdout_year))
    if model is None:
        estimated_df = input_df.withColumn(
            "salario_estimado", F.lit(None).cast("double")
        )
    else:
        estimated_df = model.with_estimates(input_df)
    return estimated_df.withColumn(
        "salario_preenchido", F.coalesce(WAGE, "salario_estimado")
    )


def _numeric_features() -> list[Column]:
    """Build the numeric features, with defaults for nulls and sentinel values such as age 999."""
    age = _in_range_or_default("idade", 14, 100, typical=35)
    return [
        _in_range_or_default("ano", 2000, 2100, typical=2022),
        age,
        age * age,
        F.log(_in_range_or_default("horas_contratuais", 1, 84, typical=44)),
        _in_range_or_default("grau_instrucao", 1, 11, typical=7),
    ]


def _in_range_or_default(name: str, low: int, high: int, typical: int) -> Column:
    return F.when(F.col(name).between(low, high), F.col(name)).otherwise(typical)


def _categorical_features() -> dict[str, Column]:
    codes = [F.col("cnae_2_secao"), F.col("cbo_2002"), state_code()]
    return {
        feature: F.coalesce(trim_to_null(code), F.lit(""))
        for feature, code in zip(CATEGORICAL_FEATURES, codes, strict=True)
    }
