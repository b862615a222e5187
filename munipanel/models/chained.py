"""Impute each missing measure from the other measures, preserving their correlations.

Uses expectation-maximisation (EM; Dempster, Laird and Rubin, 1977): regress each row's missing
measures on its observed ones, re-estimate the means and covariances from the completed rows, and
repeat until convergence.

Imputed values are linear in the observed measures, and rows with the same missingness pattern share
coefficients. One scan therefore collects the moments of each pattern (at most 1,024 for ten
measures), EM iterates on those moments alone, and a second scan imputes the rows.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.functions.numbers import (
    clamp,
    finite_or_null,
    per_thousand,
    positive_or_null,
)
from munipanel.operators.frames import literal_frame
from munipanel.operators.moments import Moments, compute_moments_by_group
from munipanel.plans.benefits import BENEFIT_RATE
from munipanel.plans.features import MEASURE_TYPES, MEASURES

# These relate multiplicatively, so they use a log scale, which also keeps imputed values positive.
LOG_SCALE_MEASURES = {
    "quantidade_beneficiarios",
    "valor_pago",
    "media_salario_mensal",
    "pib_per_capita",
    "populacao",
    BENEFIT_RATE,
}

# Raise an error if EM has not converged after this many iterations.
MAX_ITERATIONS = 50_000

# Both are relative to a measure's variance.
CONVERGENCE_TOLERANCE = 1e-6
RIDGE = 1e-6


def chained_impute(table: DataFrame) -> DataFrame:
    """Impute null measures in a materialised feature table and count them in ``qtd_imputados``.

    Estimates are clamped to the measure's observed range, and a measure with no valid values stays
    null. Beneficiary count, population and benefit rate determine each other, so whichever is
    imputed last is derived from the other two. The rate stays null where the population is 0.
    """
    values = [_to_model_scale(name) for name in MEASURES]
    pattern = sum(
        value.isNotNull().cast("long") * 2**bit for bit, value in enumerate(values)
    )
    df = table.withColumns(
        {"pattern": pattern, "known": F.array(*map(F.zeroifnull, values))}
    )
    pattern_moments = compute_moments_by_group(
        df, F.col("pattern"), [F.col("known")[i] for i in range(len(values))]
    )
    if not pattern_moments:
        return table.withColumn("qtd_imputados", F.lit(0).cast("long"))

    mean, covariance = _estimate_mean_covariance(pattern_moments)
    coefficients_df = literal_frame(
        table.sparkSession,
        [
            (bitmask, _imputation_coefficients(bitmask, mean, covariance).tolist())
            for bitmask in pattern_moments
        ],
        "pattern long, formulas array<array<double>>",
    )
    # Small enough to broadcast: at most 1,024 rows of 110 coefficients.
    df = df.join(F.broadcast(coefficients_df), "pattern")

    estimates = {}
    for position, name in enumerate(MEASURES):
        observed = [
            moments
            for bitmask, moments in pattern_moments.items()
            if _observed_mask(bitmask)[position]
        ]
        if observed:
            low = min(m.low[position] for m in observed)
            high = max(m.high[position] for m in observed)
            estimates[name] = _from_model_scale(
                name, clamp(_predict_measure(position), low, high)
            )
    imputed_df = df.withColumns(
        {"nulls": _count_null_measures()}
        | {f"{name}_fill": estimates.get(name, F.lit(None)) for name in MEASURES}
    )
    for step in _imputation_steps():
        imputed_df = imputed_df.withColumns(
            {name: F.coalesce(name, value) for name, value in step.items()}
        )
    imputed_count = (F.col("nulls") - _count_null_measures()).alias("qtd_imputados")
    return imputed_df.select(*table.columns, imputed_count)


def _imputation_steps() -> list[dict[str, Column]]:
    """Return the imputation expressions in three steps, each of which may depend on earlier ones."""
    caseload = "quantidade_beneficiarios"
    population = "populacao"
    implied_caseload = F.rint(F.col(BENEFIT_RATE) * F.col(population) / 1000).try_cast(
        "long"
    )
    implied_population = positive_or_null(
        per_thousand(F.col(caseload), F.col(BENEFIT_RATE))
    )
    direct_estimates = {
        name: F.col(f"{name}_fill")
        for name in MEASURES
        if name not in (population, BENEFIT_RATE)
    }
    return [
        direct_estimates | {caseload: F.coalesce(implied_caseload, f"{caseload}_fill")},
        {population: F.coalesce(implied_population, f"{population}_fill")},
        {BENEFIT_RATE: per_thousand(F.col(caseload), F.col(population))},
    ]


def _count_null_measures() -> Column:
    return sum(F.isnull(name).cast("long") for name in MEASURES)


def _to_model_scale(name: str) -> Column:
    value = F.col(name).cast("double")
    return (
        F.log(positive_or_null(value))
        if name in LOG_SCALE_MEASURES
        else finite_or_null(value)
    )


def _from_model_scale(name: str, value: Column) -> Column:
    value = F.exp(value) if name in LOG_SCALE_MEASURES else value
    return F.rint(value).try_cast("long") if MEASURE_TYPES[name] == "long" else value


def _predict_measure(position: int) -> Column:
    """Predict one measure from its coefficients: an intercept, then one weight per measure."""
    coefficients = F.col("formulas")[position]
    terms = F.transform("known", lambda value, index: value * coefficients[index + 1])
    return F.aggregate(terms, coefficients[0], lambda acc, term: acc + term)


def _observed_mask(pattern: int) -> np.ndarray:
    return (pattern >> np.arange(len(MEASURES))) % 2 == 1


def _regression_matrix(pattern: int, covariance: np.ndarray) -> np.ndarray:
    """Return the matrix that predicts all of a row's mean-centred values from the observed ones."""
    observed = _observed_mask(pattern)
    predictors = observed & (np.diag(covariance) > 0)
    predictor_cov = covariance[np.ix_(predictors, predictors)]
    weights = np.diag(observed.astype(float))
    weights[np.ix_(~observed, predictors)] = np.linalg.solve(
        predictor_cov + RIDGE * np.diag(np.diag(predictor_cov)),
        covariance[np.ix_(predictors, ~observed)],
    ).T
    return weights


def _imputation_coefficients(
    pattern: int, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    weights = _regression_matrix(pattern, covariance)
    return np.column_stack([mean - weights @ mean, weights])


def _estimate_mean_covariance(
    pattern_moments: Mapping[int, Moments],
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the complete-data mean vector and covariance matrix with EM."""
    counts = np.array([moments.count for moments in pattern_moments.values()])
    means = np.array([moments.mean for moments in pattern_moments.values()])
    variances = np.array(
        [np.diag(moments.covariance) for moments in pattern_moments.values()]
    )
    observed_counts = (
        np.array([_observed_mask(pattern) for pattern in pattern_moments])
        * counts[:, None]
    )
    pattern_weights = observed_counts / np.maximum(observed_counts.sum(axis=0), 1)
    mean = (pattern_weights * means).sum(axis=0)
    covariance = np.diag(
        (pattern_weights * (variances + (means - mean) ** 2)).sum(axis=0)
    )

    for _ in range(MAX_ITERATIONS):
        expected_means, expected_covs = [], []
        for pattern, moments in pattern_moments.items():
            weights = _regression_matrix(pattern, covariance)
            residual = np.eye(len(mean)) - weights
            expected_means.append(mean + weights @ (moments.mean - mean))
            expected_covs.append(
                weights @ moments.covariance @ weights.T
                + residual @ covariance @ residual.T
            )
        previous_cov = covariance
        mean = np.average(expected_means, axis=0, weights=counts)
        deviations = np.array(expected_means) - mean
        between_cov = (deviations.T * counts) @ deviations / counts.sum()
        covariance = np.average(expected_covs, axis=0, weights=counts) + between_cov
        stddev = np.sqrt(np.diag(covariance))
        if np.all(
            np.abs(covariance - previous_cov)
            <= CONVERGENCE_TOLERANCE * np.outer(stddev, stddev)
        ):
            return mean, covariance
    raise ArithmeticError(f"the fills still changed after {MAX_ITERATIONS} iterations")
