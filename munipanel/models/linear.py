"""Linear models of benefit dependence, fitted from moments computed in one feature table scan."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import YEAR_KEY
from munipanel.operators.frames import literal_frame
from munipanel.operators.moments import (
    Moments,
    filter_complete_rows,
    compute_moments,
    weighted_sum,
)
from munipanel.plans.benefits import BENEFIT_RATE
from munipanel.sources.scratch import materialize

REGRESSORS = [
    "saldo_emprego",
    "media_salario_mensal",
    "pib_per_capita",
    "indice_gini",
    "proficiencia_media",
    "taxa_alfabetizacao",
]

# GDP per capita comes first because it determines the sign of the development index.
DEVELOPMENT_MEASURES = [
    "pib_per_capita",
    "proficiencia_media",
    "taxa_alfabetizacao",
    BENEFIT_RATE,
]

# Correlation eigenvalues and unit eigenvector weights below this are floating-point noise.
NUMERICAL_TOLERANCE = 1e-12


def fit_least_squares(moments: Moments) -> tuple[float, np.ndarray]:
    """Regress the last column on the others and return the intercept and slopes.

    If the solution is not unique, return the one with minimum-norm standardised slopes.
    """
    scale = moments.unit_scale[:-1]
    pseudoinverse = np.linalg.pinv(
        moments.correlation[:-1, :-1], NUMERICAL_TOLERANCE, hermitian=True
    )
    slopes = scale * (pseudoinverse @ (scale * moments.covariance[:-1, -1]))
    return float(moments.mean[-1] - slopes @ moments.mean[:-1]), slopes


def fit_rate_regression(table: DataFrame) -> DataFrame:
    """Fit an OLS regression of the benefit rate on ``REGRESSORS``, using complete rows only.

    The coefficients and r2 are null if the solution is not unique.
    """
    columns = [*REGRESSORS, BENEFIT_RATE]
    moments = compute_moments(
        filter_complete_rows(table, columns), [F.col(name) for name in columns]
    )
    terms = ["intercepto", *REGRESSORS]
    coefficients, r2 = [None] * len(terms), None
    if (
        moments
        and np.linalg.eigvalsh(moments.correlation[:-1, :-1])[0] > NUMERICAL_TOLERANCE
    ):
        intercept, slopes = fit_least_squares(moments)
        coefficients = [intercept, *slopes.tolist()]
        if moments.varies[-1]:
            r2 = float(
                slopes @ moments.covariance[:-1, -1] / moments.covariance[-1, -1]
            )
    row_count = moments.count if moments else 0
    return literal_frame(
        table.sparkSession,
        [
            (term, value, row_count, r2)
            for term, value in zip(terms, coefficients, strict=True)
        ],
        "termo string, coeficiente double, qtd_linhas long, r2 double",
    )


def compute_development_index(table: DataFrame) -> DataFrame:
    """Score each municipality-year on the first principal component of ``DEVELOPMENT_MEASURES``.

    Measures are standardised by their sample standard deviation, and the sign is chosen so that
    GDP per capita has a positive weight.
    """
    complete_df = filter_complete_rows(table, DEVELOPMENT_MEASURES)
    measures_df = materialize(complete_df.select(*YEAR_KEY, *DEVELOPMENT_MEASURES))
    measure_cols = [F.col(name) for name in DEVELOPMENT_MEASURES]
    moments = compute_moments(measures_df, measure_cols)
    score = explained_ratio = F.lit(None).cast("double")
    if moments and moments.varies.any():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
        weights = eigenvectors[:, -1]
        weights = weights * np.sign(weights[np.abs(weights) > NUMERICAL_TOLERANCE][0])
        bessel_correction = math.sqrt((moments.count - 1) / moments.count)
        score = weighted_sum(
            moments.standardised(measure_cols), weights * bessel_correction
        )
        explained_ratio = F.lit(float(eigenvalues[-1] / eigenvalues.sum()))
    return measures_df.select(
        *YEAR_KEY, score.alias("indice"), explained_ratio.alias("variancia_explicada")
    )
