"""Queries that fit statistical and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from munipanel.models import (
    caseload,
    chained,
    clusters,
    exit_risk,
    fixed_effects,
    linear,
    wages,
)
from munipanel.models.forecast import LAST_KNOWN_MONTH, forecast_spending
from munipanel.operators.moments import compute_correlations
from munipanel.plans.features import MEASURES
from munipanel.queries.inputs import (
    december_features,
    monthly_features,
    payment_sources,
    valid_movements,
)
from munipanel.sources.catalog import Catalog
from munipanel.sources.schemas import NEW_BOLSA_FAMILIA
from munipanel.sources.scratch import materialize, create_scratch_folder


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the measures of the monthly feature table."""
    return compute_correlations(monthly_features(spark, data_dir), MEASURES)


def benefit_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the benefit rate on employment, economy and education features."""
    return linear.fit_rate_regression(monthly_features(spark, data_dir))


def benefit_employment_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the benefit rate on job creation, with municipality and month fixed effects."""
    return fixed_effects.estimate_employment_effect(monthly_features(spark, data_dir))


def clean_table_chained_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null measures in the monthly features by chained imputation from the other measures."""
    return chained.chained_impute(materialize(monthly_features(spark, data_dir)))


def municipality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into five clusters by benefit rate, wealth and education."""
    return clusters.municipality_types(december_features(spark, data_dir))


def municipality_development_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a composite index of wealth, education and benefit rate per municipality and year."""
    return linear.compute_development_index(december_features(spark, data_dir))


def beneficiary_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on pre-2024 data, then predict beneficiary counts from 2024 onwards."""
    features_df = materialize(monthly_features(spark, data_dir))
    return caseload.train_and_score(
        features_df, f"{create_scratch_folder(spark, 'caseload')}/model"
    )


def benefits_paid_forecast(
    spark: SparkSession, data_dir: str, month: date = LAST_KNOWN_MONTH
) -> DataFrame:
    """Return a six-month spending forecast per municipality, alongside the actuals."""
    return forecast_spending(payment_sources(spark, data_dir), month)


def wage_model_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid movement's wage from its features and use it to impute missing wages."""
    return wages.impute_wages(valid_movements(spark, data_dir))


def beneficiary_exit_risk(
    spark: SparkSession, data_dir: str, month: date = exit_risk.SCORED_MONTH
) -> DataFrame:
    """Score a month's beneficiaries for the risk of no payment six months later, with outcomes."""
    sources = Catalog(spark, data_dir).read_all(NEW_BOLSA_FAMILIA)
    return exit_risk.with_outcomes(
        exit_risk.score_exit_risk(sources, month), sources, month
    )
