"""Queries on the annual indicators: population, economy and education."""

from pyspark.sql import DataFrame, SparkSession

from munipanel.plans import economy, education
from munipanel.sources.catalog import Catalog


def population_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one population record per municipality and year, anchored to December."""
    return economy.anchor_population_to_month(
        Catalog(spark, data_dir).read_all("populacao")
    )


def gdp_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GDP per capita for every pair of GDP and population records with the same join key."""
    return economy.compute_gdp_per_capita(
        Catalog(spark, data_dir).read_all("pib", "populacao")
    )


def economy_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP per capita and the state Gini index per municipality and year."""
    return economy.aggregate_annual(
        Catalog(spark, data_dir).read_all("pib", "populacao", "gini")
    )


def state_gdp_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's Gini index of municipal GDP and return it with the published index."""
    return economy.compute_gini(Catalog(spark, data_dir).read_all("pib", "gini"))


def education_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean test score and the state literacy rate per municipality and year."""
    sources = Catalog(spark, data_dir).read_all("proficiencia", "uf_taxa_alfabetizacao")
    return education.annual(sources)


def education_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unweighted and sample-weighted scores per municipality, year, grade and subject."""
    return education.aggregate_by_subject(
        Catalog(spark, data_dir).read_all("proficiencia")
    )
