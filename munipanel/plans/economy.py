"""Population, GDP and inequality, by municipality and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import YEAR_KEY, has_year_key, state_code, typed_year_key
from munipanel.functions.numbers import as_double, as_integer, positive_or_null
from munipanel.functions.periods import DECEMBER
from munipanel.operators.frames import union_by_name
from munipanel.operators.joins import LookupTable, join_many_to_many
from munipanel.operators.ranking import compute_value_ranks
from munipanel.sources.catalog import Sources

STATE_YEAR_KEY = ["id_uf", "ano"]


def parse_population(sources: Sources) -> DataFrame:
    """Return all population rows, cast to the expected types."""
    return sources["populacao"].select(*typed_year_key(), as_double("populacao"))


def parse_gdp(sources: Sources) -> DataFrame:
    """Return all GDP rows, cast to the expected types."""
    return sources["pib"].select(*typed_year_key(), as_double("pib"))


def parse_gini(sources: Sources) -> DataFrame:
    """Cast all published Gini rows, padding or truncating the state code to two characters."""
    state_id = F.lpad(as_integer("id_uf").cast("string"), 2, "0")
    return sources["gini"].select(
        state_id.alias("id_uf"), as_integer("ano"), as_double("gini_pib")
    )


def deduplicate_population(sources: Sources) -> DataFrame:
    """Deduplicate population by municipality and year, keeping the maximum value."""
    return _aggregate_by_year_key(parse_population(sources), _population_aggregates())


def anchor_population_to_month(sources: Sources, month: int = DECEMBER) -> DataFrame:
    """Convert ``deduplicate_population`` to monthly keys by assigning each year to ``month``."""
    anchor_month = F.lit(month).cast("long").alias("mes")
    return deduplicate_population(sources).select(*YEAR_KEY, anchor_month, "populacao")


def compute_gdp_per_capita(sources: Sources) -> DataFrame:
    """Divide each GDP value by each population value with the same key, including duplicates.

    The left join is written as the union of an inner join and an anti join, since only an inner
    join can split a skewed key on both sides.
    """
    gdp = parse_gdp(sources)
    population = parse_population(sources)
    unmatched = LookupTable(population.select(*YEAR_KEY).distinct(), *YEAR_KEY).join(
        gdp, "anti"
    )
    joined = union_by_name([join_many_to_many(gdp, population, *YEAR_KEY), unmatched])
    return joined.withColumn("pib_per_capita", F.try_divide("pib", "populacao"))


def aggregate_annual(sources: Sources) -> DataFrame:
    """Return the maximum GDP per capita and the state's Gini index per municipality and year."""
    return _join_annual_sources(sources, "left").drop("populacao")


def aggregate_annual_with_population(sources: Sources) -> DataFrame:
    """Inner-join ``aggregate_annual`` and ``deduplicate_population``, scanning each source once."""
    return _join_annual_sources(sources, "inner")


def compute_gini(sources: Sources) -> DataFrame:
    """Compute the Gini index of municipal GDP per state and year, and join the published index.

    In the sum of pairwise differences, a value is added once for each smaller value and subtracted
    once for each larger one. The sum can therefore be derived from ranks, avoiding a self-join.
    """
    municipal_gdp = (
        parse_gdp(sources)
        .filter(has_year_key())
        .groupBy(*YEAR_KEY)
        .agg(F.max(positive_or_null(F.col("pib"))).alias("pib"))
        .select(state_code(), "ano", "pib")
    )
    weighted_gdp = F.col("pib") * F.col("count")
    larger_count = F.col("total") - F.col("before") - F.col("count")
    pairwise_diff_sum = F.sum(weighted_gdp * (F.col("before") - larger_count))
    return (
        compute_value_ranks(municipal_gdp, STATE_YEAR_KEY, "pib")
        .groupBy(*STATE_YEAR_KEY)
        .agg(
            F.sum("count").alias("qtd_municipios"),
            (pairwise_diff_sum / (F.sum("count") * F.sum(weighted_gdp))).alias(
                "gini_calculado"
            ),
        )
        .join(_get_published_gini(sources), STATE_YEAR_KEY, "left")
    )


def _join_annual_sources(sources: Sources, how: str) -> DataFrame:
    # Avoid a many-to-many join on duplicate keys. A quotient is monotonic in each operand as long
    # as the divisor keeps its sign, so its maximum comes from the min and max of each side.
    population = F.col("populacao")
    dividends = _min_max_aggregates(product=F.col("pib"))
    divisors = _min_max_aggregates(
        positive=F.when(population > 0, population),
        negative=F.when(population < 0, population),
    )
    quotients = [
        F.try_divide(dividend, divisor)
        for dividend in dividends
        for divisor in divisors
    ]
    return (
        _aggregate_by_year_key(parse_gdp(sources), dividends)
        .join(
            _aggregate_by_year_key(
                parse_population(sources), divisors | _population_aggregates()
            ),
            YEAR_KEY,
            how,
        )
        .select("*", state_code(), F.greatest(*quotients).alias("pib_per_capita"))
        .join(_get_published_gini(sources), STATE_YEAR_KEY, "left")
        .select(*YEAR_KEY, "pib_per_capita", "indice_gini", "populacao")
    )


def _get_published_gini(sources: Sources) -> DataFrame:
    return (
        parse_gini(sources)
        .groupBy(*STATE_YEAR_KEY)
        .agg(F.max("gini_pib").alias("indice_gini"))
    )


def _aggregate_by_year_key(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.filter(has_year_key()).groupBy(*YEAR_KEY).agg(*agg_exprs)


def _population_aggregates() -> dict[str, Column]:
    return {"populacao": F.max("populacao")}


def _min_max_aggregates(**columns: Column) -> dict[str, Column]:
    min_aggregates = {
        f"lowest_{name}": F.min(column) for name, column in columns.items()
    }
    return min_aggregates | {
        f"highest_{name}": F.max(column) for name, column in columns.items()
    }
