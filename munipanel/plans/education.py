"""Test scores and literacy, by municipality and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import YEAR_KEY, has_year_key, typed_year_key
from munipanel.functions.numbers import as_double, as_integer, weighted_mean
from munipanel.functions.text import as_text
from munipanel.sources.catalog import Sources


def parse_scores(sources: Sources) -> DataFrame:
    """Cast score rows to the expected types, keeping those with a municipality and a year."""
    columns = [*typed_year_key(), as_text("sigla_uf"), as_double("proficiencia")]
    return sources["proficiencia"].select(*columns).filter(has_year_key())


def parse_literacy(sources: Sources) -> DataFrame:
    """Cast all literacy rows (one per state, year and school network) to the expected types."""
    return sources["uf_taxa_alfabetizacao"].select(
        as_text("sigla_uf"), as_integer("ano"), as_double("taxa_alfabetizacao")
    )


def annual(sources: Sources) -> DataFrame:
    """Compute the mean score and the maximum state literacy rate per municipality and year.

    Each score is weighted by the number of literacy rows for its state and year, or 1 if there are
    none. Both sides are aggregated before the join, which avoids shuffling individual score rows
    and prevents join fan-out.
    """
    score_totals = (
        parse_scores(sources)
        .groupBy(*YEAR_KEY, "sigla_uf")
        .agg(
            F.sum("proficiencia").alias("points"),
            F.count("proficiencia").alias("scores"),
        )
    )
    literacy = (
        parse_literacy(sources)
        .groupBy("sigla_uf", "ano")
        .agg(F.count("*").alias("networks"), F.max("taxa_alfabetizacao").alias("rate"))
    )
    weight = F.coalesce("networks", F.lit(1)).cast("double")
    mean_score = F.try_divide(
        F.sum(F.col("points") * weight), F.sum(F.col("scores") * weight)
    )
    return (
        score_totals.join(literacy, ["sigla_uf", "ano"], "left")
        .groupBy(*YEAR_KEY)
        .agg(
            mean_score.alias("proficiencia_media"),
            F.max("rate").alias("taxa_alfabetizacao"),
        )
    )


def aggregate_by_subject(sources: Sources) -> DataFrame:
    """Aggregate scores by municipality, year, grade and subject.

    Return distinct student and school counts, and the unweighted and weighted mean scores.
    """
    scores = sources["proficiencia"].select(
        *typed_year_key(),
        *map(as_integer, ["serie", "id_aluno", "id_escola"]),
        *map(as_double, ["proficiencia", "peso_aluno"]),
        as_text("disciplina"),
    )
    weighted_score = weighted_mean(F.col("proficiencia"), F.col("peso_aluno"))
    return (
        scores.filter(has_year_key())
        .groupBy(*YEAR_KEY, "serie", "disciplina")
        .agg(
            F.count_distinct("id_aluno").alias("qtd_alunos"),
            F.count_distinct("id_escola").alias("qtd_escolas"),
            F.avg("proficiencia").alias("proficiencia_media"),
            weighted_score.alias("proficiencia_ponderada"),
        )
    )
