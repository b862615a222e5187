"""Post-load data quality checks on the feature table, for issues that null counts don't reveal."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import MONTH_KEY, has_month_key, reference_date
from munipanel.functions.numbers import is_finite
from munipanel.plans.benefits import BENEFIT_RATE, benefit_rate
from munipanel.plans.features import MEASURES

DUPLICATE_KEY_RULE = "chave_repetida"


def row_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. Null measures are not violations."""
    return {
        "chave_invalida": ~has_month_key().eqNullSafe(True),
        "codigo_fora_do_padrao": ~F.col("id_municipio").rlike(r"\A[0-9]{7}\z"),
        "data_divergente": ~F.col("data_referencia").eqNullSafe(reference_date()),
        "taxa_divergente": F.col(BENEFIT_RATE).isNotNull()
        & ~F.col(BENEFIT_RATE).eqNullSafe(benefit_rate()),
        "medida_nao_finita": reduce(
            or_, (~is_finite(F.col(name)) for name in MEASURES)
        ),
        "mais_beneficiarios_que_habitantes": F.col("quantidade_beneficiarios")
        > F.col("populacao"),
        "valor_pago_negativo": F.col("valor_pago") < 0,
        "gini_fora_da_escala": ~F.col("indice_gini").between(0, 1),
        "proficiencia_fora_da_escala": ~F.col("proficiencia_media").between(0, 500),
        "alfabetizacao_fora_da_escala": ~F.col("taxa_alfabetizacao").between(0, 100),
    }


def count_violations(df: DataFrame) -> DataFrame:
    """Count the violating rows in a single table scan, returning one row per rule."""
    conditions = row_violation_conditions()
    counts_by_key = df.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("total_linhas"),
        (F.count("*") - 1).alias(DUPLICATE_KEY_RULE),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    count_cols = ["total_linhas", DUPLICATE_KEY_RULE, *conditions]
    return (
        counts_by_key.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
        )
        .melt("total_linhas", None, "regra", "qtd_violacoes")
        .select("regra", "qtd_violacoes", "total_linhas")
    )
