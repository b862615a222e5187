"""Entity resolution for beneficiaries. ``payments`` always comes from ``get_unified_payments``.

A payment with both a taxpayer number (CPF) and a social ID number (NIS) links the two. A person
is a connected component of the resulting graph. Identifiers are formatted ``tipo:identificador``,
and the smallest identifier in a component is used as the person ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import YEAR_KEY
from munipanel.functions.text import is_one_repeated_character
from munipanel.operators.components import connected_components
from munipanel.operators.joins import LookupTable
from munipanel.operators.sketches import find_frequent_values
from munipanel.plans.payments import beneficiary_id, is_valid
from munipanel.sources.scratch import materialize

IDENTIFIER_TYPES = ["cpf", "nis"]
IDENTIFIER_COLUMNS = ["cpf_favorecido", "nis_favorecido"]

SUSPICIOUS_SHARE = 0.001


def frequent_identifiers(
    payments: DataFrame, min_share: float = SUSPICIOUS_SHARE
) -> DataFrame:
    """Find likely placeholder or misused IDs: those making up at least ``min_share`` of their type."""
    identifiers = (
        payments.select(*IDENTIFIER_COLUMNS)
        .toDF(*IDENTIFIER_TYPES)
        .melt([], None, "tipo", "identificador")
    )
    return find_frequent_values(
        identifiers, ["tipo"], "identificador", min_share
    ).withColumnsRenamed({"estimate": "qtd_estimada", "total": "total_valores"})


def resolve(payments: DataFrame) -> DataFrame:
    """Return each identifier with its person ID and that person's identifier count."""
    person_mapping = materialize(_map_identifiers_to_persons(payments))
    identifier_counts = LookupTable(
        person_mapping.groupBy("pessoa_id").count(), "pessoa_id"
    )
    identifier_parts = F.split("identifier", ":", 2)
    return identifier_counts.join(person_mapping).select(
        identifier_parts[0].alias("tipo"),
        identifier_parts[1].alias("identificador"),
        "pessoa_id",
        F.col("count").alias("qtd_identificadores"),
    )


def count_yearly_beneficiaries(payments: DataFrame) -> DataFrame:
    """Count distinct beneficiaries per municipality and year, before and after entity resolution."""
    # Scan the payments only once. Keep invalid rows, since they still link identifiers.
    payment_counts = materialize(
        payments.groupBy(
            *YEAR_KEY, *IDENTIFIER_COLUMNS, is_valid().alias("valid")
        ).count()
    )
    valid_counts = payment_counts.filter("valid").withColumn(
        "identifier", F.coalesce(_identifier("cpf"), _identifier("nis"))
    )
    # Identifiers that map to themselves can be omitted from the lookup.
    aliases = _map_identifiers_to_persons(payment_counts).filter(
        F.col("identifier") != F.col("pessoa_id")
    )
    person_id = F.coalesce("pessoa_id", "identifier")
    return (
        LookupTable(aliases, "identifier")
        .join(valid_counts)
        .groupBy(*YEAR_KEY)
        .agg(
            F.count_distinct(beneficiary_id()).alias("quantidade_beneficiarios"),
            F.count_distinct(person_id).alias("quantidade_pessoas"),
            F.sum(F.when(person_id.isNull(), F.col("count")).otherwise(0)).alias(
                "qtd_sem_pessoa"
            ),
        )
    )


def _identifier(id_type: str) -> Column:
    """Return the identifier prefixed with its type, or null for placeholders such as 00000000000."""
    value = F.col(f"{id_type}_favorecido")
    return F.when(
        ~is_one_repeated_character(value), F.concat(F.lit(f"{id_type}:"), value)
    )


def _map_identifiers_to_persons(payments: DataFrame) -> DataFrame:
    """Return one row per ``identifier`` with its ``pessoa_id``.

    Each NIS is first mapped to its smallest CPF (its anchor), which resolves almost all identifiers
    in one pass. Only CPFs that share a NIS need the iterative connected components algorithm.
    """
    pairs = payments.select(*IDENTIFIER_COLUMNS).distinct()
    links = materialize(
        pairs.select(
            *(_identifier(id_type).alias(id_type) for id_type in IDENTIFIER_TYPES)
        )
    )
    nis_anchors = materialize(
        links.filter(F.col("nis").isNotNull())
        .groupBy("nis")
        .agg(
            F.coalesce(F.min("cpf"), "nis").alias("anchor"),
            (F.min("cpf") != F.max("cpf")).alias("shared"),
        )
    )
    with LookupTable(nis_anchors.filter("shared"), "nis") as shared_nis:
        edges = shared_nis.join(links, "inner").select("cpf", "anchor").toDF("a", "b")
        components = LookupTable(
            connected_components(edges.filter(F.col("a") != F.col("b"))), "node"
        )

    cpfs = links.filter(F.col("cpf").isNotNull()).select("cpf").distinct()
    anchors = nis_anchors.select("nis", "anchor").union(cpfs.select("cpf", "cpf"))
    return components.join(anchors.toDF("identifier", "node")).select(
        "identifier", F.coalesce("component", "node").alias("pessoa_id")
    )
