"""Conform the three benefit programmes to one payments schema and define its validation rules.

The transformations are row-level, so they work on both batch and streaming sources.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.functions.keys import MONTH_KEY, has_month_key
from munipanel.functions.numbers import as_double, as_integer
from munipanel.functions.periods import MonthRange, PeriodFilter, month_number
from munipanel.functions.text import as_text, trim_to_null
from munipanel.operators.frames import union_by_name
from munipanel.sources.catalog import Sources
from munipanel.sources.schemas import PROGRAMMES

UNIFIED_COLUMNS = [
    "programa",
    *MONTH_KEY,
    "cpf_favorecido",
    "nis_favorecido",
    "valor_parcela",
]
VALID_TYPES = {
    "programa": "string",
    "id_municipio": "string",
    "ano": "long",
    "mes": "long",
    "beneficiario_id": "string",
    "valor_pago": "double",
}
VALID_COLUMNS = list(VALID_TYPES)

VALID = "valido"


def union_programmes(
    sources: Sources, *columns: Column, programmes: Sequence[str] = PROGRAMMES
) -> DataFrame:
    """Select ``columns`` from each raw source and union the results, tagged with ``programa``."""
    return union_by_name(
        sources[name].select(F.lit(name).alias("programa"), *columns)
        for name in programmes
    )


def get_unified_payments(
    sources: Sources,
    period: PeriodFilter | None = None,
    programmes: Sequence[str] = PROGRAMMES,
) -> DataFrame:
    """Return payments with types cast and identifiers trimmed, optionally filtered to ``period``.

    The result has ``UNIFIED_COLUMNS`` plus ``booked``, the booking month index.
    """
    if period is not None:
        in_period = _is_in_reference_period(period)
        sources = {name: sources[name].filter(in_period) for name in programmes}
    return union_programmes(
        sources,
        as_text("id_municipio"),
        _resolve_reference_period("ano").alias("ano"),
        _resolve_reference_period("mes").alias("mes"),
        _normalize_identifier("cpf_favorecido").alias("cpf_favorecido"),
        _normalize_identifier("nis_favorecido").alias("nis_favorecido"),
        as_double("valor_parcela"),
        booking_month().alias("booked"),
        programmes=programmes,
    )


def get_valid_payments(
    sources: Sources,
    period: PeriodFilter | None = None,
    programmes: Sequence[str] = PROGRAMMES,
) -> DataFrame:
    """Return unified payments that pass validation, with ``beneficiario_id`` and ``valor_pago``."""
    return (
        get_unified_payments(sources, period, programmes)
        .filter(is_valid())
        .withColumn("beneficiario_id", beneficiary_id())
        .withColumnRenamed("valor_parcela", "valor_pago")
    )


def prune_inactive_programmes(sources: Sources, period: PeriodFilter) -> Sources:
    """Empty any batch programme source that has string period columns and no rows in ``period``.

    Numeric filters on string columns can't be pushed down to Parquet. Checking the period columns
    first lets a run over recent months skip the identifiers and amounts of a discontinued programme.
    """
    in_period = _is_in_reference_period(period)
    inactive_sources = {
        name: sources[name].limit(0)
        for name in PROGRAMMES
        if ("ano_referencia", "string") in sources[name].dtypes
        and sources[name].filter(in_period).isEmpty()
    }
    return {**sources, **inactive_sources}


def with_resolved_period(raw_df: DataFrame) -> DataFrame:
    """Resolve the reference year and month of raw payments, dropping rows with no valid period."""
    filtered_df = raw_df.filter(_is_in_reference_period(MonthRange().contains))
    return filtered_df.withColumns(
        {
            f"{part}_referencia": _resolve_reference_period(part)
            for part in ("ano", "mes")
        }
    )


def beneficiary_id() -> Column:
    """Return a unified payment's beneficiary ID: the CPF, falling back to the NIS.

    Both types share one namespace, so a person who appears under each gets two IDs.
    """
    return F.coalesce("cpf_favorecido", "nis_favorecido")


def is_valid() -> Column:
    """Check whether a unified payment has a municipality, a period and a beneficiary."""
    return has_month_key() & beneficiary_id().isNotNull()


def rejection_reason() -> Column:
    """Return ``motivo``: the first validation rule that a raw payment fails, or ``VALID``."""
    missing_id = (
        _normalize_identifier("cpf_favorecido").isNull()
        & _normalize_identifier("nis_favorecido").isNull()
    )
    return (
        F.when(F.col("id_municipio").isNull(), "sem_municipio")
        .when(_resolve_reference_period("ano").isNull(), "sem_ano")
        .when(missing_id, "sem_identidade")
        .when(_resolve_reference_period("mes").between(1, 12), VALID)
        .otherwise("mes_invalido")
        .alias("motivo")
    )


def get_rejected_payments(sources: Sources) -> DataFrame:
    """Return raw payments that fail validation, cast to strings, with ``programa`` and ``motivo``."""
    reason = rejection_reason()
    string_sources = {
        name: sources[name].select(reason, *map(as_text, sources[name].columns))
        for name in PROGRAMMES
    }
    return union_programmes(string_sources, F.col("*")).filter(F.col("motivo") != VALID)


def booking_month() -> Column:
    """Return a raw payment's booking month index, or null if the booking period is invalid."""
    return month_number(as_integer("ano_competencia"), as_integer("mes_competencia"))


def _normalize_identifier(col_name: str) -> Column:
    return trim_to_null(as_text(col_name))


def _reference_period_candidates(part: str) -> list[tuple[Column, Column]]:
    """Return the (condition, value) pairs used to resolve the reference year or month.

    Only a null falls back to the booking period. A malformed value resolves to null instead.
    """
    reference_col = f"{part}_referencia"
    booking_col = f"{part}_competencia"
    return [
        (F.col(reference_col).isNotNull(), as_integer(reference_col)),
        (F.col(reference_col).isNull(), as_integer(booking_col)),
    ]


def _resolve_reference_period(part: str) -> Column:
    (has_reference, reference_value), (_, booking_value) = _reference_period_candidates(
        part
    )
    return F.when(has_reference, reference_value).otherwise(booking_value)


def _is_in_reference_period(period: PeriodFilter) -> Column:
    # Expand each case on the raw columns, because filtering on the CASE expression from
    # _resolve_reference_period would prevent Parquet row group skipping and partition pruning.
    predicates = [
        year_condition & month_condition & period(year, month)
        for year_condition, year in _reference_period_candidates("ano")
        for month_condition, month in _reference_period_candidates("mes")
    ]
    return reduce(or_, predicates)
