"""Key columns of the panel and their validation rules.

Municipality codes are compared exactly: they are never trimmed, and a blank code is valid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from munipanel.functions.numbers import as_integer
from munipanel.functions.periods import month_number, month_start
from munipanel.functions.text import as_text

YEAR_KEY = ["id_municipio", "ano"]
MONTH_KEY = ["id_municipio", "ano", "mes"]


def typed_year_key() -> list[Column]:
    """Cast ``id_municipio`` to a string and ``ano`` to an integer."""
    return [as_text("id_municipio"), as_integer("ano")]


def has_year_key() -> Column:
    """Return true for rows with a non-null municipality and year."""
    return F.col("id_municipio").isNotNull() & F.col("ano").isNotNull()


def has_month_key() -> Column:
    """Return true for rows with a non-null municipality and year, and a month from 1 to 12."""
    return has_year_key() & F.col("mes").between(1, 12)


def state_code() -> Column:
    """Return the state code ``id_uf``, the first two characters of the municipality code."""
    return F.substring("id_municipio", 1, 2).alias("id_uf")


def reference_date() -> Column:
    """Return ``data_referencia``, the first day of the month given by ``ano`` and ``mes``."""
    return month_start(F.col("ano"), F.col("mes")).alias("data_referencia")


def key_month_number() -> Column:
    """Return ``month``, a sequential month index derived from ``ano`` and ``mes``."""
    return month_number(F.col("ano"), F.col("mes")).alias("month")
