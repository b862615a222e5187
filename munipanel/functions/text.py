"""Blank detection and trimming for all Unicode whitespace.

Spark's ``trim`` strips only the space character, but identifiers arrive padded with tabs, line
breaks and non-breaking spaces as well.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_text(name: str) -> Column:
    """Cast the named column from any type to a string, without trimming."""
    return F.col(name).cast("string")


def is_blank(text: Column) -> Column:
    """Return true for empty or whitespace-only strings, and null for null."""
    return ~_starts_with_visible_ascii(text) & (F.btrim(text, F.lit(WHITE_SPACE)) == "")


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    is_trimmed = _starts_with_visible_ascii(text) & _ends_with_visible_ascii(text)
    return F.when(is_trimmed, text).when(
        ~is_blank(text), F.btrim(text, F.lit(WHITE_SPACE))
    )


def is_one_repeated_character(text: Column) -> Column:
    """Return true for strings made of a single repeated character, such as ``00000000000``."""
    return text == F.repeat(F.substring(text, 1, 1), F.length(text))


# Fast path: nearly every value starts and ends with a visible ASCII character. A byte comparison
# detects this far more cheaply than searching WHITE_SPACE, which is the fallback for other values.
def _starts_with_visible_ascii(text: Column) -> Column:
    return (text >= "!") & (text < "~")


def _ends_with_visible_ascii(text: Column) -> Column:
    return F.substring(text.cast("binary"), -1, 1).between(b"!", b"~")
