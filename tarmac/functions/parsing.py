"""Column expressions that turn raw flight text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never fail on bad text (ANSI mode included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every raw field: space, tab and the
# no-break space U+00A0.
FIELD_PAD_CHARS = " \t\u00a0"

# An integer field is an optional sign followed by ASCII digits only.
INT_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


def trim_field(c: Column) -> Column:
    """Trim pad characters; an empty result becomes null."""
    trimmed = F.btrim(c, F.lit(FIELD_PAD_CHARS))
    return F.when(trimmed != F.lit(""), trimmed)


def strict_int(c: Column) -> Column:
    """Trimmed text as INT, or null when it is empty, not a signed ASCII
    integer, or outside the INT range ('NA', '5.0', full-width digits, ...)."""
    t = trim_field(c)
    return F.when(t.rlike(INT_TEXT_PATTERN), t.try_cast("int"))


def is_bad_int(c: Column) -> Column:
    """True when the trimmed text is non-empty but not a readable INT.

    Null and empty fields are never bad.  Evaluates to a non-null boolean.
    """
    t = trim_field(c)
    return F.coalesce(t.isNotNull() & strict_int(c).isNull(), F.lit(False))


def is_empty(c: Column) -> Column:
    """True when the field is null or empty after trimming."""
    return trim_field(c).isNull()
