"""Strict, non-failing parsers for text cells of the admission export.

Spark's own casts are lenient in some places (they trim white space, accept
``1e3`` or ``+5``) and, with ANSI mode on, raise on others.  These parsers accept
exactly one spelling of each type and give NULL for anything else, so a dirty
cell never fails a job and never turns into a wrong value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings, matched against the whole cell (\z: no trailing newline).
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def empty_as_null(cell: Column) -> Column:
    """An empty cell reads as NULL; every other text is kept exactly."""
    return F.nullif(cell, F.lit(""))


def strict_int(cell: Column) -> Column:
    """Optional minus and decimal digits within int range, else NULL."""
    return F.when(cell.rlike(INTEGER_TEXT), cell.try_cast("int"))


def strict_double(cell: Column) -> Column:
    """Optional minus, digits, optionally a point and digits; else NULL.

    Currency signs, thousands separators, spaces and words give NULL rather
    than a guessed number.
    """
    return F.when(cell.rlike(DECIMAL_TEXT), cell.try_cast("double"))


def strict_date(cell: Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar day, else NULL.

    ``2023-4-5``, ``2023/04/05``, a time part, a leading space and impossible
    days such as ``2023-02-30`` all give NULL.
    """
    return F.when(cell.rlike(ISO_DATE_TEXT), F.try_to_date(cell, "yyyy-MM-dd"))
