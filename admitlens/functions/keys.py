"""Packed cohort keys: four labels joined by underscores, as count files store them.

The packing does not escape: a label that itself contains an underscore (such
as ``North_East``) shifts the later parts when the key is unpacked.  Grouping
therefore always happens on the real label columns; keys exist only in files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "_"


def pack_key(*labels: Column) -> Column:
    """Join labels with ``_``; a NULL label joins as empty text."""
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(c, F.lit("")) for c in labels])


def unpack_key(key: Column, parts: int = 4) -> list[Column]:
    """Split a key at every ``_`` into its first ``parts`` parts.

    Extra parts are ignored and missing parts are NULL; empty parts stay empty.
    """
    pieces = F.split(key, KEY_SEPARATOR, -1)
    return [F.get(pieces, i) for i in range(parts)]
