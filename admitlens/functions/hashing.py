"""Keyed uniform numbers for repeatable splits and sampling.

``u(key) = first 8 hex digits of md5("<seed>:<key>") / 2**32`` lies in [0, 1)
and depends only on the key and the seed, never on partitioning, row order or
other rows, so a split or a perturbation is reproducible on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_uniform(key_text: Column, seed: int = 42) -> Column:
    """A number in [0, 1) derived from ``md5("<seed>:" || key_text)``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)
