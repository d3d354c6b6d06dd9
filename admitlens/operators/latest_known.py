"""As-of join: what was known at an instant, from readings that came before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MICROS = 3_600_000_000


def latest_known(instants: DataFrame, readings: DataFrame, key: str, columns: tuple[str, ...], within: int, tie: str) -> DataFrame:
    """``instants`` (``key``, ``at``) with the latest value of each column, NULL when none is at most ``within`` old.

    ``at`` and ``within`` are microseconds.  NULL is no value: every column looks back to
    its own latest reading.  Of readings at one time the largest ``tie`` counts.  A key's
    history is cut into blocks of an hour, or of ``within`` if longer, and a reading
    also goes to the next block if it is still young enough there.  So no key is sorted
    as a whole, and nothing is lost where blocks meet.
    """
    length = max(BLOCK_MICROS, within)
    at = F.col("at")
    blocks = F.explode(F.sequence(F.floor(at / length), F.floor((at + within) / length))).alias("block")
    known = [F.when(F.col(c).isNotNull(), F.struct(at.alias("since"), F.col(c).alias("value"))).alias(c) for c in columns]
    given = readings.where("at IS NOT NULL").select(key, "at", F.lit(False).alias("asked"), F.col(tie).alias("tie"), *known, blocks)
    asked = instants.select(key, "at", F.lit(True).alias("asked"), F.floor(at / length).alias("block"))
    so_far = Window.partitionBy(key, "block").orderBy("at", "asked", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = given.unionByName(asked, allowMissingColumns=True).withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in columns})
    young = [F.when(at - F.col(f"{c}.since") <= within, F.col(f"{c}.value")).alias(c) for c in columns]
    return seen.where("asked").select(key, "at", *young)
