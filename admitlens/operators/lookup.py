"""Attach small per-key results (per host, per metric) back onto many rows.

A per-key table grows with the number of keys, not with the rows, but it is
not bounded by anything fixed, so it is never broadcast on trust:

* :func:`join_per_key` keeps the per-key table in the same plan as the rows it
  came from, so Spark shares the rows' shuffle between both sides.  The caller
  passes a proven bound on the number of keys (for instance the number of hosts,
  counted by a cheap one-column aggregate); below the row bound the per-key
  side is broadcast from the start, so the rows are never re-shuffled by key.
  Above it the join is a sort-merge join whose hot-key partitions adaptive
  execution splits.
* :func:`attach` writes the per-key table to the shared folder first (which
  also cuts its lineage, for tables reused by several jobs), reads its exact
  row count from the written files, and broadcasts it only below a fixed row
  bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.workspace import fresh_dir

# Largest per-key table that is broadcast to every executor (rows of a few
# numbers each, so well below a hundred megabytes).
MAX_BROADCAST_ROWS = 500_000


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared root and read it back."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def distinct_keys(df: DataFrame, keys: list[str]) -> int:
    """The number of distinct ``keys`` of ``df`` (a partial aggregate over the key columns only)."""
    return df.select(*keys).distinct().count()


def join_per_key(
    rows: DataFrame, per_key: DataFrame, keys: list[str], key_bound: int, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Inner-join ``per_key`` (at most ``key_bound`` rows, derived from ``rows``) onto ``rows`` in one plan."""
    side = F.broadcast(per_key) if key_bound <= max_broadcast_rows else per_key
    return rows.join(side, keys)


def join_written(rows: DataFrame, table: DataFrame, keys: list[str], max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner-join a written per-key table onto ``rows``, broadcast only below the row bound.

    The count reads the written files' metadata, so it is exact and cheap.
    """
    side = F.broadcast(table) if table.count() <= max_broadcast_rows else table
    return rows.join(side, keys)


def attach(rows: DataFrame, per_key: DataFrame, keys: list[str], max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner-join ``per_key`` (one row per key) onto ``rows`` by ``keys``, writing it out first."""
    return join_written(rows, materialize(per_key, "lookup"), keys, max_broadcast_rows)
