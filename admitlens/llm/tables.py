"""Intermediate tables in the shared folder and connected components over written links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from admitlens.workspace import fresh_dir

TASK_LINKS = 2_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared workspace and read it back.

    The written table cuts the lineage: later jobs survive a lost executor
    without computing ``df`` again.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(df: DataFrame, text: str | Column) -> int:
    """Total UTF-8 bytes of a text column, which sizes partitions in proportion to the data."""
    column = F.col(text) if isinstance(text, str) else text
    return df.select(F.sum(F.octet_length(column)).alias("n")).first()["n"] or 0


def _lowest_reachable(links: pa.Table) -> pa.Table:
    """Connected components of links that fit into one task, by label propagation with pointer jumping."""
    ends = pa.concat_tables([links.select(["a"]).rename_columns(["id"]), links.select(["b"]).rename_columns(["id"])])
    ids = ends.group_by("id").aggregate([]).sort_by("id")["id"].combine_chunks()
    a, b = (pc.index_in(links[end], value_set=ids).to_numpy().astype(np.int64) for end in ("a", "b"))
    low = np.arange(len(ids))
    while True:
        left, right = low[a], low[b]
        open_ = left != right
        if not open_.any():
            return pa.table({"id": ids, "component": ids.take(pa.array(low))})
        a, b, left, right = a[open_], b[open_], left[open_], right[open_]
        np.minimum.at(low, np.maximum(left, right), np.minimum(left, right))
        while (low[low] != low).any():
            low = low[low]


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id per linked id: rows (``id``, ``component``) from links (``a``, ``b``).

    While there are more than ``TASK_LINKS`` links, every id joins the neighbour
    (or itself) that comes first in a random order; links within a merged group
    go and equal links become one.  The number of ids falls by a constant factor
    a round, whatever the shape of the groups.  What is left, a bounded number
    of links, is finished in one task; all other steps are joins and partial
    aggregates.
    """
    kind, arrow = links.schema["a"].dataType.simpleString(), to_arrow_type(links.schema["a"].dataType)
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    if edges.count() <= TASK_LINKS:

        def finish(batches):
            yield from _lowest_reachable(pa.Table.from_batches(batches, schema=pa.schema([("a", arrow), ("b", arrow)]))).to_batches()

        return stored(edges.coalesce(1).mapInArrow(finish, f"id {kind}, component {kind}"), "components")
    both = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b")).toDF("id", "near")
    moves = stored(both.groupBy("id").agg(F.min_by("near", F.xxhash64("near")).alias("next")), "moves")
    for end in ("a", "b"):
        edges = edges.join(moves.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("next", end)
    rest = connected_components(edges.select("a", "b")).toDF("next", "group")
    groups = stored(moves.join(rest, "next", "left").select("id", F.coalesce("group", "next").alias("group")), "groups")
    lowest = groups.groupBy("group").agg(F.min("id").alias("component"))
    return stored(groups.join(lowest, "group").select("id", "component"), "components")


__all__ = ["stored", "text_bytes", "connected_components"]
