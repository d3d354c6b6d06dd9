"""Exact top-k search by inner product with the threshold algorithm.

Vectors are laid out in blocks of rows, which are shuffled once; queries, far
fewer, have blocks of their own, which are shuffled to every block of vectors.  Within a block each dimension has its sorted
list.  The lists are read from their ends in step; every vector met is scored in
full, and a query stops once no unseen vector can reach its k-th score.  The k
best of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
FIRST_DEPTH = 32


def threshold_top_k(items: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, item row, score) of the ``k`` highest inner products per query, ties to the earlier item.

    ``own`` names per query the item row that does not count, or -1.
    """
    count, dims = items.shape
    lists = np.argsort(items, axis=0)
    scores = np.full((len(queries), count), -np.inf)
    seen, active, depth, done = np.zeros(count, dtype=bool), np.arange(len(queries)), FIRST_DEPTH, 0
    while len(active):
        depth = min(depth, count)
        met = np.zeros(count, dtype=bool)
        met[lists[done:depth].ravel()] = met[lists[count - depth : count - done].ravel()] = True
        fresh = np.flatnonzero(met & ~seen)
        seen |= met
        scores[np.ix_(active, fresh)] = queries[active] @ items[fresh].T
        scores[active[own[active] >= 0], own[active[own[active] >= 0]]] = -np.inf
        if depth == count:
            break
        low, high = items[lists[depth - 1], np.arange(dims)], items[lists[count - depth], np.arange(dims)]
        bound = np.maximum(queries[active], 0) @ high + np.minimum(queries[active], 0) @ low
        kth = np.partition(scores[active], max(count - k, 0), axis=1)[:, max(count - k, 0)] if count >= k else np.full(len(active), -np.inf)
        active, done, depth = active[kth <= bound], depth, depth * 4
    rows, columns = [], []
    for query, values in enumerate(scores):
        floor = np.partition(values, count - k)[count - k] if count > k else -np.inf
        best = np.flatnonzero((values >= floor) & (values > -np.inf))
        best = best[np.lexsort((best, -values[best]))][:k]
        rows.append(np.full(len(best), query))
        columns.append(best)
    row, column = np.concatenate(rows), np.concatenate(columns)
    return row, column, scores[row, column]


def _matrix(binary: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(binary, dtype=np.float64).reshape(rows, -1)


def _blocks(vectors: DataFrame, name: str, rows: int, least: int) -> DataFrame:
    """One row per block of ``vectors``."""
    blocks = max(least, -(-vectors.count() // rows))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        flat = group["vector"].combine_chunks()
        flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
        return pa.table({
            "dims": group["dims"].slice(0, 1), name: group[name].slice(0, 1),
            f"{name}_ids": [group["id"].to_numpy().astype(np.int64).tobytes()], f"{name}_matrix": [flat.flatten().to_numpy().tobytes()],
        })

    keyed = vectors.select("id", "vector", F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(name))
    return keyed.groupBy("dims", name).applyInArrow(pack, f"dims int, {name} long, {name}_ids binary, {name}_matrix binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of highest inner product for every query, the query's own id left out.

    Both tables have ``id`` (long) and ``vector`` (array of double, no nulls in
    it, sums below 2**53 if scores are to be exact integers).  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; equal scores go to the
    smaller id.  Rows with a null id or vector take no part; vectors are compared
    with queries of their own length only; fewer than ``k`` candidates are all
    returned.
    """
    usable = "id IS NOT NULL AND size(vector) > 0"
    vectors, queries = vectors.where(usable), queries.where(usable)
    least = vectors.sparkSession.sparkContext.defaultParallelism
    n_items = max(least, -(-vectors.count() // BLOCK_ROWS))
    items = _blocks(vectors, "item", BLOCK_ROWS, least)
    every_item = F.explode(F.sequence(F.lit(0), F.lit(n_items - 1)).cast("array<long>"))
    asked = _blocks(queries, "query", QUERY_ROWS, 1).withColumn("item", every_item)

    def search(batches):
        for batch in batches:
            for pair in batch.to_pylist():
                item_ids, query_ids = (np.frombuffer(pair[f"{x}_ids"], dtype=np.int64) for x in ("item", "query"))
                at = np.minimum(np.searchsorted(item_ids, query_ids), len(item_ids) - 1)
                own = np.where(item_ids[at] == query_ids, at, -1)
                row, column, score = threshold_top_k(_matrix(pair["item_matrix"], len(item_ids)), _matrix(pair["query_matrix"], len(query_ids)), own, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(item_ids[column]), pa.array(score)], names=["query_id", "id", "score"])

    # Merged in by a shuffle: Spark judges the queries' copies by the size of one and would broadcast them all.
    pairs = items.join(asked.hint("merge"), ["dims", "item"]).select("item_ids", "item_matrix", "query_ids", "query_matrix")
    found = pairs.mapInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


__all__ = ["top_k", "threshold_top_k"]
