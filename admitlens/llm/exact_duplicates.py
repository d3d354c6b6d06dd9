"""Exact duplicates by sorting texts.

Sampled splitters cut the sorted order of all texts into ranges, one per task.
Each range is sorted, so equal texts lie next to each other, and every text is
compared in full with the one before it.  The order begins with the first bytes
and the checksum of a text, which keeps the sampled splitters small; among equal
texts the id decides, so a text that fills many ranges is cut like any other.
Only a range's first and last text can go on in another range: their counts are
added up by checksum.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens.llm.tables import stored

SPLITTER_BYTES = 16


def _runs(batches):
    """Per row of a sorted range: id, checksum, id to keep, run length, whether it is the run's first row, whether the run is at an end of the range."""
    waiting, last, first_run = [], None, True

    def finish(rows: list[pa.RecordBatch], at_end: bool) -> pa.RecordBatch:
        run = pa.Table.from_batches(rows)
        size = run.num_rows
        keep = pa.repeat(run["id"][0], size)
        return pa.RecordBatch.from_arrays(
            [*(run[c].combine_chunks() for c in ("id", "checksum", "range")), keep, pa.repeat(size, size), pa.array(np.arange(size) == 0), pa.repeat(at_end, size)], names=_RUN_COLUMNS
        )

    for batch in (b for b in batches if b.num_rows):
        texts = batch.column("content")
        same = np.append(last is not None and texts[0].as_py() == last, pc.equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False))
        last = texts[-1].as_py()
        slim = batch.select(["id", "checksum", "range"])
        begins = np.flatnonzero(~same)
        if not len(begins):
            waiting.append(slim)
            continue
        if begins[0]:
            waiting.append(slim.slice(0, begins[0]))
        if waiting:
            yield finish(waiting, first_run)
            first_run = False
        # Runs that end within the batch, all at once; the last one may go on.
        inner = np.diff(begins)
        done, low = slim.slice(begins[0], begins[-1] - begins[0]), begins[:-1] - begins[0]
        if len(inner):
            ends = np.repeat(np.arange(len(inner)) == 0, inner) & first_run
            yield pa.RecordBatch.from_arrays(
                [*done.columns, done.column(0).take(pa.array(np.repeat(low, inner))), pa.array(np.repeat(inner, inner)), pa.array(np.isin(np.arange(done.num_rows), low)), pa.array(ends)], names=_RUN_COLUMNS
            )
            first_run = False
        waiting = [slim.slice(begins[-1])]
    if waiting:
        yield finish(waiting, True)


_RUN_COLUMNS = ["id", "checksum", "range", "keep_id", "group_size", "first", "at_end"]


def exact_duplicates(documents: DataFrame, normalise: Callable[[Column], Column] | None = None, keep: str = "smallest") -> DataFrame:
    """Groups of documents (``id``, ``text``) whose texts are byte for byte equal after ``normalise``.

    Returns one row per input row: ``id``, ``keep_id``, the ``smallest`` or
    ``largest`` id of its group, ``group_size``, ``kept``, true for exactly one row
    of every group, and ``text_sha256`` of the normalised text.  A null text counts
    as empty.  A row without an id belongs to its group, but stays only if no row
    of the group has an id.  Rows with equal ids count one by one.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    kind = documents.schema["id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit(""))
    content = (normalise(text) if normalise else text).cast("binary")
    rows = documents.select("id", content.alias("content")).select("*", F.unhex(F.sha2("content", 256)).alias("checksum"))
    by_id = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    order = [F.substring("content", 1, SPLITTER_BYTES), F.col("checksum"), by_id]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id())
    runs = stored(
        ranges.mapInArrow(_runs, f"id {kind}, checksum binary, range int, keep_id {kind}, group_size long, first boolean, at_end boolean"), "text_runs"
    )
    best = F.min("id") if keep == "smallest" else F.max("id")
    # At most two texts per range, so this table is small enough for every task.
    ends = runs.where("at_end").groupBy("checksum").agg(best.alias("whole_keep"), F.count("*").alias("whole_size"), F.min("range").alias("first_range"))
    known = runs.join(F.broadcast(ends.withColumn("at_end", F.lit(True))), ["checksum", "at_end"], "left")
    return known.select(
        "id",
        F.when(F.col("at_end"), F.col("whole_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("first") & F.coalesce(F.col("range") == F.col("first_range"), F.lit(True))).alias("kept"),
        F.lower(F.hex("checksum")).alias("text_sha256"),
    )


__all__ = ["exact_duplicates"]
