"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every positive of an anchor opens a window of scores that ends at the positive's
own score.  These windows overlap, but their upper limits cut the scores into
disjoint slots, and a window is made of its own slot and all lower ones.  So each
block of rows keeps only the best few negatives per slot, these are merged per
slot, and one pass from the lowest slot upwards answers all windows of an anchor.

Scores are computed twice, first for the positives and then for the negatives.
Rows lie in blocks of bounded size; the anchors, far fewer, are shuffled to every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlens.llm.tables import stored

BLOCK_BYTES = 8_000_000
PRODUCT_CELLS = 1_000_000
STRIPES = 256
_BLOCK = "ids binary, labels binary, vectors binary"


def best_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest finite scores of every row, ties to the smaller column.

    The highest scores of ``k`` stripes of columns are ``k`` scores of the row, so what lies
    below the least of them is out; only the rest is sorted.
    """
    stripes = max(k, min(STRIPES, scores.shape[1] // 4))
    width = scores.shape[1] // stripes
    tops = scores[:, : stripes * width].reshape(len(scores), width, stripes).max(axis=1) if width else scores
    floor = np.partition(tops, -k, axis=1)[:, -k, None] if tops.shape[1] >= k else -np.inf
    row, column = np.nonzero((scores >= floor) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _blocks(rows: DataFrame, extra: str, at_least: int) -> tuple[DataFrame, int]:
    """Rows packed into blocks of at most about ``BLOCK_BYTES``: one row per block and vector length, and the number of blocks."""
    size = rows.agg(F.sum(F.size("vector") * F.lit(8)).alias("n")).first()["n"] or 0
    blocks = max(at_least, -(-size // BLOCK_BYTES))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        flat = pa.concat_arrays([c.flatten() for c in group["vector"].chunks])
        packed = {"dims": group["dims"].slice(0, 1), "block": group["block"].slice(0, 1)}
        packed |= {name: [group[column].to_numpy().tobytes()] for name, column in (("ids", "id"), ("labels", "label"))}
        packed["vectors"] = [flat.to_numpy().tobytes()]
        if extra:
            limits = group["limits"].combine_chunks()
            packed["limits"] = [pa.concat_arrays(limits.chunks).flatten().to_numpy().tobytes() if isinstance(limits, pa.ChunkedArray) else limits.flatten().to_numpy().tobytes()]
        return pa.table(packed)

    keyed = rows.withColumn("dims", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return keyed.groupBy("dims", "block").applyInArrow(pack, f"dims int, block long, {_BLOCK}{extra}"), blocks


def _search(rows: DataFrame, blocks: int, anchors: DataFrame, extra: str, choose: Callable[..., Iterator[tuple]], result: str) -> DataFrame:
    """Apply ``choose`` to the scores of every block of anchors with every block of ``rows``.

    The anchors' copies, one per block, are merged in by a shuffle.  Spark judges them by
    the size of one copy and would otherwise collect them all on the driver to broadcast them.
    """
    asked = _blocks(anchors, extra, 1)[0].drop("block").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    asked = asked.select("dims", "block", *[F.col(c).alias(f"anchor_{c}") for c in asked.columns if c not in ("dims", "block")])

    def search(batches):
        for pair in (p for batch in batches for at in range(len(batch)) for p in batch.slice(at, 1).to_pylist()):
            ids, own = (np.frombuffer(pair[c], np.int64) for c in ("ids", "anchor_ids"))
            labels, own_labels = (np.frombuffer(pair[c], np.int64) for c in ("labels", "anchor_labels"))
            vectors, own_vectors = (np.frombuffer(pair[c], np.float64).reshape(-1, pair["dims"]) for c in ("vectors", "anchor_vectors"))
            limits = np.frombuffer(pair["anchor_limits"], np.float64).reshape(len(own), -1) if extra else None
            step = max(1, PRODUCT_CELLS // len(ids))
            for at in range(0, len(own), step):
                part = slice(at, at + step)
                scores = own_vectors[part] @ vectors.T
                same = own_labels[part, None] == labels
                for slot, row, column in choose(scores, same, own[part, None] == ids, limits[part] if extra else None):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[part][row]), pa.repeat(pa.scalar(slot, pa.int32()), len(row)), pa.array(ids[column]), pa.array(scores[row, column])],
                        names=["anchor_id", "slot", "id", "score"],
                    )

    return rows.join(asked.hint("merge"), ["dims", "block"]).mapInArrow(search, result)


def window_negatives(merged: DataFrame, per_positive: int) -> DataFrame:
    """Answer all windows of every anchor from its best negatives per slot.

    ``merged`` has ``anchor_id``, ``positives`` (best first) and ``found``, the
    negatives as structs (slot, -score, id).  The slots are added from the last,
    which holds the lowest scores, to the first; what is best after a slot is the
    answer for the positive of that slot.
    """
    answers = F.expr(f"""
        aggregate(reverse(sequence(0, size(positives) - 1)), array(slice(found, 1, 0)),
            (answers, slot) -> array_append(answers, transform(
                slice(array_sort(transform(concat(element_at(answers, -1), filter(found, x -> x.slot = slot)), x -> struct(x.worse, x.id, x.slot))), 1, {per_positive}),
                x -> struct(x.slot, x.worse, x.id))))
    """)
    # The first answer is the empty start; the others run from the last positive to the first.
    each = merged.withColumn("answers", F.reverse(answers)).select("anchor_id", F.posexplode("positives").alias("place", "positive"), "answers")
    return each.select("anchor_id", "positive", F.posexplode(F.col("answers")[F.col("place")]).alias("rank", "negative"))


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, per_positive: int = 5, least_percent: int = 80
) -> DataFrame:
    """Up to ``per_positive`` hard negatives for each of the ``positives`` best rows of an anchor's own label.

    ``vectors`` has ``id`` (long), ``label`` (integer) and ``vector`` (array of
    double); ``anchors`` holds the rows of it to start from.  The score is the inner
    product; a negative has another label and scores from ``least_percent`` percent
    of its positive's score up to that score.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; higher scores come first, ties go to the smaller id.

    Rows with a null id, label or vector, an empty vector or a null or non-finite
    component take no part.  Vectors are compared with others of their own length.
    An anchor is never its own positive; an anchor without a positive, or a positive
    without a negative, has no rows.  Rows with equal ids count one by one.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = [F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite]
    columns = [F.col("id").cast("long"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector")]
    vectors, anchors = vectors.where(*usable).select(columns), anchors.where(*usable).select(columns)
    packed, blocks = _blocks(vectors, "", vectors.sparkSession.sparkContext.defaultParallelism)
    packed = stored(packed, "vector_blocks")
    kind = "anchor_id long, slot int, id long, score double"

    def choose_positives(scores, same, itself, _):
        yield 0, *best_per_row(np.where(same & ~itself, scores, -np.inf), positives)

    def choose_negatives(scores, same, _, limits):
        # A score belongs to the lowest limit that is not below it.
        others, percent = np.where(same, -np.inf, scores), 100 * scores
        for slot, limit in enumerate(limits.T[:, :, None]):
            inside = (others <= limit) & (percent >= least_percent * limit)
            if slot + 1 < limits.shape[1]:
                inside &= others > limits[:, slot + 1, None]
            yield slot, *best_per_row(np.where(inside, others, -np.inf), per_positive)

    def best(found: DataFrame, k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
        return found.withColumn("place", place).where(F.col("place") <= k)

    near = best(_search(packed, blocks, anchors, "", choose_positives, kind), positives)
    own = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("worse"), "id"))).alias("positives"))
    own = stored(own, "positives")
    # Unused places get a limit that no score is below, so that every anchor has as many.
    limits = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda k: F.coalesce(-F.try_element_at("positives", k)["worse"], F.lit(float("-inf"))))
    asked = anchors.join(own, anchors.id == own.anchor_id).select("id", "label", "vector", limits.alias("limits"))
    slots = best(_search(packed, blocks, asked, ", limits binary", choose_negatives, kind), per_positive)
    found = slots.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", (-F.col("score")).alias("worse"), "id")).alias("found"))
    answers = window_negatives(own.join(found, "anchor_id"), per_positive)
    in_window = -100 * F.col("negative.worse") >= -least_percent * F.col("positive.worse")
    return answers.where(in_window).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), (F.col("rank") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        (-F.col("positive.worse")).alias("positive_score"), (-F.col("negative.worse")).alias("negative_score"),
    )


__all__ = ["hard_negatives", "window_negatives", "best_per_row"]
