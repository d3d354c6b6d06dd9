"""Mix sources to target weights with balanced (cube-method) sampling.

Each source gets a target number of words.  A document is taken a whole number
of times plus once more with a probability, the same within a source.  The cube
method settles these probabilities to 0 or 1 while both the number of documents
and the number of words stay at their expected totals: it moves three open
documents at a time along the one direction that changes neither total.  Blocks
of documents are settled in parallel; the two at most that stay open per block
meet in the next level, until a small landing problem per source is left.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlens.llm.tables import stored

BLOCK_DOCS = 1024
LANDING_TURNS = 8
_EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Target per source from rows (``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size.  No target exceeds ``max_repeats`` times its source's size;
    the excess is shared again by weight until none does.  The common level is
    the largest share per weight left after the smallest caps, taken in order.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "position")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    capped = (
        sizes.withColumn("position", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("cap", (max_repeats * F.col("source_size")).cast("double"))
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        capped.withColumn("share", left / weight_left).withColumn("level", F.max("share").over(everything))
        .select("source", "source_size", "position", F.least(F.col("cap"), F.col("level") * F.col("weight")).alias("target"))
    )


def settle(chances: list[float], sizes: list[int], rng: random.Random, land: bool) -> list[float]:
    """Move ``chances`` to 0 or 1 keeping their sum and their size-weighted sum.

    At most two stay open; ``land`` settles these too and then turns over single
    documents as long as that brings the total size nearer to the expected one.
    """
    chances, pending = list(chances), []
    open_units = [i for i, p in enumerate(chances) if _EDGE < p < 1 - _EDGE]
    wanted = sum(chances[i] * sizes[i] for i in open_units)
    for unit in open_units:
        pending.append(unit)
        while len(pending) == 3:
            a, b, c = (sizes[i] for i in pending)
            direction = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
            up = min(((1 - chances[i]) / d if d > 0 else -chances[i] / d) for i, d in zip(pending, direction, strict=True) if d)
            down = min((chances[i] / d if d > 0 else (chances[i] - 1) / d) for i, d in zip(pending, direction, strict=True) if d)
            step = up if rng.random() * (up + down) < down else -down
            for i, d in zip(pending, direction, strict=True):
                moved = chances[i] + step * d
                chances[i] = 0.0 if moved < _EDGE else 1.0 if moved > 1 - _EDGE else moved
            pending = [i for i in pending if 0 < chances[i] < 1]
    if land and pending:
        for unit in pending:
            chances[unit] = float(round(chances[unit]))
        missing = wanted - sum(chances[i] * sizes[i] for i in open_units)
        for _ in range(LANDING_TURNS):
            unit = min(open_units, key=lambda i: abs(missing - (1 - 2 * chances[i]) * sizes[i]))
            left = missing - (1 - 2 * chances[unit]) * sizes[unit]
            if abs(left) >= abs(missing):
                break
            chances[unit], missing = 1 - chances[unit], left
    return [round(p) if p < _EDGE or p > 1 - _EDGE else p for p in chances]


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often each document is taken so that every source nears its target.

    ``documents`` has ``id``, ``source`` and ``size`` (long, not null).  Returns
    these with ``source_size``, ``target`` (the source's, in the unit of size)
    and ``copies`` (0 to ``max_repeats``).  Null is a source of its own; empty
    documents are taken like others.  The result depends on the rows and the seed
    only, not on their order or layout.
    """
    kind = {c: documents.schema[c].dataType.simpleString() for c in ("id", "source")}
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes.drop("n_docs"), weights, max_repeats).withColumnRenamed("source", "name")
    counted = sizes.select(F.col("source").alias("name"), "n_docs")
    known = targets.join(counted, targets["name"].eqNullSafe(counted["name"])).drop(counted["name"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    current = (
        documents.select("id", "source", F.col("size").cast("long").alias("size"))
        .join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.col("whole"))
        .withColumn("blocks", F.ceil(F.col("n_docs") / BLOCK_DOCS)).drop("n_docs")
    )
    columns = ["id", "source", "size", "source_size", "position", "target", "whole", "chance", "blocks"]
    schema = f"id {kind['id']}, source {kind['source']}, size long, source_size long, position int, target double, whole long, chance double, blocks long"

    def block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("size", "ascending")])
        first = {c: rows[c][0].as_py() for c in ("position", "blocks", "block")}
        rng = random.Random(f"{seed} {first['position']} {first['blocks']} {first['block']}")
        chances = settle(rows["chance"].to_pylist(), rows["size"].to_pylist(), rng, land=first["blocks"] == 1)
        return rows.select(columns).set_column(columns.index("chance"), "chance", pa.array(chances, pa.float64()))

    settled, most = [], known.agg(F.max(F.ceil(F.col("n_docs") / BLOCK_DOCS))).first()[0] or 1
    while True:
        level = current.withColumn("block", F.pmod(F.xxhash64("id", "size"), F.col("blocks")))
        done = stored(level.groupBy("position", "block", "blocks").applyInArrow(block, schema), "mix")
        settled.append(done.where("chance IN (0, 1)"))
        if most == 1:
            break
        current = done.where("chance NOT IN (0, 1)").withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK_DOCS))
        most = -(-2 * most // BLOCK_DOCS)
    result = settled[0]
    for part in settled[1:]:
        result = result.union(part)
    return result.select("id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("long")).alias("copies"))


__all__ = ["mix_sources", "source_targets", "settle"]
