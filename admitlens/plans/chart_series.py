"""Line charts over a host's whole history, thinned to a fixed number of points that keep their shape.

A line's points are dealt to slots in order, and every slot keeps the point that
spans the largest triangle with the point kept before and the mean of the next
slot.  That choice goes from slot to slot, but the area is linear in the point, so
only corners of a slot's convex hull can win.  Slots are reduced to their corners
in parallel, some thousand points at a time; what a line's last pass sees is bounded,
however long the line is.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.operators.lookup import materialize
from admitlens.operators.samples import metric_series, normalize
from admitlens.sources.tables import read_table

CHART_POINTS = 1000
BLOCK_SECONDS = 3600
SMALL_SLOT = 16


def numbered_points(series: DataFrame, points: int) -> DataFrame:
    """Points of every line with their ``place`` in it and their ``slot``.

    A host may hold a large share of all points, so they are put in order per
    block of time and the blocks' sizes are added up.
    """
    line = ["series_id", "metric"]
    blocked = series.withColumn("block", F.floor(F.col("elapsed_s") / BLOCK_SECONDS))
    sizes = blocked.groupBy(*line, "block").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy(*line).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *line, "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"), F.sum("size").over(Window.partitionBy(*line)).alias("n")
    )
    inside = F.row_number().over(Window.partitionBy(*line, "block").orderBy("elapsed_s", "seq")) - 1
    placed = blocked.withColumn("inside", inside).join(offsets, [*line, "block"]).withColumn("place", F.col("offset") + F.col("inside"))
    middle = F.floor((F.col("place") - 1) * F.lit(points - 2) / (F.col("n") - 2)) + 1
    slot = F.when((F.col("n") <= points) | (F.col("place") == 0), F.col("place")).when(F.col("place") == F.col("n") - 1, points - 1).otherwise(middle)
    return placed.select(*line, "seq", "elapsed_s", "value", "place", slot.cast("long").alias("slot"))


def corners(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Positions of the corners of the convex hull of the points ``x``, ``y``."""
    order, (x, y) = np.lexsort((y, x)).tolist(), (x.tolist(), y.tolist())
    hull = []
    for side in (order, order[::-1]):
        chain = []
        for p in side:
            while len(chain) > 1 and (x[chain[-1]] - x[chain[-2]]) * (y[p] - y[chain[-2]]) <= (y[chain[-1]] - y[chain[-2]]) * (x[p] - x[chain[-2]]):
                chain.pop()
            chain.append(p)
        hull += chain
    return hull


def reduced_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The corners of every run of points of one slot; the first also carries the run's ``n``, ``sum_x`` and ``sum_y``.

    A slot may lie in many runs: a corner of all its points is one of its own run.
    """
    changes = [pc.not_equal(batch[c][1:], batch[c][:-1]).to_numpy(zero_copy_only=False) for c in ("series_id", "metric", "slot")]
    starts = np.flatnonzero(np.append(True, np.any(changes, axis=0)))
    sizes = np.diff(starts, append=len(batch))
    x, y = (batch[c].to_numpy() for c in ("elapsed_s", "value"))
    stays = np.ones(len(batch), dtype=bool)
    for at, size in zip(starts[sizes > SMALL_SLOT].tolist(), sizes[sizes > SMALL_SLOT].tolist()):
        stays[at : at + size] = False
        stays[at + np.array(corners(x[at : at + size], y[at : at + size]))] = True
    rows = np.flatnonzero(stays)
    sums = np.zeros((3, len(rows)))
    sums[:, np.searchsorted(rows, starts)] = sizes, np.add.reduceat(x, starts), np.add.reduceat(y, starts)
    return pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, *map(pa.array, sums)], names=[*batch.schema.names, "n", "sum_x", "sum_y"])


def thin_line(line: pa.Table) -> pa.Table:
    """The point kept of every slot of one line of :func:`reduced_runs`."""
    line = line.sort_by([("slot", "ascending"), ("place", "ascending")])
    starts = np.flatnonzero(np.diff(line["slot"].to_numpy(), prepend=-1))
    n, sum_x, sum_y = (np.add.reduceat(line[c].to_numpy(), starts) for c in ("n", "sum_x", "sum_y"))
    mean_x, mean_y, x, y = (v.tolist() for v in (sum_x / n, sum_y / n, line["elapsed_s"].to_numpy(), line["value"].to_numpy()))
    kept = [0]
    for following, (at, end) in enumerate(pairwise(starts.tolist()[1:]), 2):
        last_x, last_y, next_x, next_y = x[kept[-1]], y[kept[-1]], mean_x[following], mean_y[following]
        best, widest = at, -1.0
        for p in range(at, end) if end - at > 1 else ():
            area = abs((last_x - next_x) * (y[p] - last_y) - (last_x - x[p]) * (next_y - last_y))
            if area > widest:
                best, widest = p, area
        kept.append(best)
    if len(starts) > 1:
        kept.append(int(starts[-1]))
    return line.select(["series_id", "seq", "elapsed_s", "metric", "value"]).take(pa.array(kept))


def thinned_series(series: DataFrame, points: int = CHART_POINTS) -> DataFrame:
    """Long-form ``series`` (``series_id``, ``seq``, ``elapsed_s``, ``metric``, ``value``) with at most ``points`` points a line."""
    point = "series_id string, metric string, seq long, elapsed_s double, value double, place long, slot long"

    def reduce_slots(batches):
        yield from (reduced_runs(batch) for batch in batches if len(batch))

    reduced = numbered_points(series, points).mapInArrow(reduce_slots, f"{point}, n double, sum_x double, sum_y double")
    return reduced.groupBy("series_id", "metric").applyInArrow(thin_line, "series_id string, seq long, elapsed_s double, metric string, value double")


def history_chart_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric of every host over its whole history, at most 1,000 points a line."""
    samples = materialize(normalize(read_table(spark, data_dir, "telemetry")), "chart_samples")
    return thinned_series(metric_series(samples))
