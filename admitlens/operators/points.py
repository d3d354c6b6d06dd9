"""Long-form metric points of monitored runs: aligning and reporting.

A run reports each metric as its own buffer of points, and buffers can have
unequal lengths.  Points are aligned by sample number (``seq``), not by
position, so a buffer that stops early leaves NULLs instead of shifting values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlens.operators.samples import REPORT_COLUMNS, RETAINED_SAMPLES, retain_latest

# The metric names of a run, matched exactly; other spellings are ignored.
POINT_METRICS = (
    "elapsed_s",
    "cpu_percent",
    "system_memory_percent",
    "process_memory_mb",
    "disk_read_mb",
    "disk_write_mb",
    "network_sent_mb",
    "network_recv_mb",
)
POINT_COUNTERS = {
    "disk_read_mb": "total_read_mb",
    "disk_write_mb": "total_write_mb",
    "network_sent_mb": "total_sent_mb",
    "network_recv_mb": "total_recv_mb",
}


def aligned_metrics(points: DataFrame, metrics: tuple[str, ...] = POINT_METRICS) -> DataFrame:
    """One wide row per sample with an ``elapsed_s``; each cell is the largest reported value.

    One conditional maximum per metric in a single hash aggregate (one
    shuffle, keyed by sample, so a long run spreads over all partitions).
    """
    known = points.where(F.col("metric").isin(*metrics))
    cells = [F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics]
    wide = known.groupBy("series_id", "seq").agg(*cells)
    return wide.where(F.col("elapsed_s").isNotNull()).select("series_id", "seq", *metrics)


def _last_minus_first(value: Column) -> Column:
    present = F.when(value.isNotNull(), F.col("seq"))
    delta = F.max_by(value, present) - F.min_by(value, present)
    return F.when(F.count(value) >= 2, delta).otherwise(F.lit(0.0))


def point_report(aligned: DataFrame, n: int = RETAINED_SAMPLES) -> DataFrame:
    """The performance report of each run over its newest ``n`` aligned samples."""
    retained = retain_latest(aligned, n)
    return retained.groupBy("series_id").agg(
        F.max_by("elapsed_s", "seq").alias("duration_seconds"),
        F.coalesce(F.max("cpu_percent"), F.lit(0.0)).alias("cpu_max_percent"),
        F.coalesce(F.avg("cpu_percent"), F.lit(0.0)).alias("cpu_avg_percent"),
        F.coalesce(F.max("process_memory_mb"), F.lit(0.0)).alias("peak_process_memory_mb"),
        *[_last_minus_first(F.col(c)).alias(name) for c, name in POINT_COUNTERS.items()],
    ).select(*REPORT_COLUMNS)
