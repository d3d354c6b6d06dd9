"""A host with a third of all samples: results stay exact and the plans stay distributed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from admitlens.operators import samples as s
from admitlens.plans import telemetry as t

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


CASES = [
    (t.performance_report_job, t.PERFORMANCE_REPORT_SQL),
    (t.gauge_summary_job, t.GAUGE_SUMMARY_SQL),
    (t.counter_deltas_job, t.COUNTER_DELTAS_SQL),
    (t.cpu_histogram_job, t.CPU_HISTOGRAM_SQL),
    (t.box_stats_job, t.BOX_STATS_SQL),
    (t.minmax_intensity_job, t.MINMAX_INTENSITY_SQL),
]


def test_few_rows_of_a_hot_host_reach_the_ranking(spark):
    rows = spark.range(100_000).select(F.lit("hot").alias("series_id"), (F.col("id") * 3).alias("seq")).repartition(64)
    left = s.newest_blocks(rows, 1000, hosts=1)
    assert 1000 <= left.count() < 2000
    assert left.agg(F.max("seq")).first()[0] == 299_997
