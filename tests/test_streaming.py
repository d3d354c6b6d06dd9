"""Streaming jobs: restarts, late and resent samples, files in any order."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from admitlens.plans.count_files import raw_cohort_counts
from admitlens.streaming import cohort_counts as cc
from tests.conftest import sf_dir

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _sample(series, seq, received_delay_s=0.0, cpu=10.0, counter=None):
    ts = T0 + dt.timedelta(seconds=seq)
    received = ts + dt.timedelta(seconds=received_delay_s)
    c = counter if counter is not None else seq * 1000
    return (series, seq, ts, received, cpu, 50.0, 100 * 1048576 + seq, c, c, c, c)


def _run(query):
    assert query.awaitTermination(300)
    assert query.exception() is None


def _report_rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_incremental_counts_equal_batch_counts_across_restarts(spark, scratch):
    lines = spark.read.parquet(os.path.join(sf_dir("odd"), "admission_lines.parquet"))
    landing, table, checkpoint = (os.path.join(scratch, x) for x in ("landing", "table", "checkpoint"))
    wave = F.pmod(F.xxhash64("file_name"), F.lit(3))
    for w in (2, 0, 1):
        lines.where(wave == w).repartition(3, "file_name").write.mode("append").parquet(landing)
        _run(cc.start(spark, landing, table, checkpoint, max_files_per_trigger=1))
    got = sorted(tuple(r) for r in cc.current_counts(spark, table).collect())
    assert got == sorted(tuple(r) for r in raw_cohort_counts(lines).collect())
