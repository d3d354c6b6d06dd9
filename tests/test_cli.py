"""The command-line runner."""

from __future__ import annotations

import os

from admitlens import cli
from admitlens.jobs import BATCH_JOBS
from tests.conftest import sf_dir


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(BATCH_JOBS)


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "report")
    assert cli.main(["run", "cohort_report", sf_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_stream_runs_until_caught_up(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, x) for x in ("landing", "table", "checkpoint"))
    spark.read.parquet(os.path.join(sf_dir("sf0.001"), "admission_lines.parquet")).write.parquet(landing)
    args = ["stream", "cohort-counts", "--landing", landing, "--table", table, "--checkpoint", checkpoint]
    assert cli.main(args) == 0
    from admitlens.streaming.cohort_counts import current_counts

    assert current_counts(spark, table).count() > 0
