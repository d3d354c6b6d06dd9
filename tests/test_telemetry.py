"""Monitoring reports against expected-result SQL, with more than 1,000 samples per host."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admitlens.operators import points as pt
from admitlens.operators import samples as s
from admitlens.plans import telemetry as t
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (t.normalized_samples_job, t.NORMALIZED_SAMPLES_SQL, True),
    (t.retained_latest_samples_job, t.RETAINED_LATEST_SAMPLES_SQL, True),
    (t.gauge_summary_job, t.GAUGE_SUMMARY_SQL, False),
    (t.counter_deltas_job, t.COUNTER_DELTAS_SQL, False),
    (t.performance_report_job, t.PERFORMANCE_REPORT_SQL, False),
    (t.metric_series_job, t.METRIC_SERIES_SQL, False),
    (t.cpu_histogram_job, t.CPU_HISTOGRAM_SQL, False),
    (t.minmax_intensity_job, t.MINMAX_INTENSITY_SQL, False),
    (t.box_stats_job, t.BOX_STATS_SQL, False),
    (t.kpi_table_job, t.KPI_TABLE_SQL, False),
    (t.aligned_metrics_job, t.ALIGNED_METRICS_SQL, False),
    (t.point_performance_report_job, t.POINT_PERFORMANCE_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,has_ts", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, job, sql, has_ts, sf):
    folder = sf_dir(sf)
    got = job(spark, folder)
    if has_ts:
        got = got.withColumn("ts", F.unix_micros("ts"))
        sql = f"SELECT * REPLACE (epoch_us(ts) AS ts) FROM ({sql})"
    assert_same_rows(got, duck(sql, folder), digits=6)


def test_series_are_longer_than_the_buffer(spark):
    counts = [r[0] for r in spark.read.parquet(f"{sf_dir('sf0.01')}/telemetry.parquet").groupBy("series_id").count().select("count").collect()]
    assert max(counts) > 1000


def test_retention_keeps_the_newest(spark):
    kept = t.retained_latest_samples_job(spark, sf_dir("odd"))
    per = kept.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo")).collect()
    assert all(r.n <= 1000 for r in per)
    deduped = s.first_receipts(spark.read.parquet(f"{sf_dir('odd')}/telemetry.parquet"))
    for r in per:
        newer = deduped.where((F.col("series_id") == r.series_id) & (F.col("seq") >= r.lo)).count()
        assert newer == r.n


def test_retention_is_a_partial_top_k(spark):
    plan = t.retained_latest_samples_job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_counter_deltas_rules(spark):
    rows = [("a", 1, 10), ("a", 2, 50), ("a", 3, 5), ("b", 1, 7), ("c", 1, None), ("c", 2, 3)]
    df = spark.createDataFrame(
        [(k, q, v, v, v, v) for k, q, v in rows],
        "series_id string, seq bigint, disk_read_bytes bigint, disk_write_bytes bigint, network_sent_bytes bigint, network_recv_bytes bigint",
    )
    got = {r.series_id: r.total_read_mb for r in s.counter_deltas(df).collect()}
    assert got == {"a": -5 / 1048576.0, "b": 0.0, "c": 0.0}


def test_constant_series_has_zero_intensity(spark):
    df = spark.createDataFrame(
        [("h", i, 5.0, 40.0, 1048576) for i in range(3)],
        "series_id string, seq bigint, cpu_percent double, system_memory_percent double, process_rss_bytes bigint",
    )
    assert {tuple(r[2:]) for r in s.minmax_intensity(df).collect()} == {(0.0, 0.0, 0.0)}


def test_histogram_constant_and_top_edge(spark):
    df = spark.createDataFrame(
        [("k", 1, 3.0), ("k", 2, 3.0), ("m", 1, 0.0), ("m", 2, 100.0), ("m", 3, 50.0)],
        "series_id string, seq bigint, cpu_percent double",
    )
    got = sorted((r.series_id, r.bin, r["count"]) for r in s.cpu_histogram(df).collect())
    assert got == [("k", 1, 2), ("m", 1, 1), ("m", 11, 1), ("m", 20, 1)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_quartiles_are_values_within_rank_bound(spark, sf):
    folder = sf_dir(sf)
    approx = {(r.series_id, r.metric): r for r in t.approx_box_stats_job(spark, folder).collect()}
    values = duck(
        "WITH " + t.FIRST_RECEIPTS_CTE + " SELECT series_id, metric, list(value ORDER BY value) FROM "
        "(UNPIVOT d ON cpu_percent, system_memory_percent INTO NAME metric VALUE value) WHERE value IS NOT NULL GROUP BY ALL",
        folder,
    )
    assert len(values) == len(approx)
    for series_id, metric, sorted_values in values:
        r = approx[(series_id, metric)]
        n = len(sorted_values)
        assert r.n == n and r.minimum == sorted_values[0] and r.maximum == sorted_values[-1]
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, v in enumerate(sorted_values) if v == q]
            assert ranks and any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks)


def test_aligned_ignores_junk_names_and_takes_the_largest(spark):
    points = spark.createDataFrame(
        [("r", 1, "elapsed_s", 0.5), ("r", 1, "cpu_percent", 10.0), ("r", 1, "cpu_percent", 12.0),
         ("r", 1, "CPU_percent", 99.0), ("r", 2, "cpu_percent", 5.0), ("r", 3, "elapsed_s", None)],
        "series_id string, seq bigint, metric string, value double",
    )
    got = [(r.series_id, r.seq, r.elapsed_s, r.cpu_percent) for r in pt.aligned_metrics(points).collect()]
    assert got == [("r", 1, 0.5, 12.0)]


def test_dashboard_has_every_panel(spark):
    panels = {r[0] for r in t.performance_dashboard_data_job(spark, sf_dir("sf0.001")).select("panel").distinct().collect()}
    assert panels == {"line", "histogram", "box", "intensity", "kpi"}


def test_dashboard_panels_equal_their_single_results(spark):
    folder = sf_dir("odd")
    data = t.performance_dashboard_data_job(spark, folder)
    line = data.where("panel = 'line'").select("series_id", "position", "x", "item", "y")
    assert_same_rows(line, [tuple(r) for r in t.metric_series_job(spark, folder).collect()])
    hist = data.where("panel = 'histogram'").select("series_id", F.col("position").cast("int"), "x", "x_end", F.col("y").cast("bigint"))
    assert_same_rows(hist, [tuple(r) for r in t.cpu_histogram_job(spark, folder).collect()])
    kpi = data.where("panel = 'kpi'").select("series_id", F.col("position").cast("int"), "item", "text")
    assert_same_rows(kpi, [tuple(r) for r in t.kpi_table_job(spark, folder).collect()])
    box = data.where("panel = 'box'").groupBy("series_id", "item").count()
    assert {r["count"] for r in box.collect()} == {8}
