"""Monitoring reports over the resource samples of every host, and over metric points.

Each job reads the ``telemetry`` (or ``sample_points``) table of a data folder.
See :mod:`admitlens.operators.samples` for how hot hosts are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators import points as pt
from admitlens.operators import samples as s
from admitlens.operators.lookup import distinct_keys, materialize
from admitlens.sources.tables import read_table

GAUGES = ("cpu_percent", "system_memory_percent", "process_rss_bytes")
DASHBOARD_COLUMNS = "series_id string, panel string, item string, position bigint, x double, x_end double, y double, text string"


def dashboard_data(samples: DataFrame) -> DataFrame:
    """Everything the monitoring dashboard draws, as one long table per host.

    Panels: ``line`` (metric over elapsed seconds), ``histogram`` (CPU bins),
    ``box`` (box-plot figures per metric), ``intensity`` (scaled gauges per
    sample) and ``kpi`` (the printed report table).
    """
    # One de-duplication pass, written out and shared by every panel.
    deduped = materialize(s.first_receipts(samples), "dashboard_samples")
    hosts = distinct_keys(deduped, ["series_id"])
    normalized = s.normalize(deduped, deduped)
    none_d = F.lit(None).cast("double")
    none_s = F.lit(None).cast("string")
    line = s.metric_series(normalized).select(
        "series_id", F.lit("line").alias("panel"), F.col("metric").alias("item"), F.col("seq").alias("position"),
        F.col("elapsed_s").alias("x"), none_d.alias("x_end"), F.col("value").alias("y"), none_s.alias("text"),
    )
    hist = s.cpu_histogram(deduped, hosts=hosts).select(
        "series_id", F.lit("histogram"), F.lit("cpu_percent"), F.col("bin").cast("bigint"),
        "bin_start", "bin_end", F.col("count").cast("double"), none_s,
    )
    stats = ["minimum", "lower_whisker", "q1", "median", "q3", "upper_whisker", "maximum", "outliers"]
    box = (
        s.box_stats(deduped)
        .select("series_id", "metric", *[F.col(c).cast("double").alias(c) for c in stats])
        .unpivot(["series_id", "metric"], stats, "stat", "value")
        .select(
            "series_id", F.lit("box"), "metric",
            F.array_position(F.array(*[F.lit(x) for x in stats]), F.col("stat")).cast("bigint"),
            none_d, none_d, "value", "stat",
        )
    )
    intensity = (
        s.minmax_intensity(deduped, hosts=hosts)
        .unpivot(["series_id", "seq"], ["cpu_intensity", "system_memory_intensity", "process_memory_intensity"], "item", "y")
        .where(F.col("y").isNotNull())
        .select("series_id", F.lit("intensity"), "item", "seq", none_d, none_d, "y", none_s)
    )
    kpi = s.kpi_table(s.performance_report(deduped, deduped=deduped)).select(
        "series_id", F.lit("kpi"), "Metric", F.col("position").cast("bigint"), none_d, none_d, none_d, "Value"
    )
    names = [f.split()[0] for f in DASHBOARD_COLUMNS.split(", ")]
    parts = [p.toDF(*names) for p in (line, hist, box, intensity, kpi)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- jobs ------------------------------------------------------------------------------------


def _telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def normalized_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First receipts of every sample with seconds since the host began and sizes in MB."""
    return s.normalize(_telemetry(spark, data_dir))


def retained_latest_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 1,000 normalized samples of every host."""
    samples = _telemetry(spark, data_dir)
    return s.retain_latest(s.normalize(samples), hosts=_hosts(samples))


def gauge_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: duration and the maximum and mean of CPU, system memory and process memory."""
    return s.gauge_summary(s.first_receipts(_telemetry(spark, data_dir), ("ts", *GAUGES)))


def counter_deltas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: MB read, written, sent and received over the run (last minus first)."""
    return s.counter_deltas(s.first_receipts(_telemetry(spark, data_dir), tuple(s.COUNTERS)))


def performance_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's per-host report: duration, CPU, peak memory, disk and network totals."""
    return s.performance_report(_telemetry(spark, data_dir))


def metric_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form series of every resource metric of every host, for the line charts."""
    return s.metric_series(s.normalize(_telemetry(spark, data_dir)))


def _hosts(samples: DataFrame) -> int:
    """Number of hosts: a one-column scan, the bound for per-host lookup tables."""
    return distinct_keys(samples, ["series_id"])


def cpu_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, CPU load in 20 equal-width bins."""
    samples = _telemetry(spark, data_dir)
    return s.cpu_histogram(s.first_receipts(samples, ("cpu_percent",)), hosts=_hosts(samples))


def minmax_intensity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample, CPU, system memory and process memory scaled to [0, 1) within the host."""
    samples = _telemetry(spark, data_dir)
    return s.minmax_intensity(s.first_receipts(samples, GAUGES), hosts=_hosts(samples))


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot figures of CPU and system memory per host."""
    return s.box_stats(s.first_receipts(_telemetry(spark, data_dir), s.BOX_METRICS))


def approx_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of CPU and system memory per host, in bounded memory."""
    return s.approx_box_stats(s.first_receipts(_telemetry(spark, data_dir), s.BOX_METRICS))


def kpi_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's metric and value table per host, as printed."""
    return s.kpi_table(s.performance_report(_telemetry(spark, data_dir)))


def performance_dashboard_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel of the monitoring dashboard as one long table per host."""
    return dashboard_data(_telemetry(spark, data_dir))


def aligned_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-metric points aligned into one wide row per sample by sample number."""
    return pt.aligned_metrics(read_table(spark, data_dir, "sample_points"))


def point_performance_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The performance report per run from long-form metric points."""
    return pt.point_report(pt.aligned_metrics(read_table(spark, data_dir, "sample_points")))


# --- expected results as DuckDB SQL ------------------------------------------------------------

FIRST_RECEIPTS_CTE = """
d AS (SELECT * FROM telemetry QUALIFY row_number() OVER (
        PARTITION BY series_id, seq ORDER BY received_at, ts, cpu_percent NULLS FIRST, system_memory_percent NULLS FIRST,
        process_rss_bytes NULLS FIRST, disk_read_bytes NULLS FIRST, disk_write_bytes NULLS FIRST,
        network_sent_bytes NULLS FIRST, network_recv_bytes NULLS FIRST) = 1),
st AS (SELECT series_id, min(ts) AS series_start FROM d GROUP BY 1),
norm AS (
  SELECT d.series_id, seq, CAST(ts AS TIMESTAMP) AS ts, (epoch_us(ts) - epoch_us(series_start)) / 1e6 AS elapsed_s,
         cpu_percent, system_memory_percent,
         process_rss_bytes / 1048576.0 AS process_memory_mb, disk_read_bytes / 1048576.0 AS disk_read_mb,
         disk_write_bytes / 1048576.0 AS disk_write_mb, network_sent_bytes / 1048576.0 AS network_sent_mb,
         network_recv_bytes / 1048576.0 AS network_recv_mb
  FROM d JOIN st USING (series_id))
"""

NORMALIZED_SAMPLES_SQL = "WITH " + FIRST_RECEIPTS_CTE + "SELECT * FROM norm"

RETAINED_LATEST_SAMPLES_SQL = (
    "WITH " + FIRST_RECEIPTS_CTE + "SELECT * FROM norm QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY seq DESC) <= 1000"
)


def _delta(col: str, scope: str = "TRUE") -> str:
    return (
        f"CASE WHEN count({col}) FILTER (WHERE {scope}) >= 2 THEN "
        f"(arg_max({col}, seq) FILTER (WHERE {col} IS NOT NULL AND {scope}) - "
        f"arg_min({col}, seq) FILTER (WHERE {col} IS NOT NULL AND {scope})) / 1048576.0 ELSE 0 END"
    )


GAUGE_SUMMARY_SQL = (
    "WITH " + FIRST_RECEIPTS_CTE + """
SELECT series_id, (epoch_us(arg_max(ts, seq)) - epoch_us(min(ts))) / 1e6 AS duration_seconds,
       coalesce(max(cpu_percent), 0) AS cpu_max_percent, coalesce(avg(cpu_percent), 0) AS cpu_avg_percent,
       coalesce(max(system_memory_percent), 0) AS system_memory_max_percent,
       coalesce(avg(system_memory_percent), 0) AS system_memory_avg_percent,
       coalesce(max(process_rss_bytes / 1048576.0), 0) AS process_memory_max_mb,
       coalesce(avg(process_rss_bytes / 1048576.0), 0) AS process_memory_avg_mb
FROM d GROUP BY 1"""
)

COUNTER_DELTAS_SQL = (
    "WITH " + FIRST_RECEIPTS_CTE + f"""
SELECT series_id, {_delta('disk_read_bytes')} AS total_read_mb, {_delta('disk_write_bytes')} AS total_write_mb,
       {_delta('network_sent_bytes')} AS total_sent_mb, {_delta('network_recv_bytes')} AS total_recv_mb
FROM d GROUP BY 1"""
)

PERFORMANCE_REPORT_SQL = (
    "WITH " + FIRST_RECEIPTS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY seq DESC) <= 1000 AS kept FROM d)
SELECT series_id, (epoch_us(arg_max(ts, seq)) - epoch_us(min(ts))) / 1e6 AS duration_seconds,
       coalesce(max(cpu_percent) FILTER (WHERE kept), 0) AS cpu_max_percent,
       coalesce(avg(cpu_percent) FILTER (WHERE kept), 0) AS cpu_avg_percent,
       coalesce(max(process_rss_bytes / 1048576.0) FILTER (WHERE kept), 0) AS peak_process_memory_mb,
       """ + f"""{_delta('disk_read_bytes', 'kept')} AS total_read_mb, {_delta('disk_write_bytes', 'kept')} AS total_write_mb,
       {_delta('network_sent_bytes', 'kept')} AS total_sent_mb, {_delta('network_recv_bytes', 'kept')} AS total_recv_mb
FROM r GROUP BY 1"""
)

METRIC_SERIES_SQL = (
    "WITH " + FIRST_RECEIPTS_CTE + """
SELECT series_id, seq, elapsed_s, metric, value FROM (
  UNPIVOT norm ON cpu_percent, system_memory_percent, process_memory_mb, disk_read_mb, disk_write_mb,
                  network_sent_mb, network_recv_mb INTO NAME metric VALUE value)
WHERE value IS NOT NULL"""
)

CPU_HISTOGRAM_SQL = (
    "WITH " + FIRST_RECEIPTS_CTE + """,
v AS (SELECT series_id, cpu_percent AS x FROM d WHERE cpu_percent IS NOT NULL),
b AS (SELECT series_id, min(x) AS lo, max(x) AS hi FROM v GROUP BY 1),
j AS (SELECT series_id, x, lo, hi,
             CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin
      FROM v JOIN b USING (series_id))
SELECT series_id, bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_start, lo + bin * (hi - lo) / 20 AS bin_end,
       count(*) AS "count"
FROM j GROUP BY series_id, bin, lo, hi"""
)

MINMAX_INTENSITY_SQL = (
    "WITH " + FIRST_RECEIPTS_CTE + """,
g AS (SELECT series_id, seq, cpu_percent AS cpu, system_memory_percent AS sm, process_rss_bytes / 1048576.0 AS pm FROM d),
b AS (SELECT series_id, min(cpu) AS c0, max(cpu) AS c1, min(sm) AS s0, max(sm) AS s1, min(pm) AS p0, max(pm) AS p1
      FROM g GROUP BY 1)
SELECT series_id, seq, (cpu - c0) / (c1 - c0 + 1e-9) AS cpu_intensity,
       (sm - s0) / (s1 - s0 + 1e-9) AS system_memory_intensity, (pm - p0) / (p1 - p0 + 1e-9) AS process_memory_intensity
FROM g JOIN b USING (series_id)"""
)

BOX_STATS_SQL = (
    "WITH " + FIRST_RECEIPTS_CTE + """,
v AS (SELECT series_id, metric, value FROM (UNPIVOT d ON cpu_percent, system_memory_percent INTO NAME metric VALUE value)
      WHERE value IS NOT NULL),
q AS (SELECT series_id, metric, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum
      FROM v GROUP BY ALL)
SELECT series_id, metric, minimum, q1, median, q3, maximum,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (series_id, metric) GROUP BY series_id, metric, minimum, q1, median, q3, maximum"""
)

KPI_TABLE_SQL = (
    "WITH report AS (" + PERFORMANCE_REPORT_SQL + """)
SELECT series_id, 1 AS position, 'Duration (s)' AS "Metric", printf('%.1f', duration_seconds) AS "Value" FROM report
UNION ALL SELECT series_id, 2, 'Max CPU %', printf('%.1f', cpu_max_percent) FROM report
UNION ALL SELECT series_id, 3, 'Avg CPU %', printf('%.1f', cpu_avg_percent) FROM report
UNION ALL SELECT series_id, 4, 'Peak Proc Mem (MB)', printf('%.1f', peak_process_memory_mb) FROM report
UNION ALL SELECT series_id, 5, 'Total Disk Read (MB)', printf('%.2f', total_read_mb) FROM report
UNION ALL SELECT series_id, 6, 'Total Disk Write (MB)', printf('%.2f', total_write_mb) FROM report"""
)

_ALIGNED = """
aligned AS (
  SELECT series_id, seq,
         max(value) FILTER (WHERE metric = 'elapsed_s') AS elapsed_s,
         max(value) FILTER (WHERE metric = 'cpu_percent') AS cpu_percent,
         max(value) FILTER (WHERE metric = 'system_memory_percent') AS system_memory_percent,
         max(value) FILTER (WHERE metric = 'process_memory_mb') AS process_memory_mb,
         max(value) FILTER (WHERE metric = 'disk_read_mb') AS disk_read_mb,
         max(value) FILTER (WHERE metric = 'disk_write_mb') AS disk_write_mb,
         max(value) FILTER (WHERE metric = 'network_sent_mb') AS network_sent_mb,
         max(value) FILTER (WHERE metric = 'network_recv_mb') AS network_recv_mb
  FROM sample_points GROUP BY 1, 2
  HAVING max(value) FILTER (WHERE metric = 'elapsed_s') IS NOT NULL)
"""

ALIGNED_METRICS_SQL = "WITH " + _ALIGNED + "SELECT * FROM aligned"


def _point_delta(col: str) -> str:
    return (
        f"CASE WHEN count({col}) >= 2 THEN arg_max({col}, seq) FILTER (WHERE {col} IS NOT NULL) - "
        f"arg_min({col}, seq) FILTER (WHERE {col} IS NOT NULL) ELSE 0 END"
    )


POINT_PERFORMANCE_REPORT_SQL = (
    "WITH " + _ALIGNED + """,
r AS (SELECT * FROM aligned QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY seq DESC) <= 1000)
SELECT series_id, arg_max(elapsed_s, seq) AS duration_seconds, coalesce(max(cpu_percent), 0) AS cpu_max_percent,
       coalesce(avg(cpu_percent), 0) AS cpu_avg_percent, coalesce(max(process_memory_mb), 0) AS peak_process_memory_mb,
       """ + f"""{_point_delta('disk_read_mb')} AS total_read_mb, {_point_delta('disk_write_mb')} AS total_write_mb,
       {_point_delta('network_sent_mb')} AS total_sent_mb, {_point_delta('network_recv_mb')} AS total_recv_mb
FROM r GROUP BY 1"""
)

