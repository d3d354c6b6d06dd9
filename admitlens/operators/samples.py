"""Resource samples of many monitored hosts: clean-up, retention and statistics.

A sample is identified by ``(series_id, seq)``; of a resent sample only the
first-received copy counts.  De-duplication is keyed by sample, so a host with
a large share of all samples spreads over every partition.  Every statistic is
then a partial aggregate grouped by host (or by host and metric), or a per-row
expression over a per-host table joined back in the same plan (broadcast only
under a counted host bound), so no host is ever gathered or sorted as a whole
in one task.  Keeping the newest samples per host uses a ranking filter that
Spark runs as a partial top-k on each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlens.functions.formatting import fixed_decimals
from admitlens.operators.lookup import distinct_keys, join_per_key, materialize
from admitlens.operators.quantiles import exact_quantiles

BYTES_PER_MB = 1048576.0
RETAINED_SAMPLES = 1000
HISTOGRAM_BINS = 20
WHISKER_IQR = 1.5
INTENSITY_EPSILON = 1e-9
APPROX_ACCURACY = 10000

# Byte columns of a sample and their megabyte names.
MEGABYTE_COLUMNS = {
    "process_rss_bytes": "process_memory_mb",
    "disk_read_bytes": "disk_read_mb",
    "disk_write_bytes": "disk_write_mb",
    "network_sent_bytes": "network_sent_mb",
    "network_recv_bytes": "network_recv_mb",
}
# Cumulative counters: the figure of a run is last minus first.
COUNTERS = {
    "disk_read_bytes": "total_read_mb",
    "disk_write_bytes": "total_write_mb",
    "network_sent_bytes": "total_sent_mb",
    "network_recv_bytes": "total_recv_mb",
}
# The metrics drawn as line charts, in display order.
SERIES_METRICS = (
    "cpu_percent",
    "system_memory_percent",
    "process_memory_mb",
    "disk_read_mb",
    "disk_write_mb",
    "network_sent_mb",
    "network_recv_mb",
)
BOX_METRICS = ("cpu_percent", "system_memory_percent")
NORMALIZED_COLUMNS = ["series_id", "seq", "ts", "elapsed_s", "cpu_percent", "system_memory_percent", *SERIES_METRICS[2:]]


def first_receipts(samples: DataFrame, values: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``(series_id, seq)``: the copy with the smallest ``received_at``.

    Copies received at the same instant are told apart by their values (the
    smallest row, NULL before any value), so the choice is repeatable.  The
    aggregate is keyed by sample, so a hot host's samples spread over all
    partitions because ``seq`` is part of the key.  ``values`` names the columns
    to keep (default: all), and only these are read.
    """
    if values is not None:
        samples = samples.select("series_id", "seq", "received_at", *values)
    # Few samples repeat, so rows are placed first and then sorted and grouped once.
    samples = samples.repartition("series_id", "seq")
    others = [c for c in samples.columns if c not in ("series_id", "seq", "received_at")]
    first = F.min(F.struct(F.col("received_at"), *[F.col(c) for c in others])).alias("_first")
    picked = samples.groupBy("series_id", "seq").agg(first)
    return picked.select(
        "series_id", "seq", *[F.col(f"_first.{c}").alias(c) for c in samples.columns if c not in ("series_id", "seq")]
    )


def series_start(deduped: DataFrame) -> DataFrame:
    """Each host's earliest ``ts`` over its first receipts."""
    return deduped.groupBy("series_id").agg(F.min("ts").alias("series_start"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, microseconds included."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def megabytes(byte_col: Column) -> Column:
    """Bytes as megabytes (bytes / 1,048,576)."""
    return byte_col / BYTES_PER_MB


def normalize(samples: DataFrame, deduped: DataFrame | None = None) -> DataFrame:
    """First receipts with ``elapsed_s`` since the host's first sample and sizes in MB.

    ``deduped`` may pass in already computed first receipts of ``samples``.
    The per-host start comes from the same first receipts in the same plan,
    so the samples are scanned and de-duplicated once.
    """
    deduped = first_receipts(samples) if deduped is None else deduped
    hosts = distinct_keys(samples, ["series_id"])
    with_start = join_per_key(deduped, series_start(deduped), ["series_id"], hosts)
    return with_start.select(
        "series_id",
        "seq",
        "ts",
        seconds_between(F.col("series_start"), F.col("ts")).alias("elapsed_s"),
        "cpu_percent",
        "system_memory_percent",
        *[megabytes(F.col(b)).alias(mb) for b, mb in MEGABYTE_COLUMNS.items()],
    )


def newest_blocks(rows: DataFrame, n: int, hosts: int) -> DataFrame:
    """``rows`` without the blocks of ``n`` sample numbers that no newest ``n`` rows of a host can lie in.

    Blocks are counted per host and added up from the newest, so fewer than ``2 * n``
    rows of a host are left, however many partitions its rows are spread over.
    ``hosts`` bounds the number of hosts.
    """
    block = F.coalesce(F.floor(F.col("seq") / n), F.lit(-(2**62)))
    sizes = rows.groupBy("series_id", block.alias("_block")).agg(F.count(F.lit(1)).alias("_size"))
    newer = Window.partitionBy("series_id").orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    needed = sizes.withColumn("_newer", F.coalesce(F.sum("_size").over(newer), F.lit(0))).where(F.col("_newer") < n)
    oldest = needed.groupBy("series_id").agg(F.min("_block").alias("_oldest"))
    return join_per_key(rows, oldest, ["series_id"], hosts).where(block >= F.col("_oldest")).drop("_oldest")


def retain_latest(rows: DataFrame, n: int = RETAINED_SAMPLES, hosts: int | None = None) -> DataFrame:
    """The ``n`` rows with the largest ``seq`` of each host; no sample may repeat.

    Written as a ranking filter over each host's newest blocks, which Spark plans
    as a partial top-``n`` per partition before the shuffle and a final one after it.
    """
    rows = newest_blocks(rows, n, distinct_keys(rows, ["series_id"]) if hosts is None else hosts)
    newest_first = Window.partitionBy("series_id").orderBy(F.desc("seq"))
    return rows.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= n).drop("_rank")


def _last_minus_first(value: Column, order: Column) -> Column:
    """Value at the largest ``order`` minus value at the smallest, over non-NULL values; 0 below two."""
    present = F.when(value.isNotNull(), order)
    delta = F.max_by(value, present) - F.min_by(value, present)
    return F.when(F.count(value) >= 2, delta).otherwise(F.lit(0))


def counter_deltas(deduped: DataFrame, counters: dict[str, str] | None = None) -> DataFrame:
    """Per host, last minus first of each byte counter, in MB (negative after a reset).

    ``counters`` maps counter columns to output names (disk and network by default).
    """
    counters = counters or COUNTERS
    return deduped.groupBy("series_id").agg(
        *[(_last_minus_first(F.col(c), F.col("seq")) / BYTES_PER_MB).alias(name) for c, name in counters.items()]
    )


def _max_or_zero(c: Column) -> Column:
    return F.coalesce(F.max(c).cast("double"), F.lit(0.0))


def _mean_or_zero(c: Column) -> Column:
    return F.coalesce(F.avg(c), F.lit(0.0))


def default_gauges() -> list[tuple[Column, str, str]]:
    """CPU, system memory and process memory: (value, maximum name, mean name)."""
    memory_mb = megabytes(F.col("process_rss_bytes"))
    return [
        (F.col("cpu_percent"), "cpu_max_percent", "cpu_avg_percent"),
        (F.col("system_memory_percent"), "system_memory_max_percent", "system_memory_avg_percent"),
        (memory_mb, "process_memory_max_mb", "process_memory_avg_mb"),
    ]


def gauge_summary(deduped: DataFrame, gauges: list[tuple[Column, str, str]] | None = None) -> DataFrame:
    """Per host: duration, and the maximum and mean of each gauge (0 when it has no value).

    Any gauge column can be summarized, such as a recorded temperature.
    """
    stats = []
    for value, max_name, mean_name in gauges or default_gauges():
        stats += [_max_or_zero(value).alias(max_name), _mean_or_zero(value).alias(mean_name)]
    return deduped.groupBy("series_id").agg(
        seconds_between(F.min("ts"), F.max_by("ts", "seq")).alias("duration_seconds"), *stats
    )


def performance_report(samples: DataFrame, n: int = RETAINED_SAMPLES, deduped: DataFrame | None = None) -> DataFrame:
    """The monitor's report per host.

    Duration spans all samples; every other figure uses the newest ``n``.
    Both halves are per-host aggregates of the same first receipts (one scan,
    one de-duplication shuffle shared by both) joined on the host.  ``deduped`` may
    pass in already computed first receipts of ``samples``.
    """
    deduped = first_receipts(samples) if deduped is None else deduped
    duration = deduped.groupBy("series_id").agg(
        seconds_between(F.min("ts"), F.max_by("ts", "seq")).alias("duration_seconds")
    )
    retained = retain_latest(deduped, n, distinct_keys(samples, ["series_id"])).groupBy("series_id").agg(
        _max_or_zero(F.col("cpu_percent")).alias("cpu_max_percent"),
        _mean_or_zero(F.col("cpu_percent")).alias("cpu_avg_percent"),
        _max_or_zero(megabytes(F.col("process_rss_bytes"))).alias("peak_process_memory_mb"),
        *[(_last_minus_first(F.col(c), F.col("seq")) / BYTES_PER_MB).alias(name) for c, name in COUNTERS.items()],
    )
    return duration.join(retained, "series_id").select(*REPORT_COLUMNS)


REPORT_COLUMNS = [
    "series_id",
    "duration_seconds",
    "cpu_max_percent",
    "cpu_avg_percent",
    "peak_process_memory_mb",
    "total_read_mb",
    "total_write_mb",
    "total_sent_mb",
    "total_recv_mb",
]


def metric_series(normalized: DataFrame, metrics: tuple[str, ...] = SERIES_METRICS) -> DataFrame:
    """Long form ``(series_id, seq, elapsed_s, metric, value)`` of every non-NULL metric cell."""
    long = normalized.unpivot(["series_id", "seq", "elapsed_s"], list(metrics), "metric", "value")
    return long.where(F.col("value").isNotNull())


def histogram(
    deduped: DataFrame, column: str = "cpu_percent", bins: int = HISTOGRAM_BINS, hosts: int | None = None
) -> DataFrame:
    """Per host, ``column`` in ``bins`` equal-width bins from its minimum to its maximum.

    A value goes to bin ``floor((x - lo) / width) + 1``, the maximum to the last
    bin, and a constant series entirely to bin 1.  Values are first counted per
    distinct value (a partial aggregate), so bounds and bins are computed over
    distinct values, not over samples.
    """
    values = (
        deduped.where(F.col(column).isNotNull())
        .groupBy("series_id", F.col(column).alias("x"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bounds = values.groupBy("series_id").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    index = F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1
    bin_ = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(index, F.lit(bins)))
    hosts = distinct_keys(deduped, ["series_id"]) if hosts is None else hosts
    binned = join_per_key(values, bounds, ["series_id"], hosts).withColumn("bin", bin_)
    return binned.groupBy("series_id", "bin", "lo", "hi").agg(F.sum("n").alias("count")).select(
        "series_id",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("bin_start"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("bin_end"),
        F.col("count").cast("bigint").alias("count"),
    )


def cpu_histogram(deduped: DataFrame, bins: int = HISTOGRAM_BINS, hosts: int | None = None) -> DataFrame:
    """Per host, the distribution of CPU load in ``bins`` equal-width bins."""
    return histogram(deduped, "cpu_percent", bins, hosts)


def default_intensity_gauges() -> dict[str, Column]:
    """CPU, system memory and process memory (MB): the resource heat map's rows."""
    return {
        "cpu": F.col("cpu_percent"),
        "system_memory": F.col("system_memory_percent"),
        "process_memory": megabytes(F.col("process_rss_bytes")),
    }


def minmax_intensity(
    deduped: DataFrame, gauges: dict[str, Column] | None = None, hosts: int | None = None
) -> DataFrame:
    """Per sample, each gauge scaled to [0, 1) within the host: ``<name>_intensity``.

    ``(x - min) / (max - min + 1e-9)`` with min and max over the host's non-NULL
    values; a constant series gives 0 and a NULL value stays NULL.  ``hosts``
    bounds the number of hosts (counted from ``deduped`` when not given).
    """
    gauges = gauges or default_intensity_gauges()
    rows = deduped.select("series_id", "seq", *[c.alias(name) for name, c in gauges.items()])
    bounds = rows.groupBy("series_id").agg(
        *[agg(name).alias(f"_{fn}_{name}") for name in gauges for fn, agg in (("min", F.min), ("max", F.max))]
    )
    hosts = distinct_keys(deduped, ["series_id"]) if hosts is None else hosts
    scaled = join_per_key(rows, bounds, ["series_id"], hosts)
    return scaled.select(
        "series_id",
        "seq",
        *[
            (
                (F.col(name) - F.col(f"_min_{name}"))
                / (F.col(f"_max_{name}") - F.col(f"_min_{name}") + INTENSITY_EPSILON)
            ).alias(f"{name}_intensity")
            for name in gauges
        ],
    )


def _metric_values(deduped: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    long = deduped.unpivot(["series_id", "seq"], list(metrics), "metric", "value")
    return long.where(F.col("value").isNotNull())


def box_stats(deduped: DataFrame, metrics: tuple[str, ...] = BOX_METRICS) -> DataFrame:
    """Exact box-plot figures per host and metric.

    Quartiles interpolate at position p(n - 1) and are computed without
    gathering a host's values in one task (see :mod:`admitlens.operators.quantiles`).
    Whiskers and outliers are partial aggregates over per-value counts with
    the host's quartiles attached.
    """
    keys = ["series_id", "metric"]
    # Written once: the sketch, the order statistics and the whiskers each read it.
    values = materialize(_metric_values(deduped, metrics), "box_values")
    counts = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    quartiles = exact_quantiles(
        values, keys, [0.25, 0.5, 0.75], ["q1", "median", "q3"], counts=counts.withColumnRenamed("n", "_n")
    )
    iqr = F.col("q3") - F.col("q1")
    low_limit = F.col("q1") - WHISKER_IQR * iqr
    high_limit = F.col("q3") + WHISKER_IQR * iqr
    v = F.col("value")
    groups = distinct_keys(values, keys)
    joined = join_per_key(counts, quartiles.select(*keys, "minimum", "q1", "median", "q3", "maximum"), keys, groups)
    return joined.groupBy(*keys, "minimum", "q1", "median", "q3", "maximum").agg(
        F.min(F.when(v >= low_limit, v)).alias("lower_whisker"),
        F.max(F.when(v <= high_limit, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < low_limit) | (v > high_limit), F.col("n"))), F.lit(0)).cast("bigint").alias("outliers"),
    )


def approx_box_stats(deduped: DataFrame, metrics: tuple[str, ...] = BOX_METRICS, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles per host and metric, in bounded memory per group.

    Each quartile is a value of the series whose rank is within ``n / accuracy``
    of the exact rank; count, minimum and maximum are exact.
    """
    values = _metric_values(deduped, metrics)
    return values.groupBy("series_id", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("minimum"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("maximum"),
    ).select(
        "series_id", "metric", "n", "minimum",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "maximum",
    )


# Dashboard KPI rows: label, report column, decimals.
KPI_ROWS = (
    ("Duration (s)", "duration_seconds", 1),
    ("Max CPU %", "cpu_max_percent", 1),
    ("Avg CPU %", "cpu_avg_percent", 1),
    ("Peak Proc Mem (MB)", "peak_process_memory_mb", 1),
    ("Total Disk Read (MB)", "total_read_mb", 2),
    ("Total Disk Write (MB)", "total_write_mb", 2),
)


def kpi_table(report: DataFrame) -> DataFrame:
    """Six ``(position, Metric, Value)`` rows per report row, values as printed."""
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(label).alias("Metric"),
                fixed_decimals(F.col(column), digits).alias("Value"),
            )
            for i, (label, column, digits) in enumerate(KPI_ROWS, start=1)
        ]
    )
    return report.select("series_id", F.inline(rows))
