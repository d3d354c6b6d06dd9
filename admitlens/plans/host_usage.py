"""Hourly resource use of monitored hosts over their whole history.

Counters grow from sample to sample, which needs each host's samples in order.
A host may hold a large share of all samples, so its samples are cut into blocks
of sample numbers and put in order per block; only the growth from one block to
the next is added afterwards, from one row per block and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.operators.samples import megabytes
from admitlens.plans.telemetry import FIRST_RECEIPTS_CTE
from admitlens.sources.tables import read_table

BLOCK_SAMPLES = 50_000
GROWTH_COLUMNS = {
    "disk_read_bytes": "read_mb",
    "disk_write_bytes": "write_mb",
    "network_sent_bytes": "sent_mb",
    "network_recv_bytes": "recv_mb",
}


def growth(value: Column, before: Column) -> Column:
    """What a counter gained since ``before``; a smaller value means that it restarted from zero."""
    return F.when(value < before, value).otherwise(value - before)


def hourly_host_usage(samples: DataFrame, block_samples: int = BLOCK_SAMPLES) -> DataFrame:
    """Per host and UTC hour: samples, CPU load, peak memory and the growth of every counter in MB.

    Of a sample received more than once the first receipt counts.  Growth
    belongs to the hour of the later sample, and a host's first value is no
    growth.
    """
    counters = list(GROWTH_COLUMNS)
    values = ["ts", "cpu_percent", "process_rss_bytes", *counters]
    block = F.floor(F.col("seq") / block_samples).alias("block")
    # One shuffle serves the choice of receipts, the order within blocks and the hourly sums.
    placed = samples.select("series_id", block, "seq", "received_at", *values).repartition("series_id", "block")
    once = placed.groupBy("series_id", "block", "seq").agg(F.min(F.struct("received_at", *values)).alias("first"))
    seconds = F.unix_seconds("ts")
    ordered = once.select("series_id", "block", "seq", "first.*").withColumn("hour", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))))
    earlier = Window.partitionBy("series_id", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    grown = ordered.withColumns({f"{c}_growth": growth(F.col(c), F.last(c, ignorenulls=True).over(earlier)) for c in counters})

    def known(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(F.col("seq"), F.col(c).alias("value")))

    parts = grown.groupBy("series_id", "block", "hour").agg(
        F.count("*").alias("samples"),
        F.sum("cpu_percent").alias("cpu_sum"),
        F.count("cpu_percent").alias("cpu_count"),
        F.max("cpu_percent").alias("cpu_max"),
        F.max("process_rss_bytes").alias("peak"),
        *[F.sum(f"{c}_growth").alias(f"{c}_growth") for c in counters],
        *[F.min(known(c)).alias(f"{c}_first") for c in counters],
        *[F.max(known(c)).alias(f"{c}_last") for c in counters],
    )
    own_block = Window.partitionBy("series_id", "block")
    blocks_before = Window.partitionBy("series_id").orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    linked = parts.withColumns(
        {f"{c}_step": F.when(F.col(f"{c}_first") == F.min(f"{c}_first").over(own_block), F.col(f"{c}_first.value")) for c in counters}
    ).withColumns({f"{c}_step": growth(F.col(f"{c}_step"), F.max(f"{c}_last").over(blocks_before)["value"]) for c in counters})
    return linked.groupBy("series_id", "hour").agg(
        F.sum("samples").alias("samples"),
        F.try_divide(F.sum("cpu_sum"), F.sum("cpu_count")).alias("cpu_avg_percent"),
        F.max("cpu_max").alias("cpu_max_percent"),
        megabytes(F.max("peak")).alias("peak_process_memory_mb"),
        *[
            megabytes(F.coalesce(F.sum(f"{c}_growth"), F.lit(0)) + F.coalesce(F.sum(f"{c}_step"), F.lit(0))).alias(name)
            for c, name in GROWTH_COLUMNS.items()
        ],
    )


def hourly_host_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource use per host and hour, counter restarts corrected."""
    return hourly_host_usage(read_table(spark, data_dir, "telemetry"))


# --- expected result as DuckDB SQL -------------------------------------------------------------


def _growth_sql(counter: str) -> str:
    before = f"last_value({counter} IGNORE NULLS) OVER w"
    return f"CASE WHEN {counter} < {before} THEN {counter} ELSE {counter} - {before} END AS {counter}"


HOURLY_HOST_USAGE_SQL = f"""
WITH {FIRST_RECEIPTS_CTE},
grown AS (SELECT series_id, date_trunc('hour', ts) AS hour, cpu_percent, process_rss_bytes,
                 {", ".join(_growth_sql(c) for c in GROWTH_COLUMNS)}
          FROM d WINDOW w AS (PARTITION BY series_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT series_id, hour, count(*) AS samples, avg(cpu_percent) AS cpu_avg_percent, max(cpu_percent) AS cpu_max_percent,
       max(process_rss_bytes) / 1048576.0 AS peak_process_memory_mb,
       {", ".join(f"coalesce(sum({c}), 0) / 1048576.0 AS {name}" for c, name in GROWTH_COLUMNS.items())}
FROM grown GROUP BY 1, 2
"""
