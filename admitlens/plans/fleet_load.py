"""The load of all monitored hosts together, and when single hosts moved to another load."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators.samples import first_receipts, megabytes
from admitlens.plans.telemetry import FIRST_RECEIPTS_CTE
from admitlens.sources.tables import read_table

MINUTE_MICROS = 60_000_000
RUN_PENALTY = 3.0


def fleet_load_timeline(samples: DataFrame) -> DataFrame:
    """Hosts with a reading, their mean and highest CPU load, the busiest host and all process memory, at every full minute.

    A host's reading is its newest sample of the last 60 seconds.  Looked at from
    the sample, that is the next full minute, or two minutes for a sample taken on
    the minute; so readings are found by one grouping, without putting a host's
    samples in order.
    """
    once = first_receipts(samples, ("ts", "cpu_percent", "process_rss_bytes"))
    micros = F.unix_micros("ts")
    upcoming = micros + F.pmod(-micros, F.lit(MINUTE_MICROS))
    instants = F.when(upcoming == micros, F.array(upcoming, upcoming + MINUTE_MICROS)).otherwise(F.array(upcoming))
    readings = (
        once.select("series_id", F.explode(instants).alias("instant"), F.struct("ts", "seq", "cpu_percent", "process_rss_bytes").alias("reading"))
        .groupBy("instant", "series_id").agg(F.max("reading").alias("reading"))
    )
    cpu = F.col("reading.cpu_percent")
    return readings.groupBy(F.timestamp_micros("instant").alias("minute")).agg(
        F.count("*").alias("hosts"),
        F.avg(cpu).alias("cpu_avg_percent"),
        F.max(cpu).alias("cpu_max_percent"),
        F.min_by("series_id", F.when(cpu.isNotNull(), F.struct(-cpu, F.col("series_id")))).alias("busiest_host"),
        megabytes(F.sum(F.coalesce("reading.process_rss_bytes", F.lit(0)))).alias("process_memory_mb"),
    )


def level_runs(loads: np.ndarray) -> np.ndarray:
    """Ends of the runs that cut ``loads`` at the least cost.

    The cost is the squared distance of all loads from their run's mean plus, for
    every run, ``RUN_PENALTY`` times half the mean squared step times the logarithm
    of the number of loads.  A beginning that is already dearer than the best cut by
    the whole penalty can never win again and is dropped.
    """
    count = len(loads)
    steps = np.diff(loads)
    penalty = RUN_PENALTY * float(np.mean(steps**2)) / 2 * np.log(count) if count > 1 else 0.0
    if penalty == 0.0:
        return np.array([count])
    centred = loads - loads.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    best, before = np.zeros(count + 1), np.zeros(count + 1, dtype=int)
    begins = np.array([0])
    for end in range(1, count + 1):
        total = sums[end] - sums[begins]
        costs = best[begins] + squares[end] - squares[begins] - total * total / (end - begins)
        least = int(np.argmin(costs))
        best[end], before[end] = costs[least] + penalty, begins[least]
        begins = np.append(begins[costs <= best[end]], end)
    ends = [count]
    while before[ends[-1]]:
        ends.append(int(before[ends[-1]]))
    return np.array(ends[::-1])


def host_load_shifts(samples: DataFrame) -> DataFrame:
    """Runs of minutes at one CPU level per host: ``run``, first and last minute, number of minutes and mean load.

    Samples are averaged per minute first, so what a host's search sees is bounded
    by the length of its history, not by how often it was sampled.
    """
    once = first_receipts(samples, ("ts", "cpu_percent")).where("cpu_percent IS NOT NULL")
    minute = F.floor(F.unix_micros("ts") / MINUTE_MICROS).alias("minute")
    loads = once.groupBy("series_id", minute).agg(F.avg("cpu_percent").alias("load"))

    def cut(host: pd.DataFrame) -> pd.DataFrame:
        host = host.sort_values("minute")
        minutes, values = host["minute"].to_numpy(), host["load"].to_numpy()
        ends = level_runs(values)
        begins = np.concatenate([[0], ends[:-1]])
        return pd.DataFrame({
            "series_id": host["series_id"].iloc[0], "run": np.arange(1, len(ends) + 1), "start": minutes[begins], "end": minutes[ends - 1],
            "minutes": ends - begins, "cpu_avg_percent": np.add.reduceat(values, begins) / (ends - begins),
        })

    runs = loads.groupBy("series_id").applyInPandas(cut, "series_id string, run int, start long, `end` long, minutes long, cpu_avg_percent double")
    return runs.select(
        "series_id", "run", F.timestamp_seconds(F.col("start") * 60).alias("start_minute"), F.timestamp_seconds(F.col("end") * 60).alias("end_minute"), "minutes", "cpu_avg_percent"
    )


def fleet_load_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load of all hosts together, minute by minute."""
    return fleet_load_timeline(read_table(spark, data_dir, "telemetry"))


def host_load_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the CPU load of each host moved to another level."""
    return host_load_shifts(read_table(spark, data_dir, "telemetry"))


# --- expected result as DuckDB SQL -------------------------------------------------------------

FLEET_LOAD_TIMELINE_SQL = f"""
WITH {FIRST_RECEIPTS_CTE},
minutes AS (SELECT DISTINCT unnest([date_trunc('minute', ts), date_trunc('minute', ts) + INTERVAL 1 MINUTE]) AS minute FROM d),
r AS (SELECT minute, d.* FROM minutes JOIN d ON d.ts <= minute AND d.ts >= minute - INTERVAL 1 MINUTE
      QUALIFY row_number() OVER (PARTITION BY minute, series_id ORDER BY ts DESC, seq DESC) = 1)
SELECT minute, count(*) AS hosts, avg(cpu_percent) AS cpu_avg_percent, max(cpu_percent) AS cpu_max_percent,
       arg_min(series_id, (-cpu_percent, series_id)) FILTER (WHERE cpu_percent IS NOT NULL) AS busiest_host,
       sum(coalesce(process_rss_bytes, 0)) / 1048576.0 AS process_memory_mb
FROM r GROUP BY minute
"""
