"""All hosts' metrics at common instants, so that hosts sampled at different times can be compared.

Lining metrics up by sample number says nothing about time: hosts start, pause and
sample as they like.  Here every host is read at each full half minute, each metric
taken from its latest reading of the last minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators.latest_known import latest_known
from admitlens.operators.samples import MEGABYTE_COLUMNS, SERIES_METRICS, first_receipts, megabytes
from admitlens.plans.telemetry import FIRST_RECEIPTS_CTE
from admitlens.sources.tables import read_table

STEP_MICROS = 30_000_000
WITHIN_MICROS = 60_000_000


def metrics_on_common_clock(samples: DataFrame, step: int = STEP_MICROS, within: int = WITHIN_MICROS) -> DataFrame:
    """One row per host and full ``step`` at which at least one metric is known, ``within`` being at least ``step``."""
    micros = F.unix_micros("ts")
    following = F.sequence(micros + F.pmod(-micros, F.lit(step)), micros + within, F.lit(step).cast("long"))
    instants = samples.where("ts IS NOT NULL").select("series_id", F.explode(following).alias("at")).distinct()
    sizes = {mb: megabytes(F.col(b)) for b, mb in MEGABYTE_COLUMNS.items()}
    readings = first_receipts(samples).withColumns({"at": micros, **sizes})
    known = latest_known(instants, readings, "series_id", SERIES_METRICS, within, tie="seq")
    return known.where(F.coalesce(*[F.col(c) for c in SERIES_METRICS]).isNotNull()).select("series_id", F.timestamp_micros("at").alias("at"), *SERIES_METRICS)


def metrics_on_common_clock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host's metrics at each full half minute."""
    return metrics_on_common_clock(read_table(spark, data_dir, "telemetry"))


# --- expected result as DuckDB SQL -------------------------------------------------------------

_LATEST = ", ".join(f"arg_max({c}, (ts, seq)) FILTER ({c} IS NOT NULL) AS {c}" for c in SERIES_METRICS)
METRICS_ON_COMMON_CLOCK_SQL = f"""
WITH {FIRST_RECEIPTS_CTE},
steps AS (SELECT DISTINCT series_id, unnest(range((epoch_us(ts) + {STEP_MICROS - 1}) // {STEP_MICROS}, (epoch_us(ts) + {WITHIN_MICROS}) // {STEP_MICROS} + 1)) AS step FROM norm),
instants AS (SELECT series_id, make_timestamp(step * {STEP_MICROS}) AS at FROM steps)
SELECT i.series_id, i.at, {_LATEST}
FROM instants i JOIN norm n ON n.series_id = i.series_id AND n.ts BETWEEN i.at - to_microseconds({WITHIN_MICROS}) AND i.at
GROUP BY i.series_id, i.at HAVING coalesce({", ".join(f"max({c})" for c in SERIES_METRICS)}) IS NOT NULL
"""
