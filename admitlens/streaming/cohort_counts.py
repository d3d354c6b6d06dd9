"""Cohort counts over raw export files that keep arriving.

New export files land in a folder as Parquet files of ``(file_name, line_no,
line)`` rows, each file whole.  Every micro-batch counts its records per packed
cohort key (the rules of the batch count job) and adds those partial counts to
the previous snapshot of the count table, writing the new snapshot.  Counting
is stateless, so the work per batch grows with the batch and the number of
keys, not with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admitlens.plans.count_files import raw_cohort_counts
from admitlens.streaming.batch_tables import read_current, write_snapshot

EXPORT_LINE_SCHEMA = "file_name string, line_no bigint, line string"
PARTIAL_SCHEMA = "CompositeKey string, Total_Patients bigint"


def start(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting the export files in ``landing_dir`` into the table ``table_dir``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running.  Restarting with the same ``checkpoint_dir``
    resumes after the last committed batch.
    """
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(raw_cohort_counts(batch), table_dir, batch_id, PARTIAL_SCHEMA, add_counts)

    writer = lines.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def add_counts(previous: DataFrame | None, partial: DataFrame) -> DataFrame:
    """The previous totals plus a batch's partial counts, per key."""
    both = partial if previous is None else previous.unionByName(partial)
    return both.groupBy("CompositeKey").agg(F.sum("Total_Patients").cast("bigint").alias("Total_Patients"))


def current_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The count table as it stands: ``(CompositeKey, Total_Patients)``."""
    return read_current(spark, table_dir, PARTIAL_SCHEMA)
