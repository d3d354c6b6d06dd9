"""Cohort count files: one ``KEY<TAB>COUNT`` line per cohort, no header.

A count run writes one sorted file per reducer; a folder holds one run and a
later job reads every file of it, never just the first.  Lines end in ``\\n``
only, so a carriage return inside a key cannot split a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.workspace import require_exists


def write_count_files(counts: DataFrame, path: str, key_col: str = "CompositeKey", count_col: str = "Total_Patients") -> None:
    """Write ``KEY<TAB>COUNT`` text lines, each file sorted by key.

    The folder must not exist yet; a job never overwrites a folder it was
    given.
    """
    line = F.concat(F.col(key_col), F.lit("\t"), F.col(count_col).cast("string"))
    (
        counts.sortWithinPartitions(key_col)
        .select(line.alias("value"))
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(path)
    )


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every count file under ``path`` as ``(file_name, line)``."""
    require_exists(spark, path)
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def parse_written_counts(lines: DataFrame) -> DataFrame:
    """Lines written by :func:`write_count_files` back to ``(CompositeKey, Total_Patients)``.

    The count follows the last tab, so a key may itself contain a tab.
    """
    at = F.expr("length(line) - locate('\t', reverse(line))")
    return lines.select(
        F.substring(F.col("line"), F.lit(1), at).alias("CompositeKey"),
        F.substr(F.col("line"), at + 2).cast("bigint").alias("Total_Patients"),
    )
