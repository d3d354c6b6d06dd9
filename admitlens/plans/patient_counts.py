"""Count files of patients that hospitals can merge without exchanging names.

Adding up patient numbers counts a person once per file.  A count file therefore
holds, per cohort, a distinct-count sketch: a few kilobytes of hashed keys from
which no name can be read, and which merge into the sketch of all files together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.functions.parsing import empty_as_null
from admitlens.plans.patients import COHORT_CELLS, name_words
from admitlens.sources.export_lines import named_records
from admitlens.sources.tables import read_table
from admitlens.workspace import fresh_dir, require_exists

#: 2**14 registers estimate a count to within 0.8 percent (standard error).
SKETCH_SIZE = 14
COHORT = list(COHORT_CELLS.values())
COUNT_SCHEMA = ", ".join(f"{c} string" for c in COHORT) + ", admissions long, people binary, file_name string"


def count_patients(records: DataFrame, *keys: str) -> DataFrame:
    """Admissions and the sketch of different ``people`` per ``keys`` and cohort.

    Records with the same name words, gender and blood type are one person's; those
    without a name word are no person.
    """
    person = F.when(name_words(F.col("name")).isNotNull(), F.xxhash64(name_words(F.col("name")), empty_as_null(F.col("gender")), F.lit("/"), empty_as_null(F.col("blood_type"))))
    cells = [empty_as_null(F.col(cell)).alias(name) for cell, name in COHORT_CELLS.items()]
    return records.select(*keys, *cells, person.alias("person")).groupBy(*keys, *COHORT).agg(
        F.count("*").alias("admissions"), F.hll_sketch_agg("person", F.lit(SKETCH_SIZE)).alias("people")
    )


def write_patient_counts(lines: DataFrame, path: str) -> None:
    """Write one count file per export file of ``lines`` below ``path``, a new folder."""
    counts = count_patients(named_records(lines, keep=("file_name",)), "file_name")
    counts.repartition("file_name").write.mode("errorifexists").partitionBy("file_name").parquet(path)


def read_patient_counts(spark: SparkSession, *paths: str) -> DataFrame:
    """The count files below any number of folders; filter on ``file_name`` to choose some of them."""
    for path in paths:
        require_exists(spark, path)
    parts = [spark.read.schema(COUNT_SCHEMA).parquet(path) for path in paths]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged


def merge_patient_counts(counts: DataFrame) -> DataFrame:
    """One count per cohort from any count files; the result can be merged again."""
    return counts.groupBy(*COHORT).agg(F.sum("admissions").alias("admissions"), F.hll_union_agg("people").alias("people"))


def patient_numbers(counts: DataFrame) -> DataFrame:
    """Merged counts with the estimated number of ``patients`` in place of the sketch."""
    return counts.select(*COHORT, "admissions", F.hll_sketch_estimate("people").alias("patients"))


def patient_count_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients of every export file, then merge the count files."""
    folder = fresh_dir(spark, "patient_counts")
    write_patient_counts(read_table(spark, data_dir, "admission_lines"), folder)
    return patient_numbers(merge_patient_counts(read_patient_counts(spark, folder)))
