"""Admission records: the export's 21 text cells, typed and with derived dates.

The export stores every cell as text.  Loading keeps one row per record (copies
of a record exported twice included), turns empty cells into NULL, and parses
``age``, ``billing_amount`` and the admission date strictly: a cell that is not
exactly an integer, a plain decimal or a ``yyyy-MM-dd`` calendar day becomes
NULL instead of failing the job or being guessed.  No row is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from admitlens.functions.parsing import empty_as_null, strict_date, strict_double, strict_int
from admitlens.sources.tables import read_table
from admitlens.workspace import require_exists

# The export's cells in file order, as lower-case column names.
ADMISSION_CELLS = (
    "name",
    "age",
    "gender",
    "blood_type",
    "medical_condition",
    "date_of_admission",
    "doctor",
    "hospital",
    "insurance_provider",
    "billing_amount",
    "room_number",
    "admission_type",
    "discharge_date",
    "medication",
    "test_results",
    "region",
    "area_type",
    "emergency_risk",
    "insurance_type",
    "eligible_for_financial_aid",
    "income_bracket",
)


def prepare_admissions(raw: DataFrame) -> DataFrame:
    """Type the text cells and add ``admission_date``, ``admission_year``, ``admission_month``.

    Works on any frame that has the 21 cells (as text) and, optionally,
    ``admission_id``; other columns pass through untouched.
    """
    typed = {c: empty_as_null(F.col(c)) for c in ADMISSION_CELLS}
    typed["age"] = strict_int(F.col("age"))
    typed["billing_amount"] = strict_double(F.col("billing_amount"))
    prepared = raw.withColumns(typed)
    admission_date = strict_date(F.col("date_of_admission"))
    return prepared.withColumns(
        {
            "admission_date": admission_date,
            "admission_year": F.year(admission_date),
            "admission_month": F.month(admission_date),
        }
    )


def load_admissions(spark: SparkSession, data_dir: str, raw_filter: Column | None = None) -> DataFrame:
    """The ``admissions`` table of ``data_dir``, prepared.

    Column pruning reaches the Parquet scan: a query that needs two cells reads
    two columns.  ``raw_filter`` is applied to the stored cells before they are
    prepared, so it is pushed into the scan; use it for conditions that the
    preparation cannot change (such as an exact match on a non-empty value).
    """
    raw = read_table(spark, data_dir, "admissions")
    if raw_filter is not None:
        raw = raw.where(raw_filter)
    return prepare_admissions(raw)


def read_admissions_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read header CSV exports (a file or a folder) into prepared admissions.

    Cells are bound by position, whatever the header says.  Quoted fields may
    contain commas and ``""`` for a quote.  ``multi_line`` allows line breaks
    inside quoted fields, at the cost of reading each file in one task.
    """
    require_exists(spark, path)
    schema = StructType([StructField(c, StringType()) for c in ADMISSION_CELLS])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    # An empty CSV cell already reads as NULL; the strict parsers do the rest.
    return prepare_admissions(raw)
