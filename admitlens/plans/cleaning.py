"""Clean admissions: one spelling per category label, no record exported twice.

Exports spell the same label in many ways (``Urban``, ``urban ``, ``URBAN``).  All
spellings of all category columns are counted in one pass; the labels form a small
table, which is joined back per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators.lookup import materialize
from admitlens.sources.tables import read_table
from admitlens.workspace import fresh_dir

CATEGORY_COLUMNS = (
    "gender",
    "blood_type",
    "medical_condition",
    "hospital",
    "insurance_provider",
    "admission_type",
    "test_results",
    "region",
    "area_type",
    "emergency_risk",
    "insurance_type",
    "eligible_for_financial_aid",
    "income_bracket",
)
LABEL_SPACE = " \t\r\n"


def _trimmed(cell: Column) -> Column:
    return F.nullif(F.btrim(cell, F.lit(LABEL_SPACE)), F.lit(""))


def spelt_labels(rows: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """The labels of every column: ``column_name``, lower-case ``key``, ``label`` and the ``spellings`` it replaces.

    Labels of one column that differ only in letter case are one; its most
    frequent spelling wins, ties going to the first in code-point order.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])
    counted = rows.select(F.inline(cells)).where("spelling IS NOT NULL").groupBy("column_name", "spelling").agg(F.count("*").alias("n"))
    best = F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("label")
    spellings = F.collect_set("spelling").alias("spellings")
    return counted.groupBy("column_name", F.lower("spelling").alias("key")).agg(best, spellings)


def respellings(rows: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """Labels to replace: ``column_name``, ``spelling`` and the ``label`` to use instead."""
    labels = spelt_labels(rows, columns)
    return labels.select("column_name", F.explode("spellings").alias("spelling"), "label").where("spelling != label")


def clean_admissions(
    admissions: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS, wanted: tuple[str, ...] | None = None
) -> DataFrame:
    """``admissions`` with trimmed, evenly spelt labels and each distinct row once.

    Empty labels become NULL; all other columns stay as stored.  Rows that share
    only their id all stay.  Cleaning a cleaned table changes nothing.  With
    ``wanted``, only these columns are returned and spelt, which saves the others'
    joins; the rows are the same.
    """
    wanted = tuple(admissions.columns) if wanted is None else wanted
    rows = admissions.withColumns({c: _trimmed(F.col(c)) for c in columns})
    spelt = tuple(c for c in columns if c in wanted)
    # One folder per column, so that the size of each column's labels is known when its join is planned.
    folder = fresh_dir(admissions.sparkSession, "labels")
    spelt_labels(rows, spelt).select("column_name", "key", "label").where("key != label").write.partitionBy("column_name").parquet(folder)
    labels = admissions.sparkSession.read.schema("key string, label string, column_name string").parquet(folder)
    # Rows are equal after cleaning when they are equal in lower case, so copies go before any label is looked up.
    # Columns that nobody wants only tell rows apart, so a checksum of them moves in their place.
    rows = rows.withColumns({c: F.lower(c) for c in columns})
    others = [c for c in rows.columns if c not in wanted]
    rest = [F.unhex(F.md5(F.to_json(F.struct(*others)))).alias("_others")] if others else []
    rows = rows.select(*wanted, *rest).distinct().select(*wanted)
    for c in spelt:
        own = labels.where(F.col("column_name") == c).select(F.col("key").alias(c), F.col("label").alias("_label"))
        rows = rows.join(own, c, "left").withColumn(c, F.coalesce("_label", c)).drop("_label")
    return rows.select(*wanted)


def clean_admissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned admissions table, which every dashboard job can read, and return it."""
    return materialize(clean_admissions(read_table(spark, data_dir, "admissions")), "clean_admissions")


# --- expected result as DuckDB SQL -------------------------------------------------------------

_TRIMMED = ", ".join(f"nullif(trim({c}, ' ' || chr(9) || chr(13) || chr(10)), '') AS {c}" for c in CATEGORY_COLUMNS)
_SPELT = ", ".join(
    f"(SELECT arg_min(s, (-n, s)) FROM (SELECT {c} AS s, count(*) AS n FROM t GROUP BY 1) WHERE lower(s) = lower(t.{c})) AS {c}"
    for c in CATEGORY_COLUMNS
)
CLEAN_ADMISSIONS_SQL = f"""
WITH t AS (SELECT * REPLACE ({_TRIMMED}) FROM admissions)
SELECT DISTINCT * REPLACE ({_SPELT}) FROM t
"""
