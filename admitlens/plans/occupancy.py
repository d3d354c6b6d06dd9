"""Patients in each hospital over time, for planning beds.

Every stay adds a patient on its first day and removes one on its last.  These
changes are summed per hospital and day before they are put in order, so the
running total of a hospital sees its days, not its stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.functions.parsing import empty_as_null, strict_date
from admitlens.sources.tables import read_table


def hospital_occupancy(admissions: DataFrame) -> DataFrame:
    """Per hospital and day with an arrival or a discharge, the ``patients`` held from then on.

    ``admissions`` has the export's text cells.  Rows without two real
    ``yyyy-MM-dd`` dates in order are left out, and equal rows are one stay.  A stay
    without a night gives its day a row but adds no patient.
    """
    first, last = strict_date(F.col("date_of_admission")), strict_date(F.col("discharge_date"))
    stays = admissions.where(first <= last).distinct()
    changes = F.array(
        F.struct(first.alias("day"), F.lit(1).alias("change")), F.struct(last.alias("day"), F.lit(-1).alias("change"))
    )
    days = (
        stays.select(empty_as_null(F.col("hospital")).alias("Hospital"), F.inline(changes))
        .groupBy("Hospital", "day")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("Hospital").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("Hospital", "day", F.sum("change").over(so_far).alias("patients"))


def hospital_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many patients each hospital holds after every day of arrivals or discharges."""
    return hospital_occupancy(read_table(spark, data_dir, "admissions"))


# --- expected result as DuckDB SQL -------------------------------------------------------------

HOSPITAL_OCCUPANCY_SQL = r"""
WITH stays AS (
  SELECT nullif(hospital, '') AS hospital, CAST(try_strptime(date_of_admission, '%Y-%m-%d') AS DATE) AS a,
         CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) AS d
  FROM (SELECT DISTINCT * FROM admissions)
  WHERE regexp_full_match(date_of_admission, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
valid AS (SELECT * FROM stays WHERE a <= d),
days AS (SELECT hospital, a AS day FROM valid UNION SELECT hospital, d FROM valid)
SELECT days.hospital AS "Hospital", days.day, count(valid.a) AS patients
FROM days LEFT JOIN valid ON days.hospital IS NOT DISTINCT FROM valid.hospital AND valid.a <= days.day AND days.day < valid.d
GROUP BY 1, 2
"""
