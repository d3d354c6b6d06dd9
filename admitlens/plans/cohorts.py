"""Cohorts of admissions: region, area type, emergency risk and aid eligibility.

A cohort count is a grouped count on the four real label columns, with a
map-side partial aggregation, so one cohort holding a third of all rows costs
nothing extra.  Keys packed into ``KEY<TAB>COUNT`` text exist only in files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.functions.keys import pack_key
from admitlens.functions.labels import decided_cell, is_decided
from admitlens.operators.ranking import rank_with_share
from admitlens.plans.sql import with_prepared
from admitlens.sources.admissions import load_admissions
from admitlens.sources.count_files import parse_written_counts, read_count_lines, write_count_files
from admitlens.workspace import fresh_dir

COHORT_FIELDS = ["Region", "Area_Type", "Emergency_Risk", "Aid_Eligible"]
TOP_COHORTS = 10


def cohort_counts(admissions: DataFrame) -> DataFrame:
    """Admissions per cohort as ``Total_Patients``; NULL labels group on their own."""
    return admissions.groupBy(
        F.col("region").alias("Region"),
        F.col("area_type").alias("Area_Type"),
        F.col("emergency_risk").alias("Emergency_Risk"),
        F.col("eligible_for_financial_aid").alias("Aid_Eligible"),
    ).agg(F.count(F.lit(1)).alias("Total_Patients"))


def decided(cohorts: DataFrame) -> DataFrame:
    """Cohorts whose eligibility is exactly Yes or No."""
    return cohorts.where(is_decided(F.col("Aid_Eligible")))


def cohort_report(admissions: DataFrame, n: int = TOP_COHORTS) -> DataFrame:
    """The ``n`` largest decided cohorts with rank and cumulative share of the top ``n``.

    The eligibility filter runs before the aggregation (Catalyst pushes it to
    the scan), and only the ``n`` kept rows reach the ranking windows.
    """
    return rank_with_share(decided(cohort_counts(admissions)), "Total_Patients", COHORT_FIELDS, n)


def packed_counts(cohorts: DataFrame) -> DataFrame:
    """``(CompositeKey, Total_Patients)`` per cohort; a NULL label packs as empty text."""
    return cohorts.select(pack_key(*[F.col(c) for c in COHORT_FIELDS]).alias("CompositeKey"), "Total_Patients")


def export_cohort_counts(admissions: DataFrame, path: str) -> DataFrame:
    """Write one ``KEY<TAB>COUNT`` line per cohort into the folder ``path`` and read it back.

    Two cohorts whose labels pack to the same text give two lines.
    """
    write_count_files(packed_counts(cohort_counts(admissions)), path)
    return parse_written_counts(read_count_lines(admissions.sparkSession, path))


def cohort_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per region, area type, emergency risk and aid eligibility."""
    return cohort_counts(load_admissions(spark, data_dir))


def cohort_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest decided cohorts with rank and cumulative share of the ten."""
    return cohort_report(load_admissions(spark, data_dir, decided_cell()))


def cohort_count_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the admissions' cohort counts as KEY<TAB>COUNT files and return the lines read back."""
    return export_cohort_counts(load_admissions(spark, data_dir), fresh_dir(spark, "cohort_count_export"))


# --- expected results as DuckDB SQL ------------------------------------------------------------

COHORT_COUNTS_SQL = with_prepared(
    'SELECT region AS "Region", area_type AS "Area_Type", emergency_risk AS "Emergency_Risk", '
    'eligible_for_financial_aid AS "Aid_Eligible", count(*) AS "Total_Patients" FROM prepared GROUP BY ALL'
)

COHORT_REPORT_SQL = with_prepared(
    """
, c AS (SELECT region AS "Region", area_type AS "Area_Type", emergency_risk AS "Emergency_Risk",
               eligible_for_financial_aid AS "Aid_Eligible", count(*) AS "Total_Patients"
        FROM prepared WHERE eligible_for_financial_aid IN ('Yes', 'No') GROUP BY ALL),
top AS (SELECT * FROM c ORDER BY "Total_Patients" DESC, "Region" ASC NULLS LAST, "Area_Type" ASC NULLS LAST,
        "Emergency_Risk" ASC NULLS LAST, "Aid_Eligible" ASC NULLS LAST LIMIT 10),
ranked AS (SELECT *, row_number() OVER w AS rk,
           sum("Total_Patients") OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum("Total_Patients") OVER () AS total
           FROM top WINDOW w AS (ORDER BY "Total_Patients" DESC, "Region" ASC NULLS LAST, "Area_Type" ASC NULLS LAST,
                                 "Emergency_Risk" ASC NULLS LAST, "Aid_Eligible" ASC NULLS LAST))
SELECT CAST(rk AS INTEGER) AS "Rank", "Region", "Area_Type", "Emergency_Risk", "Aid_Eligible", "Total_Patients",
       CAST(running AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS "Cumulative_Pct"
FROM ranked
"""
)

COHORT_COUNT_EXPORT_SQL = with_prepared(
    """
SELECT concat_ws('_', coalesce(region, ''), coalesce(area_type, ''), coalesce(emergency_risk, ''),
                 coalesce(eligible_for_financial_aid, '')) AS "CompositeKey", count(*) AS "Total_Patients"
FROM prepared GROUP BY region, area_type, emergency_risk, eligible_for_financial_aid
"""
)
