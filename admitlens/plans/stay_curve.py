"""How long patients stay, with those still in hospital counted fairly.

A stay without a discharge has lasted at least until the newest admission.  It
belongs to the patients at risk for that long and then drops out, neither
discharged nor still in (the product-limit estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.functions.parsing import strict_date
from admitlens.operators.lookup import materialize
from admitlens.plans.cleaning import CLEAN_ADMISSIONS_SQL, LABEL_SPACE, clean_admissions
from admitlens.sources.tables import read_table


def stay_curve(admissions: DataFrame) -> DataFrame:
    """Per medical condition and number of days after which a stay ended: patients at risk, discharged, and the share still in.

    ``admissions`` are clean rows.  Rows without a real admission date, or with a
    discharge that is unreadable or before it, are left out.
    """
    first, last = strict_date(F.col("date_of_admission")), strict_date(F.col("discharge_date"))
    is_open = F.coalesce(F.btrim("discharge_date", F.lit(LABEL_SPACE)), F.lit("")) == ""
    stays = admissions.where(first.isNotNull() & (is_open | (last >= first)))
    counted = materialize(
        stays.groupBy(
            F.nullif("medical_condition", F.lit("")).alias("Medical_Condition"), F.when(is_open, first).alias("open_since"), F.datediff(last, first).alias("days")
        ).agg(F.count("*").alias("stays"), F.max(first).alias("newest")),
        "stay_lengths",
    )
    newest = counted.agg(F.max("newest")).first()[0]
    ended = F.when(F.col("open_since").isNull(), F.col("stays"))
    lengths = counted.groupBy("Medical_Condition", F.coalesce("days", F.datediff(F.lit(newest).cast("date"), F.col("open_since"))).alias("days")).agg(
        F.sum("stays").alias("stays"), F.coalesce(F.sum(ended), F.lit(0)).alias("discharged")
    )
    longer = Window.partitionBy("Medical_Condition").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("Medical_Condition").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    steps = lengths.withColumn("at_risk", F.sum("stays").over(longer)).where("discharged > 0")
    return steps.select("Medical_Condition", "days", "at_risk", "discharged", F.product(1 - F.col("discharged") / F.col("at_risk")).over(so_far).alias("still_in_share"))


def stay_curve_by_condition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of patients still in hospital after each number of days, per medical condition."""
    table = read_table(spark, data_dir, "admissions")
    return stay_curve(clean_admissions(table, wanted=("medical_condition", "date_of_admission", "discharge_date")))


# --- expected result as DuckDB SQL -------------------------------------------------------------

STAY_CURVE_BY_CONDITION_SQL = rf"""
WITH clean AS ({CLEAN_ADMISSIONS_SQL}),
c AS (SELECT medical_condition, CAST(try_strptime(date_of_admission, '%Y-%m-%d') AS DATE) AS first,
             CASE WHEN regexp_full_match(discharge_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) END AS last,
             coalesce(trim(discharge_date, ' ' || chr(9) || chr(13) || chr(10)), '') = '' AS open
      FROM clean WHERE regexp_full_match(date_of_admission, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
s AS (SELECT medical_condition, open, CASE WHEN open THEN (SELECT max(first) FROM c) - first ELSE last - first END AS days
      FROM c WHERE first IS NOT NULL AND (open OR last >= first)),
steps AS (SELECT e.medical_condition, e.days, (SELECT count(*) FROM s WHERE s.medical_condition IS NOT DISTINCT FROM e.medical_condition AND s.days >= e.days) AS at_risk,
                 count(*) AS discharged FROM s e WHERE NOT open GROUP BY 1, 2)
SELECT medical_condition, days::INT, at_risk, discharged,
       product(1 - discharged / at_risk) OVER (PARTITION BY medical_condition ORDER BY days) AS still_in_share
FROM steps
"""
