"""People behind the admissions: patients per cohort and readmissions.

Exports carry no patient number.  Two admissions can be one person's when the
words of the name, the gender and the blood type agree and one birth year fits
both ages.  A row of age ``a`` in year ``y`` fits two birth years, ``y - a`` and
``y - a - 1``; the earlier one stands for the row.

A name may be very common, so rows are reduced to distinct birth years (and days)
per name before a name's rows meet; what meets then is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.functions.parsing import strict_date, strict_int
from admitlens.plans.cleaning import CLEAN_ADMISSIONS_SQL, clean_admissions
from admitlens.sources.tables import read_table

NAME_BREAKS = r"[ \t\r\n,]+"
READMISSION_DAYS = 30
COHORT_CELLS = {"region": "Region", "area_type": "Area_Type", "emergency_risk": "Emergency_Risk", "eligible_for_financial_aid": "Aid_Eligible"}
PERSON_CELLS = ("name", "age", "gender", "blood_type", "date_of_admission")


def name_words(name: Column) -> Column:
    """The lower-case words of a name in a fixed order; NULL without a word."""
    words = F.array_sort(F.filter(F.split(F.lower(name), NAME_BREAKS), lambda w: w != ""))
    return F.when(F.size(words) > 0, words)


def birth_year(age: Column, admission: Column) -> Column:
    """The earlier of the two birth years that an age at admission allows; NULL if either is unreadable."""
    return F.year(strict_date(admission)).cast("long") - strict_int(age) - 1


def _people(rows: DataFrame) -> DataFrame:
    """Clean admissions with ``words``, ``sex``, ``blood`` and ``born``; ``words`` is NULL when the person can't be told."""
    born = birth_year(F.col("age"), F.col("date_of_admission"))
    words = F.when(born.isNotNull(), name_words(F.col("name")))
    return rows.withColumns({"words": words, "sex": F.lower("gender"), "blood": F.lower("blood_type"), "born": born})


def patients_per_cohort(admissions: DataFrame) -> DataFrame:
    """Admissions, the fewest people who can account for them, and rows that can't be told apart by person.

    ``admissions`` are clean rows.  A person's rows lie within two neighbouring
    years of ``born``, so in a run of neighbouring years every second one begins a
    new person.
    """
    cohort = list(COHORT_CELLS.values())
    person = [*cohort, "words", "sex", "blood"]
    rows = _people(admissions).withColumnsRenamed(COHORT_CELLS)
    years = rows.groupBy(*person, F.when(F.col("words").isNotNull(), F.col("born")).alias("born")).agg(F.count("*").alias("admissions"))
    known = years.where("words IS NOT NULL")
    place = F.row_number().over(Window.partitionBy(*person).orderBy("born"))
    runs = known.withColumn("run", F.col("born") - place).groupBy(*person, "run").agg(F.count("*").alias("years"), F.sum("admissions").alias("admissions"))
    counted = runs.select(*cohort, "admissions", F.ceil(F.col("years") / 2).alias("patients"), F.lit(0).cast("long").alias("unidentified"))
    others = years.where("words IS NULL").select(*cohort, "admissions", F.lit(0).cast("long").alias("patients"), F.col("admissions").alias("unidentified"))
    return counted.union(others).groupBy(*cohort).agg(*[F.sum(c).alias(c) for c in ("admissions", "patients", "unidentified")])


def readmissions_by_hospital(admissions: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Stays per hospital and how many of them the same person follows with another, anywhere, within ``days`` days of discharge.

    ``admissions`` are clean rows; those without two real dates in order are no stays.
    An admission on the day of discharge is a transfer and does not count.
    """
    first, last = strict_date(F.col("date_of_admission")), strict_date(F.col("discharge_date"))
    stays = _people(admissions.where(first <= last)).select(
        F.nullif("hospital", F.lit("")).alias("Hospital"), "words", "sex", "blood", "born", F.unix_date(first).alias("arrived"), F.unix_date(last).alias("left")
    )
    person = ["words", "sex", "blood", "born"]
    known = stays.where("words IS NOT NULL")
    # One birth year fits two stays when their earlier years differ by one at most.
    near = F.explode(F.transform(F.array(*[F.lit(d) for d in (-1, 0, 1)]), lambda d: F.col("born") + d)).alias("born")
    arrivals = known.select("words", "sex", "blood", near, F.col("arrived").alias("day")).distinct()
    events = (
        known.groupBy(*person, F.col("left").alias("day"), "Hospital").agg(F.count("*").alias("stays"))
        .unionByName(arrivals.withColumn("arrival", F.lit(True)), allowMissingColumns=True)
    )
    soon = Window.partitionBy(*person).orderBy("day").rangeBetween(1, days)
    followed = events.withColumn("again", F.coalesce(F.max("arrival").over(soon), F.lit(False))).where("arrival IS NULL")
    unknown = stays.where("words IS NULL").groupBy("Hospital").agg(F.count("*").alias("stays"), F.lit(False).alias("again"))
    counted = followed.select("Hospital", "stays", "again").union(unknown)
    again = F.coalesce(F.sum(F.when(F.col("again"), F.col("stays"))), F.lit(0))
    return counted.groupBy("Hospital").agg(F.sum("stays").alias("stays"), again.alias("readmitted"), (again / F.sum("stays")).alias("readmitted_share"))


def _clean(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean_admissions(read_table(spark, data_dir, "admissions"), wanted=columns)


def patients_per_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different people per region, area type, emergency risk and aid eligibility."""
    return patients_per_cohort(_clean(spark, data_dir, *PERSON_CELLS, *COHORT_CELLS))


def readmissions_by_hospital_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients of each hospital who are back in any hospital within 30 days."""
    return readmissions_by_hospital(_clean(spark, data_dir, *PERSON_CELLS, "hospital", "discharge_date"))


# --- expected results as DuckDB SQL -------------------------------------------------------------

_PEOPLE_SQL = r"""
c AS (SELECT *, CASE WHEN regexp_full_match(date_of_admission, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_of_admission, '%Y-%m-%d') AS DATE) END AS arrived,
             CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) END AS left_on,
             CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS years,
             list_sort(list_filter(regexp_split_to_array(lower(name), '[ \t\r\n,]+'), lambda w: w <> '')) AS words FROM clean),
p AS (SELECT *, coalesce(len(words), 0) > 0 AND years IS NOT NULL AND arrived IS NOT NULL AS known, year(arrived) - years AS born FROM c)
"""

PATIENTS_PER_COHORT_SQL = f"""
WITH RECURSIVE clean AS ({CLEAN_ADMISSIONS_SQL}), {_PEOPLE_SQL},
years AS (SELECT region, area_type, emergency_risk, eligible_for_financial_aid AS aid, words, gender, blood_type, list_sort(list(DISTINCT born)) AS born
          FROM p WHERE known GROUP BY ALL),
picked AS (SELECT region, area_type, emergency_risk, aid, born, 1 AS people FROM years
           UNION ALL
           SELECT region, area_type, emergency_risk, aid, list_filter(born, lambda b: b > born[1] + 1), CASE WHEN born[len(born)] > born[1] + 1 THEN 1 ELSE 0 END
           FROM picked WHERE len(born) > 0),
counts AS (SELECT region, area_type, emergency_risk, aid, sum(people) AS patients FROM picked GROUP BY ALL),
rows_ AS (SELECT region, area_type, emergency_risk, eligible_for_financial_aid AS aid, count(*) AS admissions, count(*) FILTER (WHERE NOT known) AS unidentified
          FROM p GROUP BY ALL)
SELECT r.region, r.area_type, r.emergency_risk, r.aid, admissions, coalesce(patients, 0)::BIGINT AS patients, unidentified
FROM rows_ r LEFT JOIN counts c ON (r.region, r.area_type, r.emergency_risk, r.aid) IS NOT DISTINCT FROM (c.region, c.area_type, c.emergency_risk, c.aid)
"""

READMISSIONS_BY_HOSPITAL_SQL = f"""
WITH clean AS ({CLEAN_ADMISSIONS_SQL}), {_PEOPLE_SQL},
stays AS (SELECT *, row_number() OVER () AS stay FROM p WHERE arrived <= left_on),
again AS (SELECT DISTINCT a.stay FROM stays a JOIN stays b
          ON a.known AND b.known AND a.words = b.words AND a.gender IS NOT DISTINCT FROM b.gender AND a.blood_type IS NOT DISTINCT FROM b.blood_type
          AND abs(a.born - b.born) <= 1 AND b.arrived - a.left_on BETWEEN 1 AND {READMISSION_DAYS})
SELECT hospital, count(*) AS stays, count(again.stay) AS readmitted, count(again.stay) / count(*) AS readmitted_share
FROM stays LEFT JOIN again USING (stay) GROUP BY hospital
"""
