"""A patient number for every admission, found although names are misspelt.

``patients_per_cohort`` takes two spellings of a name for two people.  Here records
whose names differ by a letter, and which agree in sex, blood type and birth year as
people's own records do, are one patient.  How much each agreement says is learnt from
the admissions themselves: a rare name spelt two ways is strong evidence, a common one
is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators.lookup import materialize
from admitlens.operators.record_links import AGREES, agreement, centred_groups, chance_agreement, fit_matches, spelling_variants
from admitlens.plans.cleaning import clean_admissions
from admitlens.plans.patients import COHORT_CELLS, PERSON_CELLS, birth_year, name_words
from admitlens.sources.tables import read_table

LEAST_PROBABILITY = 0.9
#: Two people whose possible birth years touch have the same earlier year in one case of three.
CHANCE_OF_SAME_YEAR = 1 / 3
SPAN_YEARS = 8
PATTERN = ("kind", "sex", "blood", "year")


def _person() -> Column:
    """The cells that tell people apart; NULL when the name or the birth year is missing."""
    name, born = F.array_join(name_words(F.col("name")), " "), birth_year(F.col("age"), F.col("date_of_admission"))
    cells = F.struct(name.alias("name"), F.lower("gender").alias("sex"), F.lower("blood_type").alias("blood"), born.alias("born"))
    return F.when(name.isNotNull() & born.isNotNull(), cells)


def _record_id(person: str) -> Column:
    return F.md5(F.to_json(person))


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs of records with equal or nearly equal names and touching birth years, with their comparison pattern.

    ``kind`` tells equal names (even) from variants (odd) and how common the more
    frequent name is, in powers of two.  A name's records are at most one per sex, blood
    type and year, so a common name brings no more pairs than that.  The pairs are many
    more than the records, so they are neither shuffled nor written: what moves is
    one row per name and span of years, which holds the records of that span.
    """
    names = records.groupBy("name").agg(F.sum("admissions").alias("frequency"))
    span = F.floor(F.col("born") / SPAN_YEARS)
    cells = F.collect_list(F.struct("born", "sex", "blood", "admissions"))
    spans = materialize(records.groupBy("name", span.alias("span")).agg(cells.alias("people")).join(names, "name"), "name_spans")
    others = spans.select([F.col(c).alias(f"other_{c}") for c in spans.columns])
    variants = materialize(spelling_variants(names), "variants").union(names.select("name", F.col("name").alias("variant")))
    # People of neighbouring years may lie in neighbouring spans.
    first, last = (F.floor(c / SPAN_YEARS) for c in (F.array_min("people.born") - 1, F.array_max("people.born") + 1))
    left = spans.join(variants, "name").withColumn("near", F.explode(F.sequence(first, last)))
    met = left.join(others, (F.col("variant") == F.col("other_name")) & (F.col("near") == F.col("other_span")))
    common = F.floor(F.log2(F.greatest("frequency", "other_frequency"))).cast("int")
    kind = (common * 2 + (F.col("name") != F.col("other_name")).cast("int")).alias("kind")
    met = met.select("name", "other_name", kind, F.explode("people").alias("one"), "other_people")
    met = met.select("name", "other_name", "kind", "one", F.explode("other_people").alias("two")).where("abs(one.born - two.born) <= 1")
    met = met.where(
        (F.col("name") != F.col("other_name")) | (F.struct("one.born", "one.sex", "one.blood") < F.struct("two.born", "two.sex", "two.blood"))
    )
    return met.select(
        *[F.struct(F.col(name).alias("name"), *[f"{one}.{c}" for c in ("sex", "blood", "born")]).alias(end) for end, name, one in (("left", "name", "one"), ("right", "other_name", "two"))],
        "kind", *[agreement(F.col(f"one.{c}"), F.col(f"two.{c}")).alias(field) for c, field in (("sex", "sex"), ("blood", "blood"), ("born", "year"))],
        (F.col("one.admissions").cast("double") * F.col("two.admissions")).alias("pairs"),
    )


def _pairs_within(records: DataFrame) -> DataFrame:
    """The pairs of admissions inside each record, as comparison patterns."""
    names = records.groupBy("name").agg(F.sum("admissions").alias("frequency"))
    n = F.col("admissions").cast("double")
    return records.where("admissions > 1").join(names, "name").select(
        (F.floor(F.log2("frequency")).cast("int") * 2).alias("kind"), agreement(F.col("sex"), F.col("sex")).alias("sex"),
        agreement(F.col("blood"), F.col("blood")).alias("blood"), F.lit(AGREES).alias("year"), (n * (n - 1) / 2).alias("pairs"),
    )


def patient_register(admissions: DataFrame, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """``admissions`` (clean rows) with ``patient_id`` and the ``match_probability`` of the record it came by.

    Rows that agree in name, sex, blood type and earlier birth year share a record, with
    probability 1.  Rows without a name word or a birth year get no patient.
    """
    rows = admissions.select(F.struct("*").alias("admission"), _person().alias("person"))
    records = rows.where("person IS NOT NULL").groupBy("person").agg(F.count("*").alias("admissions")).select("person.*", "admissions")
    records = materialize(records, "person_records")
    pairs = candidate_pairs(records)
    # One row per pattern: at most 2 x 64 kinds of names and 3 x 3 x 2 outcomes.
    counted = pairs.select(*PATTERN, "pairs").unionByName(_pairs_within(records)).groupBy(*PATTERN).agg(F.sum("pairs").alias("pairs")).orderBy(*PATTERN)
    patterns = counted.toPandas()
    chances = {c: chance_agreement(records, c, "admissions") for c in ("sex", "blood")} | {"year": CHANCE_OF_SAME_YEAR}
    patterns["probability"] = fit_matches(patterns, "kind", chances)
    likely = patterns[patterns["probability"] >= least_probability][[*PATTERN, "probability"]]
    scored = admissions.sparkSession.createDataFrame(likely.values.tolist(), ", ".join(f"{c} double" for c in (*PATTERN, "probability")))
    links = pairs.join(F.broadcast(scored), list(PATTERN)).select(_record_id("left").alias("id"), _record_id("right").alias("other"), "probability")
    # Written, so that the size of the groups is known: few of them are sent to the admissions, not the other way.
    groups = materialize(centred_groups(links), "groups")
    found = rows.select("admission", _record_id("person").alias("id")).join(groups, "id", "left")
    certain = F.when(F.col("id").isNotNull(), F.lit(1.0))
    return found.select("admission.*", F.coalesce("centre", "id").alias("patient_id"), F.coalesce("probability", certain).alias("match_probability"))


def linked_patients_per_cohort(register: DataFrame) -> DataFrame:
    """Admissions, patients and admissions without a patient per cohort of a :func:`patient_register`."""
    cohort = list(COHORT_CELLS.values())
    people = register.withColumnsRenamed(COHORT_CELLS).groupBy(*cohort, "patient_id").agg(F.count("*").alias("admissions"))
    unidentified = F.coalesce(F.sum(F.when(F.col("patient_id").isNull(), F.col("admissions"))), F.lit(0)).alias("unidentified")
    return people.groupBy(*cohort).agg(F.sum("admissions").alias("admissions"), F.count("patient_id").alias("patients"), unidentified)


def _register(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    clean = clean_admissions(read_table(spark, data_dir, "admissions"), wanted=(*PERSON_CELLS, *columns))
    return patient_register(materialize(clean, "clean_people"))


def patient_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient number of every admission and how sure it is."""
    return _register(spark, data_dir, "admission_id").select("admission_id", "patient_id", "match_probability")


def linked_patients_per_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different patients per region, area type, emergency risk and aid eligibility, misspelt names included."""
    return linked_patients_per_cohort(_register(spark, data_dir, *COHORT_CELLS))
