"""What raises or lowers the odds of financial aid, the other factors being equal.

A logistic regression over the labels of all factors.  Admissions are first
counted per combination of labels, so the fit sees a table bounded by the number
of combinations, and the order of the admissions has no influence.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.functions.labels import decided_cell
from admitlens.operators.lookup import materialize
from admitlens.plans.cleaning import clean_admissions
from admitlens.sources.tables import read_table

FACTORS = ("income_bracket", "insurance_type", "region", "area_type", "emergency_risk")
ANSWER = "eligible_for_financial_aid"
FIT_STEPS = 1000
FIT_TOLERANCE = 1e-14


def _weights(counted: DataFrame, total: int) -> DataFrame:
    """The weight of every label: ``factor``, ``label`` and ``weight``, where the summed loss plus half the squared weights is least."""
    indexed, coded = [f"{f}_index" for f in FACTORS], [f"{f}_code" for f in FACTORS]
    stages = [
        StringIndexer(inputCols=list(FACTORS), outputCols=indexed, stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=coded, dropLast=False),
        VectorAssembler(inputCols=coded, outputCol="features"),
    ]
    answers = counted.select(*FACTORS, F.inline(F.array(*[
        F.struct(F.lit(answer).alias("label"), F.col(column).cast("double").alias("weight")) for answer, column in ((1.0, "granted"), (0.0, "refused"))
    ]))).where("weight > 0").repartition(1).sortWithinPartitions(*FACTORS, "label")
    coder = Pipeline(stages=stages).fit(answers)
    # The loss is averaged over the total weight, so the penalty is, too.
    fit = LogisticRegression(weightCol="weight", regParam=1 / total, standardization=False, maxIter=FIT_STEPS, tol=FIT_TOLERANCE).fit(coder.transform(answers))
    # A missing label has the place after the known ones.
    places = [(factor, label) for factor, labels in zip(FACTORS, coder.stages[0].labelsArray, strict=True) for label in [*labels, None]]
    rows = [(factor, label, float(weight)) for (factor, label), weight in zip(places, fit.coefficients, strict=True)]
    return counted.sparkSession.createDataFrame(rows, "factor string, label string, weight double")


def aid_decision_factors(admissions: DataFrame) -> DataFrame:
    """Per factor and label: admissions, granted ones, and the odds ratio against the factor's most frequent label.

    ``admissions`` are clean rows; only those decided ``Yes`` or ``No`` count.  The
    odds ratio is NULL if all have the same answer.
    """
    granted = F.count_if(F.col(ANSWER) == "Yes").alias("granted")
    counted = materialize(
        admissions.where(decided_cell()).groupBy(*FACTORS).agg(F.count("*").alias("admissions"), granted)
        .withColumn("refused", F.col("admissions") - F.col("granted")),
        "aid_answers",
    )
    totals = counted.agg(F.sum("granted").alias("granted"), F.sum("refused").alias("refused")).first()
    labels = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("label")) for f in FACTORS]))
    known = counted.select(labels, "admissions", "granted").groupBy("factor", "label").agg(F.sum("admissions").alias("admissions"), F.sum("granted").alias("granted"))
    if not (totals.granted and totals.refused):
        return known.withColumn("odds_ratio", F.lit(None).cast("double"))
    weighted = known.join(F.broadcast(_weights(counted, totals.granted + totals.refused).withColumnsRenamed({"factor": "f", "label": "l"})), F.expr("factor = f AND label <=> l"))
    usual = F.first("weight").over(Window.partitionBy("factor").orderBy(F.desc("admissions"), F.asc_nulls_last("label")))
    return weighted.select("factor", "label", "admissions", "granted", F.exp(F.col("weight") - usual).alias("odds_ratio"))


def aid_decision_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each label of income, insurance, region, area and risk changes the odds of aid."""
    return aid_decision_factors(clean_admissions(read_table(spark, data_dir, "admissions"), wanted=(*FACTORS, ANSWER)))
