"""The financial-aid eligibility model, per cohort and per admission.

Features are the region and area-type labels, numbered by descending
frequency (ties by label), the emergency-risk score and, for cohorts, the
cohort size.  Rows are split into training and test sets by a keyed hash, so
the split is repeatable on any cluster.  The classifier is MLlib's random
forest (150 trees, depth 8, seed 42).

For admission-level training, identical feature rows are first aggregated into
weighted rows: the forest then learns from a table whose size is bounded by
the number of feature combinations, not by the number of admissions.  Scoring
stays a per-row map with no shuffle.

The cohort size is a feature of the cohort model and carries its label (a
cohort is defined by its label); this leak is part of the model as specified
and is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlens.functions.hashing import key_uniform
from admitlens.functions.keys import pack_key
from admitlens.functions.labels import aid_label, decided_cell, is_decided, risk_score
from admitlens.operators import evaluation as ev
from admitlens.operators.lookup import materialize
from admitlens.operators.ranking import rank_with_share
from admitlens.plans.cohorts import COHORT_FIELDS, TOP_COHORTS, cohort_counts
from admitlens.plans.count_files import (
    DECODED_CTE,
    decided_cohort_totals,
    decode_counts,
    keyed_split,
    noisy_predictions,
)
from admitlens.sources.admissions import load_admissions
from admitlens.sources.tables import read_table
from admitlens.workspace import fresh_dir

NUM_TREES = 150
MAX_DEPTH = 8
# Least gains of a split to choose from, strictest first; judged by small forests on held-out folds.
SPLIT_GAINS = (0.05, 0.01, 0.0)
TUNING_FOLDS = 3
TUNING_TREES = 20
MODEL_SEED = 42
SPLIT_SEED = 42
TRAIN_SHARE = 0.8
MIN_BINS = 32
PENDING = "Pending"
# Training tables hold one row per cohort or per feature combination, so they
# are small by construction; one partition spares the forest's per-level jobs
# hundreds of empty tasks.
TRAINING_PARTITIONS = 1

CATEGORY_COLUMNS = ("Region", "Area_Type")
INDEX_COLUMNS = ("RegionIndex", "AreaIndex")
FEATURE_COLUMNS = ["RegionIndex", "AreaIndex", "Risk_Score", "Total_Patients"]


# --- features ---------------------------------------------------------------------------


def category_index(rows: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """Number each column's labels 0, 1, ... by descending row frequency, ties by label.

    Output ``(column_name, label, frequency, index)``.  All columns are counted
    by one grouping-sets aggregate (one pass over ``rows``); the window then
    runs over the distinct labels only.
    """
    cols = list(columns)
    grouped = rows.groupingSets([[F.col(c)] for c in cols], *[F.col(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("frequency"), F.grouping_id().alias("_gid")
    )
    name: Column = F.lit(None).cast("string")
    label: Column = F.lit(None).cast("string")
    for i, c in enumerate(cols):
        gid = sum(1 << (len(cols) - 1 - k) for k in range(len(cols)) if k != i)
        hit = F.col("_gid") == gid
        name = F.when(hit, F.lit(c)).otherwise(name)
        label = F.when(hit, F.col(c).cast("string")).otherwise(label)
    labels = grouped.select(name.alias("column_name"), label.alias("label"), "frequency").where(
        F.col("label").isNotNull()
    )
    order = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("label"))
    return labels.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


def _indexer() -> StringIndexer:
    # Frequency order with ties by label; a NULL or unseen label gets the next index.
    return StringIndexer(
        inputCols=list(CATEGORY_COLUMNS),
        outputCols=list(INDEX_COLUMNS),
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def model_inputs(cohorts: DataFrame) -> DataFrame:
    """Add ``label``, ``Risk_Score`` and ``Total_Patients`` as a double."""
    return cohorts.withColumns(
        {
            "label": aid_label(F.col("Aid_Eligible")),
            "Risk_Score": risk_score(F.col("Emergency_Risk")),
            "Total_Patients": F.col("Total_Patients").cast("double"),
        }
    )


def fit_features(rows: DataFrame, feature_columns: list[str]) -> PipelineModel:
    """Fit the label indexer on ``rows`` and assemble ``features`` from ``feature_columns``."""
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features", handleInvalid="error")
    return Pipeline(stages=[_indexer(), assembler]).fit(rows)


def feature_table(cohorts: DataFrame) -> DataFrame:
    """One row per decided cohort: label, risk score, label indices, size and ``features`` as an array."""
    inputs = model_inputs(cohorts)
    featured = fit_features(inputs, FEATURE_COLUMNS).transform(inputs)
    return featured.select(
        *COHORT_FIELDS,
        "Total_Patients",
        "label",
        "Risk_Score",
        "RegionIndex",
        "AreaIndex",
        vector_to_array(F.col("features")).alias("features"),
    )


# --- training and scoring --------------------------------------------------------------------


def _max_bins(features: PipelineModel) -> int:
    """Bins enough for the widest indexed label column, plus its unseen-label slot."""
    indexer = features.stages[0]
    widest = max(len(labels) for labels in indexer.labelsArray)
    return max(MIN_BINS, widest + 1)


def forest(
    max_bins: int, weight_col: str | None = None, bootstrap: bool = True, min_info_gain: float = 0.0, trees: int = NUM_TREES
) -> RandomForestClassifier:
    """The eligibility forest: 150 trees at most 8 deep, seed 42, other settings MLlib's defaults.

    The indexed region and area columns are categorical features, so the bin
    count must cover their number of labels.
    """
    forest_ = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=trees,
        maxDepth=MAX_DEPTH,
        seed=MODEL_SEED,
        maxBins=max_bins,
        bootstrap=bootstrap,
        minInfoGain=min_info_gain,
    )
    if weight_col:
        forest_.setWeightCol(weight_col)
    return forest_


@dataclass
class AidModel:
    """A fitted feature pipeline and forest."""

    features: PipelineModel
    forest: RandomForestClassificationModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``Predicted_Aid`` (``Yes`` when the forest predicts label 1, else ``No``)."""
        scored = self.forest.transform(self.features.transform(rows))
        return scored.withColumn("Predicted_Aid", F.when(F.col("prediction") == 1.0, "Yes").otherwise("No"))


def least_split_gain(train: DataFrame, max_bins: int) -> float:
    """The least gain that splits must have, chosen by cross-validation within the training cohorts.

    Most combinations of region, area and risk occur once per answer.  Such twins
    share a fold, so a forest scores only for what holds beyond them.  The strictest
    setting within one standard error of the best wins: where the data teach nothing,
    the forest keeps to the majority instead of memorising single cohorts.
    """
    fold = F.pmod(F.xxhash64("Region", "Area_Type", "Emergency_Risk"), F.lit(TUNING_FOLDS))
    rows = train.withColumn("fold", fold).cache()
    count = rows.count()

    def hits(setting: tuple[float, int]) -> int:
        gain, k = setting
        known, held_out = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
        if known.select("label").distinct().count() < 2:
            return 0
        return forest(max_bins, min_info_gain=gain, trees=TUNING_TREES).fit(known).transform(held_out).where("prediction = label").count()

    # The fits are many small jobs, so they run side by side.
    with ThreadPool(len(SPLIT_GAINS) * TUNING_FOLDS) as pool:
        found = pool.map(inheritable_thread_target(train.sparkSession)(hits), [(gain, k) for gain in SPLIT_GAINS for k in range(TUNING_FOLDS)])
    rows.unpersist()
    totals = [sum(found[k : k + TUNING_FOLDS]) for k in range(0, len(found), TUNING_FOLDS)]
    best = max(totals)
    allowed = best - (best * (1 - best / count)) ** 0.5 if count else 0
    return next(gain for gain, n in zip(SPLIT_GAINS, totals, strict=True) if n >= allowed)


def train_cohort_model(cohorts_with_split: DataFrame) -> AidModel:
    """Index labels over all decided cohorts, then fit the forest on the training cohorts.

    Bootstrapping goes by row position, so the rows are put in the order of
    their cohort fields first: the same cohorts give the same forest however
    they were stored.
    """
    inputs = model_inputs(cohorts_with_split)
    features = fit_features(inputs, FEATURE_COLUMNS)
    train = features.transform(inputs.where(F.col("is_train"))).coalesce(TRAINING_PARTITIONS)
    ordered = train.sortWithinPartitions(*COHORT_FIELDS)
    gain = least_split_gain(ordered, _max_bins(features))
    return AidModel(features, forest(_max_bins(features), min_info_gain=gain).fit(ordered))


@dataclass
class ModelReport:
    """Everything the model job delivers for one held-out evaluation."""

    model: AidModel
    predictions: DataFrame
    metrics: DataFrame
    classification_report: DataFrame
    confusion_matrix: DataFrame


def evaluate_cohort_model(cohorts: DataFrame) -> ModelReport:
    """Split decided cohorts by key, train, score the held-out cohorts and evaluate them.

    Split sizes and the held-out confusion counts come from one aggregate.
    """
    # Written once: the forest makes many passes, and the split must not be recomputed.
    split = materialize(keyed_split(cohorts, TRAIN_SHARE, SPLIT_SEED), "cohort_split")
    model = train_cohort_model(split)
    scored = model.predict(model_inputs(split))
    held_out = ~F.col("is_train")
    predictions = scored.where(held_out).select(
        *COHORT_FIELDS, F.col("Total_Patients").cast("bigint").alias("Total_Patients"), "Predicted_Aid"
    )
    sizes = (F.count_if(F.col("is_train")).alias("n_train"), F.count_if(held_out).alias("n_test"))
    return ModelReport(
        model=model,
        predictions=predictions,
        metrics=ev.binary_metrics(scored, "Aid_Eligible", "Predicted_Aid", scope=held_out, extra=sizes),
        classification_report=ev.classification_report(predictions, "Aid_Eligible", "Predicted_Aid"),
        confusion_matrix=ev.confusion_matrix(predictions, "Aid_Eligible", "Predicted_Aid"),
    )


def admission_model_rows(admissions: DataFrame) -> DataFrame:
    """Decided admissions with label, risk score and a keyed train flag."""
    decided = admissions.where(is_decided(F.col("eligible_for_financial_aid")))
    return decided.select(
        "admission_id",
        F.col("region").alias("Region"),
        F.col("area_type").alias("Area_Type"),
        F.col("eligible_for_financial_aid").alias("Aid_Eligible"),
        aid_label(F.col("eligible_for_financial_aid")).alias("label"),
        risk_score(F.col("emergency_risk")).alias("Risk_Score"),
        (key_uniform(F.col("admission_id").cast("string"), SPLIT_SEED) < TRAIN_SHARE).alias("is_train"),
    )


def predict_admissions(admissions: DataFrame) -> DataFrame:
    """Train on decided admissions and score the held-out ones, one row per held-out admission.

    Training rows are aggregated to ``(features, label, weight)`` before the
    forest sees them; every tree sees every weighted row (no bootstrap), the
    large-sample limit of bootstrapping the individual rows.
    """
    rows = admission_model_rows(admissions)
    model = train_admission_model(rows, rows.where(F.col("is_train")))
    return model.predict(rows.where(~F.col("is_train"))).select("admission_id", "Aid_Eligible", "Predicted_Aid")


def predict_pending(admissions: DataFrame) -> DataFrame:
    """Predict the eligibility of every pending admission, learning from all decided ones.

    A region or area type that no decided admission has counts as missing.
    """
    decided = admission_model_rows(admissions)
    pending = admissions.where(F.col("eligible_for_financial_aid") == PENDING).select(
        "admission_id",
        F.col("region").alias("Region"),
        F.col("area_type").alias("Area_Type"),
        "emergency_risk",
        risk_score(F.col("emergency_risk")).alias("Risk_Score"),
    )
    return train_admission_model(decided, decided).predict(pending).select(
        "admission_id", F.col("Region").alias("region"), F.col("Area_Type").alias("area_type"), "emergency_risk", "Predicted_Aid"
    )


def train_admission_model(rows: DataFrame, train: DataFrame) -> AidModel:
    """Number the labels of ``rows`` and fit the forest on ``train``, both from :func:`admission_model_rows`."""
    features = fit_features(rows, ["RegionIndex", "AreaIndex", "Risk_Score"])
    counted = (
        features.transform(train)
        .groupBy("features", "label")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    # Written first, so that the aggregation keeps its own partitions.
    weighted = (
        materialize(counted, "weighted_features").coalesce(TRAINING_PARTITIONS)
        .sortWithinPartitions(vector_to_array("features"), "label")
    )
    return AidModel(features, forest(_max_bins(features), weight_col="weight", bootstrap=False).fit(weighted))


def train_test_split(
    df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = SPLIT_SEED, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test rows.

    With ``key`` (a text column) the side of a row depends only on its key and
    the seed, whatever the partitioning; without it Spark's ``randomSplit`` is
    used, which depends on how the rows are partitioned.
    """
    share = weights[0] / (weights[0] + weights[1])
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    in_train = key_uniform(F.col(key), seed) < share
    return df.where(in_train), df.where(~in_train)


def forest_summary(model: RandomForestClassificationModel) -> list[tuple]:
    """One tuple per tree: index, weight, depth and node count."""
    return [
        (i, float(w), t.depth, t.numNodes) for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]


# --- jobs ------------------------------------------------------------------------------------


def _count_file_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decided_cohort_totals(decode_counts(read_table(spark, data_dir, "cohort_count_lines")))


def category_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and area type labels of the decided cohorts numbered by frequency."""
    return category_index(_count_file_cohorts(spark, data_dir))


def cohort_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features and label per decided cohort of the count files."""
    return feature_table(_count_file_cohorts(spark, data_dir))


def _noisy(spark: SparkSession, data_dir: str) -> DataFrame:
    return noisy_predictions(_count_file_cohorts(spark, data_dir))


def binary_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the stand-in predictions, Yes positive."""
    return ev.binary_metrics(_noisy(spark, data_dir), "Aid_Eligible", "Predicted_Aid")


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the stand-in predictions, with averages."""
    return ev.classification_report(_noisy(spark, data_dir), "Aid_Eligible", "Predicted_Aid")


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two by two counts of true against stand-in predicted eligibility."""
    return ev.confusion_matrix(_noisy(spark, data_dir), "Aid_Eligible", "Predicted_Aid")


def train_aid_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the training cohorts; one row per tree of the fitted model."""
    split = keyed_split(_count_file_cohorts(spark, data_dir), TRAIN_SHARE, SPLIT_SEED)
    model = train_cohort_model(materialize(split, "cohort_split"))
    rows = forest_summary(model.forest)
    return spark.createDataFrame(rows, "tree int, weight double, depth int, num_nodes int")


def predict_cohort_aid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out decided cohorts scored by the forest trained on the training cohorts."""
    return evaluate_cohort_model(_count_file_cohorts(spark, data_dir)).predictions


def write_model_report(report: ModelReport, folder: str) -> None:
    """Write the held-out predictions, metrics, classification report and confusion matrix below ``folder``."""
    for name in ("predictions", "metrics", "classification_report", "confusion_matrix"):
        getattr(report, name).write.parquet(f"{folder}/{name}")


def cohort_dashboard(decoded: DataFrame, n: int | None = TOP_COHORTS) -> tuple[DataFrame, ModelReport]:
    """The cohort dashboard: the ``n`` largest decided cohorts (None: all) and the evaluated model.

    ``decoded`` comes from :func:`~admitlens.plans.count_files.decode_counts`.  The
    ranking carries each region's total within it and, for the cohorts held out of
    training, the predicted eligibility.  ``n`` has no influence on the model.
    """
    cohorts = materialize(decided_cohort_totals(decoded), "decided_cohorts")
    ranking = rank_with_share(cohorts, "Total_Patients", COHORT_FIELDS, n or max(cohorts.count(), 1))
    report = evaluate_cohort_model(cohorts)
    region_total = F.sum("Total_Patients").over(Window.partitionBy("Region"))
    table = ranking.withColumn("Region_Total", region_total).join(report.predictions.drop("Total_Patients"), COHORT_FIELDS, "left")
    return table.select("Rank", *COHORT_FIELDS, "Total_Patients", "Cumulative_Pct", "Region_Total", "Predicted_Aid"), report


def write_cohort_dashboard(decoded: DataFrame, folder: str, n: int | None = TOP_COHORTS) -> DataFrame:
    """Write the cohort dashboard's ranking and all tables of its model report below ``folder``; the ranking read back."""
    table, report = cohort_dashboard(decoded, n)
    table.write.parquet(f"{folder}/ranking")
    write_model_report(report, folder)
    return decoded.sparkSession.read.parquet(f"{folder}/ranking")


def count_file_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decided cohort of the count files ranked, with region totals and held-out predictions."""
    decoded = decode_counts(read_table(spark, data_dir, "cohort_count_lines"))
    return write_cohort_dashboard(decoded, fresh_dir(spark, "cohort_dashboard"), n=None)


def pending_aid_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted eligibility of every admission whose decision is pending."""
    known = decided_cell() | (F.col("eligible_for_financial_aid") == PENDING)
    return predict_pending(load_admissions(spark, data_dir, known))


def aid_model_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes and held-out metrics of the cohort eligibility forest; all its tables are written too."""
    folder = fresh_dir(spark, "aid_model_report")
    write_model_report(evaluate_cohort_model(_count_file_cohorts(spark, data_dir)), folder)
    return spark.read.parquet(f"{folder}/metrics")


def admission_cohort_aid_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort model trained on fresh cohort counts of the admissions table."""
    admissions = load_admissions(spark, data_dir, decided_cell())
    cohorts = cohort_counts(admissions).where(is_decided(F.col("Aid_Eligible")))
    keyed = cohorts.withColumn("CompositeKey", pack_key(*[F.col(c) for c in COHORT_FIELDS]))
    return evaluate_cohort_model(keyed).metrics


def admission_aid_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out decided admissions scored by a forest trained on the training admissions."""
    return predict_admissions(load_admissions(spark, data_dir, decided_cell()))


# --- expected results as DuckDB SQL ------------------------------------------------------------

CATEGORY_INDEX_SQL = (
    "WITH " + DECODED_CTE + """,
labels AS (SELECT 'Region' AS column_name, "Region" AS label, count(*) AS frequency FROM cohorts GROUP BY ALL
           UNION ALL
           SELECT 'Area_Type', "Area_Type", count(*) FROM cohorts GROUP BY ALL)
SELECT column_name, label, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, label ASC) - 1 AS DOUBLE) AS "index"
FROM labels"""
)

_NOISY = """,
noisy AS (SELECT "Aid_Eligible",
          CASE WHEN (('0x' || substr(md5('42:' || "Region" || '_' || "Area_Type" || '_' || "Emergency_Risk" || '_' || "Aid_Eligible"), 1, 8))::UBIGINT / 4294967296.0) < 0.1
               THEN CASE WHEN "Aid_Eligible" = 'Yes' THEN 'No' ELSE 'Yes' END ELSE "Aid_Eligible" END AS "Predicted_Aid"
          FROM cohorts),
c AS (SELECT count(*) FILTER (WHERE "Aid_Eligible" = 'Yes' AND "Predicted_Aid" = 'Yes') AS tp,
             count(*) FILTER (WHERE "Aid_Eligible" = 'No' AND "Predicted_Aid" = 'Yes') AS fp,
             count(*) FILTER (WHERE "Aid_Eligible" = 'Yes' AND "Predicted_Aid" = 'No') AS fn,
             count(*) FILTER (WHERE "Aid_Eligible" = 'No' AND "Predicted_Aid" = 'No') AS tn FROM noisy),
m AS (SELECT *, coalesce((tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
             coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p_yes, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r_yes,
             coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p_no, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r_no
      FROM c),
f AS (SELECT *, coalesce(2 * p_yes * r_yes / nullif(p_yes + r_yes, 0), 0) AS f_yes,
             coalesce(2 * p_no * r_no / nullif(p_no + r_no, 0), 0) AS f_no FROM m)
"""

BINARY_METRICS_SQL = "WITH " + DECODED_CTE + _NOISY + "SELECT accuracy, p_yes AS precision, r_yes AS recall, f_yes AS f1 FROM f"

CLASSIFICATION_REPORT_SQL = (
    "WITH " + DECODED_CTE + _NOISY + """
SELECT 'No' AS class, p_no AS precision, r_no AS recall, f_no AS f1_score, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT 'Yes', p_yes, r_yes, f_yes, (tp + fn)::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, accuracy, (tp + fp + fn + tn)::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p_no + p_yes) / 2, (r_no + r_yes) / 2, (f_no + f_yes) / 2, (tp + fp + fn + tn)::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
  coalesce((p_no * (tn + fp) + p_yes * (tp + fn)) / nullif(tp + fp + fn + tn, 0), 0),
  coalesce((r_no * (tn + fp) + r_yes * (tp + fn)) / nullif(tp + fp + fn + tn, 0), 0),
  coalesce((f_no * (tn + fp) + f_yes * (tp + fn)) / nullif(tp + fp + fn + tn, 0), 0),
  (tp + fp + fn + tn)::BIGINT FROM f"""
)

CONFUSION_MATRIX_SQL = (
    "WITH " + DECODED_CTE + _NOISY + """
SELECT 'No' AS truth, 'No' AS predicted, tn::BIGINT AS "count" FROM f
UNION ALL SELECT 'No', 'Yes', fp::BIGINT FROM f
UNION ALL SELECT 'Yes', 'No', fn::BIGINT FROM f
UNION ALL SELECT 'Yes', 'Yes', tp::BIGINT FROM f"""
)

COHORT_FEATURE_TABLE_SQL = (
    "WITH " + DECODED_CTE + """,
ri AS (SELECT "Region" AS label, row_number() OVER (ORDER BY count(*) DESC, "Region") - 1 AS idx FROM cohorts GROUP BY 1),
ai AS (SELECT "Area_Type" AS label, row_number() OVER (ORDER BY count(*) DESC, "Area_Type") - 1 AS idx
       FROM cohorts GROUP BY 1),
f AS (SELECT c.*, CAST(ri.idx AS DOUBLE) AS region_index, CAST(ai.idx AS DOUBLE) AS area_index,
             CAST(CASE c."Emergency_Risk" WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 ELSE 4 END
                  AS INTEGER) AS risk
      FROM cohorts c JOIN ri ON c."Region" = ri.label JOIN ai ON c."Area_Type" = ai.label)
SELECT "Region", "Area_Type", "Emergency_Risk", "Aid_Eligible", CAST("Total_Patients" AS DOUBLE) AS "Total_Patients",
       CAST(CASE WHEN "Aid_Eligible" = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS label, risk AS "Risk_Score",
       region_index AS "RegionIndex", area_index AS "AreaIndex",
       [region_index, area_index, CAST(risk AS DOUBLE), CAST("Total_Patients" AS DOUBLE)] AS features
FROM f"""
)
