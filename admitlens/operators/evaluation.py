"""Binary classification metrics of Yes/No predictions, as tables.

All three results come from one aggregate of the four confusion counts, so
scoring any number of rows costs a single pass with a partial aggregation.
A zero denominator gives 0, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIVE = "Yes"
NEGATIVE = "No"


def confusion_counts(
    df: DataFrame, truth: str, predicted: str, scope: Column | None = None, extra: tuple[Column, ...] = ()
) -> DataFrame:
    """One row: ``tp``, ``fp``, ``fn``, ``tn`` with ``Yes`` as the positive class.

    Only rows where ``scope`` holds are counted; ``extra`` aggregates are
    computed in the same pass and come first.
    """
    t, p = F.col(truth), F.col(predicted)
    s = scope if scope is not None else F.lit(True)
    return df.agg(
        *extra,
        F.count_if(s & (t == POSITIVE) & (p == POSITIVE)).alias("tp"),
        F.count_if(s & (t == NEGATIVE) & (p == POSITIVE)).alias("fp"),
        F.count_if(s & (t == POSITIVE) & (p == NEGATIVE)).alias("fn"),
        F.count_if(s & (t == NEGATIVE) & (p == NEGATIVE)).alias("tn"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double")), F.lit(0.0))


def _f1(precision: Column, recall: Column) -> Column:
    return _ratio(2.0 * precision * recall, precision + recall)


def binary_metrics(
    df: DataFrame, truth: str, predicted: str, scope: Column | None = None, extra: tuple[Column, ...] = ()
) -> DataFrame:
    """One row: accuracy, precision, recall and F1, ``Yes`` positive.

    ``scope`` and ``extra`` are as in :func:`confusion_counts`; the extra
    aggregates are kept in front of the metrics.
    """
    c = confusion_counts(df, truth, predicted, scope, extra)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return c.select(
        *[x for x in c.columns if x not in ("tp", "fp", "fn", "tn")],
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )


def classification_report(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Rows No, Yes, accuracy, macro avg, weighted avg with precision, recall, f1_score, support."""
    c = confusion_counts(df, truth, predicted)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    # Per class: that class taken as the positive one.
    yes_p, yes_r = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    no_p, no_r = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    yes_f, no_f = _f1(yes_p, yes_r), _f1(no_p, no_r)
    yes_s, no_s = tp + fn, tn + fp
    accuracy = _ratio(tp + tn, total)

    def weighted(no_v: Column, yes_v: Column) -> Column:
        return _ratio(no_v * no_s + yes_v * yes_s, total)

    def row(name: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1_score"),
            support.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("No", no_p, no_r, no_f, no_s),
        row("Yes", yes_p, yes_r, yes_f, yes_s),
        row("accuracy", none, none, accuracy, total),
        row("macro avg", (no_p + yes_p) / 2.0, (no_r + yes_r) / 2.0, (no_f + yes_f) / 2.0, total),
        row("weighted avg", weighted(no_p, yes_p), weighted(no_r, yes_r), weighted(no_f, yes_f), total),
    )
    return c.select(F.inline(rows)).select(
        "class", "precision", "recall", "f1_score", F.col("support").cast("bigint").alias("support")
    )


def confusion_matrix(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Four rows ``(truth, predicted, count)`` over No/Yes x No/Yes, zeros included."""
    c = confusion_counts(df, truth, predicted)
    def cell(truth_value: str, predicted_value: str, count: str) -> Column:
        return F.struct(
            F.lit(truth_value).alias("truth"),
            F.lit(predicted_value).alias("predicted"),
            F.col(count).cast("bigint").alias("count"),
        )

    cells = F.array(cell("No", "No", "tn"), cell("No", "Yes", "fp"), cell("Yes", "No", "fn"), cell("Yes", "Yes", "tp"))
    return c.select(F.inline(cells)).select("truth", "predicted", F.col("count").cast("bigint").alias("count"))
