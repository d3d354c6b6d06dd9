"""Exact quantiles per group without holding a whole group in one task.

The p-quantile interpolates between the order statistics at positions
``floor(p (n - 1))`` and ``ceil(p (n - 1))`` (0-based), as Spark's
``percentile`` does.  Instead of gathering every value of a group:

1. values are counted per distinct value (a partial aggregate);
2. a bounded-memory sketch (``percentile_approx``) gives, per group and
   quantile, a bracket of values that holds the wanted order statistics;
3. values below the bracket collapse into one counted row, and a running count
   over the bracket's few values finds the exact order statistics;
4. a group whose bracket turns out too narrow (possible only for tiny groups)
   is recomputed over all its values.

Memory per group is bounded by the bracket, about ``4 n / accuracy`` distinct
values, instead of by ``n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlens.operators.lookup import join_written, materialize

DEFAULT_ACCURACY = 10000
# Bracket half-width in units of the sketch's rank error.
BRACKET_ERRORS = 8.0


def _entries(probs: list[float], low: list[Column], high: list[Column]) -> Column:
    """Per value row, one entry per quantile: below the bracket (v NULL) or inside it."""
    v = F.col("value")
    parts = []
    for j, _ in enumerate(probs):
        below = F.struct(F.lit(j).alias("j"), F.lit(None).cast("double").alias("v"), F.col("_n").alias("n"))
        inside = F.struct(F.lit(j).alias("j"), v.cast("double").alias("v"), F.col("_n").alias("n"))
        parts.append(F.when(v < low[j], below).when(v <= high[j], inside))
    return F.filter(F.array(*parts), lambda e: e.isNotNull())


def _order_statistics(counts: DataFrame, keys: list[str], probs: list[float], low: list[Column], high: list[Column]) -> DataFrame:
    """Per (group, quantile): rows below the bracket and the two wanted order statistics."""
    long = counts.select(*keys, "_total", F.explode(_entries(probs, low, high)).alias("e")).select(
        *keys, "_total", "e.j", "e.v", "e.n"
    )
    collapsed = long.groupBy(*keys, "_total", "j", "v").agg(F.sum("n").alias("n"))
    running = Window.partitionBy(*keys, "j").orderBy(F.asc_nulls_first("v")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = collapsed.withColumn("cum", F.sum("n").over(running))
    p = F.element_at(F.array(*[F.lit(float(x)) for x in probs]), F.col("j") + 1)
    position = p * (F.col("_total") - 1)
    lower = F.floor(position)
    upper = F.ceil(position)
    stats = ranked.groupBy(*keys, "_total", "j").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("below"),
        F.max("cum").alias("reach"),
        F.first(position).alias("position"),
        F.min(F.when(F.col("v").isNotNull() & (F.col("cum") >= lower + 1), F.col("v"))).alias("low_value"),
        F.min(F.when(F.col("v").isNotNull() & (F.col("cum") >= upper + 1), F.col("v"))).alias("high_value"),
    )
    lower, upper = F.floor("position"), F.ceil("position")
    valid = (F.col("below") <= lower) & (F.col("reach") >= upper + 1)
    value = F.when(
        upper == lower, F.col("low_value")
    ).otherwise((upper - F.col("position")) * F.col("low_value") + (F.col("position") - lower) * F.col("high_value"))
    return stats.select(*keys, "j", valid.alias("valid"), value.alias("q"))


def exact_quantiles(
    values: DataFrame,
    keys: list[str],
    probs: list[float],
    names: list[str],
    accuracy: int = DEFAULT_ACCURACY,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of the non-NULL ``value`` column per group of ``keys``.

    Output: ``keys``, ``n``, ``minimum``, ``maximum`` and one column per name in
    ``names`` (the quantile at the matching probability).  ``counts`` may pass
    in the per-value counts ``(keys, value, _n)`` of ``values``.
    """
    present = values.where(F.col("value").isNotNull())
    delta = BRACKET_ERRORS / accuracy
    bracket_probs = [x for p in probs for x in (max(0.0, p - delta), min(1.0, p + delta))]
    sketch = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_total"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.percentile_approx("value", bracket_probs, accuracy).alias("_bracket"),
    )
    sketch = materialize(sketch, "quantile_sketch")
    if counts is None:
        counts = present.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n"))
    with_sketch = join_written(counts, sketch.select(*keys, "_total", "_bracket"), keys)
    low = [F.col("_bracket")[2 * j] for j in range(len(probs))]
    high = [F.col("_bracket")[2 * j + 1] for j in range(len(probs))]
    found = materialize(_order_statistics(with_sketch, keys, probs, low, high), "quantile_order_statistics")

    retry = found.where(~F.col("valid")).select(*keys).distinct()
    if retry.count() > 0:
        everything = [F.lit(float("-inf"))] * len(probs), [F.lit(float("inf"))] * len(probs)
        redo = _order_statistics(join_written(with_sketch, materialize(retry, "quantile_retry"), keys), keys, probs, *everything)
        found = found.where(F.col("valid")).unionByName(redo)

    wide = found.groupBy(*keys).agg(
        *[F.max(F.when(F.col("j") == j, F.col("q"))).alias(name) for j, name in enumerate(names)]
    )
    return sketch.select(*keys, F.col("_total").alias("n"), "minimum", "maximum").join(wide, keys)
