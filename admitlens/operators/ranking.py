"""Top-n ranking with a running share of the kept total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(count_col: str, key_cols: list[str]) -> list[Column]:
    return [F.desc(count_col), *[F.asc_nulls_last(k) for k in key_cols]]


def with_rank(top: DataFrame, count_col: str, key_cols: list[str], rank_col: str = "Rank") -> DataFrame:
    """Number the rows 1..n by ``count_col`` descending, ties by keys; ties never share a rank.

    Meant for a frame already cut to its top rows: the window has no partition.
    """
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*_order(count_col, key_cols))))


def with_cumulative_share(top: DataFrame, count_col: str, key_cols: list[str], share_col: str = "Cumulative_Pct") -> DataFrame:
    """Running sum of ``count_col`` in rank order over the frame's total, times 100.

    Meant for a frame already cut to its top rows, so the last row is 100.
    """
    ordered = Window.orderBy(*_order(count_col, key_cols))
    running = F.sum(count_col).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(count_col).over(Window.partitionBy())
    return top.withColumn(share_col, F.try_divide(running.cast("double"), total.cast("double")) * 100.0)


def rank_with_share(
    df: DataFrame,
    count_col: str,
    key_cols: list[str],
    n: int,
    rank_col: str = "Rank",
    share_col: str = "Cumulative_Pct",
) -> DataFrame:
    """The ``n`` largest rows by ``count_col`` with rank and cumulative share.

    Order is ``count_col`` descending, ties by ``key_cols`` ascending with NULL
    last.  ``share_col`` is the running sum up to the row over the sum of the
    kept rows, times 100, so the last row is 100.  The limit runs first (a
    distributed top-k); the windows then see only the ``n`` kept rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    top = df.orderBy(*_order(count_col, key_cols)).limit(n)
    ranked = with_cumulative_share(with_rank(top, count_col, key_cols, rank_col), count_col, key_cols, share_col)
    return ranked.select(rank_col, *key_cols, count_col, share_col)
