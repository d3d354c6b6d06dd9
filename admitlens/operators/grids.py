"""Heat-map grids in long form: every row label against every column label.

A dashboard matrix shows a cell for each pair of an observed row label and an
observed column label, zero where no row has the pair.  The grid is built from
the aggregated counts, never from the input rows:

1. the observed cells are written once to the shared folder (so the input is
   scanned once), and one aggregate per matrix collects its two label sets
   (one entry per distinct label);
2. the row labels are spread over tasks by hash, and each task writes out the
   cells of its row labels against every column label, so the grid is
   generated in parallel whatever its size;
3. the zero grid and the observed counts are summed per cell.

There is no join and no cap on the number of labels, and NULL labels take
part like any other value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlens.operators.lookup import materialize


def label_grid(counts: DataFrame, matrix_col: str, row_col: str, col_col: str, count_col: str = "count") -> DataFrame:
    """Complete ``counts`` (one row per observed cell) to the full label grid.

    ``counts`` has columns ``matrix_col``, ``row_col``, ``col_col`` and
    ``count_col``; the result has the same columns, with a row for every pair of
    row and column labels seen in the same matrix, and 0 for unseen pairs.
    """
    counts = materialize(counts, "grid_cells")
    axes = counts.groupBy(matrix_col).agg(
        F.collect_set(F.struct(F.col(row_col).alias("label"))).alias("_rows"),
        F.collect_set(F.struct(F.col(col_col).alias("label"))).alias("_cols"),
    )
    row_labels = axes.select(matrix_col, F.explode("_rows").alias("_r"), "_cols").select(
        matrix_col, F.col("_r.label").alias(row_col), "_cols"
    )
    zeros = (
        row_labels.repartition(matrix_col, row_col)
        .select(matrix_col, row_col, F.explode("_cols").alias("_c"))
        .select(matrix_col, row_col, F.col("_c.label").alias(col_col), F.lit(0).cast("bigint").alias(count_col))
    )
    observed = counts.select(matrix_col, row_col, col_col, F.col(count_col).cast("bigint").alias(count_col))
    return (
        zeros.unionByName(observed)
        .groupBy(matrix_col, row_col, col_col)
        .agg(F.sum(count_col).cast("bigint").alias(count_col))
    )
