"""The four heat maps of the admissions dashboard, in long form with zero cells.

Counts come from one aggregate over the admissions; the grid of every row label
against every column label is completed on those small counts (see
:mod:`admitlens.operators.grids`).  The combined job computes all four
matrices with one grouping-sets aggregate, so the input is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlens.operators.grids import label_grid
from admitlens.plans.sql import with_prepared
from admitlens.sources.admissions import load_admissions

# Matrix name -> (row cell, row label name, column cell, column label name, keep NULL labels).
MATRICES = {
    "region_area_matrix": ("region", "Region", "area_type", "Area_Type", True),
    "condition_region_matrix": ("medical_condition", "Medical_Condition", "region", "Region", False),
    "month_year_matrix": ("admission_month", "Admission_Month", "admission_year", "Admission_Year", True),
    "risk_region_matrix": ("emergency_risk", "Emergency_Risk", "region", "Region", False),
}


def matrix(admissions: DataFrame, name: str) -> DataFrame:
    """One heat map: ``(row label, column label, count)`` for the full label grid."""
    row_cell, row_name, col_cell, col_name, keep_null = MATRICES[name]
    rows = admissions
    if not keep_null:
        rows = rows.where(F.col(row_cell).isNotNull() & F.col(col_cell).isNotNull())
    counts = rows.groupBy(F.lit(name).alias("matrix"), F.col(row_cell).alias(row_name), F.col(col_cell).alias(col_name)).agg(
        F.count(F.lit(1)).alias("count")
    )
    return label_grid(counts, "matrix", row_name, col_name).select(row_name, col_name, "count")


def heatmaps(admissions: DataFrame) -> DataFrame:
    """All four matrices tagged by name, labels as text, from one aggregate."""
    cells: list[str] = []
    for row_cell, _, col_cell, _, _ in MATRICES.values():
        for c in (row_cell, col_cell):
            if c not in cells:
                cells.append(c)
    sets = [[row_cell, col_cell] for row_cell, _, col_cell, _, _ in MATRICES.values()]

    def gid(members: list[str]) -> int:
        return sum(1 << (len(cells) - 1 - i) for i, c in enumerate(cells) if c not in members)

    grouped = admissions.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in cells]).agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid")
    )
    name_expr: Column = F.lit(None).cast("string")
    row_expr: Column = F.lit(None).cast("string")
    col_expr: Column = F.lit(None).cast("string")
    keep: Column = F.lit(False)
    for name, (row_cell, _, col_cell, _, keep_null) in MATRICES.items():
        hit = F.col("_gid") == gid([row_cell, col_cell])
        name_expr = F.when(hit, F.lit(name)).otherwise(name_expr)
        row_expr = F.when(hit, F.col(row_cell).cast("string")).otherwise(row_expr)
        col_expr = F.when(hit, F.col(col_cell).cast("string")).otherwise(col_expr)
        labelled = F.lit(True) if keep_null else (F.col(row_cell).isNotNull() & F.col(col_cell).isNotNull())
        keep = F.when(hit, labelled).otherwise(keep)
    counts = grouped.where(keep).select(
        name_expr.alias("matrix"), row_expr.alias("row_label"), col_expr.alias("column_label"), "count"
    )
    return label_grid(counts, "matrix", "row_label", "column_label")


def region_area_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region by area type heat map, every label pair, empty cells 0, NULL labels kept."""
    return matrix(load_admissions(spark, data_dir), "region_area_matrix")


def _labelled(*cells: str) -> Column:
    """Stored cells that are neither NULL nor empty: a filter Parquet scans can apply."""
    condition: Column = F.lit(True)
    for c in cells:
        condition = condition & F.col(c).isNotNull() & (F.col(c) != "")
    return condition


def condition_region_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition by region heat map, every label pair, empty cells 0, NULL labels left out."""
    admissions = load_admissions(spark, data_dir, _labelled("medical_condition", "region"))
    return matrix(admissions, "condition_region_matrix")


def month_year_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission month by year heat map, every label pair, empty cells 0, NULL labels kept."""
    return matrix(load_admissions(spark, data_dir), "month_year_matrix")


def risk_region_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergency risk by region heat map, every label pair, empty cells 0, NULL labels left out."""
    admissions = load_admissions(spark, data_dir, _labelled("emergency_risk", "region"))
    return matrix(admissions, "risk_region_matrix")


def admission_heatmaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four heat maps in one table from a single scan, labels as text."""
    return heatmaps(load_admissions(spark, data_dir))


# --- expected results as DuckDB SQL ------------------------------------------------------------


def _grid_sql(row_cell: str, row_name: str, col_cell: str, col_name: str, keep_null: bool) -> str:
    where = "" if keep_null else f"WHERE {row_cell} IS NOT NULL AND {col_cell} IS NOT NULL"
    return with_prepared(
        f"""
, c AS (SELECT {row_cell} AS r, {col_cell} AS k, count(*) AS n FROM prepared {where} GROUP BY ALL),
rl AS (SELECT DISTINCT r FROM c), kl AS (SELECT DISTINCT k FROM c)
SELECT rl.r AS "{row_name}", kl.k AS "{col_name}", coalesce(c.n, 0) AS "count"
FROM rl CROSS JOIN kl LEFT JOIN c ON c.r IS NOT DISTINCT FROM rl.r AND c.k IS NOT DISTINCT FROM kl.k
"""
    )


REGION_AREA_MATRIX_SQL = _grid_sql(*MATRICES["region_area_matrix"])
CONDITION_REGION_MATRIX_SQL = _grid_sql(*MATRICES["condition_region_matrix"])
MONTH_YEAR_MATRIX_SQL = _grid_sql(*MATRICES["month_year_matrix"])
RISK_REGION_MATRIX_SQL = _grid_sql(*MATRICES["risk_region_matrix"])

ADMISSION_HEATMAPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS matrix, CAST(\"{spec[1]}\" AS VARCHAR) AS row_label, "
    f"CAST(\"{spec[3]}\" AS VARCHAR) AS column_label, \"count\" FROM ({_grid_sql(*spec)})"
    for name, spec in MATRICES.items()
)
