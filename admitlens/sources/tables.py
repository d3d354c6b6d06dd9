"""Named Parquet tables in a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlens.workspace import require_exists


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``; a missing table is an error, not an empty result."""
    path = table_path(data_dir, name)
    require_exists(spark, path)
    return spark.read.parquet(path)
