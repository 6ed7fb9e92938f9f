"""Reading the stored Parquet tables.

Every job reads its tables through ``read_table`` so that the column list is
stated up front: Spark then prunes the Parquet scan (nested fields included)
and pushes the job's filters into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one stored table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
