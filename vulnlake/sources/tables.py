"""Scans of the raw input tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw input table with its declared schema (no inference)."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_with_position(spark: SparkSession, data_dir: str, name: str, pos_col: str = "row_pos") -> DataFrame:
    """Scan a small, fixed-size table and number its rows in stored order (from 0).

    Stored order is file path, then row index inside the file, read from the
    Parquet metadata column, so it does not depend on how splits are planned.
    Only for bounded reference tables: the numbering is one global window.
    """
    df = read_table(spark, data_dir, name).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    w = Window.orderBy("_file", "_row")
    return df.withColumn(pos_col, (F.row_number().over(w) - 1).cast("int")).drop("_file", "_row")
