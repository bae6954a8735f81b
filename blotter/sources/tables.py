"""Read the Parquet tables in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import TABLE_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its explicit schema to avoid opening files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )
