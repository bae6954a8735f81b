"""Helpers for writing and reading plain Parquet output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write ``df`` to ``path``, which must not exist yet, and read it back."""
    df.write.partitionBy(*partition_columns).parquet(path)
    # Restore column order, as Spark puts partition columns last. Quote names so dots are not parsed as struct access.
    quoted_columns = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_columns)


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet folders recursively. With no paths, return an empty DataFrame that the optimizer can prune."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
