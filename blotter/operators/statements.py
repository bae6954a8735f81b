"""Execution of user-supplied SQL against a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Name of the temp view through which a statement reads its input.
INPUT_VIEW = "PCOLLECTION"


def run_statement(
    df: DataFrame, statement: str, view_name: str = INPUT_VIEW
) -> DataFrame:
    """Run a Spark SQL query against a batch or streaming DataFrame.

    The temp view exists only while the query is resolved. Any existing temp view of the same name is then restored.
    """
    spark = df.sparkSession
    view_exists = (
        spark.catalog.tableExists(view_name)
        and spark.catalog.getTable(view_name).isTemporary
    )
    original_view = spark.table(view_name) if view_exists else None
    df.createOrReplaceTempView(view_name)
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.dropTempView(view_name)
        if original_view is not None:
            original_view.createTempView(view_name)
