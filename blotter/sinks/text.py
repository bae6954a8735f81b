"""Text report output. Writers fail if the target folder exists, so earlier output is never overwritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, translate

from blotter.operators.skew import get_shuffle_partitions
from blotter.sinks import folders


def write_single_file(
    summary: DataFrame, line: Column, order_by: Sequence[Column | str], path: str
) -> None:
    """Write a small summary, such as one line per hour of day, to a single sorted file under ``path``."""
    summary.repartition(1).sortWithinPartitions(*order_by).select(line).write.text(path)


def write_per_window(report: DataFrame, line: Column, path: str) -> None:
    """Write one sorted file per ``window_start``, in partition folders named like ``window=20230105T000000``."""
    window_label = translate(col("window_start").cast("string"), " -:", "T")
    (
        report.select(window_label.alias("window"), line.alias("line"))
        .repartition(get_shuffle_partitions(report.sparkSession), "window")
        .sortWithinPartitions("window", "line")
        .write.partitionBy("window")
        .text(path)
    )


def read_per_window(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``report_line`` written by ``write_per_window``, with the ``window_start`` of its partition."""
    if not folders.entries(spark, path):
        return spark.createDataFrame(
            [], "window_start timestamp_ntz, report_line string"
        )
    window_start = regexp_replace(
        "window", r"(\d\d)(\d\d)T(\d\d)(\d\d)", "-$1-$2 $3:$4:"
    ).cast("timestamp_ntz")
    lines = spark.read.schema("value string, window string").text(path)
    return lines.select(
        window_start.alias("window_start"), col("value").alias("report_line")
    )


def write_json_rows(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines. Sort order is preserved across the output files."""
    df.write.json(path, ignoreNullFields=False)
