"""Batch report on the CSV export: incident counts by hour of day and by school type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, desc, hour, lit

from blotter.functions.labels import school_type
from blotter.sinks.text import write_single_file
from blotter.sources.export import parse_valid_lines
from blotter.sources.replay import restore_text_files
from blotter.sources.tables import read_table
from blotter.sources.text import read_lines
from blotter.workspace import checkpoint, new_scratch_path


def count_hours_and_schools(incidents: DataFrame) -> DataFrame:
    """Aggregate the counts for both reports in a single pass over a table or stream. Returns at most 24 rows."""
    return incidents.groupBy(hour("occurred_at").alias("hour_of_day")).agg(
        count("*").alias("incidents"),
        count_if(school_type() == "PUBLIC").alias("public_school"),
        count_if(school_type() == "PRIVATE").alias("private_school"),
    )


def write_hour_and_school_report(
    spark: SparkSession, export_path: str, output: str
) -> DataFrame:
    """Read the export's text files and write ``LABEL: count`` lines to ``hours`` and ``schools`` in ``output``.

    Malformed lines are dropped. Each report is a single file sorted by count descending. Returns the union of
    both reports with columns ``report``, ``label`` and ``incidents``.
    """
    counts = checkpoint(
        count_hours_and_schools(parse_valid_lines(read_lines(spark, export_path)))
    )
    hour_counts = counts.select(col("hour_of_day").alias("label"), "incidents")
    school_counts = (
        counts.agg(
            F.sum("public_school").alias("PUBLIC"),
            F.sum("private_school").alias("PRIVATE"),
        )
        .unpivot([], ["PUBLIC", "PRIVATE"], "label", "incidents")
        .filter(col("incidents") > 0)
    )
    line = concat_ws(": ", "label", "incidents")
    sort_order = [desc("incidents"), "label"]
    write_single_file(hour_counts, line, sort_order, f"{output}/hours")
    write_single_file(school_counts, line, sort_order, f"{output}/schools")

    def with_report_name(report_name: str, df: DataFrame) -> DataFrame:
        return df.select(
            lit(report_name).alias("report"), col("label").cast("string"), "incidents"
        )

    return with_report_name("hour", hour_counts).union(
        with_report_name("school", school_counts)
    )


def batch_hour_and_school_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the export's incidents per hour of day and at public and private schools."""
    export_path = restore_text_files(read_table(spark, data_dir, "incident_lines"))
    return write_hour_and_school_report(
        spark, export_path, output or new_scratch_path(spark, "hour-and-school")
    )
