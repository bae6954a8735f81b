"""Reports on incidents at schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from blotter.functions.labels import is_at_school, school_type
from blotter.functions.measures import (
    TOTAL_COLUMN,
    count_incidents,
    percentage,
    rate_columns,
)
from blotter.sinks.parquet import write_table
from blotter.sources.codes import with_index_code
from blotter.sources.tables import read_table
from blotter.workspace import new_scratch_path


def filter_school_incidents(incidents: DataFrame) -> DataFrame:
    """Return the incidents at school locations, with their ``school_type``."""
    detail_columns = [
        "occurred_at",
        "district",
        "block",
        "primary_type",
        "location_description",
        "arrest",
    ]
    return incidents.filter(is_at_school()).select(
        "id", school_type().alias("school_type"), *detail_columns
    )


def school_incident_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an extract of incidents at schools, labelled public or private, for school safety staff."""
    extract = filter_school_incidents(read_table(spark, data_dir, "incidents"))
    return write_table(extract, output or new_scratch_path(spark, "school-extract"))


def compute_school_rates(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute rates per year, district and school type, plus each type's share of all incidents in the district."""
    group_keys = ["calendar_year", "district"]
    pct_of_district = percentage(
        col(TOTAL_COLUMN), F.sum(TOTAL_COLUMN).over(Window.partitionBy(*group_keys))
    )
    return (
        with_index_code(incidents.dropna(subset=["occurred_at"]), codes)
        .groupBy(
            year("occurred_at").alias("calendar_year"),
            "district",
            school_type().alias("school_type"),
        )
        .agg(*count_incidents())
        .select(
            *group_keys,
            "school_type",
            *rate_columns(),
            pct_of_district.alias("pct_of_district"),
        )
        .filter(col("school_type").isNotNull())
    )


def school_rates_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare public and private schools using the district report's rates, per year and district."""
    return compute_school_rates(
        read_table(spark, data_dir, "incidents"),
        read_table(spark, data_dir, "offense_codes"),
    )
