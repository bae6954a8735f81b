"""Audits of the messages captured from the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    inline,
    map_entries,
    schema_of_variant,
    shiftright,
    struct,
    transform_values,
    when,
)

from blotter.functions.clock import truncate_to_month
from blotter.operators.ordered import split_groups_by, scan_groups
from blotter.schemas import MESSAGE_PROPERTIES
from blotter.sources.messages import with_properties
from blotter.sources.tables import read_table

# A topic partition is scanned for gaps in ranges of 2 ** 16 offsets.
_OFFSET_RANGE_BITS = 16


def _json_type(variant_type: Column) -> Column:
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def property_usage(messages: DataFrame) -> DataFrame:
    """Count messages by arrival month, top-level property and JSON type.

    Every JSON object is included, valid or not, and redelivered messages are deduplicated. There are few
    distinct schemas, so messages are aggregated by schema first and only the schemas are exploded.
    """
    message_schema = map_entries(
        transform_values("properties", lambda _, value: schema_of_variant(value))
    )
    schema_counts = (
        with_properties(messages)
        .select("message_id", "arrived_at", message_schema.alias("shape"))
        .distinct()
        .groupBy(truncate_to_month("arrived_at").alias("month_start"), "shape")
        .agg(
            count("*").alias("messages"), F.min("arrived_at").alias("first_arrived_at")
        )
    )
    return (
        schema_counts.select(
            "*", inline(array_distinct("shape")).alias("property", "variant_type")
        )
        .groupBy(
            "month_start",
            "property",
            _json_type(col("variant_type")).alias("json_type"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_arrived_at").alias("first_arrived_at"),
        )
        .withColumn("in_schema", col("property").isin(*MESSAGE_PROPERTIES.values()))
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the properties and value types that producers send each month, against the expected schema."""
    return property_usage(read_table(spark, data_dir, "incident_messages"))


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Find offset gaps in each topic partition, with the first arrival times of the offsets on either side."""
    offset = col("partition_offset")
    captured_offsets = messages.groupBy("topic_partition", offset).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    with_previous = scan_groups(
        split_groups_by(captured_offsets, shiftright(offset, _OFFSET_RANGE_BITS)),
        ["topic_partition"],
        ["partition_offset"],
        previous={"before": struct(offset, "arrived_at")},
    )
    first_missing = col("before.partition_offset") + 1
    return with_previous.filter(first_missing < offset).select(
        "topic_partition",
        first_missing.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - first_missing).alias("missing_count"),
        col("before.arrived_at").alias("before_at"),
        col("arrived_at").alias("after_at"),
    )


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the capture, so that lost messages can be fetched again."""
    return missing_offsets(read_table(spark, data_dir, "incident_messages"))
