"""Audit of incidents whose offense code changed after they were first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from blotter.functions.labels import is_index_offense
from blotter.functions.measures import percentage
from blotter.schemas import ARRIVAL_ORDER
from blotter.sources.codes import with_index_code
from blotter.sources.messages import get_incident_revisions
from blotter.sources.tables import read_table


def reclassifications(messages: DataFrame, codes: DataFrame) -> DataFrame:
    """Compare each incident's first and last message, aggregated by the district in the first message.

    An incident is ``recoded`` if the codes differ, ``upgraded`` if it became an index offense and ``downgraded``
    if it is no longer one. ``pct_downgraded`` is ``downgraded`` as a percentage of ``first_index``.
    """
    version = struct(
        *ARRIVAL_ORDER, "district", "iucr", is_index_offense().alias("is_index")
    )
    was_index = col("first.is_index")
    is_index = col("last.is_index")
    return (
        with_index_code(get_incident_revisions(messages, ["iucr", "district"]), codes)
        .groupBy("id")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .groupBy("first.district")
        .agg(
            count("*").alias("incidents"),
            count_if(was_index).alias("first_index"),
            count_if(~col("first.iucr").eqNullSafe(col("last.iucr"))).alias("recoded"),
            count_if(is_index & ~was_index).alias("upgraded"),
            count_if(was_index & ~is_index).alias("downgraded"),
        )
        .withColumn("pct_downgraded", percentage(col("downgraded"), col("first_index")))
    )


def reclassification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each district reclassifies incidents into or out of the index offenses it is evaluated on."""
    messages = read_table(spark, data_dir, "incident_messages")
    return reclassifications(messages, read_table(spark, data_dir, "offense_codes"))
