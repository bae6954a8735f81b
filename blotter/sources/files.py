"""Streaming file sources that monitor a folder for new files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark silently skips files more than a week older than the newest, which can drop late-arriving files.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes each file in a folder tree once, oldest first."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )
