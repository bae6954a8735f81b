"""Size thresholds at which an operator switches execution strategy. They never affect results.

Each can be set like any Spark setting, with ``--conf`` or ``spark.conf.set``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer Spark setting and its default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = IntSetting("spark.blotter.broadcastBytes", 32 * 1024 * 1024)

# Approximate row count at which a key is treated as skewed and split across several tasks.
HOT_KEY_ROWS = IntSetting("spark.blotter.hotKeyRows", 20_000)

# Approximate maximum number of output rows per task when merging sliding windows.
WINDOW_TASK_ROWS = IntSetting("spark.blotter.windowTaskRows", 500_000)

# Approximate maximum input size per micro-batch when replaying stored data.
REPLAY_BATCH_BYTES = IntSetting("spark.blotter.replayBatchBytes", 64 * 1024**3)
