"""Size thresholds that can be overridden per session. They affect the execution strategy, never the result."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A key with more rows than this is treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.trackledger.hotKeyRows", 200_000)

# Maximum number of batch IDs (up to 32 characters each) that a merge will broadcast.
BROADCAST_KEYS = Setting("spark.trackledger.broadcastKeys", 1_000_000)

# Number of hash buckets for per-track streaming state. A warehouse keeps its initial bucket count.
TRACK_BUCKETS = Setting("spark.trackledger.trackBuckets", 16)
