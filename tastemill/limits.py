"""Size thresholds at which operators switch execution strategy. They never change an exact result.

Each can be overridden with an integer in the Spark session configuration.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tastemill.validation import require_positive


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        require_positive(self.key, value)
        return value


# Maximum size of a broadcast table, based on the measured size of its values.
BROADCAST_BYTES = Limit("spark.tastemill.broadcastBytes", 64 << 20)

# Keys with more rows than this are treated as skewed and split across tasks.
HOT_KEY_ROWS = Limit("spark.tastemill.hotKeyRows", 100_000)

# Number of ratings that one training task holds in memory.
TASK_ROWS = Limit("spark.tastemill.taskRows", 2_000_000)

# Maximum number of vectors per shard when a catalog is too large to broadcast.
SHARD_VECTORS = Limit("spark.tastemill.shardVectors", 250_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
