"""Session settings sized for the input, for the caller to apply when building a session.

The library never changes session settings itself. These are the settings
its jobs are designed for: adaptive execution with skew-join splitting, a
shuffle partition count sized so that one partition holds about
``partition_bytes`` of input, file splits of the same size, a broadcast
threshold that keeps broadcasts small, and the RocksDB state store for
streaming state kept on disk instead of the JVM heap.
"""

from __future__ import annotations

import math

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_settings(input_bytes: int, total_cores: int,
                     partition_bytes: int = 128 << 20,
                     broadcast_bytes: int = 64 << 20) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores reading ``input_bytes``."""
    partitions = max(2 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    }
