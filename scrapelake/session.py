"""Session settings sized to the input, for runs from a laptop up to a large cluster.

Shuffle partitions are sized so each holds about ``target_partition_bytes``
of input, never fewer than two per core.  Beyond ``MOST_PARTITIONS`` they grow
instead of becoming more (about 1 GiB each at 100 TiB), since the driver tracks
every one.  Adaptive execution then coalesces small partitions and splits skewed
ones at run time.  Times are handled as
instants everywhere, but UTC keeps printed timestamps and hour buckets
aligned with the data's own convention.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import SparkSession

MIB = 1024 * 1024
MOST_PARTITIONS = 100_000


def input_bytes(paths: list[str]) -> int:
    """Total size of local files or folders (a planning hint; remote stores report their own sizes)."""
    total = 0
    for path in paths:
        if os.path.isfile(path):
            total += os.path.getsize(path)
        for root, _, files in os.walk(path):
            total += sum(os.path.getsize(os.path.join(root, f)) for f in files)
    return total


def tuned_conf(
    data_bytes: int,
    total_cores: int,
    target_partition_bytes: int = 128 * MIB,
) -> dict[str, str]:
    """Settings for a job reading ``data_bytes`` on ``total_cores`` executor cores."""
    target_partition_bytes = max(target_partition_bytes, math.ceil(data_bytes / MOST_PARTITIONS))
    partitions = max(2 * total_cores, math.ceil(data_bytes / target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings on an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark
