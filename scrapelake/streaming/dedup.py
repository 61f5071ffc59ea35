"""Dropping re-sent copies of messages across micro-batches and restarts.

The stream keeps, per distinct payload (keyed by its SHA-256), the first
delivery and the number of copies, as streaming aggregation state in the
checkpoint.  Each micro-batch appends the keys it changed to a change log
(one folder per batch id, so a replayed batch overwrites itself).  The
current table is the last entry per key: counts only grow and the first
delivery only moves earlier, so max/min over the log give it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapelake.operators.messages import MESSAGE_ID, copies_key
from scrapelake.streaming.runner import for_each_available


def dedup_stream(messages: DataFrame, log_path: str, checkpoint: str) -> str:
    """Run the de-duplicating aggregate over all available messages into a change log.

    Every message counts, however old: a topic holds one message per
    (partition, offset) and the stream's checkpoint reads each of them once.
    """
    state = (
        messages.where(F.col("value").isNotNull())
        .groupBy(copies_key(F.col("value")).alias("content"))
        .agg(F.min(F.struct(*MESSAGE_ID, "kafka_ts")).alias("first"), F.count(F.lit(1)).alias("copies"))
    )

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

    for_each_available(state, write_changes, checkpoint, output_mode="update")
    return log_path


def current_copies(spark: SparkSession, log_path: str) -> DataFrame:
    """The de-duplicated messages as of the latest applied micro-batch."""
    log = spark.read.parquet(log_path)
    latest = log.groupBy("content").agg(F.min("first").alias("first"), F.max("copies").alias("copies"))
    return latest.select("first.partition", "first.offset", "first.kafka_ts", F.col("copies").cast("bigint"))
