"""Message topics: Kafka, or a folder of Parquet files in Kafka's column layout as its stand-in.

Both give the same columns as Spark's Kafka source (topic, partition, offset,
timestamp as ``kafka_ts``, key, value), so every operator downstream works on
either.  Messages are keyless UTF-8 JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapelake.sources.tables import MESSAGES_SCHEMA
from scrapelake.workspace import stream_glob


def topic_source(
    spark: SparkSession,
    path: str | None = None,
    servers: str | None = None,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream, from the earliest offset.

    With ``servers`` and ``topic`` this is Spark's Kafka source; with ``path``
    it reads the file stand-in, new files becoming new micro-batches.
    """
    if servers:
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
        return raw.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_ts"), "key", "value")
    reader = spark.readStream.schema(MESSAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))


def as_messages(payloads: DataFrame, topic: str, value_col: str = "value", *headers: Column) -> DataFrame:
    """Keyless messages for ``topic`` from a column of JSON text or bytes.

    ``headers`` are columns that only the file stand-in keeps.
    """
    key, value = F.lit(None).cast("binary").alias("key"), F.col(value_col).cast("binary").alias("value")
    return payloads.select(F.lit(topic).alias("topic"), key, value, *headers)


def topic_sink(messages: DataFrame, path: str | None = None, servers: str | None = None, topic: str | None = None) -> None:
    """Publish a batch of keyless messages to Kafka, or append them to the file stand-in."""
    if servers:
        messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
            "topic", topic
        ).save()
        return
    messages.write.mode("append").parquet(path)


def topic_sink_stream(
    messages: DataFrame,
    checkpoint: str,
    path: str | None = None,
    servers: str | None = None,
    topic: str | None = None,
    available_now: bool = True,
):
    """Publish a stream of keyless messages to Kafka or the file stand-in; progress lives in ``checkpoint``.

    Returns the started StreamingQuery.  Kafka delivery is at least once; the
    file sink commits each micro-batch exactly once.
    """
    if servers:
        writer = (
            messages.select("key", "value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
        )
    else:
        writer = messages.writeStream.format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
