"""Jobs over the captured snapshot topic: payload text, validation, key audit, lag, de-duplication, decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapelake.functions import json as J
from scrapelake.operators import anomalies as An
from scrapelake.operators import messages as M
from scrapelake.plans.history import selected_history
from scrapelake.sources.tables import read_catalog, read_messages
from scrapelake.sources.topic import topic_source
from scrapelake.streaming import decode as D
from scrapelake.streaming import dedup as Dd
from scrapelake.streaming.runner import drain, write_available
from scrapelake.workspace import new_folder, table_path

TOPIC_TABLE = "snapshot_messages"


def declared_fields(catalog: DataFrame) -> list[tuple[str, str]]:
    """The decoder's declared fields (metric, stream type) in bytewise order.

    Like any decoding schema this list lives on the driver; it is as long as
    the metric catalog, not the data.
    """
    rows = catalog.where(F.col("stream_type").isNotNull()).select("metric", "stream_type").orderBy("metric").collect()
    return [(r[0], r[1]) for r in rows]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured topic, one row per (partition, offset): stored repeats of a row are copies."""
    return read_messages(spark, tables_dir).dropDuplicates(list(M.MESSAGE_ID))


def topic_payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the topic as a stream from the earliest offset and keep each payload as text."""
    stream = topic_source(spark, path=table_path(tables_dir, TOPIC_TABLE))
    payloads = stream.select(*M.MESSAGE_ID, J.payload_text(F.col("value")).alias("payload"))
    out = new_folder(spark, "topic_payload_text")
    write_available(payloads, f"{out}/data", f"{out}/checkpoint")
    return spark.read.schema(payloads.schema).parquet(f"{out}/data").dropDuplicates(list(M.MESSAGE_ID))


def message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message classified as usable or not, with its key counts."""
    declared = [n for n, _ in declared_fields(read_catalog(spark, tables_dir))]
    return M.validate_messages(_messages(spark, tables_dir), declared)


def message_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys the messages carry, checked against the declared decoding schema."""
    declared = [n for n, _ in declared_fields(read_catalog(spark, tables_dir))]
    return M.key_audit(_messages(spark, tables_dir), declared)


def message_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after its snapshot time each message reached the topic."""
    return M.delivery_lag(_messages(spark, tables_dir))


def message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent copies dropped, keeping the first delivery, with state kept across micro-batches."""
    stream = topic_source(spark, path=table_path(tables_dir, TOPIC_TABLE))
    out = new_folder(spark, "message_dedup")
    Dd.dedup_stream(stream, f"{out}/changes", f"{out}/checkpoint")
    return Dd.current_copies(spark, f"{out}/changes")


def console_sink_print(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print each micro-batch of the decoded topic to the console; return the decoded table."""
    schema = J.snapshot_schema(declared_fields(read_catalog(spark, tables_dir)))
    stream = topic_source(spark, path=table_path(tables_dir, TOPIC_TABLE))
    query = D.console_sink(D.decode_stream(stream, schema), new_folder(spark, "console_checkpoint"))
    drain(query)
    return D.decode_stream(read_messages(spark, tables_dir), schema)


def snapshot_stream_table(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Decode the topic into a stored wide table, one row appended per message; return its rows with their value texts.

    ``state_dir`` holds the table and the stream's checkpoint; running again with
    the same folder appends only new messages.
    """
    fields = declared_fields(read_catalog(spark, tables_dir))
    base = state_dir or new_folder(spark, "snapshot_table")
    stream = topic_source(spark, path=table_path(tables_dir, TOPIC_TABLE))
    return D.wide_values(D.append_wide(stream, fields, f"{base}/table", f"{base}/checkpoint"), fields)


def gauge_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and deviation of every gauge over the last day of the exported job."""
    gauges = read_catalog(spark, tables_dir).where(F.col("type") == "gauge").select("metric")
    history = selected_history(spark, tables_dir).join(gauges, "metric", "left_semi")
    return An.history_statistics(history)


def snapshot_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured snapshot values that lie far from what the stored history of their gauge shows."""
    return An.snapshot_anomalies(read_messages(spark, tables_dir), gauge_statistics(spark, tables_dir))
