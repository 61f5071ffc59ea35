"""Auditing snapshot messages: validity, keys against the declared schema, delivery lag, copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrapelake.functions import json as J
from scrapelake.functions.time import epoch_decimal, from_epoch_text

MESSAGE_ID = ("partition", "offset")


def _declared_array(declared: Sequence[str]):
    return F.array(*[F.lit(n) for n in declared]).cast("array<string>")


def validate_messages(messages: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Classify each message: null, malformed, empty, bad_timestamp or ok, with key counts.

    ``declared`` is the decoder's field list (catalog-sized, held on the
    driver as the decoding schema is); keys are matched exactly.
    """
    text = J.payload_text(F.col("value"))
    keys = J.object_keys(text)
    names = _declared_array([J.TIMESTAMP_FIELD, *declared])
    status = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(keys.isNull(), F.lit("malformed"))
        .when(F.size(keys) == 0, F.lit("empty"))
        .when(J.json_timestamp(text).isNull(), F.lit("bad_timestamp"))
        .otherwise(F.lit("ok"))
    )
    unknown = F.size(F.filter(keys, lambda k: ~F.array_contains(names, k)))
    return messages.select(
        *MESSAGE_ID,
        status.alias("status"),
        F.size(keys).cast("int").alias("_keys"),
        unknown.cast("int").alias("_unknown"),
        keys.isNotNull().alias("_object"),
    ).select(
        *MESSAGE_ID,
        "status",
        F.when(F.col("_object"), F.col("_keys")).alias("keys"),
        F.when(F.col("_object"), F.col("_unknown")).alias("unknown_keys"),
    )


def key_audit(messages: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Per distinct top-level key: how many messages carry it, whether it is declared, its case twin."""
    names = [J.TIMESTAMP_FIELD, *declared]
    twins: dict[str, str] = {}
    for n in sorted(names):
        twins.setdefault(n.lower(), n)
    keys = J.object_keys(J.payload_text(F.col("value")))
    per_key = (
        messages.select(F.explode(F.array_distinct(keys)).alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    declared_col = F.array_contains(_declared_array(names), F.col("key"))
    twin_map = F.create_map(*[F.lit(x) for kv in sorted(twins.items()) for x in kv]) if twins else None
    twin = F.when(~declared_col, F.try_element_at(twin_map, F.lower("key"))) if twin_map is not None else F.lit(None)
    return per_key.select(
        "key", F.col("messages").cast("bigint"), declared_col.alias("declared"), twin.cast("string").alias("case_twin")
    )


def delivery_lag(messages: DataFrame) -> DataFrame:
    """Milliseconds from each message's snapshot time to its arrival on the topic (truncated)."""
    text = J.payload_text(F.col("value"))
    is_object = J.object_keys(text).isNotNull()
    snap = from_epoch_text(J.json_timestamp(text))
    rows = messages.where(is_object).select(*MESSAGE_ID, "kafka_ts", snap.alias("snapshot_time"))
    rows = rows.where(F.col("snapshot_time").isNotNull())
    lag_ms = F.expr("(unix_micros(kafka_ts) - unix_micros(snapshot_time)) div 1000")
    return rows.select(*MESSAGE_ID, "snapshot_time", lag_ms.alias("lag_ms"))


def copies_key(value) -> F.Column:
    """Identity of a message's content: SHA-256 of its bytes (small, fixed-size state key)."""
    return F.sha2(value, 256)


def first_copies(messages: DataFrame) -> DataFrame:
    """Per distinct non-null payload: the first delivery (lowest partition, offset) and the copy count."""
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy(copies_key(F.col("value")).alias("content"))
        .agg(F.min(F.struct(*MESSAGE_ID, "kafka_ts")).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("content", "_first.partition", "_first.offset", "_first.kafka_ts", F.col("copies").cast("bigint"))
    )


def payload_text(messages: DataFrame) -> DataFrame:
    """Keep only each message's payload, as text; key, offsets and other fields are dropped."""
    return messages.select(J.payload_text(F.col("value")).alias("value"))


def flatten_record(df: DataFrame, record: str) -> DataFrame:
    """Promote a struct column's fields to top-level columns, dropping everything else."""
    return df.select(f"{record}.*")


def encode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot records (timestamp, values) as keyless message payloads: ``value`` binary UTF-8 JSON."""
    ts = epoch_decimal(F.col("timestamp"))
    return snapshots.select(J.encode_snapshot(ts, F.col("values")).cast("binary").alias("value"))


def decode_snapshots(df: DataFrame, schema, value_col: str = "value") -> DataFrame:
    """Parse each message against a declared schema (a StructType or a metric list) into ``parsed``.

    One row per message, malformed ones included (all fields null).
    """
    if not isinstance(schema, T.StructType):
        schema = J.snapshot_schema(schema)
    return df.select(J.decode_snapshot(F.col(value_col).cast("string"), schema).alias("parsed"))
