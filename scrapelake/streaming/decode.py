"""Continuous decoding of the snapshot topic into a wide table, one appended row per message."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scrapelake.functions import json as J
from scrapelake.operators import messages as M
from scrapelake.streaming.runner import write_available


def decode_stream(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Payload text -> declared struct -> flat columns.  Stateless, so it pipelines without shuffles."""
    return M.flatten_record(M.decode_snapshots(M.payload_text(messages), schema), "parsed")


def console_sink(stream: DataFrame, checkpoint: str, available_now: bool = True, rows: int = 20) -> StreamingQuery:
    """Print the first rows of each micro-batch; only those travel to the driver."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    writer = stream.writeStream.foreachBatch(show).outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def wide_rows(messages: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """One wide row per message: ``timestamp``, a column per declared metric, ``partition``, ``offset`` and ``int_texts``.

    Metrics declared ``int`` are whole numbers, null if their text isn't one;
    ``int_texts`` keeps those texts as they came.  A payload that is not one whole
    JSON object gives a row without values.
    """
    text = J.payload_text(F.col("value"))
    rows = messages.select(*M.MESSAGE_ID, J.json_timestamp(text).alias("time_text"), J.object_members(text).alias("members"))
    timestamp = F.when(F.col("members").isNotNull(), F.col("time_text").try_cast("decimal(13,3)"))
    members = {name: F.try_element_at("members", F.lit(name)) for name, _ in fields}
    cells = [(members[name].try_cast("long") if kind == "int" else members[name]).alias(name) for name, kind in fields]
    ints = F.array(*(F.lit(name) for name, kind in fields if kind == "int")).cast("array<string>")
    int_texts = F.map_filter("members", lambda name, _: F.array_contains(ints, name))
    return rows.select(timestamp.alias(J.TIMESTAMP_FIELD), *cells, *M.MESSAGE_ID, int_texts.alias("int_texts"))


def append_wide(messages: DataFrame, fields: Sequence[tuple[str, str]], table: str, checkpoint: str) -> DataFrame:
    """Append all messages that have arrived to the stored wide table and return it.

    The checkpoint and the table's own log of finished micro-batches make every
    message land exactly once, wherever a run was stopped.
    """
    rows = wide_rows(messages, fields)
    write_available(rows, table, checkpoint)
    return messages.sparkSession.read.schema(rows.schema).parquet(table)


def wide_values(wide: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """A stored wide table in long form: (partition, offset, timestamp, values), values as they came."""
    texts = [F.struct(F.lit(name).alias("key"), F.col(f"`{name}`").alias("value")) for name, kind in fields if kind != "int"]
    filled = F.filter(F.array(*texts), lambda cell: cell["value"].isNotNull()) if texts else F.array()
    entries = F.map_from_entries(filled.cast("array<struct<key:string,value:string>>"))
    ints = F.coalesce("int_texts", F.map_from_entries(F.array().cast("array<struct<key:string,value:string>>")))
    return wide.select(*M.MESSAGE_ID, J.TIMESTAMP_FIELD, F.map_concat(entries, ints).alias("values"))
