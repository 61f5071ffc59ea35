"""Snapshot jobs: periodic snapshots of one job's metrics, their round trip through messages, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapelake.functions import json as J
from scrapelake.functions.time import epoch_decimal
from scrapelake.operators import snapshots as Sn
from scrapelake.sources.tables import read_samples
from scrapelake.streaming import publish as P
from scrapelake.workspace import materialize, new_folder, stream_glob, table_path

SNAPSHOT_JOB = "orders-jvm"


def periodic_snapshots(spark: SparkSession, tables_dir: str, job: str = SNAPSHOT_JOB) -> DataFrame:
    """Ten-second snapshots (five-minute lookback) of one job's current metric values."""
    snaps = Sn.periodic_snapshots(read_samples(spark, tables_dir), job)
    return snaps.select("tick", "timestamp", "values")


def periodic_snapshots_by_instance(spark: SparkSession, tables_dir: str, job: str = SNAPSHOT_JOB) -> DataFrame:
    """Ten-second snapshots per instance, each instance choosing its own first series per metric."""
    snaps = Sn.periodic_snapshots(read_samples(spark, tables_dir), job, by=["instance"])
    return snaps.select("tick", "instance", "timestamp", "values")


def encoded_snapshots(snaps: DataFrame) -> DataFrame:
    """Snapshots as JSON message payloads, one per tick."""
    ts = epoch_decimal(F.col("timestamp"))
    return snaps.select("tick", ts.alias("timestamp"), J.encode_snapshot(ts, F.col("values")).alias("payload"))


def seen_metrics(snaps: DataFrame) -> list[str]:
    """Every metric named in any snapshot, bytewise; catalog-sized, it becomes the decoding schema."""
    rows = snaps.select(F.explode(F.map_keys("values")).alias("metric")).distinct().orderBy("metric").collect()
    return [r[0] for r in rows]


def snapshot_round_trip(spark: SparkSession, tables_dir: str, job: str = SNAPSHOT_JOB) -> DataFrame:
    """Encode periodic snapshots as messages, decode them with the declared schema, one row per value."""
    snaps = materialize(spark, Sn.periodic_snapshots(read_samples(spark, tables_dir), job), "snapshots")
    metrics = seen_metrics(snaps)
    # Looked up by exact name: as fields of a struct, names that differ only in case would be ambiguous.
    decoded = encoded_snapshots(snaps).select("tick", J.object_members(F.col("payload")).alias("r"))
    cells = [F.struct(F.lit(m).alias("metric"), F.try_element_at("r", F.lit(m)).alias("value")) for m in metrics]
    cells = F.array(*cells).cast("array<struct<metric:string,value:string>>")
    timestamp = F.try_element_at("r", F.lit(J.TIMESTAMP_FIELD)).try_cast("decimal(13,3)")
    rows = decoded.select("tick", timestamp.alias("timestamp"), F.inline(cells)).where(F.col("value").isNotNull())
    return rows.select("tick", "metric", "timestamp", "value")


def snapshot_publish(
    spark: SparkSession, tables_dir: str, job: str = SNAPSHOT_JOB, state_dir: str | None = None
) -> DataFrame:
    """Read the samples as a stream and publish one snapshot message per ten-second tick.

    ``state_dir`` holds the stream checkpoint, the staged samples and the topic
    stand-in; running again with the same folder resumes without repeating
    ticks.  By default a fresh folder is used.
    """
    base = state_dir or new_folder(spark, "snapshot_publish")
    stream = spark.readStream.schema(P.SAMPLES_SCHEMA).parquet(stream_glob(table_path(tables_dir, "metric_samples")))
    return P.publish_snapshots(spark, stream, f"{base}/state", f"{base}/topic", job)
