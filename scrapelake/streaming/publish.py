"""Publishing snapshots on a topic, one keyless JSON message per tick.

Samples arrive as a stream and are staged per micro-batch, so that a replayed
batch overwrites itself.  A run then computes only the ticks that new samples
touch, and those that were still open, from the staged samples around them.  A
tick is published once its data is complete; rows that arrive even later still
correct it: its message is sent again with the next revision number, and one
without a value withdraws a tick that has no accepted metric any more.

Every message is compared with what the topic holds, so a run that was stopped
half-way, or repeated, sends only what is missing.  Cutting the input into several
runs therefore gives the same ticks as a single one.  The file stand-in keeps
``tick``, ``timestamp`` and ``revision`` beside the Kafka columns, the way a Kafka
message would carry them as headers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrapelake.functions import json as J
from scrapelake.functions.time import epoch_decimal, from_epoch_text
from scrapelake.operators import samples as S
from scrapelake.operators import snapshots as Sn
from scrapelake.operators.joins import checked_broadcast
from scrapelake.sources.responses import OK, with_status
from scrapelake.sources.tables import SAMPLES_SCHEMA
from scrapelake.sources.topic import as_messages, topic_sink
from scrapelake.streaming.runner import for_each_available
from scrapelake.workspace import materialize, path_exists

TOPIC = "metric-snapshots"
PUBLISHED = "topic string, key binary, value binary, tick timestamp, timestamp decimal(13,3), revision int"
PROGRESS = "batch bigint, complete_until bigint"
STAGED_SCHEMA = T.StructType([*SAMPLES_SCHEMA.fields, T.StructField("batch", T.LongType())])


def _latest(spark: SparkSession, topic_path: str) -> DataFrame:
    """The last message of each tick: ``tick``, ``revision``, ``value`` (null if withdrawn)."""
    if not path_exists(spark, topic_path):
        return spark.createDataFrame([], PUBLISHED).select("tick", "revision", "timestamp", "value")
    messages = spark.read.schema(PUBLISHED).parquet(topic_path)
    last = messages.groupBy("tick").agg(F.max_by(F.struct("revision", "timestamp", "value"), "revision").alias("last"))
    return last.select("tick", "last.*")


def publish_changes(spark: SparkSession, snapshots: DataFrame, ticks: DataFrame, topic_path: str) -> None:
    """Send the snapshots of ``ticks`` whose message is new or differs from the last one sent.

    ``ticks`` without a snapshot are withdrawn if they were published.
    """
    ts = epoch_decimal(F.col("timestamp"))
    now = snapshots.select("tick", ts.alias("timestamp"), J.encode_snapshot(ts, F.col("values")).cast("binary").alias("payload"))
    sent = _latest(spark, topic_path).select("tick", "revision", F.col("value").alias("sent"))
    changed = ticks.join(now, "tick", "left").join(sent, "tick", "left").where(~F.col("payload").eqNullSafe(F.col("sent")))
    changed = changed.withColumn("revision", F.coalesce("revision", F.lit(0)) + 1)
    # Written before it is sent, as the topic is read to find it.
    changed = materialize(spark, changed, "snapshot_messages")
    headers = [F.col("tick"), F.col("timestamp"), F.col("revision")]
    topic_sink(as_messages(changed, TOPIC, "payload", *headers), path=topic_path)


def read_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """The published ticks as (tick, timestamp, payload text), each with its last correction."""
    last = _latest(spark, topic_path).where(F.col("value").isNotNull())
    return last.select("tick", "timestamp", F.col("value").cast("string").alias("payload"))


def stage_stream(samples_stream: DataFrame, state_dir: str) -> str:
    """Drain the sample stream into per-batch staging folders; progress lives in the checkpoint."""
    staged = f"{state_dir}/staged"

    def stage(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staged}/batch={batch_id}")

    for_each_available(samples_stream, stage, f"{state_dir}/checkpoint")
    return staged


def _progress(spark: SparkSession, state_dir: str) -> tuple[int, int]:
    """The last staged batch that was published, and the time up to which ticks were complete (microseconds)."""
    path = f"{state_dir}/published"
    if not path_exists(spark, path):
        return -1, 0
    row = spark.read.schema(PROGRESS).parquet(path).agg(F.max("batch"), F.max_by("complete_until", "batch")).first()
    return row[0], row[1]


def _around(times: DataFrame, every: int, lookback: int, ahead: bool) -> DataFrame:
    """The distinct ``tick`` times up to a lookback after (or before) those given, in microseconds."""
    steps = F.sequence(F.lit(0), F.lit(lookback - every), F.lit(every))
    ticks = F.transform(steps, lambda step: F.col("tick") + step if ahead else F.col("tick") - step)
    return times.distinct().select(F.explode(ticks).alias("tick")).distinct()


def publish_staged(
    spark: SparkSession, state_dir: str, topic_path: str, job: str, every: dt.timedelta, lookback: dt.timedelta,
    hold_back: dt.timedelta, end_of_input: bool,
) -> None:
    """Publish what the staged samples have changed since the last run."""
    staged = f"{state_dir}/staged"
    if not path_exists(spark, staged):
        return
    rows = spark.read.schema(STAGED_SCHEMA).parquet(staged)
    done, complete_from = _progress(spark, state_dir)
    last_batch, newest = rows.agg(F.max("batch"), F.max(F.unix_micros("ts"))).first()
    if newest is None:
        return
    every_us, look_us = S.micros(every), S.micros(lookback)
    complete_until = newest + look_us if end_of_input else newest - S.micros(hold_back)
    first_tick = (F.ceil(F.unix_micros("ts") / F.lit(every_us)).cast("bigint") * every_us).alias("tick")
    touched = _around(rows.where(F.col("batch") > done).select(first_tick), every_us, look_us, ahead=True)
    recent = rows.where(F.col("ts") > S.instant(complete_from - look_us)).select(first_tick)
    still_open = _around(recent, every_us, look_us, ahead=True).where(F.col("tick") > complete_from)
    ticks = touched.union(still_open).where(F.col("tick") <= complete_until).distinct()
    ticks = materialize(spark, ticks, "snapshot_ticks")
    first, last = ticks.agg(F.min("tick"), F.max("tick")).first()
    if first is not None:
        near = rows.where((F.col("ts") > S.instant(first - look_us)) & (F.col("ts") <= S.instant(last)))
        wanted = checked_broadcast(_around(ticks, every_us, look_us, ahead=False), "snapshot_windows")
        near = near.withColumn("tick", first_tick).join(wanted, "tick", "left_semi").drop("tick", "batch")
        ticks = ticks.select(F.timestamp_micros("tick").alias("tick"))
        publish_changes(spark, Sn.periodic_snapshots(near, job, every, lookback), ticks, topic_path)
    progress = spark.createDataFrame([(last_batch, max(complete_until, complete_from))], PROGRESS)
    progress.write.mode("append").parquet(f"{state_dir}/published")


def publish_snapshots(
    spark: SparkSession,
    samples_stream: DataFrame,
    state_dir: str,
    topic_path: str,
    job: str,
    every: dt.timedelta = dt.timedelta(seconds=10),
    lookback: dt.timedelta = dt.timedelta(minutes=5),
    hold_back: dt.timedelta = dt.timedelta(0),
    end_of_input: bool = True,
) -> DataFrame:
    """Run the publisher over all available samples and return the published ticks.

    Without ``end_of_input`` the newest ticks stay open until a sample arrives
    that is ``hold_back`` younger, so that they aren't sent with half their data.
    """
    stage_stream(samples_stream, state_dir)
    publish_staged(spark, state_dir, topic_path, job, every, lookback, hold_back, end_of_input)
    return read_published(spark, topic_path)


def first_current(answers: DataFrame) -> DataFrame:
    """The first series of each instant answer: (tick, metric, job, ts, value), the last three null if there is none."""
    series = F.when(F.col("status") == OK, F.get(F.col("parsed.data.result"), 0))
    first = with_status(answers.where(F.col("kind") == "instant")).select("batch_id", "query", series.alias("s"))
    return first.select(
        F.timestamp_seconds("batch_id").alias("tick"),
        F.col("query").alias("metric"),
        F.col("s.metric")["job"].alias("job"),
        from_epoch_text(F.get(F.col("s.value"), 0)).alias("ts"),
        F.get(F.col("s.value"), 1).alias("value"),
    )


def poll_snapshots(first: DataFrame, job: str) -> DataFrame:
    """One snapshot per poll from ``first_current``: metrics whose first series belongs to ``job``."""
    return Sn.snapshot(first.where(F.col("job") == F.lit(job)).select("tick", "metric", "ts", "value"))


def publish_polls(spark: SparkSession, answers_stream: DataFrame, state_dir: str, topic_path: str, job: str) -> DataFrame:
    """Publish one message per poll of a metrics server, for all polls that are due; return the published ticks."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Written first: every further read of the batch would ask the server again.
        first = materialize(spark, first_current(batch), "poll_answers")
        publish_changes(spark, poll_snapshots(first, job), first.select("tick").distinct(), topic_path)

    for_each_available(answers_stream, publish, f"{state_dir}/checkpoint")
    return read_published(spark, topic_path)
