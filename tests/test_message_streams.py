"""Message streams across restarts: de-duplication state and payload text survive a stop."""

import os
import uuid

from pyspark.sql import functions as F

from scrapelake.operators import messages as M
from scrapelake.sources.tables import read_messages
from scrapelake.sources.topic import topic_source
from scrapelake.streaming import dedup as Dd
from scrapelake.streaming.runner import write_available
from scrapelake.workspace import shared_root


def _split_topic(spark, data_root, base):
    messages = read_messages(spark, os.path.join(data_root, "sf0.01"))
    cut = messages.agg(F.percentile_approx("kafka_ts", 0.5)).first()[0]
    messages.where(F.col("kafka_ts") <= F.lit(cut)).write.parquet(f"{base}/topic/part=1")
    return messages, cut


def test_dedup_state_survives_restart(spark, data_root):
    base = f"{shared_root(spark)}/dedup-restart/{uuid.uuid4().hex}"
    messages, cut = _split_topic(spark, data_root, base)
    Dd.dedup_stream(topic_source(spark, path=f"{base}/topic"), f"{base}/log", f"{base}/ck")
    halfway = Dd.current_copies(spark, f"{base}/log").count()
    messages.where(F.col("kafka_ts") > F.lit(cut)).write.parquet(f"{base}/topic/part=2")
    Dd.dedup_stream(topic_source(spark, path=f"{base}/topic"), f"{base}/log", f"{base}/ck")
    streamed = Dd.current_copies(spark, f"{base}/log")
    batch = M.first_copies(messages).drop("content")
    assert halfway < streamed.count()
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_dedup_keeps_messages_older_than_those_seen_before(spark, data_root):
    base = f"{shared_root(spark)}/dedup-late/{uuid.uuid4().hex}"
    messages = read_messages(spark, os.path.join(data_root, "sf0.01"))
    cut = messages.agg(F.percentile_approx("kafka_ts", 0.5)).first()[0]
    for part, chosen in enumerate([F.col("kafka_ts") > F.lit(cut), F.col("kafka_ts") <= F.lit(cut)]):
        messages.where(chosen).write.parquet(f"{base}/topic/part={part}")
        Dd.dedup_stream(topic_source(spark, path=f"{base}/topic"), f"{base}/log", f"{base}/ck")
    streamed, batch = Dd.current_copies(spark, f"{base}/log"), M.first_copies(messages).drop("content")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_payload_stream_resumes_without_repeats(spark, data_root):
    base = f"{shared_root(spark)}/payload-restart/{uuid.uuid4().hex}"
    messages, cut = _split_topic(spark, data_root, base)

    def run():
        stream = topic_source(spark, path=f"{base}/topic")
        out = stream.select(*M.MESSAGE_ID, F.col("value").cast("string").alias("payload"))
        write_available(out, f"{base}/out", f"{base}/ck")

    run()
    messages.where(F.col("kafka_ts") > F.lit(cut)).write.parquet(f"{base}/topic/part=2")
    run()
    run()
    got = spark.read.parquet(f"{base}/out")
    assert got.count() == messages.count() == got.select(*M.MESSAGE_ID).distinct().count()


def test_stream_sink_publishes_each_message_once(spark, data_root):
    from scrapelake.sources.topic import as_messages, topic_sink_stream

    base = f"{shared_root(spark)}/sink-stream/{uuid.uuid4().hex}"
    messages, cut = _split_topic(spark, data_root, base)

    def run():
        source = topic_source(spark, path=f"{base}/topic")
        query = topic_sink_stream(as_messages(source, "copy"), f"{base}/ck", path=f"{base}/copy")
        query.awaitTermination()

    run()
    messages.where(F.col("kafka_ts") > F.lit(cut)).write.parquet(f"{base}/topic/part=2")
    run()
    copied = spark.read.parquet(f"{base}/copy")
    assert copied.count() == messages.count()
    assert copied.where(F.col("key").isNotNull()).count() == 0
