"""Event-time streaming snapshots equal the batch operator on every tick the watermark has closed."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from scrapelake.operators import snapshots as Sn
from scrapelake.sources.tables import SAMPLES_SCHEMA, read_samples
from scrapelake.streaming.runner import write_available
from scrapelake.streaming.snapshots import periodic_snapshots_stream
from scrapelake.workspace import shared_root


def test_stream_matches_batch_on_closed_ticks(spark, data_root):
    samples = read_samples(spark, os.path.join(data_root, "sf0.01"))
    base = f"{shared_root(spark)}/stream-snapshots/{uuid.uuid4().hex}"
    chunk = F.floor(F.unix_seconds("ts") / 120)
    for (c,) in samples.select(chunk.alias("c")).distinct().orderBy("c").collect():
        samples.where(chunk == c).write.parquet(f"{base}/in/{c}")
    stream = spark.readStream.schema(SAMPLES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")
    lateness = dt.timedelta(seconds=30)
    ticks = periodic_snapshots_stream(stream, "orders-jvm", lateness=lateness)
    write_available(ticks, f"{base}/out", f"{base}/checkpoint")
    got = spark.read.parquet(f"{base}/out")
    watermark = samples.agg(F.max("ts")).first()[0] - lateness - dt.timedelta(microseconds=1)
    closed = Sn.periodic_snapshots(samples, "orders-jvm").where(F.col("tick") <= F.lit(watermark))

    def rows(df):
        return sorted((r.tick, r.timestamp, sorted(r["values"].items())) for r in df.collect())

    expected = rows(closed)
    assert len(expected) > 50
    assert rows(got) == expected
