"""Snapshot publishing from a sample stream: content, and restarts that neither lose nor repeat ticks."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrapelake.plans import snapshots, snapshots_sql
from scrapelake.sources.tables import SAMPLES_SCHEMA, read_samples
from scrapelake.streaming import publish as P
from scrapelake.workspace import shared_root
from tests.compare import assert_same, duckdb_rows


def _as_values(published):
    to_map = F.udf(
        lambda t: {k: v for k, v in json.loads(t).items() if k != "timestamp"}, T.MapType(T.StringType(), T.StringType())
    )
    return published.select("tick", to_map("payload").alias("values"))


def test_published_ticks_match_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    published = snapshots.snapshot_publish(spark, tables)
    for row in published.limit(50).collect():
        assert json.loads(row.payload)["timestamp"] == float(row.timestamp)
    assert published.count() == published.select("tick").distinct().count()
    expected = f"SELECT tick, \"values\" FROM ({snapshots_sql.PERIODIC_SNAPSHOTS_SQL})"
    assert_same(_as_values(published), tables, expected)
    times = f"SELECT tick, epoch(timestamp) AS t FROM ({snapshots_sql.PERIODIC_SNAPSHOTS_SQL})"
    _, rows = duckdb_rows(tables, times)
    exact = dict(rows)
    for row in published.select("tick", "timestamp").collect():
        assert abs(float(row.timestamp) - exact[row.tick]) <= 0.0005


def _publish_parts(spark, parts, **options):
    """Publish after each part of the samples has arrived; return the ticks after each run and the topic's folder."""
    base = f"{shared_root(spark)}/publish-test/{uuid.uuid4().hex}"
    results = []
    for i, part in enumerate(parts):
        part.write.parquet(f"{base}/inbox/part={i}")
        stream = spark.readStream.schema(SAMPLES_SCHEMA).parquet(f"{base}/inbox/*")
        last = {"end_of_input": i == len(parts) - 1} | options
        published = P.publish_snapshots(spark, stream, f"{base}/state", f"{base}/topic", "orders-jvm", **last)
        results.append({r.tick: (r.timestamp, json.loads(r.payload)) for r in published.collect()})
    return results, f"{base}/topic"


@pytest.mark.parametrize("share", [0.3, 0.8])
@pytest.mark.parametrize("options", [{}, {"end_of_input": True}], ids=["open", "ended"])
def test_input_in_two_parts_gives_the_same_ticks(spark, data_root, share, options):
    samples = read_samples(spark, os.path.join(data_root, "sf0.001"))
    cut = samples.agg(F.percentile_approx(F.unix_micros("ingested_at"), share)).first()[0]
    whole, _ = _publish_parts(spark, [samples])
    early = F.unix_micros("ingested_at") <= cut
    parts, topic = _publish_parts(spark, [samples.where(early), samples.where(~early)], **options)
    assert parts[-1] == whole[-1]
    revisions = spark.read.parquet(topic)
    assert revisions.count() == revisions.select("tick", "revision").distinct().count()


def test_open_corrected_and_withdrawn_ticks(spark):
    def sample(series, second, value, job):
        at = dt.datetime.fromtimestamp(second)
        return ("m", {"job": job}, series, at, value, at)

    def rows(*samples):
        return spark.createDataFrame(list(samples), SAMPLES_SCHEMA)

    first = rows(sample(5, 1000, "a", "orders-jvm"), sample(5, 1024, "b", "orders-jvm"))
    corrected = rows(sample(5, 1011, "late", "orders-jvm"))
    withdrawn = rows(sample(1, 1015, "other", "billing-jvm"))
    results, topic = _publish_parts(spark, [first, corrected, withdrawn], hold_back=dt.timedelta(seconds=4), end_of_input=False)
    values = [{int(tick.timestamp()): payload["m"] for tick, (_, payload) in result.items()} for result in results]
    # The ticks from 1030 on stay open until a younger sample arrives.
    assert values == [{1000: "a", 1010: "a", 1020: "a"}, {1000: "a", 1010: "a", 1020: "late"}, {1000: "a", 1010: "a"}]
    assert spark.read.parquet(topic).count() == 5
