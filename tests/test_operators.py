"""Hand-built cases for the operators' non-obvious rules, plus plan checks."""

import datetime as dt
import os
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrapelake.functions import json as J
from scrapelake.functions.time import epoch_decimal
from scrapelake.functions.values import parse_value
from scrapelake.operators import samples as S
from scrapelake.operators import snapshots as Sn
from scrapelake.sources.tables import SAMPLES_SCHEMA
from scrapelake.streaming.decode import decode_stream
from scrapelake.workspace import shared_root

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def at(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


def sample(metric, series_idx, seconds, value, job="app", ingested=None, labels=...):
    if labels is ...:
        labels = {"job": job, "instance": "i1"} if job is not None else {"instance": "i1"}
    ts = at(seconds)
    return (metric, labels, series_idx, ts, value, ingested or ts)


def frame(spark, rows):
    return spark.createDataFrame(rows, SAMPLES_SCHEMA)


def selected(spark, cells):
    """(metric, seconds, value) rows as the aligner's input."""
    rows = [(m, at(s), v) for m, s, v in cells]
    return spark.createDataFrame(rows, "metric string, ts timestamp, value string")


def test_first_series_then_job(spark):
    rows = [sample("m", 0, 10, "1", job="other"), sample("m", 1, 10, "2", job="app"),
            sample("k", 0, 10, "3", job="app")]
    kept = S.select_job_metrics(frame(spark, rows), "app", at(100).replace(tzinfo=UTC), dt.timedelta(days=1))
    assert {r.metric for r in kept.collect()} == {"k"}


def test_first_series_is_chosen_in_the_window(spark):
    rows = [sample("m", 0, 0, "old"), sample("m", 1, 90_000, "new")]
    kept = S.select_job_metrics(frame(spark, rows), "app", at(90_000), dt.timedelta(days=1))
    assert [(r.series_idx, r.value) for r in kept.collect()] == [(1, "new")]


def test_missing_job_label_is_dropped(spark):
    rows = [sample("m", 0, 1, "1", job=None), sample("n", 0, 1, "1", labels=None)]
    assert S.job_filter(frame(spark, rows), "app").count() == 0


def test_instant_window_bounds(spark):
    rows = [sample("in", 0, 300, "at"), sample("out", 0, 0, "edge")]
    got = S.instant_scan(frame(spark, rows), at(300), dt.timedelta(minutes=5))
    assert [r.metric for r in got.collect()] == ["in"]


def test_snapshot_stamped_by_first_accepted_metric(spark):
    rows = [sample("a", 0, 295, "x", job="other"), sample("b", 0, 296, "y"), sample("c", 0, 299, "z")]
    snap = Sn.current_snapshot(frame(spark, rows), "app", at(300)).collect()
    assert {r.metric for r in snap} == {"b", "c"}
    assert {r.timestamp.replace(tzinfo=UTC) if r.timestamp.tzinfo is None else r.timestamp for r in snap} == {at(296)}


def test_ticks_carry_values_forward(spark):
    rows = [sample("m", 0, s, str(s)) for s in range(1000, 1100, 15)]
    snaps = Sn.periodic_snapshots(frame(spark, rows), "app").collect()
    ticks = sorted(int((r.tick.replace(tzinfo=UTC) - EPOCH).total_seconds()) for r in snaps)
    assert ticks == list(range(1000, 1090 + 300, 10))
    values = [r["values"]["m"] for r in sorted(snaps, key=lambda r: r.tick)]
    assert len(set(values)) < len(values)


def test_decode_snapshot_rules(spark):
    # Made-up messages for the test.
    payloads = ['{"timestamp": 1700000000.125, "a": "1"}', '{"timestamp": 1, "a": "2", "zz": "9"}', "{}",
                '{"timestamp": 1, "a": ', None, '{"timestamp": 2, "n": "7"}', '{"timestamp": 3, "A": "x"}']
    df = spark.createDataFrame([(p,) for p in payloads], "value string")
    schema = J.snapshot_schema([("a", "string"), ("n", "int")])
    rows = df.select(J.decode_snapshot(F.col("value"), schema).alias("r")).select("r.*").collect()
    assert len(rows) == len(payloads)
    assert (str(rows[0].timestamp), rows[0].a) == ("1700000000.125", "1")
    assert rows[1].a == "2"
    assert all(v is None for r in rows[2:5] for v in r)
    assert rows[5].n == 7
    assert rows[6].a is None


def test_encode_then_decode_is_exact(spark):
    values = {"b": "0.1", "a": "-1", "q": 'x"y'}
    df = spark.createDataFrame([(at(1_700_000_000.125), values)], "ts timestamp, v map<string,string>")
    enc = df.select(J.encode_snapshot(epoch_decimal(F.col("ts")), F.col("v")).alias("p"))
    schema = J.snapshot_schema(sorted(values))
    back = enc.select(J.decode_snapshot(F.col("p"), schema).alias("r")).select("r.*").first()
    assert str(back.timestamp) == "1700000000.125"
    assert {k: back[k] for k in values} == values


def test_parse_value_words(spark):
    texts = ["1", " 2.5 ", "1e3", "NaN", "+Inf", "inf", "-Inf", "abc", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "v string").select(parse_value(F.col("v"))).collect()]
    assert got[:3] == [1.0, 2.5, 1000.0]
    assert got[3] != got[3]
    assert got[4:7] == [float("inf"), float("inf"), float("-inf")]
    assert got[7:] == [None, None, None]


def test_stream_decode_equals_batch(spark):
    base = f"{shared_root(spark)}/decode-test/{uuid.uuid4().hex}"
    # Made-up messages for the test.
    msgs = [("t", 0, i, at(i), None, p.encode()) for i, p in enumerate(['{"timestamp": 1, "a": "x"}', "{bad"])]
    schema_msgs = "topic string, partition int, offset long, kafka_ts timestamp, key binary, value binary"
    spark.createDataFrame(msgs, schema_msgs).write.parquet(f"{base}/in")
    schema = J.snapshot_schema(["a"])
    stream = spark.readStream.schema(spark.read.parquet(f"{base}/in").schema).parquet(f"{base}/in")
    q = decode_stream(stream, schema).writeStream.format("parquet").option("path", f"{base}/out").option(
        "checkpointLocation", f"{base}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    streamed = sorted(map(tuple, spark.read.parquet(f"{base}/out").collect()), key=repr)
    batch = sorted(map(tuple, decode_stream(spark.read.parquet(f"{base}/in"), schema).collect()), key=repr)
    assert streamed == batch and len(batch) == 2


def test_no_python_udf_in_jobs(spark, data_root):
    from scrapelake.plans import history, samples, snapshots

    tables = os.path.join(data_root, "sf0.001")
    for job in (history.align_wide_outer, samples.sample_dedup, snapshots.periodic_snapshots):
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_message_frame_operators_round_trip(spark):
    from scrapelake.operators import messages as M

    snaps = spark.createDataFrame(
        [(at(1_700_000_000.5), {"a": "1", "b": "x"})], "timestamp timestamp, `values` map<string,string>"
    )
    messages = M.encode_snapshots(snaps)
    assert messages.schema["value"].dataType == T.BinaryType()
    decoded = M.flatten_record(M.decode_snapshots(M.payload_text(messages), ["a", "b"]), "parsed").first()
    assert (str(decoded.timestamp), decoded.a, decoded.b) == ("1700000000.500", "1", "x")


def test_tuned_conf_scales_partitions():
    from scrapelake.session import tuned_conf

    small = tuned_conf(10 * 1024 * 1024, 8)
    big = tuned_conf(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert int(tuned_conf(1024**4, 100)["spark.sql.shuffle.partitions"]) == 8192


def test_jobs_take_an_explicit_end(spark, data_root):
    from scrapelake.plans import history
    from scrapelake.plans import samples as sample_jobs

    tables = os.path.join(data_root, "sf0.001")
    latest = spark.read.parquet(os.path.join(tables, "metric_samples.parquet")).agg(F.max("ts")).first()[0]
    latest = latest.replace(tzinfo=UTC) if latest.tzinfo is None else latest
    implicit = sorted(map(tuple, history.history_export(spark, tables).collect()), key=repr)
    explicit = sorted(map(tuple, history.history_export(spark, tables, end=latest).collect()), key=repr)
    assert implicit == explicit
    later = sample_jobs.instant_scan(spark, tables, at=latest + dt.timedelta(minutes=10)).count()
    assert later == 0


sample_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b"]),
        st.integers(0, 1),
        st.integers(0, 2),
        st.sampled_from(["1", "10", "9", "NaN"]),
        st.integers(0, 3),
        st.booleans(),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=10, deadline=None)
@given(sample_rows)
def test_dedup_matches_brute_force(spark, rows):
    data = [
        (m, {"job": "j"} if has_labels else None, idx, at(ts), value, at(100 + ing))
        for m, idx, ts, value, ing, has_labels in rows
    ]
    expected = {}
    for row in data:
        key = (row[0], row[2], row[3])
        rank = (row[5], row[4], row[1] is not None)
        if key not in expected or rank > expected[key][0]:
            expected[key] = (rank, row)
    want = sorted((k, v[1][4], v[1][5]) for k, v in expected.items())
    counts = {}
    for row in data:
        counts[(row[0], row[2], row[3])] = counts.get((row[0], row[2], row[3]), 0) + 1
    df = frame(spark, data)

    def norm(t):
        return t.replace(tzinfo=UTC) if t.tzinfo is None else t

    for copies in (False, True):
        got = S.dedup_samples(df, copies=copies).collect()
        assert sorted(((r.metric, r.series_idx, norm(r.ts)), r.value, norm(r.ingested_at)) for r in got) == want
        for r in got:
            assert (r.labels is not None) == expected[(r.metric, r.series_idx, norm(r.ts))][0][2]
            if copies:
                assert r.copies == counts[(r.metric, r.series_idx, norm(r.ts))]
