"""Message jobs against their reference SQL, on the captured topic and the odd copy."""

import os

import pytest
from pyspark.sql import functions as F

from scrapelake.functions import json as J
from scrapelake.operators import anomalies as An
from scrapelake.plans import messages, messages_sql
from scrapelake.sources.tables import MESSAGES_SCHEMA
from scrapelake.sources.topic import topic_source
from scrapelake.streaming import decode as D
from scrapelake.streaming.runner import write_available
from tests.compare import assert_same

CASES = [
    (messages.topic_payload_text, messages_sql.TOPIC_PAYLOAD_TEXT_SQL),
    (messages.message_validation, messages_sql.MESSAGE_VALIDATION_SQL),
    (messages.message_key_audit, messages_sql.MESSAGE_KEY_AUDIT_SQL),
    (messages.message_delivery_lag, messages_sql.MESSAGE_DELIVERY_LAG_SQL),
    (messages.message_dedup, messages_sql.MESSAGE_DEDUP_SQL),
    (messages.snapshot_stream_table, messages_sql.SNAPSHOT_STREAM_TABLE_SQL),
    (messages.snapshot_anomalies, messages_sql.SNAPSHOT_ANOMALIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_message_job_matches_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same(job(spark, tables), tables, sql)


def test_console_sink_prints_decoded_rows(spark, data_root, capsys):
    import uuid

    from scrapelake.functions import json as J
    from scrapelake.sources.tables import read_catalog
    from scrapelake.sources.topic import topic_source
    from scrapelake.streaming import decode as D
    from scrapelake.workspace import shared_root

    tables = os.path.join(data_root, "sf0.001")
    total = spark.read.parquet(os.path.join(tables, "snapshot_messages.parquet")).count()
    decoded = messages.console_sink_print(spark, tables)
    assert decoded.columns[0] == "timestamp" and decoded.count() == total
    schema = J.snapshot_schema(messages.declared_fields(read_catalog(spark, tables)))
    stream = topic_source(spark, path=os.path.join(tables, "snapshot_messages.parquet"))
    checkpoint = f"{shared_root(spark)}/console/{uuid.uuid4().hex}"
    capsys.readouterr()
    query = D.console_sink(D.decode_stream(stream, schema), checkpoint)
    query.awaitTermination()
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    assert printed[0].split("|")[1].strip() == "timestamp" and len(printed) == 1 + min(20, total)
    again = D.console_sink(D.decode_stream(stream, schema), checkpoint)
    again.awaitTermination()
    assert "|" not in capsys.readouterr().out, "all messages were read the first time"


def test_only_whole_strict_json_objects_count(spark):
    whole = ["{}", ' {"a": 1}\n', '{"a": {"b": [1, null]}, "A": "\\u00e9"}', '{"a":"}], [2"}']
    broken = ["{'a': 1}", '{"a": 1}], [2', '{"a":1}, {"b":2}', '{"a":1}}, {"b":{}', '{"a": "x\ny"}', '{"a": NaN}', '{"a": 1', "[{}]", "1", "", '{"a":1} x']
    rows = spark.createDataFrame([(text,) for text in [*whole, *broken, None]], "text string")
    got = {row.text: row.ok for row in rows.select("text", J.is_object(F.col("text")).alias("ok")).collect()}
    assert got == dict.fromkeys(whole, True) | dict.fromkeys(broken, False) | {None: None}


def _topic(spark, payloads):
    rows = [("t", 0, i, None, None, payload.encode() if payload else None) for i, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def test_stored_table_appends_each_message_once(spark, tmp_path):
    fields = [("threads", "int"), ("state", "string")]
    first = ['{"timestamp": 1709510420.8455, "threads": "7", "state": "ok", "other": "1"}', None, '{"timestamp": "12", "threads": "7.5"}']
    second = ['{"timestamp": "soon", "State": "x", "threads": null}', "{'threads': 1}"]
    for payloads in (first, second, None):
        if payloads:
            _topic(spark, payloads).withColumn("partition", F.lit(len(payloads))).write.mode("append").parquet(str(tmp_path / "topic"))
        stream = topic_source(spark, path=str(tmp_path / "topic"))
        wide = D.append_wide(stream, fields, str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert wide.columns[:3] == ["timestamp", "threads", "state"] and dict(wide.dtypes)["threads"] == "bigint"
    rows = {(-r.partition, r.offset): (r.timestamp and float(r.timestamp), r.threads, r.state) for r in wide.collect()}
    assert rows == {(-3, 0): (1709510420.846, 7, "ok"), (-3, 1): (None,) * 3, (-3, 2): (12.0, None, None), (-2, 0): (None,) * 3, (-2, 1): (None,) * 3}
    values = [row["values"] for row in D.wide_values(wide, fields).sort("partition", "offset").collect()]
    assert values == [{}, {}, {"threads": "7", "state": "ok"}, {}, {"threads": "7.5"}]


def test_anomalies_of_a_table_and_a_stream(spark, tmp_path):
    history = [("load", str(x)) for x in (1, 3) * 8] + [("load", "NaN"), ("fixed", "0.1"), ("fixed", "0.1"), ("fixed", "0.1")]
    statistics = An.history_statistics(spark.createDataFrame(history, "metric string, value string"))
    _topic(spark, ['{"load": "5.5", "fixed": "0.1"}', '{"load": "-1.5", "fixed": "2"}', '{"load": "4.9", "Load": "99"}', '{"load": "+Inf"}', '{"load": "9"']).write.parquet(str(tmp_path / "topic"))
    table = An.snapshot_anomalies(spark.read.parquet(str(tmp_path / "topic")), statistics)
    expected = [(0, 0, "load", 5.5, 2.0, 3.5), (0, 1, "fixed", 2.0, 0.1, None), (0, 1, "load", -1.5, 2.0, -3.5)]
    assert sorted(map(tuple, table.collect())) == expected
    stream = An.snapshot_anomalies(topic_source(spark, path=str(tmp_path / "topic")), statistics)
    write_available(stream, str(tmp_path / "found"), str(tmp_path / "checkpoint"))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "found")).collect())) == expected
