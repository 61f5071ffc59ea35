"""Recorded-answer jobs against their reference SQL, on the stored tables and the odd copy."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrapelake.plans import responses, responses_sql
from tests.compare import assert_same

CASES = [
    (responses.response_validation, responses_sql.RESPONSE_VALIDATION_SQL),
    (responses.response_latest_per_request, responses_sql.RESPONSE_LATEST_PER_REQUEST_SQL),
    (responses.decode_range_responses, responses_sql.DECODE_RANGE_RESPONSES_SQL),
    (responses.decode_instant_responses, responses_sql.DECODE_INSTANT_RESPONSES_SQL),
    (responses.response_samples_merge, responses_sql.RESPONSE_SAMPLES_MERGE_SQL),
    (responses.history_export_from_responses, responses_sql.HISTORY_EXPORT_FROM_RESPONSES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_response_job_matches_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same(job(spark, tables), tables, sql)


def _parsed_payloads(df):
    def parse(text):
        obj = json.loads(text)
        obj.pop("timestamp")
        return obj

    to_map = F.udf(lambda t: parse(t), T.MapType(T.StringType(), T.StringType()))
    return df.select("batch_id", "timestamp", to_map("payload").alias("payload"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_poll_snapshots_match_sql(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    published = responses.snapshot_publish_from_polls(spark, tables)
    first = published.collect()
    for row in first:
        assert json.loads(row.payload)["timestamp"] == float(row.timestamp)
    assert_same(_parsed_payloads(published), tables, responses_sql.SNAPSHOT_PUBLISH_FROM_POLLS_SQL)
