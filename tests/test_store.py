"""The hourly-merge sample store: late rows, repeats, idempotence and resuming after a stop."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from scrapelake.operators import samples as S
from scrapelake.operators import store as St
from scrapelake.plans import responses
from scrapelake.sources.tables import SAMPLES_SCHEMA, read_responses
from scrapelake.workspace import shared_root

UTC = dt.timezone.utc


def t(h, m, s=0, ms=0):
    return dt.datetime(2024, 3, 4, h, m, s, ms * 1000, tzinfo=UTC)


ROWS = [
    # key, labels, value, ingested
    ("up", {"job": "a"}, 0, t(0, 0, 15), "1", t(0, 0, 16)),
    ("up", {"job": "a"}, 0, t(0, 0, 30), "1", t(0, 0, 31)),
    # re-delivered an hour later with a new value: replaces the first delivery
    ("up", {"job": "a"}, 0, t(0, 0, 30), "0", t(1, 5)),
    # an exact repeat
    ("up", {"job": "a"}, 0, t(0, 0, 15), "1", t(0, 0, 16)),
    # arrives three hours late, into an hour already merged
    ("up", {"job": "a"}, 1, t(0, 59, 59, 999), "NaN", t(3, 0)),
    # same delivery time, greater text wins
    ("cpu", None, 0, t(2, 0), "9", t(2, 1)),
    ("cpu", None, 0, t(2, 0), "10", t(2, 1)),
]


def _frame(spark):
    return spark.createDataFrame(ROWS, SAMPLES_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*St.STORE_COLUMNS).collect())


def _fresh_store(spark):
    return f"{shared_root(spark)}/store-test/{uuid.uuid4().hex}"


def test_store_equals_dedup(spark):
    samples = _frame(spark)
    store = _fresh_store(spark)
    assert St.upsert_hourly(spark, samples, store) == 4
    assert _rows(St.read_store(spark, store)) == _rows(S.dedup_samples(samples))


def test_resume_after_stop_and_reapply(spark):
    samples = _frame(spark)
    store = _fresh_store(spark)
    assert St.upsert_hourly(spark, samples, store, stop_after=2) == 2
    assert St.upsert_hourly(spark, samples, store) == 2
    final = _rows(St.read_store(spark, store))
    assert final == _rows(S.dedup_samples(samples))
    # applying a batch a second time changes nothing
    St.merge_batch(spark, store, samples)
    assert _rows(St.read_store(spark, store)) == final


def test_late_rows_change_earlier_hours(spark):
    store = _fresh_store(spark)
    St.upsert_hourly(spark, _frame(spark), store)
    got = {(r.metric, r.series_idx, r.ts): r.value for r in St.read_store(spark, store).collect()}
    assert got[("up", 0, t(0, 0, 30).replace(tzinfo=None))] == "0"
    assert got[("cpu", 0, t(2, 0).replace(tzinfo=None))] == "9"


def test_late_rows_do_not_rewrite_their_hour(spark):
    samples, store = _frame(spark), _fresh_store(spark)
    St.upsert_hourly(spark, samples, store)
    # The repeat in the first batch and the smaller text in the third are left out; nothing is written twice.
    assert spark.read.parquet(f"{store}/data").count() == len(ROWS) - 2


def test_an_hour_of_many_parts_is_written_whole(spark, monkeypatch):
    monkeypatch.setattr("scrapelake.operators.hour_table.MOST_PARTS", 2)
    samples, store = _frame(spark), _fresh_store(spark)
    St.upsert_hourly(spark, samples, store)
    St.merge_batch(spark, store, samples)
    assert St._table(spark, store).log().where("whole").count() > 0
    assert _rows(St.read_store(spark, store)) == _rows(S.dedup_samples(samples))


def test_a_stopped_merge_has_no_effect(spark, monkeypatch):
    samples, store = _frame(spark), _fresh_store(spark)
    St.upsert_hourly(spark, samples, store, stop_after=1)
    before = _rows(St.read_store(spark, store))

    def stop(self, *_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        # The data of the merge is written, but not yet its line in the log.
        patched.setattr(type(samples), "coalesce", stop)
        with pytest.raises(KeyboardInterrupt):
            St.upsert_hourly(spark, samples, store)
    assert _rows(St.read_store(spark, store)) == before
    assert St.upsert_hourly(spark, samples, store) == 3
    assert _rows(St.read_store(spark, store)) == _rows(S.dedup_samples(samples))


def test_answers_merge_into_an_existing_store(spark, data_root):
    answers = read_responses(spark, os.path.join(data_root, "sf0.001"))
    whole = responses.merge_answers(spark, answers, _fresh_store(spark))
    store = _fresh_store(spark)
    for part in (answers.where("response_id % 2 = 0"), answers.where("response_id % 2 = 1"), answers):
        merged = responses.merge_answers(spark, part, store)
    ordered = [df.withColumn("response_ids", F.array_sort("response_ids")) for df in (whole, merged)]
    assert whole.count() and ordered[0].exceptAll(ordered[1]).isEmpty() and whole.count() == merged.count()
