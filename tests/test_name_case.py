"""Metrics whose names differ only in case are exported, read back, and carried by snapshots like any others."""

import datetime as dt
from pathlib import Path

from scrapelake.plans import history, snapshots
from scrapelake.sources.tables import SAMPLES_SCHEMA


def _tables(spark, folder):
    at = dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc)
    rows = [(name, {"job": "orders-jvm"}, 1, at, value, at) for name, value in (("hits", "1"), ("Hits", "2"), ("up", "1"))]
    spark.createDataFrame(rows, SAMPLES_SCHEMA).write.parquet(f"{folder}/metric_samples.parquet")
    return str(folder)


def test_exports_and_round_trips(spark, tmp_path):
    tables = _tables(spark, tmp_path)
    expected = [("Hits", "2"), ("hits", "1"), ("up", "1")]
    for job in (history.history_export, history.history_csv_read_back, history.align_wide_outer):
        assert sorted((r.metric, r.value) for r in job(spark, tables).collect()) == expected, job.__name__
    out = tmp_path / "csv"
    assert history.history_export_outer_csv(spark, tables, out=str(out)).count() == 3
    lines = [line for part in out.glob("part-*") for line in part.read_text().splitlines()]
    assert lines == ["time,Hits,hits,up", "1.7095464E9,2,1,1"]
    values = snapshots.snapshot_round_trip(spark, tables).select("metric", "value").distinct().collect()
    assert sorted(map(tuple, values)) == expected
