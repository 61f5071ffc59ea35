"""Nothing that a task keeps in memory before the first shuffle grows with its input."""

import pytest

from scrapelake.operators import health, samples as S
from scrapelake.plans import history
from scrapelake.sources.tables import SAMPLES_SCHEMA

HOLDS_ROWS = ("Sort", "Window")


def _before_first_shuffle(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange ")[2]


@pytest.mark.parametrize("job", [lambda s: S.dedup_samples(s, copies=True), health.series_spans], ids=["copies", "spans"])
def test_samples_are_dealt_out_before_they_are_grouped(spark, job):
    plan = _before_first_shuffle(job(spark.createDataFrame([], SAMPLES_SCHEMA)))
    assert not any(step in plan for step in (*HOLDS_ROWS, "Aggregate")), plan


def test_selection_reduces_samples_without_sorting_them(spark, tmp_path):
    spark.createDataFrame([], SAMPLES_SCHEMA).write.parquet(str(tmp_path / "metric_samples.parquet"))
    plan = _before_first_shuffle(history.export_metric_selection(spark, str(tmp_path)))
    assert "HashAggregate" in plan and not any(step in plan for step in HOLDS_ROWS), plan
