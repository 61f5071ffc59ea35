"""Jobs over a sample table without rows."""

import pytest

from scrapelake.plans import history, samples
from scrapelake.sources.tables import read_samples

JOBS = [
    history.history_export_per_job,
    history.history_export_per_instance,
    history.export_metric_selection,
    samples.time_range_window,
    samples.range_scan,
    samples.instant_scan,
    samples.current_snapshot,
]


@pytest.mark.parametrize("job", JOBS)
def test_no_samples_give_no_rows(spark, data_root, tmp_path, job):
    read_samples(spark, f"{data_root}/sf0.001").limit(0).write.parquet(str(tmp_path / "metric_samples.parquet"))
    assert job(spark, str(tmp_path)).count() == 0
