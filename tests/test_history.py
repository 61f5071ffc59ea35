"""History export jobs against their reference SQL, on the stored sample tables."""

import os

import pytest

from scrapelake.plans import history, history_sql
from tests.compare import assert_same

CASES = [
    (history.series_table, history_sql.SERIES_TABLE_SQL),
    (history.attach_series, history_sql.ATTACH_SERIES_SQL),
    (history.align_wide_chain, history_sql.ALIGN_WIDE_CHAIN_SQL),
    (history.align_wide_outer, history_sql.ALIGN_WIDE_OUTER_SQL),
    (history.history_export, history_sql.HISTORY_EXPORT_SQL),
    (history.history_export_outer_csv, history_sql.HISTORY_EXPORT_OUTER_CSV_SQL),
    (history.history_csv_read_back, history_sql.HISTORY_CSV_READ_BACK_SQL),
    (history.history_export_per_job, history_sql.HISTORY_EXPORT_PER_JOB_SQL),
    (history.history_export_per_instance, history_sql.HISTORY_EXPORT_PER_INSTANCE_SQL),
    (history.stream_schema_from_history, history_sql.STREAM_SCHEMA_FROM_HISTORY_SQL),
    (history.export_metric_selection, history_sql.EXPORT_METRIC_SELECTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_job_matches_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same(job(spark, tables), tables, sql)
