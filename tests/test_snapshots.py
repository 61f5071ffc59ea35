"""Periodic snapshot jobs against their reference SQL."""

import os

import pytest

from scrapelake.plans import snapshots, snapshots_sql
from tests.compare import assert_same

CASES = [
    (snapshots.periodic_snapshots, snapshots_sql.PERIODIC_SNAPSHOTS_SQL),
    (snapshots.periodic_snapshots_by_instance, snapshots_sql.PERIODIC_SNAPSHOTS_BY_INSTANCE_SQL),
    (snapshots.snapshot_round_trip, snapshots_sql.SNAPSHOT_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_snapshot_job_matches_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same(job(spark, tables), tables, sql)
