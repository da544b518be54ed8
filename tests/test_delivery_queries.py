"""Delivery parsing against plain-SQL statements of the same results (DuckDB)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from trackwise.plans import ingest, jobs

CASES = [
    (jobs.discover_users, ingest.DISCOVER_USERS_SQL),
    (jobs.labeled_ids_audit, ingest.LABELED_IDS_AUDIT_SQL),
    (jobs.validate_trajectory_files, ingest.VALIDATE_TRAJECTORY_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    from tests.conftest import data_dir
    import os
    root = os.path.join(data_dir(), folder)
    assert_same(job(spark, root), root, sql)
