"""Batch ingest of a raw delivery: rows, ids, label matching and refusals."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from trackwise.plans import ingest, jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_points_match_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    target = tempfile.mkdtemp(prefix="ingest-test-") + "/out"
    pts = jobs.ingest_dataset(spark, root, target)
    assert_same(pts.drop("activity_id"), root, ingest.INGESTED_POINTS_SQL)
    per_file = pts.groupBy("user_id", "file_path").agg(F.count_distinct("activity_id").alias("k"))
    assert per_file.filter("k <> 1").count() == 0
    ids = pts.select("user_id", "file_path", "activity_id").distinct()
    assert ids.count() == ids.select("activity_id").distinct().count()


def test_refuses_second_load(spark):
    root = os.path.join(data_dir(), "sf0.001")
    target = tempfile.mkdtemp(prefix="ingest-test-") + "/out"
    jobs.ingest_dataset(spark, root, target).count()
    with pytest.raises(ValueError):
        jobs.ingest_dataset(spark, root, target)


@pytest.mark.parametrize("job,sql", [
    (jobs.ingest_activities, ingest.INGESTED_ACTIVITIES_SQL),
    (jobs.label_matches, ingest.LABEL_MATCHES_SQL),
    (jobs.late_file_report, ingest.LATE_FILE_REPORT_SQL),
], ids=["ingest_activities", "label_matches", "late_file_report"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_jobs_match_sql(spark, job, sql, folder):
    root = os.path.join(data_dir(), folder)
    df = job(spark, root)
    if "activity_id" in df.columns:
        df = df.drop("activity_id")
    assert_same(df, root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_quarantine_holds_bad_files_with_reason(spark, folder):
    from tests.compare import duck_rows
    root = os.path.join(data_dir(), folder)
    target = tempfile.mkdtemp(prefix="ingest-test-") + "/out"
    jobs.ingest_dataset(spark, root, target).count()
    got = sorted((r.user_dir, r.file_path, r.reason, r.first_bad_line)
                 for r in spark.read.parquet(f"{target}/quarantine").collect())
    _, rows = duck_rows(root, ingest.VALIDATE_TRAJECTORY_FILES_SQL)
    want = sorted((u, f, s, b) for u, f, _, s, b in rows if s in ("no_points", "bad_line"))
    assert got == want
    if folder == "sf0.1":
        assert got
    users = spark.read.parquet(f"{target}/users")
    assert users.count() == spark.read.parquet(f"{root}/user_folders.parquet").count()
