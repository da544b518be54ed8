"""How many files jobs write: as many as their folders need, however many tasks run."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from trackwise.plans import store
from trackwise.streaming import jobs

NOON = dt.datetime(2024, 3, 9, 12)


@pytest.fixture
def many_tasks(spark):
    """Keeps small partitions apart, as those of large tables are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_one_file_for_each_day(spark, many_tasks, tmp_path):
    points = spark.range(4000).select("id", (F.col("id") % 50).alias("activity_id"),
                                      (F.lit(NOON) + F.make_dt_interval(F.col("id") % 20)).cast("timestamp_ntz").alias("date_time"))
    got = store.write_points_by_day(spark, points, str(tmp_path / "out")).collect()
    assert len(got) == 20 and {r.n_points for r in got} == {200}
    assert len(list(tmp_path.glob("out/day=*/*.parquet"))) == 20


def test_one_registry_file_for_each_bucket(spark, many_tasks, tmp_path):
    lines = spark.range(2000).select(
        (F.col("id") % 7).cast("string").alias("user_dir"), F.concat("id", F.lit(".plt")).alias("file_path"),
        F.lit(1).alias("line_no"), F.lit("header").alias("line"), F.lit(NOON).cast("timestamp_ntz").alias("received_at"))
    lines.write.parquet(str(tmp_path / "landing"))
    got = jobs.stream_hourly_arrivals(spark, str(tmp_path / "landing"), str(tmp_path / "out")).collect()
    assert [(r.n_files, r.n_lines, r.n_late) for r in got] == [(2000, 2000, 0)]
    buckets = list(tmp_path.glob("out/registry/*/*/bucket=*"))
    assert len(buckets) > 200
    assert len(list(tmp_path.glob("out/registry/*/*/bucket=*/*.parquet"))) == len(buckets)
