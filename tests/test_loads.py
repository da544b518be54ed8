"""Deliveries loaded one after another: counts, ids, refusals and loads that stop half-way."""

from __future__ import annotations

import os
import tempfile
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from trackwise.plans import ingest, loads
from trackwise.sources.tables import Delivery, read_delivery


@pytest.fixture
def target():
    return tempfile.mkdtemp(prefix="loads-test-") + "/out"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_loads(spark, target, folder):
    root = os.path.join(data_dir(), folder)
    delivery = read_delivery(spark, root)
    assert_same(loads.append_monthly(spark, delivery, target), root, loads.APPENDED_DELIVERIES_SQL)
    points = loads.read_loaded_points(spark, target)
    assert_same(points.drop("activity_id"), root, ingest.INGESTED_POINTS_SQL)
    ids = points.select("user_id", "file_path", "activity_id").distinct()
    assert ids.count() == ids.select("activity_id").distinct().count()
    before = loads.finished_loads(spark, target).count()
    loads.append_monthly(spark, delivery, target)
    assert loads.finished_loads(spark, target).count() == before


@pytest.mark.parametrize("stop_at", ["users", "activities", "trackpoints", "quarantine", "loads"])
def test_stopped_load_can_be_repeated(spark, target, monkeypatch, stop_at):
    delivery = read_delivery(spark, os.path.join(data_dir(), "sf0.001"))
    write = DataFrameWriter.parquet

    def stop(writer, path, *args, **kwargs):
        if f"/{stop_at}" in path.removeprefix(target):
            raise OSError("stopped for the test")
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(OSError):
        loads.append_delivery(spark, delivery, target)
    monkeypatch.undo()
    assert loads.finished_loads(spark, target).count() == 0
    loads.append_delivery(spark, delivery, target)
    users = loads.read_loaded(spark, target, "users")
    assert users.count() == delivery.user_folders.distinct().count()
    assert loads.read_loaded(spark, target, "activities").agg(F.sum("n_points")).first()[0] == loads.read_loaded_points(spark, target).count()
    with pytest.raises(loads.AlreadyLoaded):
        loads.append_delivery(spark, delivery, target)


def test_a_large_month_is_read_by_several_tasks(spark):
    # Hashes stand in for lines: they are made up for the test and do not compress.
    lines = spark.range(300_000).selectExpr("'u' AS user_dir", "'a.plt' AS file_path", "CAST(id + 1 AS INT) AS line_no",
                                            "sha2(CAST(id AS STRING), 256) AS line", "TIMESTAMP_NTZ '2020-01-05 00:00:00' AS received_at")
    delivery = Delivery(spark.createDataFrame([("u",)], "user_dir string"), spark.createDataFrame([], "line string"),
                        spark.createDataFrame([], "user_dir string, line_no int, line string"), lines)
    [(_, month)] = loads.monthly_deliveries(spark, delivery)
    files = [pq.ParquetFile(urlparse(f).path).metadata for f in month.trajectory_lines.inputFiles()]
    sizes = [m.row_group(i).total_byte_size for m in files for i in range(m.num_row_groups)]
    assert sum(sizes) > 16 << 20 and max(sizes) < 12 << 20
