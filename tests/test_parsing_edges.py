"""Edges of the delivery's text formats, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from trackwise.functions.timeutil import hour_start
from trackwise.plans import ingest
from trackwise.sources.files import read_delivery_tree


def test_only_one_carriage_return_is_removed(spark):
    df = spark.createDataFrame([("001\r",), ("001\r\r",), ("001\r\n",)], "line string")
    assert [r[0] for r in df.select(ingest.strip_one_cr(F.col("line"))).collect()] == ["001", "001\r", "001\r\n"]


def test_an_altitude_beyond_int_rejects_its_file_only(spark):
    """The two files below are made up for this test."""
    point = "1.5,2.5,0,{},39000.5,2023-05-14,08:15:00"
    rows = [("001", name, n, "header", None) for name in ("a.plt", "b.plt") for n in range(1, 7)]
    rows += [("001", "a.plt", 7, point.format("99999999999"), None), ("001", "b.plt", 7, point.format("412.5"), None)]
    lines = spark.createDataFrame(rows, "user_dir string, file_path string, line_no int, line string, received_at timestamp_ntz")
    parsed = ingest.parse_trajectory_lines(lines)
    assert {r.file_path: r.status for r in ingest.classify_files(parsed).collect()} == {"a.plt": "bad_line", "b.plt": "kept"}
    assert parsed.where("valid").first().altitude == 413


def test_one_pattern_checks_a_whole_line(spark):
    """The lines are made up for this test; the first three are valid."""
    point = "{},2.5,0,400,39000.5,2023-05-14,08:15:00{}"
    texts = [point.format(*p) for p in ((" 1.5 ", ""), ("1.", "\r"), ("-.5e1", ""), ("1.5", "\r\r"), ("NaN", ""), ("1.5", ",x"), ("", ""))]
    lines = spark.createDataFrame([("001", "a.plt", n, text, None) for n, text in enumerate(texts, 7)],
                                  "user_dir string, file_path string, line_no int, line string, received_at timestamp_ntz")
    parsed = ingest.parse_trajectory_lines(lines)
    assert [r.lat for r in parsed.orderBy("line_no").collect()] == [1.5, 1.0, -5.0, None, None, None, None]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().upper().count("RLIKE(") == 1


def test_hours_do_not_pass_through_the_session_zone(spark):
    """02:30 does not exist in New York on the day its clocks go forward."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2008-03-09 02:30:15",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
        assert df.select(hour_start("t")).first()[0] == dt.datetime(2008, 3, 9, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_user_folder_below_another_data_folder(spark, tmp_path):
    root = tmp_path / "Data" / "geo"
    (root / "Data" / "007" / "Trajectory").mkdir(parents=True)
    (root / "Data" / "007" / "Trajectory" / "x.plt").write_text("one\ntwo\n")
    (root / "labeled_ids.txt").write_text("007\n")
    lines = read_delivery_tree(spark, os.fspath(root)).trajectory_lines
    assert {(r.user_dir, r.file_path, r.line) for r in lines.collect()} == {
        ("007", "Trajectory/x.plt", "one"), ("007", "Trajectory/x.plt", "two")}


def test_files_come_with_their_number_of_lines(spark):
    """The file below is made up for this test; its last line was delivered twice."""
    at = dt.datetime(2024, 5, 1)
    rows = [("u", "a.plt", n, "header", at) for n in range(1, 7)] + [("u", "a.plt", 7, "1,2,0,3,4.5,2024-05-01,08:00:00", at)] * 2
    lines = spark.createDataFrame(rows, "user_dir string, file_path string, line_no int, line string, received_at timestamp_ntz")
    assert ingest.classify_files(ingest.parse_trajectory_lines(lines)).select("line_count", "n_data_lines").collect() == [(7, 1)]
