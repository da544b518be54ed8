"""Results do not move with the session time zone (timestamps carry no zone)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from trackwise.functions.timeutil import second_start
from trackwise.operators import density, motion, quality, usage
from trackwise.plans import ingest, jobs

CASES = [
    (jobs.grid_density, density.GRID_DENSITY_SQL),
    (jobs.hourly_point_counts, density.HOURLY_POINT_COUNTS_SQL),
    (jobs.overnight_activities, usage.OVERNIGHT_ACTIVITIES_SQL),
    (jobs.mode_usage_by_month, usage.MODE_USAGE_BY_MONTH_SQL),
    (jobs.daily_distance, motion.DAILY_DISTANCE_SQL),
    (jobs.split_at_gaps, quality.SPLIT_AT_GAPS_SQL),
    (jobs.overlapping_activities, quality.OVERLAPPING_ACTIVITIES_SQL),
    (jobs.late_file_report, ingest.LATE_FILE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_under_other_zone(spark, sf001, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_seconds_survive_daylight_saving_time(spark):
    """New York's clocks have no 02:30 on this day, but a time without a zone does."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        time = dt.datetime(2008, 3, 9, 2, 30, 15)
        rows = spark.createDataFrame([(time.replace(microsecond=250_001),), (time,), (None,)], "t timestamp_ntz")
        assert [r[0] for r in rows.select(second_start("t")).collect()] == [time, time, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
