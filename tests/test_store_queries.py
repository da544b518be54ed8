"""Store analyses against plain-SQL statements of the same results (DuckDB)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from trackwise.operators import density, graph, motion, proximity, quality, usage
from trackwise.plans import jobs

CASES = [
    (jobs.table_counts, usage.TABLE_COUNTS_SQL),
    (jobs.trackpoints_per_user_stats, usage.TRACKPOINTS_PER_USER_STATS_SQL),
    (jobs.top_users_by_activities, usage.TOP_USERS_BY_ACTIVITIES_SQL),
    (jobs.users_by_mode, usage.USERS_BY_MODE_SQL),
    (jobs.top_users_by_mode_variety, usage.TOP_USERS_BY_MODE_VARIETY_SQL),
    (jobs.overnight_activities, usage.OVERNIGHT_ACTIVITIES_SQL),
    (jobs.overnight_activities_compat, usage.OVERNIGHT_ACTIVITIES_COMPAT_SQL),
    (jobs.overnight_user_count, usage.OVERNIGHT_USER_COUNT_SQL),
    (jobs.overnight_user_count_compat, usage.OVERNIGHT_USER_COUNT_COMPAT_SQL),
    (jobs.most_used_mode, usage.MOST_USED_MODE_SQL),
    (jobs.label_coverage, usage.LABEL_COVERAGE_SQL),
    (jobs.mode_usage_by_month, usage.MODE_USAGE_BY_MONTH_SQL),
    (jobs.users_without_points, usage.USERS_WITHOUT_POINTS_SQL),
    (jobs.enrich_points, usage.ENRICH_POINTS_SQL),
    (jobs.unknown_altitude_share, usage.UNKNOWN_ALTITUDE_SHARE_SQL),
    (jobs.segment_distances, motion.SEGMENT_DISTANCES_SQL),
    (jobs.daily_distance, motion.DAILY_DISTANCE_SQL),
    (jobs.longest_daily_distance, motion.LONGEST_DAILY_DISTANCE_SQL),
    (jobs.longest_daily_distance_compat, motion.LONGEST_DAILY_DISTANCE_COMPAT_SQL),
    (jobs.user_mode_distance, motion.USER_MODE_DISTANCE_SQL),
    (jobs.top_users_by_distance, motion.TOP_USERS_BY_DISTANCE_SQL),
    (jobs.top_altitude_gain, motion.TOP_ALTITUDE_GAIN_SQL),
    (jobs.top_altitude_gain_compat, motion.TOP_ALTITUDE_GAIN_COMPAT_SQL),
    (jobs.activity_summary, motion.ACTIVITY_SUMMARY_SQL),
    (jobs.user_summary, motion.USER_SUMMARY_SQL),
    (jobs.mode_distance_totals, motion.MODE_DISTANCE_TOTALS_SQL),
    (jobs.check_integrity, quality.CHECK_INTEGRITY_SQL),
    (jobs.duplicate_activities, quality.DUPLICATE_ACTIVITIES_SQL),
    (jobs.invalid_activities, quality.INVALID_ACTIVITIES_SQL),
    (jobs.backward_time_steps, quality.BACKWARD_TIME_STEPS_SQL),
    (jobs.activity_bounds_mismatch, quality.ACTIVITY_BOUNDS_MISMATCH_SQL),
    (jobs.split_at_gaps, quality.SPLIT_AT_GAPS_SQL),
    (jobs.overlapping_activities, quality.OVERLAPPING_ACTIVITIES_SQL),
    (jobs.grid_density, density.GRID_DENSITY_SQL),
    (jobs.hourly_point_counts, density.HOURLY_POINT_COUNTS_SQL),
    (jobs.origin_destination_counts, density.ORIGIN_DESTINATION_COUNTS_SQL),
    (jobs.close_user_count, proximity.CLOSE_USER_COUNT_SQL),
    (jobs.close_users, proximity.CLOSE_USERS_SQL),
    (jobs.close_user_pairs, proximity.CLOSE_USER_PAIRS_SQL),
    (jobs.encounter_counts_per_user, proximity.ENCOUNTER_COUNTS_PER_USER_SQL),
    (jobs.daily_close_user_counts, proximity.DAILY_CLOSE_USER_COUNTS_SQL),
    (jobs.close_activity_pairs, proximity.CLOSE_ACTIVITY_PAIRS_SQL),
    (jobs.encounter_groups, graph.ENCOUNTER_GROUPS_SQL),
    (jobs.contact_chain_reach, graph.CONTACT_CHAIN_REACH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", [
    (motion.longest_daily_distance_compat, motion.LONGEST_DAILY_DISTANCE_COMPAT_SQL),
    (motion.top_altitude_gain_compat, motion.TOP_ALTITUDE_GAIN_COMPAT_SQL),
], ids=["longest_daily_distance_compat", "top_altitude_gain_compat"])
def test_cross_activity_sequences_split_into_ranges(spark, sf001, fn, sql):
    from trackwise.sources.tables import read_store
    s = read_store(spark, sf001)
    assert_same(fn(s.activities, s.trackpoints, n_ranges=8, min_rows_per_range=1), sf001, sql)
