"""Every job with a reference query returns the same rows as DuckDB on it."""

import pytest

from dialwise.plans import jobs, jobs_sql
from tests.compare import assert_same, duck

CASES = [
    ("scoped_calls", jobs_sql.SCOPED_CALLS_SQL),
    ("labelled_calls", jobs_sql.LABELLED_CALLS_SQL),
    ("phone_metrics", jobs_sql.PHONE_METRICS_SQL),
    ("client_metrics", jobs_sql.CLIENT_METRICS_SQL),
    ("score_factors", jobs_sql.SCORE_FACTORS_SQL),
    ("layer_scores", jobs_sql.LAYER_SCORES_SQL),
    ("phone_ranking", jobs_sql.PHONE_RANKING_SQL),
    ("contact_scores", jobs_sql.CONTACT_SCORES_SQL),
    ("shared_ranks", jobs_sql.SHARED_RANKS_SQL),
    ("rolling_history_scores", jobs_sql.ROLLING_HISTORY_SCORES_SQL),
    ("best_phones", jobs_sql.BEST_PHONES_SQL),
    ("ordered_queue", jobs_sql.ORDERED_QUEUE_SQL),
    ("top_phones", jobs_sql.TOP_PHONES_SQL),
    ("priority_queue", jobs_sql.PRIORITY_QUEUE_SQL),
    ("dominant_phones", jobs_sql.DOMINANT_PHONES_SQL),
    ("capacity_queue", jobs_sql.CAPACITY_QUEUE_SQL),
    ("combined_queue", jobs_sql.COMBINED_QUEUE_SQL),
    ("grade_filter", jobs_sql.GRADE_FILTER_SQL),
    ("global_top_n", jobs_sql.GLOBAL_TOP_N_SQL),
    ("score_breakdown", jobs_sql.SCORE_BREAKDOWN_SQL),
    ("scores_v3_0", jobs_sql.SCORES_V3_0_SQL),
    ("phone_bands", jobs_sql.PHONE_BANDS_SQL),
    ("client_profiles", jobs_sql.CLIENT_PROFILES_SQL),
    ("rest_pressure_bands", jobs_sql.REST_PRESSURE_BANDS_SQL),
    ("grade_actions", jobs_sql.GRADE_ACTIONS_SQL),
    ("removal_candidates", jobs_sql.REMOVAL_CANDIDATES_SQL),
    ("shared_phones", jobs_sql.SHARED_PHONES_SQL),
    ("grade_distribution", jobs_sql.GRADE_DISTRIBUTION_SQL),
    ("directory_misses", jobs_sql.DIRECTORY_MISSES_SQL),
    ("hit_rate_by_grade", jobs_sql.HIT_RATE_BY_GRADE_SQL),
    ("grade_lift", jobs_sql.GRADE_LIFT_SQL),
    ("attempt_reduction", jobs_sql.ATTEMPT_REDUCTION_SQL),
    ("best_phone_accuracy", jobs_sql.BEST_PHONE_ACCURACY_SQL),
    ("score_calibration", jobs_sql.SCORE_CALIBRATION_SQL),
    ("campaign_grade_mix", jobs_sql.CAMPAIGN_GRADE_MIX_SQL),
    ("weight_grid_backtest", jobs_sql.WEIGHT_GRID_BACKTEST_SQL),
    ("call_log_quality", jobs_sql.CALL_LOG_QUALITY_SQL),
    ("repeated_call_records", jobs_sql.REPEATED_CALL_RECORDS_SQL),
    ("flag_coverage", jobs_sql.FLAG_COVERAGE_SQL),
    ("most_dialled_phones", jobs_sql.MOST_DIALLED_PHONES_SQL),
    ("dialer_export_validation", jobs_sql.DIALER_EXPORT_VALIDATION_SQL),
    ("dialer_export_upsert", jobs_sql.DIALER_EXPORT_UPSERT_SQL),
    ("call_log_load", jobs_sql.CALL_LOG_LOAD_SQL),
    ("score_snapshot", jobs_sql.SCORE_SNAPSHOT_SQL),
    ("dialer_queue_export", jobs_sql.DIALER_QUEUE_EXPORT_SQL),
    ("smoothed_answer_rates", jobs_sql.SMOOTHED_ANSWER_RATES_SQL),
    ("wilson_bounds", jobs_sql.WILSON_BOUNDS_SQL),
    ("decayed_answer_rates", jobs_sql.DECAYED_ANSWER_RATES_SQL),
    ("best_calling_hour", jobs_sql.BEST_CALLING_HOUR_SQL),
    ("hourly_answer_rates", jobs_sql.HOURLY_ANSWER_RATES_SQL),
    ("incremental_phone_metrics", jobs_sql.PHONE_METRICS_SQL),
    ("grade_transitions", jobs_sql.GRADE_TRANSITIONS_SQL),
    ("grade_drift", jobs_sql.GRADE_DRIFT_SQL),
    ("snapshot_changes", jobs_sql.SNAPSHOT_CHANGES_SQL),
    ("daily_contact_run", jobs_sql.DAILY_CONTACT_RUN_SQL),
    ("score_backfill", jobs_sql.SCORE_BACKFILL_SQL),
    ("factor_answer_rates", jobs_sql.FACTOR_ANSWER_RATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_root, folder, name, sql):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), sql)
