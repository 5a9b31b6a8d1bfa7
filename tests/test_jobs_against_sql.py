"""Test that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from tabwright.plans import (
    biometry,
    biometry_sql,
    games,
    games_sql,
    overview,
    overview_sql,
    screenings,
    screenings_sql,
    shell_neighbors,
    shell_neighbors_sql,
    shells,
    shells_sql,
    streams,
    submissions,
    submissions_sql,
    surgeries,
    surgeries_sql,
    thickness,
    thickness_sql,
    trials,
    trials_sql,
    tuning,
    tuning_sql,
)
from tests.helpers import assert_same_rows, assert_scalable_plan, run_sql

CASES = [
    (overview.table_profile, overview_sql.COLUMN_PROFILES),
    (screenings.screening_preprocess, screenings_sql.PREPARED_SCREENINGS),
    (screenings.screening_feature_review, screenings_sql.FEATURE_F_SCORES),
    (screenings.screening_outcome_study, screenings_sql.OUTCOME_CORRELATIONS),
    (screenings.screening_study_accuracy, screenings_sql.STUDY_ACCURACY),
    (screenings.screening_knn_holdout, screenings_sql.HOLDOUT_ACCURACY),
    (screenings.screening_knn_submit, screenings_sql.REQUEST_PREDICTIONS),
    (screenings.corr_matrix, screenings_sql.CORRELATION_MATRIX),
    (screenings.insulin_by_age, screenings_sql.INSULIN_RANGES),
    (screenings.robust_scale, screenings_sql.QUARTILE_SCALED_REQUESTS),
    (shells.shell_ratio_prepare, shells_sql.NORMALISED_RATIOS),
    (shells.argmax_rows, shells_sql.LARGEST_SHELLS),
    (shells.class_weights, shells_sql.CLASS_WEIGHTS),
    (shells.frozen_impute_encode, shells_sql.IMPUTED_REQUESTS),
    (shells.shell_feature_stage, shells_sql.CLIPPED_REQUEST_FEATURES),
    (shells.silhouette_exact, shells_sql.SHELL_SILHOUETTES),
    (biometry.biometry_preview, biometry_sql.FIRST_EYES),
    (biometry.biometry_range_audit, biometry_sql.RANGE_AUDIT),
    (biometry.boxplot_stats, biometry_sql.BOX_PLOTS),
    (biometry.standard_scale, biometry_sql.Z_SCORES),
    (biometry.radius_join, biometry_sql.CLOSE_PAIRS),
    (biometry.k_distance_curve, biometry_sql.TENTH_NEIGHBOR_DISTANCES),
    (biometry.dbscan_labels, biometry_sql.DBSCAN_LABELS),
    (biometry.biometry_density_census, biometry_sql.DBSCAN_CLUSTER_SIZES),
    (biometry.biometry_noise_eyes, biometry_sql.NOISE_EYES),
    (biometry.biometry_density_outliers, biometry_sql.DBSCAN_CLUSTER_SUMMARIES),
    (thickness.thickness_clean, thickness_sql.CLEAN_SCANS),
    (thickness.cleaning_funnel, thickness_sql.ROW_COUNTS_BY_STAGE),
    (thickness.describe_columns, thickness_sql.COLUMN_SUMMARIES),
    (thickness.duplicate_scans, thickness_sql.DUPLICATE_SCANS),
    (thickness.head_per_group, thickness_sql.FIRST_SCANS_PER_PATIENT),
    (thickness.region_profile, thickness_sql.UNPIVOTED_READINGS),
    (surgeries.group_profile, surgeries_sql.LENS_MODEL_PROFILES),
    (surgeries.one_hot_learned, surgeries_sql.LENS_MODEL_INDICATORS),
    (submissions.confusion_matrix, submissions_sql.CONFUSION_CELLS),
    (submissions.classification_report, submissions_sql.CLASS_REPORTS),
    (submissions.submission_leaderboard, submissions_sql.LEADERBOARD),
    (trials.trial_response_parse, trials_sql.PARSED_REPLIES),
    (trials.trial_best_so_far, trials_sql.SEARCH_PROGRESS),
    (trials.trial_top_settings, trials_sql.BEST_SETTINGS_PER_STRATEGY),
    (trials.trial_cache_merge, trials_sql.FIRST_GAINS),
    (games.episode_rewards, games_sql.STEP_REWARDS),
    (games.episode_summary, games_sql.EPISODE_SUMMARIES),
    (games.frame_skip_rollup, games_sql.TWO_FRAME_BLOCKS),
    (games.state_features, games_sql.STATE_VECTORS),
    (streams.stream_screening_score, screenings_sql.REQUEST_VOTES),
    (streams.stream_episodes, games_sql.ON_TIME_STEP_REWARDS),
    (streams.stream_search_best, trials_sql.SEARCH_LEADERBOARD),
    (tuning.score_candidates, tuning_sql.CANDIDATE_SCORES),
    (tuning.incremental_trials, tuning_sql.STORED_SETTINGS),
    (shell_neighbors.knn_join, shell_neighbors_sql.TEN_NEAREST_SHELLS),
    (shell_neighbors.shell_knn_submit, shell_neighbors_sql.RAW_NEIGHBOR_PREDICTIONS),
    (shell_neighbors.knn_weighted_vote, shell_neighbors_sql.WEIGHTED_VOTES),
    (shell_neighbors.knn_cross_validate, shell_neighbors_sql.FOLD_SCORES),
    (shell_neighbors.knn_grid_search, shell_neighbors_sql.GRID_SCORES),
    (shell_neighbors.knn_nested_cv, shell_neighbors_sql.NESTED_FOLD_SCORES),
]


@pytest.mark.parametrize(
    ("job", "statement"), CASES, ids=[job.__name__ for job, _ in CASES]
)
def test_job_matches_reference_sql(spark, dirtiest_tables, job, statement):
    result_df = job(spark, dirtiest_tables)
    assert_same_rows(result_df.toArrow(), run_sql(dirtiest_tables, statement))
    assert_scalable_plan(result_df)
