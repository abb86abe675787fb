"""Each ratings-table job against its DuckDB reference query at a small scale."""

import pytest

from table_checks import assert_same_rows, duck
from diceforge.plans import item_cf_jobs, ratings_jobs, recommend

CASES = [
    (ratings_jobs.utility_matrix_job, ratings_jobs.UTILITY_MATRIX_SQL),
    (ratings_jobs.matrix_shape_job, ratings_jobs.MATRIX_SHAPE_SQL),
    (ratings_jobs.user_activity_job, ratings_jobs.USER_ACTIVITY_SQL),
    (ratings_jobs.distinct_users_job, ratings_jobs.DISTINCT_USERS_SQL),
    (ratings_jobs.most_active_users_job, ratings_jobs.MOST_ACTIVE_USERS_SQL),
    (ratings_jobs.normalize_ratings_job, ratings_jobs.NORMALIZE_RATINGS_SQL),
    (ratings_jobs.rating_pairs_job, ratings_jobs.RATING_PAIRS_SQL),
    (ratings_jobs.preview_rows_job, ratings_jobs.PREVIEW_ROWS_SQL),
    (ratings_jobs.global_mean_rating_job, ratings_jobs.GLOBAL_MEAN_RATING_SQL),
    (ratings_jobs.prediction_rmse_job, ratings_jobs.PREDICTION_RMSE_SQL),
    (ratings_jobs.max_abs_error_job, ratings_jobs.MAX_ABS_ERROR_SQL),
    (ratings_jobs.rating_biases_job, ratings_jobs.RATING_BIASES_SQL),
    (ratings_jobs.weighted_split_job, ratings_jobs.WEIGHTED_SPLIT_SQL),
    (ratings_jobs.user_holdout_split_job, ratings_jobs.USER_HOLDOUT_SPLIT_SQL),
    (ratings_jobs.entry_holdout_split_job, ratings_jobs.ENTRY_HOLDOUT_SPLIT_SQL),
    (ratings_jobs.subtract_entries_job, ratings_jobs.SUBTRACT_ENTRIES_SQL),
    (ratings_jobs.baseline_predict_job, ratings_jobs.BASELINE_PREDICT_SQL),
    (item_cf_jobs.item_similarity_job, item_cf_jobs.ITEM_SIMILARITY_SQL),
    (item_cf_jobs.item_neighborhoods_job, item_cf_jobs.ITEM_NEIGHBORHOODS_SQL),
    (item_cf_jobs.item_cf_predict_job, item_cf_jobs.ITEM_CF_PREDICT_SQL),
    (item_cf_jobs.item_cf_user_report_job, item_cf_jobs.ITEM_CF_USER_REPORT_SQL),
    (ratings_jobs.holdout_cell_values_job, ratings_jobs.HOLDOUT_CELL_VALUES_SQL),
    (item_cf_jobs.evaluate_item_cf_job, item_cf_jobs.EVALUATE_ITEM_CF_SQL),
    (recommend.recommend_next_systems_job, recommend.RECOMMEND_NEXT_SYSTEMS_SQL),
    (recommend.similar_systems_job, recommend.SIMILAR_SYSTEMS_SQL),
    (recommend.recommendation_coverage_job, recommend.RECOMMENDATION_COVERAGE_SQL),
    (ratings_jobs.write_ratings_csv_job, ratings_jobs.WRITE_RATINGS_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf_small, job, sql):
    actual = job(spark, sf_small).toPandas()
    expected = duck(sf_small, sql)
    assert_same_rows(actual, expected)
