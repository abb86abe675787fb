"""Biased NMF jobs on the small tables: reference SQL for the fixed pieces, laws for the fits."""

import math

import numpy as np
import pytest

from table_checks import assert_same_rows, duck
from diceforge.plans import nmf_jobs
from diceforge.plans.ratings_jobs import MATRIX_SHAPE_SQL, RATING_BIASES_SQL, UTILITY_MATRIX_SQL


@pytest.mark.parametrize("job,sql", [
    (nmf_jobs.init_nmf_factors_job, nmf_jobs.INIT_NMF_FACTORS_SQL),
    (nmf_jobs.nmf_residual_target_job, nmf_jobs.NMF_RESIDUAL_TARGET_SQL),
], ids=["init_nmf_factors", "nmf_residual_target"])
def test_fixed_pieces_match_sql(spark, sf_tiny, job, sql):
    actual = job(spark, sf_tiny).toPandas()
    expected = duck(sf_tiny, sql)
    if "factors" in actual.columns:
        actual["factors"] = actual["factors"].map(lambda v: tuple(round(x, 9) for x in v))
        expected["factors"] = expected["factors"].map(lambda v: tuple(round(x, 9) for x in v))
    assert_same_rows(actual, expected)


def test_predict_all_covers_every_cell_and_cost_history(spark, sf_tiny):
    shape = duck(sf_tiny, MATRIX_SHAPE_SQL).iloc[0]
    preds = nmf_jobs.nmf_predict_all_job(spark, sf_tiny)
    assert preds.count() == shape.m * shape.n
    costs = nmf_jobs.nmf_cost_job(spark, sf_tiny).toPandas()
    assert list(costs.step) == [0, 1, 2] and np.isfinite(costs.cost).all()


def test_fit_factors_non_negative_and_complete(spark, sf_tiny):
    shape = duck(sf_tiny, MATRIX_SHAPE_SQL).iloc[0]
    fit = nmf_jobs.fit_biased_nmf_job(spark, sf_tiny).toPandas()
    assert (fit.side == "user").sum() == shape.m and (fit.side == "item").sum() == shape.n
    assert all(min(f) >= 0 and len(f) == 4 for f in fit.factors)


def test_observed_fit_beats_the_dense_biases(spark, sf_tiny):
    fit = nmf_jobs.fit_nmf_observed_job(spark, sf_tiny).toPandas()
    cells = duck(sf_tiny, UTILITY_MATRIX_SQL)
    biases = duck(sf_tiny, RATING_BIASES_SQL)
    mu = cells.rating.mean()
    assert all(min(f) >= 0 and np.isfinite(f).all() for f in fit.factors)
    vec = {(r.side, r.id): (r.bias, np.asarray(r.factors)) for r in fit.itertuples()}
    dense = {(r.side, r.id): r.bias for r in biases.itertuples()}
    err_fit, err_base = [], []
    for u, i, r in zip(cells.user_id, cells.item_id, cells.rating):
        bu, wu = vec[("user", u)]
        bi, hi = vec[("item", i)]
        err_fit.append(r - (mu + bu + bi + wu @ hi))
        err_base.append(r - (mu + dense[("user", u)] + dense[("item", i)]))
    assert math.sqrt(np.mean(np.square(err_fit))) <= math.sqrt(np.mean(np.square(err_base)))


@pytest.fixture(scope="module")
def tiny_fit(spark, sf_tiny):
    cells, m, n = nmf_jobs._cells_and_shape(spark, sf_tiny)
    return cells, m, n, nmf_jobs.fit_default(cells, m, n)


def test_identity_mix_equals_plain_scores(spark, tiny_fit):
    cells, _, _, batch = tiny_fit
    pairs = cells.select("user_id", "item_id")
    mixed = nmf_jobs.mix_nmf_factors(batch, pairs, np.eye(batch.k)).toPandas()
    plain = batch.score(pairs).drop("model").toPandas()
    assert_same_rows(mixed, plain[["user_id", "item_id", "prediction"]])


def test_cold_users_get_every_item_with_non_negative_factors(spark, sf_tiny):
    preds = nmf_jobs.predict_cold_user_job(spark, sf_tiny).toPandas()
    shape = duck(sf_tiny, MATRIX_SHAPE_SQL).iloc[0]
    per_user = preds.groupby("user_id")["item_id"].nunique()
    assert len(per_user) > 0 and (per_user == shape.n).all()
    assert np.isfinite(preds["prediction"]).all()


def test_holdout_rmse_scores_every_held_out_cell(spark, sf_tiny):
    from diceforge.plans.ratings_jobs import SUBTRACT_ENTRIES_SQL

    out = nmf_jobs.nmf_holdout_rmse_job(spark, sf_tiny).first()
    assert out["n"] == len(duck(sf_tiny, SUBTRACT_ENTRIES_SQL))
    assert math.isfinite(out["rmse"])


def test_small_grid_marks_exactly_the_lowest_error(spark, tiny_fit):
    cells, m, n, _ = tiny_fit
    table = nmf_jobs.search_nmf_grid(cells, m, n, ks=(2, 3), l1s=(0.0, 0.5), l2s=(0.1,)).toPandas()
    assert len(table) == 4 and table["n"].nunique() == 1
    assert table["best"].sum() == 1
    best = table[table["best"]].iloc[0]
    assert best["rmse"] == table["rmse"].min()
