"""Predictions for customers held out whole, against fits that leave each cell out for real."""

import numpy as np
import pytest

from table_checks import assert_same_rows, duck
from diceforge.operators import als
from diceforge.plans import evaluation_jobs, nmf_jobs

CELLS = "user_id long, item_id long, rating long"


@pytest.fixture(scope="module")
def small(spark):
    """Made-up counts of 12 customers who each like one half of 6 items, and two new customers."""
    rng = np.random.default_rng(3)
    train = [(u, i, int(rng.integers(3, 9))) for u in range(12) for i in range(6) if i % 2 == u % 2 or rng.random() < 0.2]
    return spark.createDataFrame(train, CELLS), [(12, 0, 7), (12, 2, 5), (12, 3, 1), (13, 1, 4)]


def test_nmf_leaves_the_cell_out(spark, small):
    train, cold = small
    batch = nmf_jobs.fit_default(train, 14, 6, k=2, l1=0.01, l2=0.01)
    assert any(max(r.f0, r.f1) > 0 for r in batch.user_factors().collect())
    found = {(r.user_id, r.item_id): r for r in nmf_jobs.score_cold_cells(batch, spark.createDataFrame(cold, CELLS)).collect()}
    assert len(found) == len(cold)

    def predicted(cells):
        rows = nmf_jobs.predict_cold_users(batch, spark.createDataFrame(cells, CELLS)).collect()
        return {(r.user_id, r.item_id): r.prediction for r in rows}

    whole = predicted(cold)
    for user, item, _ in cold:
        assert found[user, item].prediction == pytest.approx(whole[user, item])
    for user, item, _ in cold[:3]:
        left = predicted([c for c in cold if c[:2] != (user, item)])
        assert found[user, item].prediction_from_others == pytest.approx(left[user, item])


def test_als_factors_of_new_users_minimize_the_penalized_error(spark, small):
    train, cold = small
    model = als.fit_als(train, rank=2)
    vectors = {r.id: np.array(r.features, dtype=float) for r in model.itemFactors.collect()}
    unseen = [*cold, (12, 99, 5)]
    found = {(r.user_id, r.item_id): r for r in als.score_cold_cells(model, spark.createDataFrame(unseen, CELLS)).collect()}
    assert set(found) == {c[:2] for c in cold}

    def predicted(user, item, history):
        rows = [(vectors[i], r) for u, i, r in history if u == user]
        if not rows:
            return 0.0
        weight = np.sqrt(0.1 * len(rows))
        left = np.vstack([*[v for v, _ in rows], weight * np.eye(2)])
        return vectors[item] @ np.linalg.lstsq(left, np.array([*[r for _, r in rows], 0, 0], float), rcond=None)[0]

    for user, item, _ in cold:
        assert found[user, item].prediction == pytest.approx(predicted(user, item, cold))
        others = [c for c in cold if c[:2] != (user, item)]
        assert found[user, item].prediction_from_others == pytest.approx(predicted(user, item, others))


def test_models_are_compared_on_the_same_ratings(spark, sf_tiny):
    out = evaluation_jobs.compare_models_users_job(spark, sf_tiny).toPandas()
    assert len(out) == 10 and out["n"].nunique() == 1 and np.isfinite(out["rmse"]).all()
    expected = duck(sf_tiny, evaluation_jobs.COMPARE_MODELS_USERS_SQL)
    assert len(expected) == 6
    assert_same_rows(out[out["model"].isin(expected["model"])], expected)
