"""ALS jobs: laws of the factor model, the scoring rules and the search protocol."""

import math

import numpy as np
import pytest

from table_checks import duck
from diceforge.operators import als
from diceforge.plans import als_jobs
from diceforge.plans.ratings_jobs import UTILITY_MATRIX_SQL, load_cells


def test_fit_als_laws(spark, sf_tiny):
    factors = als_jobs.fit_als_job(spark, sf_tiny).toPandas()
    cells = duck(sf_tiny, UTILITY_MATRIX_SQL)
    assert set(factors[factors.side == "user"].id) == set(cells.user_id)
    assert set(factors[factors.side == "item"].id) == set(cells.item_id)
    vec = {(r.side, r.id): np.asarray(r.features, dtype=float) for r in factors.itertuples()}
    assert all(len(v) == 10 and np.isfinite(v).all() for v in vec.values())
    pred = np.array([vec[("user", u)] @ vec[("item", i)] for u, i in zip(cells.user_id, cells.item_id)])
    err = math.sqrt(np.mean((cells.rating - pred) ** 2))
    base = math.sqrt(np.mean((cells.rating - cells.rating.mean()) ** 2))
    assert err <= base


def test_predictions_are_dot_products_and_cold_pairs_drop(spark):
    train = spark.createDataFrame(
        [(u, i, float((u % 3) + (i % 2) + 1)) for u in range(12) for i in range(6) if (u + i) % 4], "user_id long, item_id long, rating double"
    )
    model = als.fit_als(train, rank=3)
    pairs = spark.createDataFrame([(0, 0), (1, 1), (99, 0), (0, 99)], "user_id long, item_id long")
    got = {(r.user_id, r.item_id): r.prediction for r in als.predict_als(model, pairs).collect()}
    assert set(got) == {(0, 0), (1, 1)}
    uf = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    itf = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for (u, i), p in got.items():
        assert abs(p - float(uf[u] @ itf[i])) < 1e-4


def test_planted_low_rank_is_recovered(spark):
    rng = np.random.default_rng(3)
    u, v = rng.uniform(0.5, 1.5, (40, 2)), rng.uniform(0.5, 1.5, (12, 2))
    rows = [(a, b, float(u[a] @ v[b])) for a in range(40) for b in range(12)]
    model = als.fit_als(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), rank=2, max_iter=20, reg=0.001)
    pairs = spark.createDataFrame([(a, b) for a, b, _ in rows], "user_id long, item_id long")
    pred = {(r.user_id, r.item_id): r.prediction for r in als.predict_als(model, pairs).collect()}
    assert max(abs(pred[(a, b)] - r) for a, b, r in rows) < 0.05


def test_ids_beyond_32_bits_fail(spark):
    big = spark.createDataFrame([(2**31, 0, 1.0)], "user_id long, item_id long, rating double")
    with pytest.raises(Exception):
        als.fit_als(big, rank=2)


@pytest.mark.parametrize("job,score", [(als_jobs.als_recommend_all_users_job, "prediction"), (als_jobs.fit_als_implicit_job, "score")])
def test_recommendations_skip_rated_items(spark, sf_tiny, job, score):
    recs = job(spark, sf_tiny).toPandas()
    cells = duck(sf_tiny, UTILITY_MATRIX_SQL)
    rated = set(zip(cells.user_id, cells.item_id))
    items = set(cells.item_id)
    assert not any((u, i) in rated for u, i in zip(recs.user_id, recs.item_id))
    per_user = cells.groupby("user_id").size()
    counts = recs.groupby("user_id").size()
    for user, k in per_user.items():
        assert counts.get(user, 0) == min(5, len(items) - k)
    for _, grp in recs.groupby("user_id"):
        grp = grp.sort_values("rank")
        assert list(grp["rank"]) == list(range(1, len(grp) + 1))
        assert (np.diff(grp[score].to_numpy()) <= 1e-12).all()


def test_search_als_rank_reports_every_rank(spark, sf_tiny):
    out = als_jobs.search_als_rank_job(spark, sf_tiny).toPandas()
    assert list(out["rank"]) == list(range(4, 29, 2))
    assert out["n"].nunique() == 1 and out["best"].sum() == 1
    best = out[out.best].iloc[0]
    assert best.rmse == out.rmse.min()


def test_tune_als_rank_phases(spark, sf_tiny):
    out = als_jobs.tune_als_rank(spark, load_cells(spark, sf_tiny).persist(), ranks=(4, 6)).toPandas()
    assert list(out.phase) == ["search", "search", "unused_test", "final"]
    best = out[out.phase == "search"].sort_values(["rmse", "rank"]).iloc[0]["rank"]
    assert (out[out.phase != "search"]["rank"] == best).all()
    assert out.rmse.notna().all()
