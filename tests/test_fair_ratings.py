from __future__ import annotations

import math

import numpy as np
import pytest

from diceforge.plans import fair_ratings as fair
from diceforge.session import scratch_path
from diceforge.sources.tables import REVIEW_DOCS_SCHEMA
from table_checks import data_dir, duck


def summary(counts, products):
    """What the fit takes, from a whole matrix of counts."""
    values, pairs = np.unique(counts[counts > 0], return_counts=True)
    sizes, which = np.unique(products, return_inverse=True)
    return len(counts), values, pairs, sizes, np.bincount(which), np.bincount(which, counts.sum(axis=0))


def likelihood(counts, products, shape, rate):
    gamma = np.vectorize(math.lgamma)
    return (gamma(shape + counts) - math.lgamma(shape) - shape * np.log1p(products / rate) + counts * np.log(products / (rate + products))).sum()


def test_planted_interests_are_recovered_and_steadier_than_raw_rates():
    rng = np.random.default_rng(1)
    products = rng.integers(1, 60, 80)
    interests = rng.gamma(0.4, 1 / 8, (1500, 80))
    counts, later = rng.poisson(interests * products), rng.poisson(interests * products)
    found = fair.fit_interests(*summary(counts, products))
    assert (found.shape, found.rate) == (pytest.approx(0.4, rel=0.03), pytest.approx(8, rel=0.05))
    best = likelihood(counts, products, found.shape, found.rate)
    for a, b in ((1.01, 1), (0.99, 1), (1, 1.01), (1, 0.99), (1.01, 1.01), (0.99, 0.99)):
        assert likelihood(counts, products, found.shape * a, found.rate * b) < best
    steadied = (found.shape + counts) / (found.rate + products)
    error = lambda guess: np.mean((later / products - guess) ** 2)
    assert error(steadied) < 0.8 * error(counts / products)


def test_counts_without_spread_share_one_interest():
    counts = np.ones((4, 3), int)
    found = fair.fit_interests(*summary(counts, np.array([4, 4, 4])))
    assert found == fair.Interests(0.25)


def test_job_over_odd_rows(spark):
    folder = f"{data_dir()}/odd"
    path = scratch_path(spark, "t-fair")
    rows = fair.fair_ratings(fair.tables.review_docs(spark, folder), path).toPandas()
    expected = duck(folder, """WITH p AS (SELECT DISTINCT cust_id, product_id, system FROM review_docs WHERE system IS NOT NULL)
        SELECT cust_id, system, count(*) AS rating, (SELECT count(DISTINCT product_id) FROM p q WHERE q.system = p.system) AS products
        FROM p GROUP BY cust_id, system""")
    key = lambda frame, user: sorted(zip(frame[user], frame["system"], frame["rating"], frame["products"]))
    assert key(rows, "user_id") == key(expected, "cust_id")
    (kept,) = spark.read.parquet(f"{path}/interests").collect()
    assert np.allclose(rows["interest"], (kept.shape + rows["rating"]) / (kept.rate + rows["products"]))
    matrix = expected.pivot(index="cust_id", columns="system", values="rating").fillna(0).to_numpy(int)
    products = expected.groupby("system")["products"].first().to_numpy()
    best = likelihood(matrix, products, kept.shape, kept.rate)
    assert all(likelihood(matrix, products, kept.shape * a, kept.rate * b) < best for a, b in ((1.01, 1), (0.99, 1), (1, 1.01), (1, 0.99)))


def test_no_reviews(spark):
    assert fair.fair_ratings(spark.createDataFrame([], REVIEW_DOCS_SCHEMA), scratch_path(spark, "t-fair")).count() == 0
