"""Biased NMF: worked values, the least-squares condition of each half-step, and batched fits."""

import numpy as np
import pytest
from diceforge.operators.nmf_observed import fit_observed

# Fixture ratings: users 0 and 3 and item gaps are deliberate.
F4 = [(1, 0, 2), (1, 1, 1), (2, 0, 1), (2, 2, 3), (4, 1, 2), (4, 2, 1), (5, 3, 1)]
F6_START = [[.1, .1], [.9, .1], [.1, .9], [.1, .1], [.5, .2], [.2, .1]]


# Uneven counts, so that the fitted factors are not all zero.
UNEVEN = [(1, 0, 5), (1, 1, 1), (2, 0, 4), (2, 2, 1), (3, 1, 2), (3, 2, 6), (4, 0, 1), (4, 2, 3)]


def test_observed_fit_never_rises_and_ends_at_a_minimum_of_its_last_side(spark):
    cells = spark.createDataFrame(UNEVEN, "user_id long, item_id long, rating long")
    rows, history = fit_observed(cells, k=2, max_passes=4, tolerance=0, sweeps=500)
    assert all(later <= earlier + 1e-9 for earlier, later in zip(history, history[1:]))
    fit = {(r.side, r.id): (r.bias, np.array(r.factors)) for r in rows.collect()}
    mean = np.mean([r for _, _, r in UNEVEN])
    error = {(u, i): r - mean - fit["user", u][0] - fit["item", i][0] - fit["user", u][1] @ fit["item", i][1] for u, i, r in UNEVEN}
    objective = sum(e * e for e in error.values()) + 0.1 * sum(b * b + f @ f for b, f in fit.values())
    assert objective == pytest.approx(history[-1])
    assert any(f.any() for _, f in fit.values())
    for item in range(3):
        bias, factors = fit["item", item]
        raters = [u for u, i, _ in UNEVEN if i == item]
        assert sum(error[u, item] for u in raters) == pytest.approx(0.1 * bias, abs=1e-5)
        slope = sum(error[u, item] * fit["user", u][1] for u in raters) - 0.1 * factors
        assert all(abs(s) < 1e-5 if f > 0 else s < 1e-5 for s, f in zip(slope, factors))


def test_observed_fit_ends_by_its_tolerance_wherever_it_starts(spark):
    cells = spark.createDataFrame(UNEVEN, "user_id long, item_id long, rating long")
    ends = []
    for seed in (5, 6):
        _, history = fit_observed(cells, k=2, tolerance=0.01, seed=seed)
        assert history[-2] - history[-1] <= 0.01 * history[-1]
        ends.append(history[-1])
    assert ends[0] == pytest.approx(ends[1], rel=0.1)
