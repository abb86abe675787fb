"""Groups by taste: planted blocks are found again, and no single move would improve the result."""

import numpy as np
import pytest

from diceforge.operators.taste_groups import group_tastes
from diceforge.plans.ratings_jobs import load_cells


def found(result):
    rows = result.members.collect()
    groups = {side: {r.id: r.group for r in rows if r.side == side} for side in ("user", "item")}
    return groups, {(r.user_group, r.item_group): r.strength for r in result.strengths.collect()}, rows


def test_planted_blocks_are_found(spark):
    levels = [[0, 3, 1, 0], [9, 0, 0, 2], [1, 1, 40, 1], [0, 3, 1, 7]]  # no two rows or columns alike
    user_block, item_block = [0] * 11 + [1] * 2 + [2] * 5 + [3], [0] * 3 + [1] * 6 + [2] + [3] * 2
    cells = [(10 * u, i, levels[g][h]) for u, g in enumerate(user_block) for i, h in enumerate(item_block) if levels[g][h]]
    result = group_tastes(spark.createDataFrame(cells, "user_id long, item_id long, rating long"))
    groups, strengths, rows = found(result)
    for side, planted in (("user", {10 * u: g for u, g in enumerate(user_block)}), ("item", dict(enumerate(item_block)))):
        assert len({(planted[i], g) for i, g in groups[side].items()}) == len(set(groups[side].values())) == 4
    for u, g in enumerate(user_block):
        for i, h in enumerate(item_block):
            assert strengths[groups["user"][10 * u], groups["item"][i]] == pytest.approx(np.log1p(levels[g][h]))
    assert result.sums.orderBy("pass").collect()[-1]["sum"] == pytest.approx(0, abs=1e-9)


def test_no_single_move_lowers_the_sum(spark, sf_tiny):
    cells = load_cells(spark, sf_tiny)
    result = group_tastes(cells, starts=2)
    groups, strengths, rows = found(result)
    ids = {side: sorted(groups[side]) for side in groups}
    matrix = np.zeros((len(ids["user"]), len(ids["item"])))
    for r in cells.collect():
        matrix[ids["user"].index(r.user_id), ids["item"].index(r.item_id)] = np.log1p(r.rating)
    user, item = (np.array([groups[side][i] for i in ids[side]]) for side in ("user", "item"))
    table = np.array([[strengths[g, h] for h in range(4)] for g in range(4)])
    for g in range(4):
        for h in range(4):
            block = matrix[np.ix_(user == g, item == h)]
            assert table[g, h] == pytest.approx(block.mean() if block.size else 0)
    for values, own, other, levels in ((matrix, user, item, table), (matrix.T, item, user, table.T)):
        costs = np.stack([((values - levels[g][other]) ** 2).sum(axis=1) for g in range(4)], axis=1)
        assert (costs[np.arange(len(own)), own] <= costs.min(axis=1) + 1e-6).all()
    sums = [r["sum"] for r in result.sums.orderBy("pass").collect()]
    assert sums[-1] == pytest.approx(((matrix - table[np.ix_(user, item)]) ** 2).sum())
    assert all(later <= earlier + 1e-9 for earlier, later in zip(sums, sums[1:]))
    for r in rows:
        assert r.strengths == pytest.approx(list(table[r.group] if r.side == "user" else table[:, r.group]))


def test_few_distinct_tastes_and_no_cells(spark):
    schema = "user_id long, item_id long, rating long"
    alike = group_tastes(spark.createDataFrame([(u, 1, 2) for u in range(3)], schema))
    assert alike.members.count() == 4 and alike.sums.orderBy("pass").collect()[-1]["sum"] == pytest.approx(0, abs=1e-9)
    assert group_tastes(spark.createDataFrame([], schema)).members.count() == 0
