"""Item-item cosine filtering against values worked out by hand, and against SQL over many tiles."""

import re

import numpy as np
import pytest

from diceforge.operators import item_cf
from diceforge.plans.item_cf_jobs import evaluate_item_cf
from table_checks import assert_same_rows

CELLS = [(1, 0, 2), (1, 1, 1), (2, 0, 1), (2, 2, 3), (4, 1, 2), (4, 2, 1), (5, 3, 1)]


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame(CELLS, "user_id long, item_id long, rating long").persist()


def test_similarity_of_a_small_table(cells):
    found = {(r.item_id, r.neighbor_id): r.sim for r in item_cf.item_similarity(cells, 4).collect()}
    half = {(0, 1): 0.4, (0, 2): 0.424264, (1, 2): 0.282843}
    expected = half | {(j, i): sim for (i, j), sim in half.items()} | {(i, i): 1.0 for i in range(4)}
    assert found == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("size,expected", [
    (75, {(1, 0): 1.714286, (1, 1): 1.285714, (1, 2): 1.6, (2, 0): 1.595766, (2, 1): 1.828427, (2, 2): 2.404234,
          (4, 0): 1.485281, (4, 1): 1.779519, (4, 2): 1.220481, (5, 3): 1.0}),
    (2, {(1, 0): 2.0, (1, 1): 1.285714, (1, 2): 2.0, (2, 0): 1.595766, (2, 1): 1.0, (2, 2): 2.404234,
         (4, 0): 1.0, (4, 1): 2.0, (4, 2): 1.0, (5, 3): 1.0}),
])
def test_predictions_of_a_small_table(cells, size, expected):
    hoods = item_cf.item_neighborhoods(item_cf.item_similarity(cells, 4), size).persist()
    found = {(r.user_id, r.item_id): r.prediction for r in item_cf.predict_item_cf(cells, hoods, 4, size).collect()}
    assert found == pytest.approx(expected, abs=1e-6)
    asked = {(r.user_id, r.item_id): r.prediction for r in item_cf.predict_pairs(cells, hoods, cells, 4, size).collect()}
    assert asked == pytest.approx({(u, i): expected[u, i] for u, i, _ in CELLS}, abs=1e-6)


def test_leaving_out_the_own_rating(cells):
    """Customer 4 rated items 1 and 2 with 2 and 1; from the other item alone, each gets the other's rating."""
    hoods = item_cf.item_neighborhoods(item_cf.item_similarity(cells, 4), 75)
    mine = cells.where("user_id = 4")
    found = {r.item_id: r.prediction_from_others for r in item_cf.predict_pairs(mine, hoods, mine).collect()}
    assert found == pytest.approx({1: 1.0, 2: 2.0})


def test_equal_ratings_never_pass_similarity_one(spark):
    cells = spark.createDataFrame([(u, i, u) for u in (1, 2, 3) for i in (0, 1)], "user_id long, item_id long, rating long")
    assert all(0.999999 < r.sim <= 1 for r in item_cf.item_similarity(cells).collect())


def test_gram_matrix_over_many_tiles(spark):
    cells = spark.range(4000).selectExpr(
        "pmod(xxhash64(id), 60) AS user_id", "pmod(xxhash64(id, 1), 45) AS item_id").distinct().selectExpr(
        "user_id", "item_id", "1 + pmod(user_id + item_id, 5) AS rating").persist()
    expected = {}
    by_user = {}
    for r in cells.collect():
        by_user.setdefault(r.user_id, []).append((r.item_id, r.rating))
    for rated in by_user.values():
        for i, x in rated:
            for j, y in rated:
                if i <= j:
                    expected[i, j] = expected.get((i, j), 0) + x * y
    for width in (7, 45, 512):
        found = {(r.item_id, r.neighbor_id): r.dot for r in item_cf.item_gram(cells, width).collect()}
        assert found == expected


def test_evaluation_of_whole_users_has_one_row_per_variant(cells):
    out = {r.exclude_self: r for r in evaluate_item_cf(cells, 4).collect()}
    assert out[False].n == out[True].n > 0


def test_prediction_step_gives_no_more_rows_than_will_be_listed(spark):
    rows = [(user, item, 1 + (user * item) % 3) for user in range(60) for item in range(12) if (user + item * item) % 5 < 2]
    cells = spark.createDataFrame(rows, "user_id long, item_id long, rating long").persist()
    hoods = item_cf.item_neighborhoods(item_cf.item_similarity(cells, 12), 75).persist()
    everything = item_cf.predict_item_cf(cells, hoods, flag_rated=True)  # no sizes given: by a join
    few = item_cf.predict_item_cf(cells, hoods, 12, 75, flag_rated=True, most=2).persist()
    assert few.groupBy("user_id").count().where("count > 2").count() == 0
    listed = [
        {(r.user_id, r.rank): (r.item_id, round(r.prediction, 9)) for r in item_cf.top_unrated(scores, 2).collect()}
        for scores in (everything, few)
    ]
    assert listed[0] == listed[1] and len(listed[0]) > 60


def test_predictions_in_blocks_equal_those_by_a_join(spark, monkeypatch):
    monkeypatch.setattr(item_cf, "PRODUCTS_AT_ONCE", 50)
    rows = [(user, item, 1 + (user * item) % 3) for user in range(40) for item in range(9) if (user + item * item) % 5 < 2]
    cells = spark.createDataFrame([(user or None, item, rating) for user, item, rating in rows], "user_id long, item_id long, rating long")
    hoods = item_cf.item_neighborhoods(item_cf.item_similarity(cells.dropna(), 9), 4).persist()
    for average in (True, False):
        by_join, by_block = (
            {(r.user_id, r.item_id): (round(r.prediction, 9), r.rated) for r in scores.collect()}
            for scores in (item_cf.predict_item_cf(cells, hoods, *sizes, flag_rated=True, average=average) for sizes in ((), (9, 4)))
        )
        assert by_join == by_block and by_join


def test_nearest_by_common_users_equal_the_ranked_similarities(spark):
    rng = np.random.default_rng(3)
    pairs = sorted({(int(u), int(i)) for u, i in zip(rng.integers(0, 40, 300), rng.integers(0, 25, 300) ** 2 // 25)}) + [(99, 70)]
    cells = spark.createDataFrame([(u, i, 1) for u, i in pairs], "user_id long, item_id long, rating long").persist()
    for size in (3, 75):
        ranked = item_cf.item_neighborhoods(item_cf.item_similarity(cells, 71), size).toPandas()
        assert_same_rows(item_cf.nearest_by_common_users(cells.select("user_id", "item_id"), size).toPandas(), ranked)


def test_predictions_equal_plain_sums_in_a_full_and_in_a_sparse_matrix(spark, monkeypatch):
    rows = [(user, item, 1 + (user * item) % 3) for user in range(30) for item in range(9) if (user + item * item) % 5 < 2]
    cells = spark.createDataFrame(rows, "user_id long, item_id long, rating long").persist()
    hoods = item_cf.item_neighborhoods(item_cf.item_similarity(cells, 9), 4).persist()
    sums = {}
    for near in hoods.collect():
        for user, item, rating in rows:
            if item == near.neighbor_id:
                total, weight = sums.get((user, near.item_id), (0, 0))
                sums[user, near.item_id] = total + near.sim * rating, weight + near.sim
    expected = {pair: total / weight for pair, (total, weight) in sums.items()}
    for dense_from in (0, 10**6):
        monkeypatch.setattr(item_cf, "DENSE_FROM", dense_from)
        for sizes in ((), (9, 4)):
            found = {(r.user_id, r.item_id): r.prediction for r in item_cf.predict_item_cf(cells, hoods, *sizes).collect()}
            assert found == pytest.approx(expected)


def test_copies_of_the_weights_do_not_grow_with_the_shuffle_partitions(spark, cells):
    hoods = item_cf.item_neighborhoods(item_cf.item_similarity(cells, 4)).persist()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        plan = item_cf.predict_item_cf(cells, hoods, 4, 75)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    blocks = int(re.search(r"Range \(0, (\d+)", plan)[1])
    assert blocks <= 2 * spark.sparkContext.defaultParallelism
