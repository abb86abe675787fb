from __future__ import annotations

import math

import numpy as np

from diceforge.llm.neighbours import Rotation, nearest_neighbours


def test_estimates_stay_within_their_bounds():
    rng = np.random.default_rng(0)
    vectors, queries = rng.normal(1, 1, (3000, 40)), rng.normal(0, 2, (50, 40))
    rotation = Rotation.random(vectors.mean(axis=0), 256)
    found, error = rotation.estimate(queries, *rotation.encode(vectors), sureness=4.0)
    exact = queries @ vectors.T
    assert (np.abs(found - exact) <= error).mean() > 0.999
    assert np.median(error) < exact.std()
    assert abs((found - exact).mean()) < 0.02


def test_matches_brute_force_over_several_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(np.float32(rng.normal(0.3, 1, (700, 24))))}
    for i in range(300, 420):
        vectors[i] = vectors[300]  # one common vector, so that many scores tie
    odd = {1000: None, 1001: [0.0] * 24, 1002: [None] + [1.0] * 23, 1003: [math.nan] * 24, 1004: [math.inf] + [0.0] * 23, 1005: [1.0]}
    rows = [(i, v, 1) for i, v in (vectors | odd).items()] + [(None, vectors[0], 1), (3, vectors[3], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = nearest_neighbours(frame, frame.filter("vec_id % 20 = 0"), k=7, bits=64, block=100, query_block=10).collect()
    matrix = np.array([vectors[i] for i in range(700)])
    best = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert len(best) == len(found) == 35 * 7
    hits = 0
    for query in range(0, 700, 20):
        exact = np.einsum("ij,j->i", matrix, matrix[query])
        order = [i for i in np.lexsort((np.arange(700), -exact)) if i != query][:7]
        for rank, i in enumerate(order, 1):
            hits += best[query, rank][0] == i
            assert abs(best[query, rank][1] - exact[best[query, rank][0]]) < 1e-9
    assert hits >= 0.99 * len(found)


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (20, [2.0, 1.0]), (3, [0.5, 0.5])], "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, frame.filter("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 20, 4.0), (0, 2, 3, 1.5), (20, 1, 0, 4.0), (20, 2, 3, 1.5)]
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0
    assert nearest_neighbours(frame, frame.limit(0)).count() == 0
