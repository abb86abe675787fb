"""Biased NMF jobs over the exported ratings: pieces of one fit, whole fits, scoring and the grid search."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.functions.hashing import u01, u01_sql
from diceforge.operators import metrics, nmf, ratings, splits
from diceforge.operators.nmf_observed import fit_observed
from diceforge.plans import nmf_model
from diceforge.plans.ratings_jobs import CELLS_CTE, entry_split, load_cells, shape_of
from diceforge.session import broadcast_bounded, scratch_path

DEFAULTS = dict(k=4, max_iter=100, thresh=1e-4, l1=0.1, l2=0.1, variant="scalar", seed=5)


def _cells_and_shape(spark: SparkSession, folder: str):
    cells = load_cells(spark, folder).persist()
    m, n = shape_of(spark, folder)
    return cells, m, n


def init_nmf_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    _, m, n = _cells_and_shape(spark, folder)
    k, seed = 2, 5
    users = spark.range(m).select(F.lit("user").alias("side"), F.col("id"), F.array(*[u01(seed, "id", a) for a in range(k)]).alias("factors"))
    items = spark.range(n).select(F.lit("item").alias("side"), F.col("id"), F.array(*[F.lit(1.0)] * k).alias("factors"))
    return users.unionByName(items)


INIT_NMF_FACTORS_SQL = f"""WITH shape AS (SELECT max(user_id) + 1 AS m, max(system_id) + 1 AS n FROM rating_export)
SELECT 'user' AS side, id::BIGINT AS id, [{u01_sql(5, 'id', '0')}, {u01_sql(5, 'id', '1')}] AS factors
FROM shape, range(shape.m) t(id)
UNION ALL
SELECT 'item' AS side, id::BIGINT AS id, [1.0::DOUBLE, 1.0::DOUBLE] AS factors FROM shape, range(shape.n) t(id)"""


def nmf_residual_target_job(spark: SparkSession, folder: str) -> DataFrame:
    cells, m, n = _cells_and_shape(spark, folder)
    data = nmf.bias_data(cells.select("user_id", "item_id", F.col("rating").cast("double").alias("rating")), m, n)
    l2 = 0.1
    users = spark.range(m).select(F.col("id").alias("user_id")).join(data.users.select("user_id", "b_u"), "user_id", "left")
    parts = []
    for variant in ("scalar", "matrix"):
        alpha, beta, gamma = nmf.offsets(variant, data.mu, data.P, l2)
        parts.append(users.select(F.lit(variant).alias("variant"), F.lit("user").alias("side"), F.col("user_id").alias("id"),
                                  (F.lit(alpha) + F.lit(beta) * F.coalesce("b_u", F.lit(0.0))).alias("offset")))
        parts.append(data.items.select(F.lit(variant).alias("variant"), F.lit("item").alias("side"), F.col("item_id").alias("id"),
                                       (F.lit(gamma) * F.col("b_i")).alias("offset")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NMF_RESIDUAL_TARGET_SQL = f"""WITH {CELLS_CTE},
shape AS (SELECT max(user_id) + 1 AS m, max(system_id) + 1 AS n FROM rating_export),
mu AS (SELECT avg(rating::DOUBLE) AS mu FROM cells),
bu AS (SELECT user_id, sum(rating - mu) / any_value(n) AS b FROM cells, mu, shape GROUP BY user_id),
bi AS (SELECT item_id, sum(rating - mu) / any_value(m) AS b FROM cells, mu, shape GROUP BY item_id),
p AS (SELECT (SELECT sum(b * b) FROM bu) + (SELECT sum(b * b) FROM bi) AS p),
users AS (SELECT t.id, coalesce(bu.b, 0) AS b FROM shape, range(shape.m) t(id) LEFT JOIN bu ON bu.user_id = t.id),
items AS (SELECT t.id, coalesce(bi.b, 0) AS b FROM shape, range(shape.n) t(id) LEFT JOIN bi ON bi.item_id = t.id)
SELECT 'scalar' AS variant, 'user' AS side, id::BIGINT AS id, -mu - b + 0.1 * p AS "offset" FROM users, mu, p
UNION ALL SELECT 'scalar', 'item', id::BIGINT, -b FROM items
UNION ALL SELECT 'matrix', 'user', id::BIGINT, -mu + (0.1 - 1) * b FROM users, mu
UNION ALL SELECT 'matrix', 'item', id::BIGINT, (0.1 - 1) * b FROM items"""


def _two_half_steps(spark: SparkSession, folder: str, steps: int) -> nmf.BiasedNMFBatch:
    cells, m, n = _cells_and_shape(spark, folder)
    batch = nmf.BiasedNMFBatch(cells, m, n, 2, [nmf.Candidate(0, 0.1, 0.1)], "scalar", seed=5, max_iter=steps)
    batch.run(exact_steps=steps)
    return batch


def nmf_item_step_job(spark: SparkSession, folder: str) -> DataFrame:
    batch = _two_half_steps(spark, folder, 1)
    return batch.item_factors().select(F.col("item_id").alias("id"), F.array("f0", "f1").alias("factors"))


def nmf_user_step_job(spark: SparkSession, folder: str) -> DataFrame:
    batch = _two_half_steps(spark, folder, 2)
    return batch.user_factors().select(F.col("user_id").alias("id"), F.array("f0", "f1").alias("factors"))


def nmf_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    batch = _two_half_steps(spark, folder, 2)
    return batch.history().select("step", "cost")


def fit_default(cells: DataFrame, m: int, n: int, **overrides) -> nmf.BiasedNMFBatch:
    params = {**DEFAULTS, **overrides}
    batch = nmf.BiasedNMFBatch(cells, m, n, params["k"], [nmf.Candidate(0, params["l1"], params["l2"])], params["variant"],
                               seed=params["seed"], max_iter=params["max_iter"], thresh=params["thresh"])
    batch.run()
    return batch


def fit_biased_nmf_job(spark: SparkSession, folder: str) -> DataFrame:
    return fit_and_keep(spark, folder).factors


def fit_and_keep(spark: SparkSession, folder: str) -> nmf_model.NMFModel:
    cells, m, n = _cells_and_shape(spark, folder)
    return nmf_model.save_model(fit_default(cells, m, n), scratch_path(spark, "nmf-model"))


def keep_nmf_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cost of the kept model at the start and after every half-step."""
    return fit_and_keep(spark, folder).costs


def nmf_predict_all_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of the m x n matrix: the output itself is m * n rows, so every user meets every item."""
    cells, m, n = _cells_and_shape(spark, folder)
    batch = fit_default(cells, m, n)
    return predict_all(batch)


def predict_all(batch: nmf.BiasedNMFBatch, mix: np.ndarray | None = None) -> DataFrame:
    k = batch.k
    users = batch.user_factors().select("user_id", "b_u", *[F.col(f"f{a}").alias(f"w{a}") for a in range(k)])
    items = broadcast_bounded(batch.item_factors().select("item_id", "b_i", *[F.col(f"f{a}").alias(f"h{a}") for a in range(k)]), batch.n)
    grid = users.crossJoin(items)
    return grid.select("user_id", "item_id", _prediction(batch, mix).alias("prediction"))


def _prediction(batch: nmf.BiasedNMFBatch, mix: np.ndarray | None):
    k = batch.k
    if mix is None:
        dot = sum(F.col(f"w{a}") * F.col(f"h{a}") for a in range(k))
    else:
        dot = sum(F.col(f"w{a}") * float(mix[a][b]) * F.col(f"h{b}") for a in range(k) for b in range(k) if mix[a][b] != 0)
    return F.lit(batch.data.mu) + F.col("b_u") + F.col("b_i") + dot


MIX_MATRIX = [[1.0, 0.5, 0.0, 0.0], [0.0, 1.0, 0.0, 0.0], [0.0, 0.0, 1.0, -0.25], [0.0, 0.0, 0.0, 1.0]]


def mix_nmf_factors(batch: nmf.BiasedNMFBatch, pairs: DataFrame, mix) -> DataFrame:
    """``mu + b_u + b_i + W_u M H_i`` for the given pairs, with a k x k mixing matrix ``M``."""
    k = batch.k
    mix = np.asarray(mix, dtype=float)
    users = batch.user_factors().select("user_id", "b_u", *[F.col(f"f{a}").alias(f"w{a}") for a in range(k)])
    items = broadcast_bounded(batch.item_factors().select("item_id", "b_i", *[F.col(f"f{a}").alias(f"h{a}") for a in range(k)]), batch.n)
    scored = pairs.join(users, "user_id").join(items, "item_id")
    return scored.select("user_id", "item_id", _prediction(batch, mix).alias("prediction"))


def mix_nmf_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    cells, m, n = _cells_and_shape(spark, folder)
    batch = fit_default(cells, m, n)
    return mix_nmf_factors(batch, cells.select("user_id", "item_id"), MIX_MATRIX)


def nmf_holdout_rmse_job(spark: SparkSession, folder: str) -> DataFrame:
    m, n = shape_of(spark, folder)
    split = entry_split(spark, folder).persist()
    train = split.where(F.col("split") == "train").select("user_id", "item_id", "rating")
    full = load_cells(spark, folder)
    held = ratings.subtract_entries(full, train)
    batch = fit_default(train, m, n)
    scored = batch.score(held).drop("model")
    return metrics.rmse(scored)


def _cold_sums(batch: nmf.BiasedNMFBatch, cold: DataFrame) -> DataFrame:
    """What a half-step needs of each user's cells: ``user_id``, the bias ``b``, ``r_sum`` and ``t0``, ``t1``, ..."""
    return cold.join(_items(batch), "item_id").groupBy("user_id").agg(
        F.sum(_bias_part(batch)).alias("b"),
        F.sum("rating").cast("double").alias("r_sum"),
        *[F.sum(F.col("rating") * F.col(f"h{a}")).alias(f"t{a}") for a in range(batch.k)],
    )


def _bias_part(batch: nmf.BiasedNMFBatch) -> Column:
    return (F.col("rating") - F.lit(batch.data.mu)) / F.lit(float(batch.n))


def _items(batch: nmf.BiasedNMFBatch) -> DataFrame:
    factors = [F.col(f"f{a}").alias(f"h{a}") for a in range(batch.k)]
    return broadcast_bounded(batch.item_factors().select("item_id", "b_i", *factors), batch.n)


def _cold_factors(batch: nmf.BiasedNMFBatch, b: Column, r_sum: Column, t: list[Column]) -> list[Column]:
    """A cold user's factors: one user half-step against the fitted item factors, from the user's sums."""
    k, d, st = batch.k, batch.data, batch.states[0]
    l1, l2 = st.cand.l1, st.cand.l2
    n = float(batch.n)
    ones = np.ones(k)
    g = st.shh + l1 * (np.outer(st.sh, ones) + np.outer(ones, st.sh)) + n * l1 * l1 * np.outer(ones, ones)
    mat = nmf.pinv(g)
    s_b = st.sh + n * l1
    v = -(st.sbh + l1 * d.sum_bi)
    a_u = F.lit(-d.mu + l2 * d.P) - b
    rhs = [t[a] + F.lit(l1) * r_sum + F.lit(float(v[a])) + a_u * F.lit(float(s_b[a])) for a in range(k)]
    return [F.greatest(F.lit(0.0), sum(F.lit(float(mat[a][c])) * rhs[c] for c in range(k))) for a in range(k)]


def predict_cold_users(batch: nmf.BiasedNMFBatch, cold: DataFrame) -> DataFrame:
    """Score every item for users unseen in training, from their own cells, with the item factors fixed.

    Each cold user gets its bias from its cells (divided by n) and one user
    half-step against the fitted item factors.
    """
    k = batch.k
    factors = _cold_factors(batch, F.col("b"), F.col("r_sum"), [F.col(f"t{a}") for a in range(k)])
    users = _cold_sums(batch, cold).select("user_id", "b", *[w.alias(f"w{a}") for a, w in enumerate(factors)])
    dot = sum(F.col(f"w{a}") * F.col(f"h{a}") for a in range(k))
    return users.crossJoin(_items(batch)).select(
        "user_id", "item_id", (F.lit(batch.data.mu) + F.col("b") + F.col("b_i") + dot).alias("prediction")
    )


def score_cold_cells(batch: nmf.BiasedNMFBatch, cold: DataFrame) -> DataFrame:
    """Each cell of users unseen in training, predicted from the user's cells with and without itself.

    Columns: those of ``cold``, then ``prediction, prediction_from_others`` of the factorization, and
    ``baseline, baseline_from_others`` of its biases alone. A cell is taken out of its user's sums, so the
    work is one row a cell.
    """
    k, own = batch.k, F.col("rating")
    cells = cold.join(_cold_sums(batch, cold), "user_id").join(_items(batch), "item_id")
    sums = [F.col("b"), F.col("r_sum"), *[F.col(f"t{a}") for a in range(k)]]
    parts = [_bias_part(batch), own, *[own * F.col(f"h{a}") for a in range(k)]]
    columns = []
    for suffix, (b, r_sum, *t) in (("", sums), ("_from_others", [whole - part for whole, part in zip(sums, parts)])):
        base = F.lit(batch.data.mu) + b + F.col("b_i")
        dot = sum(w * F.col(f"h{a}") for a, w in enumerate(_cold_factors(batch, b, r_sum, t)))
        columns += [(base + dot).alias(f"prediction{suffix}"), base.alias(f"baseline{suffix}")]
    return cells.select(*cold.columns, *columns)


def predict_cold_user_job(spark: SparkSession, folder: str) -> DataFrame:
    cells, m, n = _cells_and_shape(spark, folder)
    labelled = splits.user_holdout(cells, 0.8, seed=0).persist()
    train = labelled.where(F.col("split") == "train").select("user_id", "item_id", "rating")
    cold = labelled.where(F.col("split") == "holdout").select("user_id", "item_id", "rating")
    batch = fit_default(train, m, n)
    return predict_cold_users(batch, cold)


GRID_KS = tuple(range(3, 10))
GRID_WEIGHTS = tuple(round(0.1 * i, 1) for i in range(10))


def search_nmf_grid(cells: DataFrame, m: int, n: int, ks=GRID_KS, l1s=GRID_WEIGHTS, l2s=GRID_WEIGHTS,
                    max_iter: int = 21, thresh: float = 1.0, seed: int = 5) -> DataFrame:
    """Held-out RMSE of every (k, l1, l2) candidate on an 80/20 cell split, with the best marked.

    Candidates of one k are fitted together: each half-step is one join and
    one grouped sum for all of them.  The best is not refitted.
    """
    spark = cells.sparkSession
    labelled = splits.entry_holdout(cells, 0.8, seed=0).persist()
    train = labelled.where(F.col("split") == "train").select("user_id", "item_id", "rating").persist()
    held = labelled.where(F.col("split") == "holdout").select("user_id", "item_id", "rating").persist()
    data = nmf.bias_data(train.select("user_id", "item_id", F.col("rating").cast("double").alias("rating")), m, n)
    results = []
    order = 0
    for k in ks:
        cands, meta = [], {}
        for l1, l2 in itertools.product(l1s, l2s):
            cands.append(nmf.Candidate(order, float(l1), float(l2)))
            meta[order] = (k, float(l1), float(l2))
            order += 1
        batch = nmf.BiasedNMFBatch(train, m, n, k, cands, "scalar", seed=seed, max_iter=max_iter, thresh=thresh, data=data)
        batch.run()
        scored = batch.score(held)
        summary = metrics.error_summary(scored, by=["model"]).collect()
        batch.release()
        for r in summary:
            k_, l1, l2 = meta[r["model"]]
            results.append((r["model"], k_, l1, l2, int(r["n"]), r["rmse"]))
    for frame in (labelled, train, held):
        frame.unpersist()
    table = spark.createDataFrame(results, "grid_pos int, k int, l1 double, l2 double, n long, rmse double")
    return metrics.mark_best(table, "rmse", "grid_pos").select("k", "l1", "l2", "n", "rmse", "best")


def search_nmf_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    cells, m, n = _cells_and_shape(spark, folder)
    return search_nmf_grid(cells, m, n)


def fit_nmf_observed_job(spark: SparkSession, folder: str) -> DataFrame:
    return fit_observed(load_cells(spark, folder))[0]
