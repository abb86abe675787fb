"""Item-item cosine jobs over the exported ratings: similarity, neighbourhoods, predictions, evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.functions.hashing import u01_sql
from diceforge.operators import item_cf, metrics, ratings, splits
from diceforge.plans.ratings_jobs import CELLS_CTE, load_cells, shape_of

NEIGHBORS = 75


def similarity_model(cells: DataFrame, n_items: int, size: int = NEIGHBORS, include_self: bool = True):
    sim = item_cf.item_similarity(cells, n_items).persist()
    hoods = item_cf.item_neighborhoods(sim, size, include_self=True).persist()
    if not include_self:
        hoods = hoods.where(F.col("item_id") != F.col("neighbor_id"))
    return sim, hoods


def item_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    _, n = shape_of(spark, folder)
    return item_cf.item_similarity(load_cells(spark, folder).persist(), n)


def item_neighborhoods_job(spark: SparkSession, folder: str) -> DataFrame:
    _, n = shape_of(spark, folder)
    return item_cf.item_neighborhoods(item_cf.item_similarity(load_cells(spark, folder).persist(), n), NEIGHBORS)


def item_cf_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    _, n = shape_of(spark, folder)
    cells = load_cells(spark, folder).persist()
    _, hoods = similarity_model(cells, n)
    return item_cf.predict_item_cf(cells, hoods, n, NEIGHBORS)


def item_cf_user_report_job(spark: SparkSession, folder: str) -> DataFrame:
    _, n = shape_of(spark, folder)
    cells = load_cells(spark, folder).persist()
    _, hoods = similarity_model(cells, n)
    users = ratings.most_active_users(cells)
    mine = ratings.ratings_for_users(cells, users).persist()
    preds = item_cf.predict_item_cf(mine, hoods, n, NEIGHBORS)
    return metrics.join_predictions(mine, preds, missing="zero").select("user_id", "item_id", "rating", "prediction")


def evaluate_item_cf(cells: DataFrame, n_items: int, size: int = NEIGHBORS, train_fraction: float = 0.8,
                     seed: int = 0) -> DataFrame:
    """Hold out whole users, build neighbourhoods from the rest, score held-out users from their full history.

    One row per ``exclude_self`` value.  With ``exclude_self=False`` an item is
    its own neighbour, so the true rating enters its own prediction; the
    ``True`` row removes the item from its already chosen neighbourhood.
    """
    labelled = splits.user_holdout(cells, train_fraction, seed).persist()
    train = labelled.where(F.col("split") == "train").select("user_id", "item_id", "rating")
    held = labelled.where(F.col("split") == "holdout").select("user_id", "item_id", "rating").persist()
    sim = item_cf.item_similarity(train, n_items)
    hoods = item_cf.item_neighborhoods(sim, size).persist()
    scored = item_cf.predict_pairs(held, hoods, held, n_items, size).persist()
    rows = [
        metrics.error_summary(scored, prediction=column).select(F.lit(exclude).alias("exclude_self"), "n", "rmse", "max_error")
        for exclude, column in ((False, "prediction"), (True, "prediction_from_others"))
    ]
    return rows[0].unionByName(rows[1])


def evaluate_item_cf_job(spark: SparkSession, folder: str) -> DataFrame:
    _, n = shape_of(spark, folder)
    return evaluate_item_cf(load_cells(spark, folder).persist(), n)


SIM_CTE = f"""{CELLS_CTE},
gram AS (SELECT a.item_id AS i, b.item_id AS j, sum(a.rating * b.rating) AS dot
         FROM cells a JOIN cells b ON a.user_id = b.user_id GROUP BY ALL),
norms AS (SELECT i, sqrt(dot) AS nrm FROM gram WHERE i = j),
sim AS (SELECT g.i, g.j, CASE WHEN g.i = g.j THEN 1.0 ELSE g.dot / (a.nrm * b.nrm) END AS sim
        FROM gram g JOIN norms a ON g.i = a.i JOIN norms b ON g.j = b.i WHERE g.dot > 0),
hood AS (SELECT * FROM (SELECT i, j, sim, row_number() OVER (PARTITION BY i ORDER BY round(sim, 12) DESC, j DESC) AS rk
                        FROM sim) WHERE rk <= 75),
pred AS (SELECT c.user_id, h.i AS item_id, sum(h.sim * c.rating) / sum(h.sim) AS prediction
         FROM cells c JOIN hood h ON c.item_id = h.j GROUP BY ALL)"""

ITEM_SIMILARITY_SQL = f"WITH {SIM_CTE} SELECT i AS item_id, j AS neighbor_id, sim FROM sim"

ITEM_NEIGHBORHOODS_SQL = f"WITH {SIM_CTE} SELECT i AS item_id, rk::INTEGER AS rank, j AS neighbor_id, sim FROM hood"

ITEM_CF_PREDICT_SQL = f"WITH {SIM_CTE} SELECT user_id, item_id, prediction FROM pred"

ITEM_CF_USER_REPORT_SQL = f"""WITH {SIM_CTE},
act AS (SELECT user_id, count(*) AS systems FROM cells GROUP BY user_id),
top AS (SELECT user_id FROM act WHERE systems = (SELECT max(systems) FROM act))
SELECT c.user_id, c.item_id, c.rating, coalesce(p.prediction, 0.0) AS prediction
FROM cells c JOIN top t ON c.user_id = t.user_id
LEFT JOIN pred p ON c.user_id = p.user_id AND c.item_id = p.item_id"""

# Customers held out whole, and their ratings as predicted from all of them and from the others.
NEW_USERS_CTE = f"""{CELLS_CTE},
u AS (SELECT user_id, row_number() OVER (ORDER BY {u01_sql(0, 'user_id')}, user_id) AS rn,
             count(*) OVER () AS total FROM (SELECT DISTINCT user_id FROM cells)),
train AS (SELECT c.* FROM cells c JOIN u ON c.user_id = u.user_id WHERE u.rn <= floor(0.8 * u.total)),
held AS (SELECT c.* FROM cells c JOIN u ON c.user_id = u.user_id WHERE u.rn > floor(0.8 * u.total)),
gram AS (SELECT a.item_id AS i, b.item_id AS j, sum(a.rating * b.rating) AS dot
         FROM train a JOIN train b ON a.user_id = b.user_id GROUP BY ALL),
norms AS (SELECT i, sqrt(dot) AS nrm FROM gram WHERE i = j),
sim AS (SELECT g.i, g.j, CASE WHEN g.i = g.j THEN 1.0 ELSE g.dot / (a.nrm * b.nrm) END AS sim
        FROM gram g JOIN norms a ON g.i = a.i JOIN norms b ON g.j = b.i WHERE g.dot > 0),
hood AS (SELECT * FROM (SELECT i, j, sim, row_number() OVER (PARTITION BY i ORDER BY round(sim, 12) DESC, j DESC) AS rk
                        FROM sim) WHERE rk <= 75),
modes AS (SELECT false AS exclude_self UNION ALL SELECT true),
pred AS (SELECT m.exclude_self, c.user_id, h.i AS item_id, sum(h.sim * c.rating) / sum(h.sim) AS prediction
         FROM held c JOIN hood h ON c.item_id = h.j, modes m
         WHERE NOT m.exclude_self OR h.i <> h.j GROUP BY ALL)"""

EVALUATE_ITEM_CF_SQL = f"""WITH {NEW_USERS_CTE},
scored AS (SELECT m.exclude_self, c.rating - coalesce(p.prediction, 0.0) AS e
           FROM held c CROSS JOIN modes m
           LEFT JOIN pred p ON p.exclude_self = m.exclude_self AND p.user_id = c.user_id AND p.item_id = c.item_id)
SELECT exclude_self, count(*)::BIGINT AS n, sqrt(avg(e * e)) AS rmse, coalesce(max(abs(e)), 0.0) AS max_error
FROM scored GROUP BY exclude_self"""


def approx_item_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_cf.approx_item_similarity(load_cells(spark, folder))
