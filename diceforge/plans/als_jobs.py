"""ALS jobs over the exported ratings: fitting, scoring, rank search and the tuning protocol.

Splits hash the cell keys (``u01``), so the search, validation and test parts
are repeatable and disjoint by construction.  Every scored phase uses only
pairs whose user and item occur in its training part, and reports the row
count beside the RMSE.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.functions.hashing import u01
from diceforge.operators import als, metrics
from diceforge.plans.ratings_jobs import load_cells

SEARCH_RANKS = tuple(range(4, 29, 2))
RESULT_SCHEMA = "rank int, n long, rmse double, failed_stage string"


def fit_als_job(spark: SparkSession, folder: str) -> DataFrame:
    model = als.fit_als(load_cells(spark, folder), rank=10)
    return als.factor_table(model)


def hashed_part(cells: DataFrame, seed: int, lower: float, upper: float) -> DataFrame:
    draw = u01(seed, "user_id", "item_id")
    return cells.where((draw >= F.lit(lower)) & (draw < F.lit(upper)))


def predict_als_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = load_cells(spark, folder).persist()
    train = hashed_part(cells, 0, 0.0, 0.7).persist()
    test = hashed_part(cells, 0, 0.7, 1.0)
    model = als.fit_als(train, rank=10)
    return als.predict_als(model, als.known_pairs(test, train))


LOG = logging.getLogger(__name__)


def score_rank(train: DataFrame, pairs: DataFrame, rank: int):
    """Fit one rank and score ``pairs``: ``(model, rmse, failed_stage)``.

    The stage is ``fit`` or ``score``, or None if both worked; the whole error goes to the log.
    """
    try:
        model = als.fit_als(train, rank=rank)
    except Exception:  # a failing rank is reported with its stage and skipped
        LOG.exception("fitting rank %s failed", rank)
        return None, None, "fit"
    try:
        scored = metrics.join_predictions(pairs, als.predict_als(model, pairs), missing="drop")
        rmse = scored.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    except Exception:
        LOG.exception("scoring rank %s failed", rank)
        return model, None, "score"
    return model, rmse, None


def search_ranks(spark: SparkSession, train: DataFrame, validation: DataFrame, ranks=SEARCH_RANKS):
    """Validation RMSE per rank; returns ``(rows, best_rank, best_model)``; raises if every rank fails."""
    pairs = als.known_pairs(validation, train).persist()
    n = pairs.count()
    rows, best = [], (None, None, None)
    for rank in ranks:
        model, rmse, failed = score_rank(train, pairs, rank)
        rows.append((rank, n, rmse, failed))
        if rmse is not None and rmse == rmse and (best[1] is None or rmse < best[1]):
            best = (rank, rmse, model)
    if best[0] is None:
        raise RuntimeError("every ALS rank failed: " + "; ".join(str(r[3]) for r in rows))
    return rows, best[0], best[2]


def search_als_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = load_cells(spark, folder).persist()
    train = hashed_part(cells, 5, 0.0, 0.6).persist()
    validation = hashed_part(cells, 5, 0.6, 0.8)
    rows, best_rank, _ = search_ranks(spark, train, validation)
    out = spark.createDataFrame(rows, RESULT_SCHEMA)
    return out.withColumn("best", F.col("rank") == F.lit(best_rank))


def tune_als_rank(spark: SparkSession, cells: DataFrame, ranks=SEARCH_RANKS) -> DataFrame:
    """Search ranks on a 6:2:2 split, score the winner on the unused test part, refit it on a fresh 7:3 split."""
    train = hashed_part(cells, 5, 0.0, 0.6).persist()
    validation = hashed_part(cells, 5, 0.6, 0.8)
    test_a = hashed_part(cells, 5, 0.8, 1.0)
    rows, best_rank, best_model = search_ranks(spark, train, validation, ranks)
    result = [("search",) + r for r in rows]

    unused = als.known_pairs(test_a, train).persist()
    scored = metrics.join_predictions(unused, als.predict_als(best_model, unused), missing="drop")
    summary = metrics.rmse(scored).first()
    result.append(("unused_test", best_rank, unused.count(), summary["rmse"], None))

    train_b = hashed_part(cells, 0, 0.0, 0.7).persist()
    test_b = als.known_pairs(hashed_part(cells, 0, 0.7, 1.0), train_b).persist()
    _, rmse, failed = score_rank(train_b, test_b, best_rank)
    result.append(("final", best_rank, test_b.count(), rmse, failed))
    return spark.createDataFrame(result, "phase string, " + RESULT_SCHEMA)


def tune_als_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return tune_als_rank(spark, load_cells(spark, folder).persist())


def fit_als_implicit_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = load_cells(spark, folder).persist()
    model = als.fit_als(cells, rank=10, implicit=True, alpha=1.0)
    return als.recommend_unrated(model, cells, 5, score_col="score")


def als_recommend_all_users_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = load_cells(spark, folder).persist()
    model = als.fit_als(cells, rank=10)
    return als.recommend_unrated(model, cells, 5, score_col="prediction")
