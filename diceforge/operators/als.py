"""Alternating least squares on review counts, with Spark ML's ALS.

Counts are fitted as explicit ratings by default (unrated cells are unknown,
not 0); ``implicit=True`` switches to confidence-weighted preferences.  Spark
ALS regularizes each factor by ``regParam`` times the number of its ratings,
needs 32-bit ids (checked by :func:`diceforge.operators.ratings.rating_pairs`)
and cuts its lineage through the session's checkpoint folder.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diceforge.operators.ratings import rating_pairs
from diceforge.session import checkpoint_root


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 5,
            implicit: bool = False, alpha: float = 1.0, nonnegative: bool = False) -> ALSModel:
    """Fit ALS on ``user_id, item_id, rating`` cells (ids must fit 32 bits)."""
    checkpoint_root(train.sparkSession)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        implicitPrefs=implicit,
        alpha=alpha,
        nonnegative=nonnegative,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        checkpointInterval=10,
    )
    return als.fit(rating_pairs(train))


def factor_table(model: ALSModel) -> DataFrame:
    """``side, id, features`` for both factor sides."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("long").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("long").alias("id"), "features")
    return users.unionByName(items)


def predict_als(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Dot product of the two factors per pair, unclipped; pairs with an unseen user or item vanish."""
    scored = model.transform(rating_pairs(pairs, keep_label=False))
    return scored.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("item_id").cast("long").alias("item_id"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def known_pairs(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Pairs whose user and item both occur in ``train`` (the pairs a factor model can score)."""
    users = train.select("user_id").distinct()
    items = train.select("item_id").distinct()
    return pairs.join(users, "user_id", "left_semi").join(items, "item_id", "left_semi")


def _best_of_blocks(size: int, n: int, score_col: str):
    """Scores of packed users with packed items: for each user, the block's ``n`` best unrated items and their ties."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            users, items = np.asarray(row.users), np.asarray(row.items)
            vectors = lambda numbers: np.asarray(numbers, dtype=np.float64).reshape(-1, size)
            scores = vectors(row.user_numbers) @ vectors(row.item_numbers).T
            order = np.argsort(items)
            rated = np.concatenate([np.asarray(r, dtype=np.int64) for r in row.rated])
            owner = np.repeat(np.arange(len(users)), [len(r) for r in row.rated])
            at = order[np.minimum(np.searchsorted(items, rated, sorter=order), len(items) - 1)]
            here = items[at] == rated
            scores[owner[here], at[here]] = -np.inf
            least = np.partition(scores, -n, axis=1)[:, -n] if len(items) > n else np.full(len(users), -np.inf)
            user, item = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            yield pd.DataFrame({"user_id": users[user], "item_id": items[item], score_col: scores[user, item]})

    return run


def recommend_unrated(model: ALSModel, cells: DataFrame, n: int = 5, score_col: str = "prediction",
                      user_block: int = 1000, item_block: int = 4000) -> DataFrame:
    """Each user's ``n`` unrated items with the highest factor score (ties: smaller item id).

    Users and items are packed into blocks. Each pair of blocks is scored by one matrix product, which
    gives back the best items only, so neither side has to fit on one machine.
    """

    def packed(rows: DataFrame, per_block: int, name: str, *more: Column) -> tuple[DataFrame, int]:
        blocks = max(1, -(-rows.count() // per_block))
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(f"{name}_block")
        numbers = F.flatten(F.collect_list("features")).alias(f"{name}_numbers")
        return rows.groupBy(block).agg(F.collect_list("id").alias(f"{name}s"), numbers, *more), blocks

    rated = cells.groupBy(F.col("user_id").alias("id")).agg(F.collect_list(F.col("item_id").cast("long")).alias("rated"))
    users = model.userFactors.select(F.col("id").cast("long").alias("id"), "features").join(rated, "id", "left")
    users = users.withColumn("rated", F.coalesce("rated", F.array().cast("array<long>")))
    items, n_blocks = packed(model.itemFactors.select(F.col("id").cast("long").alias("id"), "features"), item_block, "item")
    users, _ = packed(users, user_block, "user", F.collect_list("rated").alias("rated"))
    pairs = users.withColumn("item_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(items, "item_block")
    best = pairs.mapInPandas(_best_of_blocks(model.rank, n, score_col), f"user_id long, item_id long, {score_col} double")
    order = Window.partitionBy("user_id").orderBy(F.desc(score_col), "item_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("user_id", "rank", "item_id", score_col)


def _fold_in(reg: float):
    """Solve one user's factors from packed cells, once with all of them and once without each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            ratings = np.asarray(row.ratings, dtype=np.float64)
            items = np.asarray(row.numbers, dtype=np.float64).reshape(len(ratings), -1)
            gram, target, penalty = items.T @ items, ratings @ items, reg * np.eye(items.shape[1])
            predicted = items @ np.linalg.solve(gram + len(ratings) * penalty, target)
            others = np.zeros(len(ratings))
            for i, (own, rating) in enumerate(zip(items, ratings) if len(ratings) > 1 else ()):
                left = gram - np.outer(own, own) + (len(ratings) - 1) * penalty
                others[i] = own @ np.linalg.solve(left, target - rating * own)
            yield pd.DataFrame({
                "user_id": row.user_id, "item_id": row.items, "rating": ratings,
                "prediction": predicted, "prediction_from_others": others,
            })

    return run


def score_cold_cells(model: ALSModel, cold: DataFrame, reg: float = 0.1) -> DataFrame:
    """Each cell of users unseen in training, predicted from the user's cells with and without itself.

    The item factors stay fixed, and ``reg`` counts once per cell as in the fit. Cells of unseen items
    are left out; a user without other cells has factors of 0. A user's cells, at most one per item, are
    solved together.
    """
    items = model.itemFactors.select(F.col("id").cast("long").alias("item_id"), "features")
    packed = cold.join(items, "item_id").groupBy("user_id").agg(
        F.collect_list(F.struct("item_id", "rating", "features")).alias("cells")
    )
    users = packed.select(
        "user_id", F.col("cells.item_id").alias("items"), F.col("cells.rating").alias("ratings"), F.flatten("cells.features").alias("numbers")
    )
    return users.mapInPandas(
        _fold_in(reg), "user_id long, item_id long, rating double, prediction double, prediction_from_others double"
    )
