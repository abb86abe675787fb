"""Side-by-side evaluation of every model on one shared set of held-out pairs.

A hashed split (``u01(seed, user, item) >= 0.7`` is test) keeps the test set
repeatable; each model is trained on the rest and scored on exactly the test
cells whose user and item both occur in training, so the RMSEs are
comparable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diceforge.functions.hashing import u01
from diceforge.operators import als, bias, item_cf, metrics, splits
from diceforge.operators.indexing import ordered_index
from diceforge.plans import recommend
from diceforge.plans.item_cf_jobs import NEW_USERS_CTE
from diceforge.plans.nmf_jobs import fit_default, score_cold_cells
from diceforge.plans.ratings_jobs import load_cells, shape_of
from diceforge.session import scalar
from diceforge.sources import tables

NEIGHBORS = 75
ALS_RANK = 10


def compare_models(cells: DataFrame, m: int, n: int, seed: int = 0, test_from: float = 0.7) -> DataFrame:
    """``model, n, rmse`` for the global mean, bias baseline, item-item cosine, ALS and biased NMF."""
    labelled = cells.withColumn("_test", u01(seed, "user_id", "item_id") >= F.lit(test_from))
    train = labelled.where(~F.col("_test")).select("user_id", "item_id", "rating").persist()
    test = labelled.where(F.col("_test")).select("user_id", "item_id", "rating")
    pairs = als.known_pairs(test, train).persist()

    mu = scalar(bias.global_mean(train).select("mu"))
    user_bias, item_bias = bias.bias_tables(train, mu, m, n)
    hoods = item_cf.item_neighborhoods(item_cf.item_similarity(train, n), NEIGHBORS).persist()
    als_model = als.fit_als(train, rank=ALS_RANK)
    nmf_batch = fit_default(train, m, n)

    scored = {
        "mean": pairs.withColumn("prediction", F.lit(mu).cast("double")),
        "baseline": bias.baseline_predict(pairs, mu, user_bias, item_bias),
        "item_cf": item_cf.predict_pairs(train, hoods, pairs, n, NEIGHBORS),
        "als": metrics.join_predictions(pairs, als.predict_als(als_model, pairs), missing="drop"),
        "nmf": nmf_batch.score(pairs).drop("model"),
    }
    rows = [
        metrics.error_summary(frame.select("rating", "prediction")).select(F.lit(name).alias("model"), "n", "rmse")
        for name, frame in scored.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def compare_models_same_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    m, n = shape_of(spark, folder)
    return compare_models(load_cells(spark, folder).persist(), m, n)


def compare_models_on_new_users(cells: DataFrame, m: int, n: int, seed: int = 0) -> DataFrame:
    """The same five models on customers held out whole: ``model, exclude_self, n, rmse``.

    Every held-out rating of an item seen in training is predicted from its customer's ratings: from all of
    them, or, where ``exclude_self`` is true, from the others. Without such ratings there are no rows.
    """
    labelled = splits.user_holdout(cells, 0.8, seed).persist()
    train = labelled.where(F.col("split") == "train").select("user_id", "item_id", "rating").persist()
    held = labelled.where(F.col("split") == "holdout").select("user_id", "item_id", "rating").persist()
    seen = train.select("item_id").distinct()
    pairs = held.join(seen, "item_id", "left_semi").persist()
    mu = scalar(bias.global_mean(train).select("mu"))
    hoods = item_cf.item_neighborhoods(item_cf.item_similarity(train, n), NEIGHBORS).persist()
    by_nmf = score_cold_cells(fit_default(train, m, n), held).join(seen, "item_id", "left_semi").persist()

    others = "prediction_from_others"
    scored = {
        "mean": pairs.withColumns({"prediction": F.lit(mu), others: F.lit(mu)}),
        "baseline": by_nmf.withColumns({"prediction": F.col("baseline"), others: F.col("baseline_from_others")}),
        "item_cf": item_cf.predict_pairs(held, hoods, pairs, n, NEIGHBORS),
        "als": als.score_cold_cells(als.fit_als(train, rank=ALS_RANK), held),
        "nmf": by_nmf,
    }
    rows = None
    for name, frame in scored.items():
        both = F.array(*[F.struct(F.lit(own).alias("exclude_self"), F.col(c).cast("double").alias("prediction"))
                         for own, c in ((False, "prediction"), (True, others))])
        part = frame.select(F.lit(name).alias("model"), F.col("rating").cast("double").alias("rating"), F.inline(both))
        rows = part if rows is None else rows.unionByName(part)
    return metrics.error_summary(rows, by=["model", "exclude_self"]).drop("max_error")


def compare_models_users_job(spark: SparkSession, folder: str) -> DataFrame:
    m, n = shape_of(spark, folder)
    return compare_models_on_new_users(load_cells(spark, folder).persist(), m, n)


# The rows of the models that SQL can state: mean, baseline and item_cf.
COMPARE_MODELS_USERS_SQL = f"""WITH {NEW_USERS_CTE},
shape AS (SELECT max(user_id) + 1 AS m, max(item_id) + 1 AS n FROM cells),
mu AS (SELECT avg(rating) AS mu FROM train),
b_item AS (SELECT item_id, sum(rating - mu) / any_value(m) AS b_i FROM train, mu, shape GROUP BY item_id),
b_user AS (SELECT user_id, sum(rating - mu) / any_value(n) AS b_u FROM held, mu, shape GROUP BY user_id),
pairs AS (SELECT * FROM held JOIN b_item USING (item_id) JOIN b_user USING (user_id), modes, mu, shape),
scored AS (
  SELECT 'mean' AS model, exclude_self, rating, mu AS prediction FROM pairs
  UNION ALL
  SELECT 'baseline', exclude_self, rating, mu + b_i + b_u - CASE WHEN exclude_self THEN (rating - mu) / n ELSE 0 END FROM pairs
  UNION ALL
  SELECT 'item_cf', exclude_self, rating, coalesce(prediction, 0) FROM pairs LEFT JOIN pred USING (exclude_self, user_id, item_id))
SELECT model, exclude_self, count(*)::BIGINT AS n, sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM scored GROUP BY ALL"""


def recommendation_overlap(cells: DataFrame, n_items: int) -> DataFrame:
    """Per customer, the five items that ALS and item-item cosine recommend, and how many they share.

    Columns: ``user_id, als_items, cf_items, shared``; the lists are in rank order and may be empty.
    """

    def listed(top: DataFrame, name: str) -> DataFrame:
        ranked = F.sort_array(F.collect_list(F.struct("rank", "item_id")))
        return top.groupBy("user_id").agg(ranked["item_id"].alias(name))

    by_als = listed(als.recommend_unrated(als.fit_als(cells, rank=ALS_RANK), cells, 5), "als_items")
    by_cf = listed(recommend.top_items(cells, n_items)[0], "cf_items")
    both = cells.select("user_id").distinct().join(by_als, "user_id", "left").join(by_cf, "user_id", "left")
    lists = both.select("user_id", *[F.coalesce(c, F.array().cast("array<long>")).alias(c) for c in ("als_items", "cf_items")])
    return lists.withColumn("shared", F.size(F.array_intersect("als_items", "cf_items")))


def recommend_als_vs_cf_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    _, n = shape_of(spark, folder)
    return recommendation_overlap(load_cells(spark, folder).persist(), n)


def hide_last_taken_up(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Ratings with ``hidden`` true on the item that a customer of two or more items reviewed first most recently."""
    labelled = reviews.where(F.col("system").isNotNull()).groupBy(F.col("cust_id").alias("user_id"), "system").agg(
        F.count(F.lit(1)).alias("rating"), F.min("inserted_at").alias("since")
    )
    cells = labelled.join(dictionary, "system")
    mine = Window.partitionBy("user_id")
    last = F.max(F.struct("since", "item_id")).over(mine)["item_id"]
    hidden = (F.count(F.lit(1)).over(mine) > 1) & (F.col("item_id") == last)
    return cells.select("user_id", "item_id", "rating", hidden.alias("hidden"))


def popularity_ranks(train: DataFrame, hidden: DataFrame) -> DataFrame:
    """Each hidden item's place among the items its customer has not rated, the most widely rated first."""
    users = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("users"))
    places = ordered_index(users, [F.desc("users"), F.asc("item_id")], "place").select("item_id", "place").persist()
    sought = hidden.join(places, "item_id").select("user_id", F.col("place").alias("sought"))
    rated = train.join(places, "item_id").select("user_id", "place")
    ahead = F.count(F.when(F.col("place") < F.col("sought"), 1))
    return sought.join(rated, "user_id").groupBy("user_id", "sought").agg(ahead.alias("ahead")).select(
        "user_id", (F.col("sought") - F.col("ahead") + 1).alias("rank")
    )


def backtest_top_five(reviews: DataFrame) -> DataFrame:
    """How often each model's first 1 to 5 recommendations hold the system that a customer took up last.

    That system is hidden from training. Columns: ``top_n, users, popular_hits, item_cf_hits, als_hits``.
    """
    dictionary, n_items, _ = recommend.store_ratings(reviews)
    cells = hide_last_taken_up(reviews, dictionary).persist()
    train = cells.where(~F.col("hidden")).select("user_id", "item_id", "rating").persist()
    hidden = cells.where("hidden").select("user_id", "item_id")
    listed = {
        "item_cf_hits": recommend.top_items(train, n_items)[0],
        "als_hits": als.recommend_unrated(als.fit_als(train, rank=ALS_RANK), train, 5),
    }
    ranks = {"popular_hits": popularity_ranks(train, hidden)} | {
        name: top.join(hidden, ["user_id", "item_id"]).select("user_id", "rank") for name, top in listed.items()
    }
    scored = hidden.select("user_id")
    for name, found in ranks.items():
        scored = scored.join(found.withColumnRenamed("rank", name), "user_id", "left")
    hits = [
        F.struct(F.lit(n).alias("top_n"), F.count(F.lit(1)).alias("users"),
                 *[F.count(F.when(F.col(name) <= n, 1)).alias(name) for name in ranks])
        for n in range(1, 6)
    ]
    return scored.agg(F.array(*hits).alias("hits")).select(F.inline("hits"))


def backtest_top_five_job(spark: SparkSession, folder: str) -> DataFrame:
    return backtest_top_five(tables.review_docs(spark, folder))
