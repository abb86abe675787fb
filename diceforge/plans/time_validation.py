"""Item-item recommendations tested as time moves on: learn from the past, predict next month's new customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diceforge.operators import item_cf, ratings
from diceforge.session import cut_lineage, scalar
from diceforge.sources import tables

MONTHS = [dt.datetime(2017, month, 1, tzinfo=dt.timezone.utc) for month in range(4, 10)]  # five cutoffs, and where the last month ends


def validate_over_time(docs: DataFrame, months: list[dt.datetime] = MONTHS, size: int = 75) -> DataFrame:
    """Errors of item-item predictions for each month's new customers, from everything stored before the month.

    Reviews are counted once per customer, system and month. A fold's training ratings are the sums of all earlier
    months. Each fold has its own range of customer and system ids, so one similarity product and one prediction serve
    all folds. Returns ``cutoff, exclude_self, train_users, n, rmse, mean_rmse``.
    """
    spark, folds = docs.sparkSession, len(months) - 1
    dictionary = cut_lineage(ratings.system_dictionary(docs))
    n_items, n_users = dictionary.count(), (scalar(docs.agg(F.max("cust_id"))) or 0) + 1
    month = sum((F.col("inserted_at") >= F.lit(start)).cast("int") for start in months)  # 0 is before the first cutoff
    encoded = docs.join(dictionary, "system").select(F.col("cust_id").alias("user_id"), "item_id", month.alias("month"))
    counts = cut_lineage(encoded.groupBy("user_id", "item_id", "month").agg(F.count("*").alias("rating")))

    own_ids = lambda rows: rows.select(
        "fold", (F.col("fold") * n_users + F.col("user_id")).alias("user_id"), (F.col("fold") * n_items + F.col("item_id")).alias("item_id"), "rating"
    )
    later = counts.filter(F.col("month") < folds).withColumn("fold", F.explode(F.sequence("month", F.lit(folds - 1))))
    train = own_ids(later.groupBy("fold", "user_id", "item_id").agg(F.sum("rating").alias("rating"))).persist()
    first = F.min("month").over(Window.partitionBy("user_id"))
    new = counts.withColumn("first", first).filter("month = first").filter(F.col("month").between(1, folds))
    new = own_ids(new.withColumn("fold", F.col("month") - 1)).persist()

    hoods = item_cf.item_neighborhoods(item_cf.item_similarity(train, folds * n_items), size)
    scored = item_cf.predict_pairs(new.drop("fold"), hoods, new, folds * n_items, size)
    learned = train.groupBy("fold").agg(F.count_distinct("user_id").alias("train_users"), F.avg("rating").alias("mean"))
    rmse = lambda prediction: F.sqrt(F.avg((F.col("rating") - prediction) ** 2))
    errors = scored.join(F.broadcast(learned), "fold", "left").groupBy("fold").agg(  # at most one row per fold
        F.count("*").alias("n"), rmse(F.col("prediction")).alias("with_self"), rmse(F.col("prediction_from_others")).alias("without_self"),
        rmse(F.col("mean")).alias("mean_rmse"),
    )
    cutoffs = spark.createDataFrame([(i, start) for i, start in enumerate(months[:-1])], "fold int, cutoff timestamp")
    kind = lambda exclude_self, error: F.struct(F.lit(exclude_self).alias("exclude_self"), F.col(error).alias("rmse"))
    both = F.array(kind(False, "with_self"), kind(True, "without_self"))
    return cutoffs.join(learned, "fold", "left").join(errors, "fold", "left").select("*", F.inline(both)).select(
        "cutoff", "exclude_self", F.coalesce("train_users", F.lit(0)).alias("train_users"), F.coalesce("n", F.lit(0)).alias("n"), "rmse", "mean_rmse"
    )


def validate_over_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_over_time(tables.review_docs(spark, folder))


VALIDATE_OVER_TIME_SQL = """WITH folds AS (
  SELECT month AS cutoff, month + INTERVAL 1 MONTH AS ends FROM (SELECT unnest([
    TIMESTAMPTZ '2017-04-01 00:00:00+00', '2017-05-01 00:00:00+00', '2017-06-01 00:00:00+00', '2017-07-01 00:00:00+00',
    '2017-08-01 00:00:00+00']) AS month)
),
dict AS (SELECT system, row_number() OVER (ORDER BY system) - 1 AS item FROM (SELECT DISTINCT system FROM review_docs WHERE system IS NOT NULL)),
docs AS (SELECT cust_id AS u, item, inserted_at FROM review_docs JOIN dict USING (system)),
train AS (SELECT cutoff, u, item, count(*) AS r FROM folds, docs WHERE inserted_at < cutoff GROUP BY ALL),
firsts AS (SELECT u, min(inserted_at) AS first FROM docs GROUP BY ALL),
new AS (
  SELECT cutoff, u, item, count(*) AS r FROM folds, docs JOIN firsts USING (u)
  WHERE first >= cutoff AND first < ends AND inserted_at < ends GROUP BY ALL
),
norms AS (SELECT cutoff, item, sqrt(sum(r * r)) AS norm FROM train GROUP BY ALL),
sims AS (
  SELECT a.cutoff, a.item, b.item AS other, CASE WHEN a.item = b.item THEN 1 ELSE sum(a.r * b.r) / any_value(x.norm * y.norm) END AS sim
  FROM train a JOIN train b ON a.cutoff = b.cutoff AND a.u = b.u
  JOIN norms x ON x.cutoff = a.cutoff AND x.item = a.item JOIN norms y ON y.cutoff = b.cutoff AND y.item = b.item
  GROUP BY a.cutoff, a.item, b.item
),
hoods AS (SELECT * FROM sims QUALIFY row_number() OVER (PARTITION BY cutoff, item ORDER BY round(sim, 12) DESC, other DESC) <= 75),
options AS (SELECT unnest([false, true]) AS exclude_self),
scored AS (
  SELECT n.cutoff, exclude_self, n.u, n.item, any_value(n.r) AS r, coalesce(sum(sim * h.r) / sum(sim), 0) AS p
  FROM new n CROSS JOIN options
  LEFT JOIN (SELECT g.cutoff, g.item, g.other, g.sim, m.u, m.r FROM hoods g JOIN new m ON m.cutoff = g.cutoff AND m.item = g.other) h
    ON h.cutoff = n.cutoff AND h.item = n.item AND h.u = n.u AND NOT (exclude_self AND h.other = h.item)
  GROUP BY n.cutoff, exclude_self, n.u, n.item
),
learned AS (SELECT cutoff, count(DISTINCT u) AS train_users, avg(r) AS mean FROM train GROUP BY ALL)
SELECT f.cutoff, o.exclude_self, coalesce(any_value(l.train_users), 0)::BIGINT AS train_users, count(s.u)::BIGINT AS n,
       sqrt(avg((s.r - p) ** 2)) AS rmse, sqrt(avg((s.r - l.mean) ** 2)) AS mean_rmse
FROM folds f CROSS JOIN options o LEFT JOIN learned l ON l.cutoff = f.cutoff
LEFT JOIN scored s ON s.cutoff = f.cutoff AND s.exclude_self = o.exclude_self
GROUP BY f.cutoff, o.exclude_self"""
