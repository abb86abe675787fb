"""The bias model at the centre of the biased factorization.

``mu`` is the mean rating over rated cells.  A user's bias is the sum of
``rating - mu`` over the user's cells divided by ``n`` (every item id, rated
or not); an item's bias divides by ``m``.  Unused ids below the largest
therefore shrink the biases, which is why the shape is a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def global_mean(cells: DataFrame) -> DataFrame:
    """One row: ``mu`` (null without cells) and ``cells``."""
    return cells.agg(F.avg(F.col("rating").cast("double")).alias("mu"), F.count(F.lit(1)).cast("long").alias("cells"))


def biases(cells: DataFrame, mu: float, m: int, n: int) -> DataFrame:
    """``side, id, bias`` for every user and item with at least one cell."""
    dev = F.col("rating").cast("double") - F.lit(float(mu))
    users = cells.groupBy(F.col("user_id").alias("id")).agg((F.sum(dev) / F.lit(float(n))).alias("bias"))
    items = cells.groupBy(F.col("item_id").alias("id")).agg((F.sum(dev) / F.lit(float(m))).alias("bias"))
    return users.select(F.lit("user").alias("side"), "id", "bias").unionByName(
        items.select(F.lit("item").alias("side"), "id", "bias")
    )


def bias_tables(cells: DataFrame, mu: float, m: int, n: int):
    """User and item bias tables (``user_id, b_u`` and ``item_id, b_i``)."""
    dev = F.col("rating").cast("double") - F.lit(float(mu))
    users = cells.groupBy("user_id").agg((F.sum(dev) / F.lit(float(n))).alias("b_u"))
    items = cells.groupBy("item_id").agg((F.sum(dev) / F.lit(float(m))).alias("b_i"))
    return users, items


def baseline_predict(pairs: DataFrame, mu: float, user_bias: DataFrame, item_bias: DataFrame) -> DataFrame:
    """``mu + b_u + b_i`` per pair; an id without training cells has bias 0."""
    return (
        pairs.join(user_bias, "user_id", "left")
        .join(item_bias, "item_id", "left")
        .withColumn("prediction", F.lit(float(mu)) + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_i", F.lit(0.0)))
        .drop("b_u", "b_i")
    )
