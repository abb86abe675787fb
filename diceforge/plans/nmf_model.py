"""A fitted biased NMF kept as tables, so that later jobs can score pairs without fitting again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.operators.nmf import BiasedNMFBatch

FACTORS_SCHEMA = "side string, id long, bias double, factors array<double>"


@dataclass
class NMFModel:
    """``m`` users and ``n`` items around the mean rating ``mu``; the dictionary is None where none was given."""

    mu: float
    m: int
    n: int
    factors: DataFrame  # side, id, bias, factors
    costs: DataFrame  # step, side, cost, change
    dictionary: DataFrame | None

    def score(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with their ``prediction``, null for ids outside the matrix that the model was fitted on."""

        def side(name: str) -> DataFrame:
            rows = self.factors.where(F.col("side") == name)
            return rows.select(F.col("id").alias(f"{name}_id"), F.struct("bias", "factors").alias(f"_{name}"))

        products = F.zip_with("_user.factors", "_item.factors", lambda w, h: w * h)
        dot = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
        scored = pairs.join(side("user"), "user_id", "left").join(side("item"), "item_id", "left")
        return scored.select(*pairs.columns, (self.mu + F.col("_user.bias") + F.col("_item.bias") + dot).alias("prediction"))


def factor_rows(batch: BiasedNMFBatch) -> DataFrame:
    factors = F.array(*[F.col(f"f{a}") for a in range(batch.k)]).alias("factors")
    users = batch.user_factors().select(F.lit("user").alias("side"), F.col("user_id").alias("id"), F.col("b_u").alias("bias"), factors)
    items = batch.item_factors().select(F.lit("item").alias("side"), F.col("item_id").alias("id"), F.col("b_i").alias("bias"), factors)
    return users.unionByName(items)


def save_model(batch: BiasedNMFBatch, path: str, dictionary: DataFrame | None = None) -> NMFModel:
    """Write a batch's single model below the new folder ``path`` and return it as saved."""
    spark = batch.spark
    history = [cost for _, cost in batch.states[batch.model_ids[0]].history]
    costs = [(0, None, history[0], None)] + [
        (step, "item" if step % 2 else "user", history[step], abs(history[step] - history[step - 1])) for step in range(1, len(history))
    ]
    factor_rows(batch).write.parquet(f"{path}/factors")
    spark.createDataFrame(costs, "step int, side string, cost double, change double").coalesce(1).write.parquet(f"{path}/costs")
    if dictionary is not None:
        dictionary.write.parquet(f"{path}/dictionary")
    shape = [(batch.data.mu, batch.m, batch.n, dictionary is not None)]
    # Written last: a folder without it holds no whole model.
    spark.createDataFrame(shape, "mu double, m long, n long, has_dictionary boolean").coalesce(1).write.parquet(f"{path}/shape")
    return load_model(spark, path)


def load_model(spark: SparkSession, path: str) -> NMFModel:
    shape = spark.read.parquet(f"{path}/shape").first()
    return NMFModel(
        shape.mu, shape.m, shape.n,
        factors=spark.read.schema(FACTORS_SCHEMA).parquet(f"{path}/factors"),
        costs=spark.read.parquet(f"{path}/costs"),
        dictionary=spark.read.parquet(f"{path}/dictionary") if shape.has_dictionary else None,
    )
