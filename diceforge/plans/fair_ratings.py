"""Ratings that are comparable between systems with many and with few products.

How many of a system's products a customer reviewed depends on how many there are. The model: the count is Poisson with
mean ``interest x products``, and interests are Gamma distributed. The two numbers of that distribution are fitted to all
pairs of a customer and a system, those without a review included, and each count becomes the expected interest given
the count. So a single review of a small system does not outweigh ten of a large one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.session import cut_lineage, scratch_path
from diceforge.sources import saved, tables


@dataclass(frozen=True)
class Interests:
    """Gamma distribution of interests. Without spread, ``shape`` and ``rate`` are None and every interest is ``mean``."""

    mean: float
    shape: float | None = None
    rate: float | None = None


def fit_interests(users: int, counts: np.ndarray, pairs: np.ndarray, products: np.ndarray, systems: np.ndarray, reviews: np.ndarray) -> Interests:
    """The most likely distribution, from what the likelihood depends on.

    ``pairs[i]`` pairs of a customer and a system have ``counts[i]`` reviewed products, at least 1; ``systems[j]`` systems
    have ``products[j]`` products and ``reviews[j]`` counted reviews in all.
    """
    total, exposure = float(reviews.sum()), float(users) * float(systems @ products)
    mean = total / exposure
    spread = float(pairs @ counts**2.0) - 2 * mean * float(reviews @ products) + mean**2 * users * float(systems @ products**2.0)
    if spread <= total:  # the counts vary no more than by chance, so the likelihood grows without end with shape and rate
        return Interests(mean)
    above = np.cumsum(np.bincount(counts, pairs)[::-1])[::-1][1:]  # pairs with more than 0, 1, 2, ... products
    steps = np.arange(len(above))

    def shape_for(rate: float) -> float:
        """The best shape for a rate: where the likelihood's slope in the shape, which falls, is 0."""
        pull = users * float(systems @ np.log1p(products / rate))
        low, high = -60.0, 60.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if float((above / (math.exp(middle) + steps)).sum()) > pull else (low, middle)
        return math.exp((low + high) / 2)

    def slope(log_rate: float) -> float:
        """The likelihood's slope in the rate, times the rate."""
        rate = math.exp(log_rate)
        return float((users * shape_for(rate) * systems * products - reviews * rate) @ (1 / (rate + products)))

    low, high = -30.0, 30.0 + math.log(products.max())
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    rate = math.exp((low + high) / 2)
    return Interests(mean, shape_for(rate), rate)


def distinct_product_counts(docs: DataFrame) -> DataFrame:
    """``user_id, system, rating, products``: distinct products that the customer reviewed, and that the system has."""
    known = docs.filter("system IS NOT NULL").select(F.col("cust_id").alias("user_id"), "product_id", "system").distinct()
    products = known.groupBy("system").agg(F.count_distinct("product_id").alias("products"))
    return known.groupBy("user_id", "system").agg(F.count("*").alias("rating")).join(products, "system").select(
        "user_id", "system", "rating", "products"
    )


def fair_ratings(docs: DataFrame, path: str) -> DataFrame:
    """Fit the interests of the reviews in ``docs`` and save them with the ratings below ``path``.

    Returns ``user_id, system, rating, products, interest``, a row per customer and reviewed system.
    """
    spark, counts = docs.sparkSession, cut_lineage(distinct_product_counts(docs))
    # Different sizes add up to no more than all reviews, so even for 10^12 of these there are under 1.5 million.
    sizes = counts.groupBy("rating").agg(F.count("*").alias("pairs")).toPandas()
    systems = counts.groupBy("system", "products").agg(F.sum("rating").alias("reviews"))
    systems = systems.groupBy("products").agg(F.count("*").alias("systems"), F.sum("reviews").alias("reviews")).toPandas()
    users = counts.select("user_id").distinct().count()
    found = Interests(0.0)
    if users:
        found = fit_interests(users, *(sizes[c].to_numpy() for c in ("rating", "pairs")), *(systems[c].to_numpy() for c in ("products", "systems", "reviews")))
    interest = F.lit(found.mean)
    if found.shape is not None:
        interest = (F.col("rating") + found.shape) / (F.col("products") + found.rate)
    saved.save(spark, spark.createDataFrame([(found.mean, found.shape, found.rate)], "mean double, shape double, rate double"), f"{path}/interests")
    return saved.save(spark, counts.withColumn("interest", interest), f"{path}/ratings")


def fair_system_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return fair_ratings(tables.review_docs(spark, folder), scratch_path(spark, "fair-ratings"))
