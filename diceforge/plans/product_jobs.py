"""Products to read next, by which products the same customers reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.operators import item_cf
from diceforge.operators.indexing import range_index
from diceforge.session import cut_lineage
from diceforge.sources import tables


def recommend_products(docs: DataFrame, most: int = 5, size: int = 75) -> DataFrame:
    """Each customer's ``most`` products with the highest score: ``user_id, rank, product_id, score``.

    Products are similar if the same customers reviewed them (cosine, each review once). A product's score is the sum of
    its similarities to the reviewed ones among its ``size`` nearest. Customers' pairs of products are added up inside
    the tasks, which return each product's nearest only; the work still grows with the square of a customer's products.
    """
    reviewed = docs.select(F.col("cust_id").alias("user_id"), "product_id").distinct()
    numbers = cut_lineage(range_index(reviewed, "product_id", "item_id"))  # in the order of the products' own ids
    n_products = numbers.count()
    cells = cut_lineage(reviewed.join(numbers, "product_id").select("user_id", "item_id", F.lit(1).alias("rating")))
    hoods = cut_lineage(item_cf.nearest_by_common_users(cells.select("user_id", "item_id"), size))
    scored = item_cf.predict_item_cf(cells, hoods, n_products, size, flag_rated=True, average=False, most=most)
    return item_cf.top_unrated(scored, most).join(numbers, "item_id").select(
        "user_id", "rank", "product_id", F.col("prediction").alias("score")
    )


def recommend_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_products(tables.review_docs(spark, folder))


RECOMMEND_PRODUCTS_SQL = """WITH reviewed AS (SELECT DISTINCT cust_id AS u, product_id AS p FROM review_docs),
sizes AS (SELECT p, count(*) AS n FROM reviewed GROUP BY p),
pairs AS (SELECT a.p, b.p AS q, count(*) AS common FROM reviewed a JOIN reviewed b ON a.u = b.u GROUP BY ALL),
sims AS (SELECT t.p, q, CASE WHEN t.p = q THEN 1.0 ELSE common / (sqrt(x.n) * sqrt(y.n)) END AS sim
         FROM pairs t JOIN sizes x ON x.p = t.p JOIN sizes y ON y.p = q),
hoods AS (SELECT * FROM sims QUALIFY row_number() OVER (PARTITION BY p ORDER BY round(sim, 12) DESC, q DESC) <= 75),
scores AS (SELECT u, h.p, sum(sim) AS score FROM hoods h JOIN reviewed r ON r.p = h.q GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY u ORDER BY round(score, 12) DESC, p) AS rank
  FROM scores ANTI JOIN reviewed USING (u, p)
)
SELECT u AS user_id, rank::INTEGER AS rank, p AS product_id, score FROM ranked WHERE rank <= 5"""
