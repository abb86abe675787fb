"""Similarities between rule systems that are kept up to date as reviews are stored.

The cosine of two systems follows from sums over customers of products of ratings. A refresh reads the new
reviews, and of the stored ratings only those of the customers who wrote them; these customers' products
before and after are what changes in the sums. Ratings, sums and the numbering of systems are tables of one
:class:`~diceforge.sources.bucket_store.BucketStore` and change together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.operators.item_cf import cosine_from_products, item_gram
from diceforge.operators.ratings import label_counts
from diceforge.plans.store_jobs import extend_dictionary
from diceforge.session import cut_lineage, scratch_path
from diceforge.sources import tables
from diceforge.sources.bucket_store import BucketStore

STATES_SCHEMA = "state int, until_us long"
SYSTEMS_SCHEMA = "system string, item_id long"
RATINGS_SCHEMA = "user_id long, item_id long, rating long"
PRODUCTS_SCHEMA = "item_id long, neighbor_id long, shared long, changed_in int"


def _touched(rows: DataFrame) -> list[int]:
    return [row.bucket for row in rows.select("bucket").distinct().collect()]


def refresh_similarity(store: BucketStore, docs: DataFrame, until: dt.datetime | None = None) -> int:
    """Take in the reviews stored since the last refresh and before ``until`` (all, if None).

    Returns the number of the state reached: 0 after the first call, then one more each time. A call that finds no
    new review leaves ratings and similarities as they are.
    """
    last = store.read("states", STATES_SCHEMA).orderBy(F.desc("state")).first()
    state = last.state + 1 if last else 0
    stored_at = F.unix_micros("inserted_at")
    end = round(until.timestamp() * 1_000_000) if until else docs.agg(F.max(stored_at) + 1).first()[0] or 0
    new = docs.filter(F.col("inserted_at") < F.timestamp_micros(F.lit(end)))
    if last is not None:
        new = new.filter(F.col("inserted_at") >= F.timestamp_micros(F.lit(last.until_us)))
        end = max(end, last.until_us)
    updates = {"states": (store.spark.createDataFrame([(state, end, 0)], STATES_SCHEMA + ", bucket int"), [0])}

    counts = cut_lineage(label_counts(new))
    if not counts.isEmpty():
        systems = store.read("systems", SYSTEMS_SCHEMA)
        systems = cut_lineage(extend_dictionary(systems, counts))
        added = cut_lineage(
            counts.join(systems, "system").select("user_id", "item_id", "rating").withColumn("bucket", store.bucket_of("user_id"))
        )
        touched = _touched(added)
        stored = store.read("ratings", RATINGS_SCHEMA, touched)
        before = cut_lineage(stored.join(added.select("user_id").distinct(), "user_id", "left_semi"))
        summed = lambda rows: rows.groupBy("user_id", "item_id").agg(F.sum("rating").alias("rating"))
        after = cut_lineage(summed(before.unionByName(added.drop("bucket"))))
        ratings = summed(stored.unionByName(added.drop("bucket"))).withColumn("bucket", store.bucket_of("user_id"))

        size = systems.count()
        lost = item_gram(before, n_items=size).withColumn("dot", -F.col("dot"))
        change = item_gram(after, n_items=size).unionByName(lost).groupBy("item_id", "neighbor_id").agg(F.sum("dot").cast("long").alias("shared"))
        change = cut_lineage(change.filter("shared != 0").withColumn("changed_in", F.lit(state)).withColumn("bucket", store.bucket_of("item_id")))
        changed = _touched(change)
        products = store.read("products", PRODUCTS_SCHEMA, changed).unionByName(change.drop("bucket"))
        products = products.groupBy("item_id", "neighbor_id").agg(F.sum("shared").alias("shared"), F.max("changed_in").alias("changed_in"))
        updates |= {
            "systems": (systems.withColumn("bucket", F.lit(0)), [0]),
            "ratings": (ratings, touched),
            "products": (products.withColumn("bucket", store.bucket_of("item_id")), changed),
        }
    store.commit(updates)
    return state


def stored_similarity(store: BucketStore) -> DataFrame:
    """``system, neighbor_system, shared, sim, changed_in`` for every ordered pair of systems with a common customer.

    ``shared`` is the sum over customers of the product of their ratings, ``changed_in`` the last state that changed it.
    """
    systems = store.read("systems", SYSTEMS_SCHEMA)
    products = store.read("products", PRODUCTS_SCHEMA)
    pairs = cosine_from_products(products.withColumnRenamed("shared", "dot"), systems.count())
    other = systems.select(F.col("system").alias("neighbor_system"), F.col("item_id").alias("neighbor_id"))
    return pairs.join(systems, "item_id").join(other, "neighbor_id").select(
        "system", "neighbor_system", F.col("dot").alias("shared"), "sim", "changed_in"
    )


REFRESHES = [dt.datetime(2017, month, 1, tzinfo=dt.timezone.utc) for month in (5, 6, 7)]


def refresh_item_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Similarities after a first state and three refreshes, month by month and then all that is left."""
    store = BucketStore(spark, scratch_path(spark, "similarity"))
    docs = tables.review_docs(spark, folder)
    for until in (*REFRESHES, None):
        refresh_similarity(store, docs, until)
    return stored_similarity(store)


_STATE_PRODUCTS = "\nUNION ALL\n".join(
    f"""SELECT {state} AS state, a.system, b.system AS neighbor_system, sum(a.r{state} * b.r{state})::BIGINT AS shared
FROM counts a JOIN counts b USING (cust_id) GROUP BY ALL"""
    for state in range(4)
)
_BEFORE = ["inserted_at < '2017-05-01 00:00:00+00'", "inserted_at < '2017-06-01 00:00:00+00'", "inserted_at < '2017-07-01 00:00:00+00'", "true"]
REFRESH_ITEM_SIMILARITY_SQL = f"""WITH counts AS (
  SELECT cust_id, system, {", ".join(f"count(*) FILTER ({test}) AS r{state}" for state, test in enumerate(_BEFORE))}
  FROM review_docs WHERE system IS NOT NULL GROUP BY ALL
),
products AS ({_STATE_PRODUCTS}),
steps AS (
  SELECT *, lag(shared, 1, 0) OVER (PARTITION BY system, neighbor_system ORDER BY state) AS before FROM products
),
changes AS (SELECT system, neighbor_system, max(state) AS changed_in FROM steps WHERE shared != before GROUP BY ALL),
final AS (SELECT * FROM products WHERE state = 3 AND shared > 0),
norms AS (SELECT system, sqrt(shared) AS norm FROM final WHERE system = neighbor_system)
SELECT f.system, f.neighbor_system, f.shared,
       CASE WHEN f.system = f.neighbor_system THEN 1.0 ELSE f.shared / (a.norm * b.norm) END::DOUBLE AS sim, changed_in
FROM final f JOIN norms a ON a.system = f.system JOIN norms b ON b.system = f.neighbor_system
JOIN changes c ON c.system = f.system AND c.neighbor_system = f.neighbor_system"""
