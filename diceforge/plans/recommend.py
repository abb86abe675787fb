"""Recommendation jobs over the review store.

``recommend_next_systems`` is the flagship: which five rule systems should each
customer try next?  Reviews -> system dictionary -> review counts -> item
cosine -> 75-member neighbourhoods -> weighted mean -> drop rated systems ->
top five per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diceforge.operators import item_cf, ratings
from diceforge.plans import store_jobs, stream_jobs
from diceforge.session import broadcast_bounded, cut_lineage, scratch_path
from diceforge.sources import saved, tables


def store_ratings(reviews: DataFrame):
    """Dictionary, its size and the review-count cells of a review store (cells persisted)."""
    dictionary = ratings.system_dictionary(reviews).persist()
    n_items = int(dictionary.count())
    cells = ratings.implicit_ratings(reviews, dictionary, n_items).persist()
    return dictionary, n_items, cells


def top_items(cells: DataFrame, n_items: int, n: int = 5, size: int = 75) -> tuple[DataFrame, DataFrame]:
    """Each customer's ``n`` unrated items with the highest item-item prediction, and the neighbourhoods used."""
    hoods = item_cf.item_neighborhoods(item_cf.item_similarity(cells, n_items), size).persist()
    return item_cf.top_unrated(item_cf.predict_item_cf(cells, hoods, n_items, size, flag_rated=True, most=n), n), hoods


def recommend_next_systems(reviews: DataFrame, n: int = 5, size: int = 75) -> DataFrame:
    """Top ``n`` unrated systems per customer by item-item cosine prediction, with labels."""
    dictionary, n_items, cells = store_ratings(reviews)
    top, _ = top_items(cells, n_items, n, size)
    return top.join(dictionary, "item_id").select("user_id", "rank", "item_id", "system", "prediction")


def recommend_event_customers(spark: SparkSession, events_path: str, reviews: DataFrame, work: str, n: int = 5, size: int = 75) -> DataFrame:
    """Top ``n`` systems for each customer on the review stream, by similarities learned from the stored reviews.

    A customer's streamed reviews and stored ones count together; labels that the store lacks are ignored.
    Called again with the same ``work`` folder, only new events are read, and the lists saved below it
    are replaced by a new version.
    """
    streamed = stream_jobs.stream_review_counts(spark, events_path, work)
    dictionary, n_items, cells = store_ratings(reviews)
    arrived = cut_lineage(streamed.join(dictionary, "system").select("user_id", "item_id", "rating"))
    known = cells.join(arrived.select("user_id").distinct(), "user_id", "left_semi")
    history = arrived.unionByName(known).groupBy("user_id", "item_id").agg(F.sum("rating").alias("rating"))
    hoods = item_cf.item_neighborhoods(item_cf.item_similarity(cells, n_items), size).persist()
    top = item_cf.top_unrated(item_cf.predict_item_cf(history, hoods, n_items, size, flag_rated=True, most=n), n)
    lists = top.join(dictionary, "item_id").select("user_id", "rank", "item_id", "system", "prediction")
    return saved.save(spark, lists, f"{work}/recommended").select(lists.columns)


def explain_recommendations(reviews: DataFrame, n: int = 5, size: int = 75) -> DataFrame:
    """The customer's own systems behind each recommendation, with their shares of its prediction.

    Columns: ``user_id, rank, system, because_system, rating, contribution``.
    """
    dictionary, n_items, cells = store_ratings(reviews)
    top, hoods = top_items(cells, n_items, n, size)
    own = cells.select("user_id", F.col("item_id").alias("neighbor_id"), "rating")
    # The customer's few own systems come first: a whole neighbourhood beside every recommendation would be far more rows.
    near = broadcast_bounded(hoods.select("item_id", "neighbor_id", "sim"), n_items * size)
    reasons = top.join(own, "user_id").join(near, ["item_id", "neighbor_id"])
    total = F.sum("sim").over(Window.partitionBy("user_id", "item_id"))
    shares = reasons.withColumn("contribution", F.col("sim") * F.col("rating") / total)
    because = dictionary.select(F.col("item_id").alias("neighbor_id"), F.col("system").alias("because_system"))
    return shares.join(dictionary, "item_id").join(because, "neighbor_id").select(
        "user_id", "rank", "system", "because_system", "rating", "contribution"
    )


def recommended_lists(reviews: DataFrame, dictionary: DataFrame, n_items: int) -> DataFrame:
    """Each customer's recommended systems in rank order: ``user_id, systems``."""
    top, _ = top_items(ratings.implicit_ratings(reviews, dictionary).persist(), n_items)
    ranked = F.sort_array(F.collect_list(F.struct("rank", "system")))
    return top.join(dictionary, "item_id").groupBy("user_id").agg(ranked["system"].alias("systems"))


def publish_changes(spark: SparkSession, lists: DataFrame, path: str) -> DataFrame:
    """Bring the lists published at ``path`` up to date and return those that differ, old beside new.

    Lists that did not change are taken over as they are.
    """
    published = saved.read_saved(spark, path)
    if published is None:
        published = spark.createDataFrame([], lists.schema)
    none = F.array().cast("array<string>")
    both = published.withColumnRenamed("systems", "_old").join(lists, "user_id", "full").select(
        "user_id", F.coalesce("_old", none).alias("old_systems"), F.coalesce("systems", none).alias("new_systems")
    )
    both = cut_lineage(both)
    saved.save(spark, both.where(F.size("new_systems") > 0).select("user_id", F.col("new_systems").alias("systems")), path)
    return both.where(F.col("old_systems") != F.col("new_systems"))


def publish_recommendation_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the lists as of the refresh cutoff, then update them with all reviews."""
    docs, path = tables.review_docs(spark, folder), scratch_path(spark, "published")
    before = docs.where(F.col("inserted_at") < F.lit(store_jobs.REFRESH_CUTOFF))
    dictionary = cut_lineage(store_jobs.extend_dictionary(ratings.system_dictionary(before).persist(), docs))
    n_items = dictionary.count()
    publish_changes(spark, recommended_lists(before, dictionary, n_items), path)
    return publish_changes(spark, recommended_lists(docs, dictionary, n_items), path)


def recommendation_coverage(reviews: DataFrame, n: int = 5, size: int = 75) -> DataFrame:
    """How the top-``n`` recommendations spread over the catalogue, one row per system.

    ``recommended_to``: customers who get the system in their top ``n``;
    ``first_choice``: customers who get it at rank 1; ``avg_rank``: its mean
    rank where recommended (null if never).  Systems never recommended are
    listed with zeros, so the share of the catalogue that recommendations
    reach can be read off directly.
    """
    dictionary, n_items, cells = store_ratings(reviews)
    top, _ = top_items(cells, n_items, n, size)
    per_item = top.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("long").alias("recommended_to"),
        F.count(F.when(F.col("rank") == 1, F.lit(1))).cast("long").alias("first_choice"),
        F.avg("rank").alias("avg_rank"),
    )
    return (
        dictionary.join(per_item, "item_id", "left")
        .select(
            "item_id",
            "system",
            F.coalesce("recommended_to", F.lit(0)).cast("long").alias("recommended_to"),
            F.coalesce("first_choice", F.lit(0)).cast("long").alias("first_choice"),
            "avg_rank",
        )
    )


def similar_systems(reviews: DataFrame, n: int = 10) -> DataFrame:
    """For each label, its ``n`` most similar other labels (sim > 0), for browsing."""
    dictionary, n_items, cells = store_ratings(reviews)
    sim = item_cf.item_similarity(cells, n_items).where(F.col("item_id") != F.col("neighbor_id"))
    names = broadcast_bounded(dictionary, n_items)
    labelled = (
        sim.join(names, "item_id")
        .join(names.select(F.col("item_id").alias("neighbor_id"), F.col("system").alias("neighbor_system")), "neighbor_id")
    )
    order = Window.partitionBy("system").orderBy(F.round("sim", 12).desc(), F.col("neighbor_system").asc())
    return (
        labelled.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("system", "rank", "neighbor_system", "sim")
    )


# ---------------------------------------------------------------- jobs over a table folder


def recommend_next_systems_job(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_next_systems(tables.review_docs(spark, folder))


def recommend_event_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    events = tables.table_path(folder, tables.REVIEW_EVENTS)
    return recommend_event_customers(spark, events, tables.review_docs(spark, folder), scratch_path(spark, "event-customers"))


def explain_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    return explain_recommendations(tables.review_docs(spark, folder))


def recommendation_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return recommendation_coverage(tables.review_docs(spark, folder))


def similar_systems_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_systems(tables.review_docs(spark, folder))


# Reference SQL (DuckDB): cells, cosine and neighbourhoods of the store, then the ranking of each customer's items.
HOOD_CTE = """dict AS (
  SELECT system, (row_number() OVER (ORDER BY system) - 1)::BIGINT AS item_id
  FROM (SELECT DISTINCT system FROM review_docs WHERE system IS NOT NULL)
),
cells AS (
  SELECT r.cust_id::BIGINT AS user_id, d.item_id, count(*)::DOUBLE AS rating
  FROM review_docs r JOIN dict d ON r.system = d.system
  GROUP BY ALL
),
gram AS (
  SELECT a.item_id AS i, b.item_id AS j, sum(a.rating * b.rating) AS dot
  FROM cells a JOIN cells b ON a.user_id = b.user_id GROUP BY ALL
),
norms AS (SELECT i, sqrt(dot) AS nrm FROM gram WHERE i = j),
sim AS (
  SELECT g.i, g.j, CASE WHEN g.i = g.j THEN 1.0 ELSE g.dot / (a.nrm * b.nrm) END AS sim
  FROM gram g JOIN norms a ON g.i = a.i JOIN norms b ON g.j = b.i WHERE g.dot > 0
),
hood AS (
  SELECT * FROM (
    SELECT i, j, sim, row_number() OVER (PARTITION BY i ORDER BY round(sim, 12) DESC, j DESC) AS rk FROM sim
  ) WHERE rk <= 75
)"""


def top_five_sql(history: str) -> str:
    """The five best unrated systems for the ``user_id, item_id, rating`` rows of ``history``."""
    return f"""pred AS (
  SELECT c.user_id, h.i AS item_id, sum(h.sim * c.rating) / sum(h.sim) AS prediction
  FROM {history} c JOIN hood h ON c.item_id = h.j GROUP BY ALL
),
unrated AS (
  SELECT p.* FROM pred p ANTI JOIN {history} c ON p.user_id = c.user_id AND p.item_id = c.item_id
  WHERE p.prediction > 0
),
ranked AS (
  SELECT user_id, item_id, prediction,
         row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 12) DESC, item_id) AS rank
  FROM unrated
)
SELECT r.user_id, r.rank::INTEGER AS rank, r.item_id, d.system, r.prediction
FROM ranked r JOIN dict d ON r.item_id = d.item_id
WHERE r.rank <= 5"""


RECOMMEND_NEXT_SYSTEMS_SQL = f"WITH {HOOD_CTE}, {top_five_sql('cells')}"

RECOMMEND_EVENT_CUSTOMERS_SQL = f"""WITH {stream_jobs.EVENT_WINNERS_CTE}, {HOOD_CTE},
arrived AS (SELECT v.cust_id AS user_id, d.item_id, count(*)::DOUBLE AS rating FROM valid v JOIN dict d ON v.system = d.system GROUP BY ALL),
history AS (
  SELECT user_id, item_id, sum(rating) AS rating
  FROM (FROM arrived UNION ALL FROM cells WHERE user_id IN (SELECT user_id FROM arrived)) GROUP BY ALL
), {top_five_sql('history')}"""

SIMILAR_SYSTEMS_SQL = """
WITH dict AS (
  SELECT system, (row_number() OVER (ORDER BY system) - 1)::BIGINT AS item_id
  FROM (SELECT DISTINCT system FROM review_docs WHERE system IS NOT NULL)
),
cells AS (
  SELECT r.cust_id AS user_id, d.item_id, count(*)::DOUBLE AS rating
  FROM review_docs r JOIN dict d ON r.system = d.system GROUP BY ALL
),
gram AS (
  SELECT a.item_id AS i, b.item_id AS j, sum(a.rating * b.rating) AS dot
  FROM cells a JOIN cells b ON a.user_id = b.user_id GROUP BY ALL
),
norms AS (SELECT i, sqrt(dot) AS nrm FROM gram WHERE i = j),
sim AS (
  SELECT g.i, g.j, g.dot / (a.nrm * b.nrm) AS sim
  FROM gram g JOIN norms a ON g.i = a.i JOIN norms b ON g.j = b.i WHERE g.dot > 0 AND g.i <> g.j
),
ranked AS (
  SELECT d1.system, d2.system AS neighbor_system, s.sim,
         row_number() OVER (PARTITION BY d1.system ORDER BY round(s.sim, 12) DESC, d2.system) AS rank
  FROM sim s JOIN dict d1 ON s.i = d1.item_id JOIN dict d2 ON s.j = d2.item_id
)
SELECT system, rank::INTEGER AS rank, neighbor_system, sim FROM ranked WHERE rank <= 10
"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH top AS ({RECOMMEND_NEXT_SYSTEMS_SQL}),
dict AS (
  SELECT system, (row_number() OVER (ORDER BY system) - 1)::BIGINT AS item_id
  FROM (SELECT DISTINCT system FROM review_docs WHERE system IS NOT NULL)
),
per_item AS (
  SELECT item_id, count(*)::BIGINT AS recommended_to,
         count(*) FILTER (WHERE rank = 1)::BIGINT AS first_choice, avg(rank) AS avg_rank
  FROM top GROUP BY item_id
)
SELECT d.item_id, d.system, coalesce(p.recommended_to, 0)::BIGINT AS recommended_to,
       coalesce(p.first_choice, 0)::BIGINT AS first_choice, p.avg_rank
FROM dict d LEFT JOIN per_item p ON d.item_id = p.item_id
"""
