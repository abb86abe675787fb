"""Jobs over the review store: scanning, the system dictionary, counting, exporting and upkeep.

Each ``*_job(spark, folder)`` reads the tables below ``folder``.  Jobs that
must leave files behind (exports, appends, saved dictionaries) write below
the session's shared checkpoint folder, one fresh folder per run.
"""

from __future__ import annotations

import uuid

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.functions.labels import label_norm
from diceforge.operators import ratings
from diceforge.operators.indexing import ordered_index
from diceforge.session import broadcast_bounded, scratch_path
from diceforge.sources import ratings_file, review_store, saved, tables

UTC = dt.timezone.utc
APPEND_CUTOFF = dt.datetime(2017, 6, 1, tzinfo=UTC)
REFRESH_CUTOFF = dt.datetime(2017, 7, 1, tzinfo=UTC)
RESUME_STOP_ID = 1_368_860

DICT_CTE = """dict AS (
  SELECT system, (row_number() OVER (ORDER BY system) - 1)::BIGINT AS item_id
  FROM (SELECT DISTINCT system FROM review_docs WHERE system IS NOT NULL))"""


# ---------------------------------------------------------------- scan and dictionary


def read_review_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_store.read_reviews(spark, tables.table_path(folder, tables.REVIEW_DOCS))


READ_REVIEW_STORE_SQL = "SELECT doc_id, cust_id AS user_id, product_id, system, review FROM review_docs"


def system_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.system_dictionary(tables.review_docs(spark, folder))


SYSTEM_DICTIONARY_SQL = f"WITH {DICT_CTE} SELECT system, item_id FROM dict"


def encode_systems_job(spark: SparkSession, folder: str) -> DataFrame:
    docs = tables.review_docs(spark, folder)
    dictionary = ratings.system_dictionary(docs).persist()
    return ratings.encode_systems(docs, dictionary, dictionary.count())


ENCODE_SYSTEMS_SQL = f"""WITH {DICT_CTE}
SELECT r.doc_id, r.cust_id AS user_id, r.product_id, d.item_id FROM review_docs r JOIN dict d ON r.system = d.system"""


def implicit_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    docs = tables.review_docs(spark, folder)
    dictionary = ratings.system_dictionary(docs).persist()
    return ratings.implicit_ratings(docs, dictionary, dictionary.count())


IMPLICIT_RATINGS_SQL = f"""WITH {DICT_CTE}
SELECT r.cust_id AS user_id, d.item_id, count(*)::BIGINT AS rating
FROM review_docs r JOIN dict d ON r.system = d.system GROUP BY ALL"""


def user_profile_map_job(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_profiles(implicit_ratings_job(spark, folder))


def load_or_build_dictionary(spark: SparkSession, reviews: DataFrame, path: str, refresh: bool = False) -> DataFrame:
    """The saved dictionary at ``path``, or a freshly built and saved one."""
    return saved.load_or_build(spark, path, lambda: ratings.system_dictionary(reviews), refresh=refresh)


def load_or_build_dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "dictionary") + "/dictionary"
    docs = tables.review_docs(spark, folder)
    load_or_build_dictionary(spark, docs, path)
    # The second call finds the saved rows and returns them without reading the store.
    return load_or_build_dictionary(spark, docs, path).select("system", "item_id")


# ---------------------------------------------------------------- export


def export_ratings(spark: SparkSession, reviews: DataFrame, out_dir: str, refresh: bool = False) -> DataFrame:
    """Build (or reuse) the dictionary and counts of a review store and write the ratings file.

    Layout below ``out_dir``: ``dictionary/`` and ``counts/`` (Parquet), and
    ``ratings/version=*`` (pipe-separated text, CR LF).  Returns the counts.
    """
    dictionary = load_or_build_dictionary(spark, reviews, f"{out_dir}/dictionary", refresh)

    def build_counts() -> DataFrame:
        d = dictionary.persist()
        return ratings.implicit_ratings(reviews, d, d.count())

    counts = saved.load_or_build(spark, f"{out_dir}/counts", build_counts, refresh=refresh)
    # The file has the version of the counts it holds; one whose write was stopped gets a folder beside it.
    version = saved.finished_versions(spark, f"{out_dir}/counts")[-1]
    if not any(name.startswith(version) for name in saved.finished_versions(spark, f"{out_dir}/ratings")):
        ratings_file.write_ratings_csv(counts, f"{out_dir}/ratings/{version}-{uuid.uuid4().hex[:8]}")
    return counts.select("user_id", "item_id", "rating")


def export_system_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_ratings(spark, tables.review_docs(spark, folder), scratch_path(spark, "export"))


EXPORT_SYSTEM_RATINGS_SQL = IMPLICIT_RATINGS_SQL


# ---------------------------------------------------------------- resuming a crawl


def high_water_mark_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_store.high_water_mark(tables.review_docs(spark, folder))


HIGH_WATER_MARK_SQL = "SELECT coalesce(max(cust_id), 0)::BIGINT AS last FROM review_docs"


def pending_ids(spark: SparkSession, reviews: DataFrame, stop_id: int) -> DataFrame:
    """Every integer id with ``last < id < stop_id``, read from the store's high-water mark at start."""
    last = int(review_store.high_water_mark(reviews).first()["last"])
    if stop_id <= last + 1:
        return spark.range(0).select(F.col("id").cast("long").alias("cust_id"))
    return spark.range(last + 1, stop_id).select(F.col("id").cast("long").alias("cust_id"))


def resume_crawl_pending_job(spark: SparkSession, folder: str) -> DataFrame:
    return pending_ids(spark, tables.review_docs(spark, folder), RESUME_STOP_ID)


RESUME_CRAWL_PENDING_SQL = f"""SELECT unnest(generate_series(last + 1, {RESUME_STOP_ID - 1}))::BIGINT AS cust_id
FROM (SELECT coalesce(max(cust_id), 0) AS last FROM review_docs)"""


# ---------------------------------------------------------------- store upkeep


def dedupe_review_store(spark: SparkSession, docs: DataFrame, out_path: str) -> DataFrame:
    """Keep the first document per (customer, product) and write the cleaned store."""
    cleaned = review_store.first_per_pair(docs)
    cleaned.write.parquet(out_path)
    return spark.read.parquet(out_path)


def dedupe_review_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_review_store(spark, tables.review_docs(spark, folder), scratch_path(spark, "dedupe"))


DEDUPE_REVIEW_STORE_SQL = """SELECT cust_id, product_id, doc_id, system, review, inserted_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_id, product_id ORDER BY inserted_at, doc_id) AS rn,
         count(*) OVER (PARTITION BY cust_id, product_id)::BIGINT AS copies
  FROM review_docs) WHERE rn = 1"""


def append_reviews_keyed(spark: SparkSession, docs: DataFrame, cutoff: dt.datetime, store_path: str) -> DataFrame:
    """Store = documents before ``cutoff``; append the rest, keyed on (customer, product), twice.

    The second append must add nothing; the appended store is returned.
    """
    docs.where(F.col("inserted_at") < F.lit(cutoff)).select(*review_store.STORE_COLUMNS).write.parquet(store_path)
    incoming = docs.where(F.col("inserted_at") >= F.lit(cutoff)).select(*review_store.STORE_COLUMNS)
    review_store.append_reviews(spark, store_path, incoming)
    again = review_store.append_reviews(spark, store_path, incoming)
    if again:
        raise RuntimeError(f"a repeated append added {again} rows")
    return spark.read.schema(tables.REVIEW_DOCS_SCHEMA).parquet(store_path)


def append_reviews_keyed_job(spark: SparkSession, folder: str) -> DataFrame:
    return append_reviews_keyed(spark, tables.review_docs(spark, folder), APPEND_CUTOFF, scratch_path(spark, "append"))


APPEND_REVIEWS_KEYED_SQL = """WITH store AS (SELECT * FROM review_docs WHERE inserted_at < TIMESTAMPTZ '2017-06-01 00:00:00+00'),
incoming AS (SELECT * FROM review_docs WHERE inserted_at >= TIMESTAMPTZ '2017-06-01 00:00:00+00'),
fresh AS (SELECT i.* FROM incoming i ANTI JOIN store s ON i.cust_id = s.cust_id AND i.product_id = s.product_id),
firsts AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_id, product_id ORDER BY inserted_at, doc_id) AS rn FROM fresh) WHERE rn = 1)
SELECT doc_id, cust_id, product_id, system, review, inserted_at FROM store
UNION ALL SELECT doc_id, cust_id, product_id, system, review, inserted_at FROM firsts"""


# ---------------------------------------------------------------- label review and popularity


def system_popularity(docs: DataFrame) -> DataFrame:
    """Reviews, distinct reviewers and distinct products per exact label, ranked by reviews."""
    labelled = docs.where(F.col("system").isNotNull())
    stats = labelled.groupBy("system").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.countDistinct("cust_id").cast("long").alias("reviewers"),
        F.countDistinct("product_id").cast("long").alias("products"),
    )
    ranked = ordered_index(stats, [F.col("reviews").desc(), F.col("system").asc()], "_pos")
    return ranked.select("system", "reviews", "reviewers", "products", (F.col("_pos") + 1).cast("int").alias("rank"))


def system_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    return system_popularity(tables.review_docs(spark, folder))


SYSTEM_POPULARITY_SQL = """SELECT system, count(*)::BIGINT AS reviews, count(DISTINCT cust_id)::BIGINT AS reviewers,
       count(DISTINCT product_id)::BIGINT AS products,
       (row_number() OVER (ORDER BY count(*) DESC, system))::INTEGER AS rank
FROM review_docs WHERE system IS NOT NULL GROUP BY system"""


def approx_reviewers_per_system(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct reviewers per label by HyperLogLog++ in one pass (relative standard deviation ``rsd``).

    The sketch is merged map-side, so a hot label costs no more than any other,
    and repeated reviews by one customer never change the estimate.
    """
    return (
        docs.where(F.col("system").isNotNull())
        .groupBy("system")
        .agg(F.approx_count_distinct("cust_id", rsd).cast("long").alias("reviewers_est"))
    )


def approx_reviewers_per_system_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_reviewers_per_system(tables.review_docs(spark, folder))


def system_label_variants(docs: DataFrame) -> DataFrame:
    """Labels whose normalized form is shared by another distinct label, with their row counts."""
    counts = docs.where(F.col("system").isNotNull()).groupBy("system").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    normed = counts.withColumn("norm", label_norm("system")).persist()
    shared = normed.groupBy("norm").agg(F.count(F.lit(1)).alias("_labels")).where(F.col("_labels") >= 2).select("norm")
    return normed.join(shared, "norm", "left_semi").select("system", "norm", "rows")


def system_label_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return system_label_variants(tables.review_docs(spark, folder))


# ---------------------------------------------------------------- time-based views


def time_split_ratings(docs: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Train counts before ``cutoff`` and test counts from it on, under one dictionary of all rows."""
    dictionary = ratings.system_dictionary(docs).persist()
    size = dictionary.count()
    split = F.when(F.col("inserted_at") < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))
    counts = (
        docs.where(F.col("system").isNotNull())
        .groupBy(split.alias("split"), F.col("cust_id").alias("user_id"), "system")
        .agg(F.count(F.lit(1)).cast("long").alias("rating"))
    )
    return counts.join(broadcast_bounded(dictionary, size), "system").select("split", "user_id", "item_id", "rating")


def time_split_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return time_split_ratings(tables.review_docs(spark, folder), REFRESH_CUTOFF)


TIME_SPLIT_RATINGS_SQL = f"""WITH {DICT_CTE}
SELECT CASE WHEN r.inserted_at < TIMESTAMPTZ '2017-07-01 00:00:00+00' THEN 'train' ELSE 'test' END AS split,
       r.cust_id AS user_id, d.item_id, count(*)::BIGINT AS rating
FROM review_docs r JOIN dict d ON r.system = d.system GROUP BY ALL"""


def extend_dictionary(old: DataFrame, reviews: DataFrame) -> DataFrame:
    """Keep every old id; number labels not in ``old`` after its largest id, in code-point order."""
    top = old.agg(F.coalesce(F.max("item_id"), F.lit(-1)).alias("top")).first()["top"]
    fresh = reviews.where(F.col("system").isNotNull()).select("system").distinct().join(old.select("system"), "system", "left_anti")
    added = ordered_index(fresh, [F.col("system").asc()], "item_id", offset=int(top) + 1)
    return old.select("system", "item_id").unionByName(added.select("system", "item_id"))


COUNTS_SCHEMA = "user_id long, item_id long, rating long, changed boolean, counted_until_us long"


def refresh_ratings(spark: SparkSession, docs: DataFrame, out_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Fold the reviews stored since the last refresh into the ratings saved below ``out_dir``.

    Reads only reviews whose ``inserted_at`` lies between the ``until`` of the last refresh and this one's
    (default: just after the newest review). Labels keep their ids; new ones get the next ids in code-point
    order. The ratings are saved together with the time up to which they count, so a refresh that was
    stopped can be repeated. Returns every cell; ``changed`` marks those that this refresh added or raised.
    """
    stored = F.unix_micros("inserted_at")
    end = round(until.timestamp() * 1_000_000) if until else docs.agg(F.max(stored) + 1).first()[0]
    earlier = saved.read_saved(spark, f"{out_dir}/counts")
    if earlier is None:
        earlier = spark.createDataFrame([], COUNTS_SCHEMA)
    start = earlier.agg(F.max("counted_until_us")).first()[0]
    fresh = docs if end is None else docs.where(F.col("inserted_at") < F.timestamp_micros(F.lit(end)))
    if start is not None:
        fresh = fresh.where(F.col("inserted_at") >= F.timestamp_micros(F.lit(start)))

    known = saved.read_saved(spark, f"{out_dir}/dictionary")
    if known is None:
        known = spark.createDataFrame([], "system string, item_id long")
    dictionary = saved.save(spark, extend_dictionary(known, fresh), f"{out_dir}/dictionary")
    added = ratings.implicit_ratings(fresh, dictionary).withColumnRenamed("rating", "_added")
    counts = earlier.select("user_id", "item_id", "rating").join(added, ["user_id", "item_id"], "full").select(
        "user_id",
        "item_id",
        (F.coalesce("rating", F.lit(0)) + F.coalesce("_added", F.lit(0))).cast("long").alias("rating"),
        F.col("_added").isNotNull().alias("changed"),
        F.lit(end if start is None or end is None else max(start, end)).cast("long").alias("counted_until_us"),
    )
    return saved.save(spark, counts, f"{out_dir}/counts").select("user_id", "item_id", "rating", "changed")


def refresh_ratings_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    docs, out_dir = tables.review_docs(spark, folder), scratch_path(spark, "upsert")
    refresh_ratings(spark, docs, out_dir, until=REFRESH_CUTOFF)
    return refresh_ratings(spark, docs, out_dir)


REFRESH_RATINGS_UPSERT_SQL = """WITH old_dict AS (
  SELECT system, (row_number() OVER (ORDER BY system) - 1)::BIGINT AS item_id
  FROM (SELECT DISTINCT system FROM review_docs WHERE system IS NOT NULL AND inserted_at < TIMESTAMPTZ '2017-07-01 00:00:00+00')),
new_labels AS (SELECT DISTINCT system FROM review_docs WHERE system IS NOT NULL AND system NOT IN (SELECT system FROM old_dict)),
dict AS (SELECT * FROM old_dict UNION ALL
  SELECT system, ((SELECT coalesce(max(item_id), -1) FROM old_dict) + row_number() OVER (ORDER BY system))::BIGINT FROM new_labels),
old_cells AS (SELECT r.cust_id AS user_id, d.item_id, count(*) AS rating FROM review_docs r JOIN old_dict d ON r.system = d.system
  WHERE r.inserted_at < TIMESTAMPTZ '2017-07-01 00:00:00+00' GROUP BY ALL),
cells AS (SELECT r.cust_id AS user_id, d.item_id, count(*)::BIGINT AS rating FROM review_docs r JOIN dict d ON r.system = d.system GROUP BY ALL)
SELECT c.user_id, c.item_id, c.rating, (o.rating IS NULL OR o.rating <> c.rating) AS changed
FROM cells c LEFT JOIN old_cells o ON c.user_id = o.user_id AND c.item_id = o.item_id"""
