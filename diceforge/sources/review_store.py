"""The review store: reading it, appending to it safely, and cleaning repeated documents.

The store is a Parquet table of review documents ``(doc_id, cust_id,
product_id, system, review, inserted_at)``.  Crawls that restart after a stop
re-insert documents for pairs already stored, so appends are keyed on
``(cust_id, product_id)``: a rerun of the same append adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.sources.tables import REVIEW_DOCS_SCHEMA

STORE_COLUMNS = ["doc_id", "cust_id", "product_id", "system", "review", "inserted_at"]


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet", order_by: str | None = None) -> DataFrame:
    """Scan the whole store with a fixed schema, naming the customer column ``user_id``.

    ``order_by`` (``user_id`` or ``system``) only orders the rows; the row set
    never depends on it.
    """
    docs = spark.read.schema(REVIEW_DOCS_SCHEMA).format(fmt).load(path)
    out = docs.select("doc_id", F.col("cust_id").alias("user_id"), "product_id", "system", "review")
    if order_by is not None:
        if order_by not in ("user_id", "system"):
            raise ValueError("order_by must be 'user_id' or 'system'")
        out = out.orderBy(F.col(order_by).asc(), F.col("doc_id").asc())
    return out


def high_water_mark(reviews: DataFrame, user_col: str = "cust_id") -> DataFrame:
    """One row: ``last`` = the largest stored customer id, 0 for an empty store."""
    return reviews.agg(F.coalesce(F.max(user_col), F.lit(0)).cast("long").alias("last"))


def first_per_pair(docs: DataFrame) -> DataFrame:
    """One document per (cust_id, product_id): the earliest ``inserted_at``, ties by smallest ``doc_id``.

    A grouped ``min`` over a struct whose leading fields are the ordering keys:
    partial aggregation collapses a hot pair map-side instead of sending all its
    copies to one task.  Adds ``copies``, the number of documents of the pair.
    """
    picked = docs.groupBy("cust_id", "product_id").agg(
        F.min(F.struct("inserted_at", "doc_id", "system", "review")).alias("_first"),
        F.count(F.lit(1)).cast("long").alias("copies"),
    )
    return picked.select(
        "cust_id",
        "product_id",
        F.col("_first.doc_id").alias("doc_id"),
        F.col("_first.system").alias("system"),
        F.col("_first.review").alias("review"),
        F.col("_first.inserted_at").alias("inserted_at"),
        "copies",
    )


def new_records(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming documents whose pair is not stored yet, one per pair (the first by time, then doc id)."""
    fresh = incoming.join(store.select("cust_id", "product_id").distinct(), ["cust_id", "product_id"], "left_anti")
    return first_per_pair(fresh).select(*STORE_COLUMNS)


def append_reviews(spark: SparkSession, store_path: str, incoming: DataFrame) -> int:
    """Append the new records of ``incoming`` to the store at ``store_path``; returns rows appended.

    The anti join reads the store as it is before the write, so rerunning the
    same append after a stop adds nothing twice.
    """
    store = spark.read.schema(REVIEW_DOCS_SCHEMA).parquet(store_path)
    additions = new_records(store, incoming).persist()
    added = additions.count()
    if added:
        additions.write.mode("append").parquet(store_path)
    additions.unpersist()
    return added
