"""Ratings that follow the review stream, under the system ids that trained models know.

The dictionary of systems is frozen when the models are trained. Each batch of events is joined to it, and changes the
counts of its customers only. What the events of earlier batches said is kept in the store, not in the stream, so the
stream needs no growing state, and a copy that arrives years late still corrects the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.operators import ratings
from diceforge.plans.store_jobs import DICT_CTE
from diceforge.plans.stream_jobs import STREAM_REVIEW_COUNTS_SQL
from diceforge.session import cut_lineage, scratch_path
from diceforge.sources import saved, tables
from diceforge.sources.bucket_store import BucketStore
from diceforge.streaming.review_events import parse_payload
from diceforge.streaming.review_versions import EventChanges, View, follow_events

STREAMED_SCHEMA = "user_id long, item_id long, streamed long"
UNKNOWN_SCHEMA = "event_id long, label string"


def rating_view(dictionary: DataFrame) -> View:
    """Keeps ``streamed``, the valid events per customer and system, and ``unknown``, the events whose label has no id."""

    def updates(store: BucketStore, changes: EventChanges) -> dict:
        signed = lambda events, sign: parse_payload(events).filter("valid").select(
            F.col("cust_id").alias("user_id"), "system", F.lit(sign).cast("long").alias("streamed")
        )
        change = signed(changes.better, 1).unionByName(signed(changes.before(), -1)).join(dictionary, "system")
        summed = lambda rows: rows.groupBy("user_id", "item_id").agg(F.sum("streamed").alias("streamed")).filter("streamed != 0")
        change = cut_lineage(summed(change).withColumn("bucket", store.bucket_of("user_id")))
        touched = [row.bucket for row in change.select("bucket").distinct().collect()]
        counts = summed(store.read("streamed", STREAMED_SCHEMA, touched).unionByName(change.drop("bucket")))
        labelled = parse_payload(changes.rows).filter("valid").select("event_id", F.col("system").alias("label"), "bucket")
        unknown = labelled.join(dictionary.select(F.col("system").alias("label")), "label", "left_anti")
        return {
            "streamed": (counts.withColumn("bucket", store.bucket_of("user_id")), touched),
            "unknown": (unknown.select("event_id", "label", "bucket"), changes.touched),
        }

    return updates


def live_ratings(stored: DataFrame, store: BucketStore) -> DataFrame:
    """Stored ratings and streamed counts together: ``user_id, item_id, rating, streamed``."""
    streamed = store.read("streamed", STREAMED_SCHEMA)
    count = lambda name: F.coalesce(F.col(name), F.lit(0))
    return stored.join(streamed, ["user_id", "item_id"], "full").select(
        "user_id", "item_id", (count("rating") + count("streamed")).alias("rating"), count("streamed").alias("streamed")
    )


def events_of_unknown_systems(store: BucketStore) -> DataFrame:
    return store.read("unknown", UNKNOWN_SCHEMA)


def live_system_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Freeze dictionary and ratings of the review store, then follow the event stream."""
    path, docs = scratch_path(spark, "live-ratings"), tables.review_docs(spark, folder)
    dictionary = saved.save(spark, ratings.system_dictionary(docs), f"{path}/dictionary")
    stored = saved.save(spark, ratings.implicit_ratings(docs, dictionary), f"{path}/ratings")
    store = BucketStore(spark, f"{path}/events")
    follow_events(store, tables.table_path(folder, tables.REVIEW_EVENTS), f"{path}/checkpoint", rating_view(dictionary))
    return live_ratings(stored, store)


LIVE_SYSTEM_RATINGS_SQL = f"""WITH {DICT_CTE},
stored AS (SELECT r.cust_id AS user_id, d.item_id, count(*) AS rating FROM review_docs r JOIN dict d ON r.system = d.system GROUP BY ALL),
streamed AS (SELECT s.user_id, d.item_id, s.rating AS streamed FROM ({STREAM_REVIEW_COUNTS_SQL}) s JOIN dict d ON s.system = d.system)
SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.item_id, b.item_id) AS item_id,
       (coalesce(rating, 0) + coalesce(streamed, 0))::BIGINT AS rating, coalesce(streamed, 0)::BIGINT AS streamed
FROM stored a FULL JOIN streamed b ON a.user_id = b.user_id AND a.item_id = b.item_id"""
