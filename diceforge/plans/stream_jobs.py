"""Jobs over the review event stream: per-customer counts, hourly activity and ingest.

Each job runs its streams to completion over what is available
(``availableNow``) and returns the resulting table; scheduled again, the same
checkpoints pick up only new files.  See ``diceforge.streaming.review_events``
for how repeated and late copies are resolved on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.session import scratch_path
from diceforge.sources import tables
from diceforge.sources.bucket_store import BucketStore
from diceforge.streaming import review_events as rev
from diceforge.streaming import review_versions


def resolve_event_copies(spark: SparkSession, events_path: str, work: str, consumers: dict | None = None) -> None:
    """Run copy resolution over the events into ``work``: the change log, the quarantine and one delta table per consumer."""
    every = {"quarantine": rev.quarantine_rows, **(consumers or {})}
    with rev.durable_state_store(spark):
        rev.resolve_copies(spark, rev.read_event_stream(spark, events_path), work, f"{work}/checkpoints/changes", every)


def quarantined_events(spark: SparkSession, work: str) -> DataFrame:
    """Events whose current winning copy is invalid: ``event_id, payload, reason``."""
    winners = rev.current_winners(rev.read_change_log(spark, work))
    return winners.where(~F.col("valid")).select("event_id", "payload", "reason")


def stream_review_counts(spark: SparkSession, events_path: str, work: str) -> DataFrame:
    """Distinct valid events per customer and exact system label.

    Columns: ``user_id long, system string, rating long``.
    """
    resolve_event_copies(spark, events_path, work, {"counts": rev.count_deltas})
    return rev.counts_from_deltas(spark.read.schema(COUNT_DELTA_SCHEMA).parquet(f"{work}/counts"))


def stream_system_activity_hourly(spark: SparkSession, events_path: str, work: str) -> DataFrame:
    """Distinct valid events and reviewers per system and UTC hour of ``event_time``.

    Columns: ``system string, window_start timestamp, events long, reviewers long``.
    """
    resolve_event_copies(spark, events_path, work, {"hourly": rev.hourly_deltas})
    return rev.hourly_from_deltas(spark.read.schema(HOURLY_DELTA_SCHEMA).parquet(f"{work}/hourly"))


COUNT_DELTA_SCHEMA = "user_id long, system string, delta long, batch_id long"
HOURLY_DELTA_SCHEMA = "system string, window_start_us long, user_id long, delta long, batch_id long"


def ingest_review_events(spark: SparkSession, events_path: str, store_path: str) -> DataFrame:
    """Follow the events into the review store at ``store_path``, each distinct event once.

    A better copy that arrives in a later run corrects the store, and invalid events are set aside (see
    ``diceforge.streaming.review_versions``). Returns the valid events:
    ``event_id, cust_id, product_id, system, review, event_time``.
    """
    store = BucketStore(spark, store_path)
    review_versions.follow_events(store, events_path, f"{store_path}/checkpoint")
    return review_versions.valid_events(store)


# ---------------------------------------------------------------- jobs over a table folder


def stream_review_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    events = tables.table_path(folder, tables.REVIEW_EVENTS)
    return stream_review_counts(spark, events, scratch_path(spark, "stream-counts"))


def stream_system_activity_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    events = tables.table_path(folder, tables.REVIEW_EVENTS)
    return stream_system_activity_hourly(spark, events, scratch_path(spark, "stream-hourly"))


def ingest_review_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest into a new review store in the scratch space."""
    return ingest_review_events(spark, tables.table_path(folder, tables.REVIEW_EVENTS), scratch_path(spark, "ingest-events"))


# Reference SQL (DuckDB): copies resolved by earliest arrival, then validity on the winning payload.
EVENT_WINNERS_CTE = """winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, encode(payload), event_time) AS rn
    FROM review_events) WHERE rn = 1
),
valid AS (
  SELECT event_id, event_time,
         (payload ->> '$.cust_id')::BIGINT AS cust_id,
         (payload ->> '$.product_id')::BIGINT AS product_id,
         payload ->> '$.system' AS system,
         CASE WHEN json_type(payload, '$.review') = 'VARCHAR' THEN payload ->> '$.review'
              WHEN json_type(payload, '$.review') IN ('NULL') OR json_type(payload, '$.review') IS NULL THEN NULL
              ELSE json(payload -> '$.review')::VARCHAR END AS review
  FROM winners
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.cust_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(payload ->> '$.cust_id' AS BIGINT) IS NOT NULL
    AND json_type(payload, '$.product_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(payload ->> '$.product_id' AS BIGINT) IS NOT NULL
    AND json_type(payload, '$.system') = 'VARCHAR'
)"""

STREAM_REVIEW_COUNTS_SQL = f"""WITH {EVENT_WINNERS_CTE}
SELECT cust_id AS user_id, system, count(*)::BIGINT AS rating FROM valid GROUP BY ALL"""

STREAM_SYSTEM_ACTIVITY_HOURLY_SQL = f"""WITH {EVENT_WINNERS_CTE}
SELECT system, date_trunc('hour', event_time) AS window_start,
       count(*)::BIGINT AS events, count(DISTINCT cust_id)::BIGINT AS reviewers
FROM valid GROUP BY ALL"""

INGEST_REVIEW_EVENTS_SQL = f"""WITH {EVENT_WINNERS_CTE}
SELECT event_id, cust_id, product_id, system, review, event_time FROM valid"""
