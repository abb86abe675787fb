"""Typed reads of the four raw tables the recommender works from.

Each table is one Parquet dataset below a folder given by the caller.  The
readers select only the columns the jobs use, so that Parquet column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_DOCS = "review_docs"
CRAWL_PAGES = "crawl_pages"
RATING_EXPORT = "rating_export"
REVIEW_EVENTS = "review_events"

REVIEW_DOCS_SCHEMA = (
    "doc_id string, cust_id long, product_id long, system string, review string, inserted_at timestamp"
)
CRAWL_PAGES_SCHEMA = "page_id long, url string, fetched_at timestamp, http_status int, html string"
RATING_EXPORT_SCHEMA = "user_id long, system_id long, ratings long"
REVIEW_EVENTS_SCHEMA = (
    "event_id long, event_time timestamp, received_at timestamp, source string, payload string"
)

SCHEMAS = {
    REVIEW_DOCS: REVIEW_DOCS_SCHEMA,
    CRAWL_PAGES: CRAWL_PAGES_SCHEMA,
    RATING_EXPORT: RATING_EXPORT_SCHEMA,
    REVIEW_EVENTS: REVIEW_EVENTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def review_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVIEW_DOCS)


def crawl_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CRAWL_PAGES)


def rating_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RATING_EXPORT)


def review_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVIEW_EVENTS)
