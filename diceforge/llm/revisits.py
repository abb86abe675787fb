"""Resolution of "not modified" captures in a web archive.

A crawler that asks for a page again may get status 304 and no body. Such a revisit stands for the
latest full response captured earlier under the same canonical URL, provided that their validators
agree. It takes that response's body, and its headers updated by those that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diceforge.session import cut_lineage

# Header fields that describe one message or its body, which a 304 response must not change.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: without scheme, leading ``www.``, default port and fragment.

    The host is lower-cased, an empty path becomes ``/``, and query parameters are sorted.
    """
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i)(https?:)?//", "")
    host = F.regexp_extract(plain, "^[^/?]*", 0)
    rest = F.substr(plain, F.length(host) + 1)
    host = F.regexp_replace(F.regexp_replace(F.lower(host), r":(80|443)?$", ""), r"^www\.", "")
    path = F.regexp_extract(rest, r"^[^?]*", 0)
    query = F.regexp_extract(rest, r"\?(.+)$", 1)
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), ordered)))


def _validators(headers: Column) -> Column:
    """Entity tag without its weakness mark, and time of the last change."""
    return F.struct(
        F.regexp_replace(headers["etag"], "^W/", "").alias("etag"), headers["last-modified"].alias("modified")
    )


def latest_response(captures: DataFrame) -> DataFrame:
    """As-of join: for each revisit in (``url``, ``at``, ``id``, ``full``, ``validators``), the latest earlier full one.

    Captures are sorted over all partitions by URL and time. Each partition looks back within itself,
    and what the partitions before it last saw of a URL is carried over. So a URL with any share of the
    captures is spread over many tasks.
    """
    order = ["at", "full", "id"]  # a response captured at the same instant as a revisit is not earlier
    ranged = captures.repartitionByRange("url", *order)
    ranged = cut_lineage(ranged.withColumn("part", F.spark_partition_id()))
    response = F.when(F.col("full"), F.struct("at", "id", "validators"))
    within = Window.partitionBy("part", "url").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = ranged.withColumn("response", F.last(response, ignorenulls=True).over(within)).filter("not full")
    before = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ranged.groupBy("url", "part")
        .agg(F.max(response).alias("newest"))
        .withColumn("carried", F.last("newest", ignorenulls=True).over(before))
        .filter("carried is not null")
        .select("url", "part", "carried")
    )
    return seen.join(carried, ["url", "part"], "left").select(
        "id", "validators", F.coalesce("response", "carried").alias("response")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve every capture with status 304 among all captures.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``, ``headers`` (a map with
    lower-case names) and ``body``; other columns are ignored. Full responses have status 200 and a body.
    Returns a row per revisit: ``record_id``, ``outcome``, ``refers_to`` (the response's record),
    ``headers`` and ``body``. The outcome is ``resolved``, ``changed`` if the entity tags differ (or the
    times of the last change, where one side has no tag), ``unchecked`` if no validator is on both sides,
    or ``missing`` if there is no earlier response or the revisit lacks a URL or time. Only resolved
    revisits get a body; the others keep their own headers. Records should have distinct ids; where rows
    repeat one, a single row of each kind counts.
    """
    known = captures.select(
        F.col("record_id").alias("id"), "url", F.col("captured_at").alias("at"), "status", "headers", "body"
    ).filter("id is not null")
    full = F.coalesce((F.col("status") == 200) & F.col("body").isNotNull(), F.lit(False))
    wanted = known.filter("status = 304")
    events = known.filter(full | (F.col("status") == 304)).select(
        canonical_url(F.col("url")).alias("url"), "at", "id", full.alias("full"), _validators(F.col("headers")).alias("validators")
    )
    found = latest_response(events.filter("url is not null and at is not null")).dropDuplicates(["id"])
    own, stored = F.col("validators"), F.col("response.validators")
    same_tag, same_time = own["etag"] == stored["etag"], own["modified"] == stored["modified"]
    same = F.coalesce(same_tag, same_time)
    outcome = F.when(F.col("response").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    found = found.select("id", outcome.alias("outcome"), F.col("response.id").alias("refers_to"))
    revisits = wanted.select("id", F.col("headers").alias("own_headers")).dropDuplicates(["id"]).join(found, "id", "left")
    responses = known.filter(full).select(F.col("id").alias("source"), "headers", "body").dropDuplicates(["source"])
    resolved = F.col("outcome") == "resolved"
    joined = revisits.join(responses, resolved & (F.col("refers_to") == F.col("source")), "left")
    none = F.create_map().cast("map<string,string>")
    old, new = F.coalesce("headers", none), F.coalesce("own_headers", none)
    changes = F.map_filter(new, lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter(old, lambda name, _: ~F.map_contains_key(changes, name))
    return joined.select(
        F.col("id").alias("record_id"),
        F.coalesce("outcome", F.lit("missing")).alias("outcome"),
        "refers_to",
        F.when(resolved, F.map_concat(kept, changes)).otherwise(F.col("own_headers")).alias("headers"),
        "body",
    )
