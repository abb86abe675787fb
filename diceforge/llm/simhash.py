"""SimHash near-duplicate groups, found through covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of its word shingles' hashes. Two
documents are near copies if their fingerprints differ in at most ``radius`` bits. The search is
exact: see :func:`covering_masks`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diceforge.llm.components import connected_components
from diceforge.session import cut_lineage

BITS = 64
HASH_SEED = 42

# Bit b of byte value v, so that votes for a bit are a dot product with the counts of byte values.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(data: bytes | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of one UTF-8 text; 0 if the text is null or has no words.

    A-Z are lower-cased, words are split at ASCII white space, and repeated shingles vote
    repeatedly. A text shorter than one shingle is hashed whole.
    """
    words = data.lower().split() if data else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return _majority([xxhash.xxh64_intdigest(joined, HASH_SEED)])
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    digest = xxhash.xxh64_intdigest
    ends = (ends[shingle_words - 1 :] - 1).tolist()
    return _majority([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)])


def _majority(hashes: list[int]) -> int:
    by_byte = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed 64-bit column, ready for Spark's bit operators."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return fingerprints.asNondeterministic()(text.cast("binary"))


def fingerprint_text(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as 16 hexadecimal digits."""
    return _as_text(fingerprint_column(text, shingle_words))


def _as_text(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two values within ``radius`` differing bits agree under some mask.

    Every bit position gets a non-zero label of ``radius + 1`` bits, and each non-zero vector of
    that length gives the mask of the positions whose label has an odd overlap with it. The labels
    of ``radius`` positions cannot span the whole space, so some vector has an even overlap with
    all of them, and its mask ignores every differing bit. Each mask keeps about half of the bits.
    """
    vectors = range(1, 2 ** (radius + 1))
    labels = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in vectors]


def finer_masks(mask: int, radius: int) -> list[int]:
    """``mask`` extended by each of ``radius + 1`` parts of its free bits.

    Values that agree under ``mask`` and differ in at most ``radius`` bits agree in one of the parts.
    """
    free = [i for i in range(BITS) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[part :: radius + 1]) for part in range(radius + 1)]


def near_links(prints: DataFrame, radius: int = 3, bucket_limit: int = 512) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct values of column ``print`` within ``radius`` bits.

    Values meet in buckets, one per mask and masked value. A bucket gives a link from each member to
    the smallest member it can reach there, never all pairs. A bucket of more than ``bucket_limit``
    members is dealt out again under finer masks, which lose no pair; when ``radius`` bits are left
    free, a bucket cannot hold more than ``2 ** radius`` values, so this ends.
    """
    if bucket_limit < 2**radius:
        raise ValueError("bucket_limit must be at least 2 ** radius")
    spark, masks, found = prints.sparkSession, covering_masks(radius), None
    rows = prints.select("print", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    while True:
        rows = rows.withColumn("masked", F.col("print").bitwiseAND(F.col("mask"))).repartition("mask", "masked")
        sizes = rows.groupBy("mask", "masked").agg(F.count("*").alias("members")).filter("members > 1")
        shared = cut_lineage(rows.join(sizes, ["mask", "masked"]))
        links = (
            shared.filter(F.col("members") <= bucket_limit)
            .groupBy("mask", "masked")
            .agg(F.collect_list("print").alias("prints"))
            .select(F.inline(_bucket_links(radius)("prints")))
            .distinct()
        )
        found = links if found is None else found.unionByName(links)
        large = shared.filter(F.col("members") > bucket_limit)
        masks = [row[0] for row in large.select("mask").distinct().collect()]
        if not masks:
            return found
        finer = spark.createDataFrame([(m, _signed(x)) for m in masks for x in finer_masks(m, radius)], "mask long, finer long")
        rows = large.join(F.broadcast(finer), "mask").select("print", F.col("finer").alias("mask")).distinct()


def _signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


def _bucket_links(radius: int):
    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(buckets: pd.Series) -> pd.Series:
        return pd.Series([_stars(np.sort(np.asarray(prints)), radius) for prints in buckets])

    return links


def _stars(prints: np.ndarray, radius: int) -> list[dict]:
    near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= radius
    smallest = np.arange(len(prints))
    while True:
        reached = np.where(near, smallest[None, :], len(prints)).min(axis=1)
        if (reached == smallest).all():
            return [{"a": a, "b": b} for a, b in zip(prints.tolist(), prints[smallest].tolist()) if a != b]
        smallest = reached


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in the group. Null, empty and blank texts have the fingerprint
    zero and so form one group with all that lies near zero. Null ids are kept; a group of only null
    ids has a null ``component_id``. Other columns of ``docs`` are ignored.
    """
    marked = cut_lineage(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("print"))
    )
    distinct = marked.groupBy("print").agg(F.min("id").alias("first"))
    linked = connected_components(near_links(distinct.select("print"), radius)).withColumnRenamed("node", "print")
    linked = linked.join(distinct, "print")
    groups = linked.join(linked.groupBy("component").agg(F.min("first").alias("smallest")), "component")
    smallest = distinct.join(groups.select("print", "smallest"), "print", "left").select(
        "print", F.coalesce("smallest", "first").alias("component_id")
    )
    return marked.join(smallest, "print").select(
        F.col("id").alias(id_col), _as_text(F.col("print")).alias("fingerprint"), "component_id"
    )
