"""Removal of benchmark passages from training documents.

Benchmark items are cut into windows of ten words. The hashes of these windows are broadcast, every
window of every document is looked up among them, and a hit counts only if the words are equal.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diceforge.session import cut_lineage

# Words are runs of ASCII digits and letters and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_array(text: Column) -> Column:
    """The normalised words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), f"{NO_WORD}+"), "")


def benchmark_windows(benchmark: DataFrame, window: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of all items: ``hash``, ``window_words`` and ``items``, the ids that hold it.

    An item of fewer words than a window is one window; an item without words has none.
    """
    items = benchmark.select(F.col(id_col).alias("item"), word_array(F.col(text_col)).alias("words")).filter("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    cut = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("window_words"))
    return cut.groupBy("window_words").agg(F.collect_set("item").alias("items")).withColumn("hash", F.xxhash64("window_words"))


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_windows: int = 200_000,
) -> DataFrame:
    """Look up every window of every document among those of ``benchmark`` (``item_id``, ``text``).

    Returns a row per row of ``docs``: ``id_col``, ``text_hash``, ``n_words``, ``hits`` (positions from
    0 of all words inside a benchmark window, ascending) and ``items`` (ids of the items found, as
    strings in order). A null text has no words. At most ``broadcast_windows`` windows are broadcast
    at a time; a larger benchmark is looked up in as many rounds as that takes.
    """
    windows = cut_lineage(benchmark_windows(benchmark, window))
    sizes = [row[0] for row in windows.select(F.size("window_words")).distinct().collect()] or [window]
    rounds = max(1, -(-windows.count() // broadcast_windows))
    words = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.xxhash64(F.col(text_col)).alias("text_hash"),
        word_array(F.col(text_col)).alias("words"),
    )
    if rounds > 1:
        words = cut_lineage(words)  # so that every round sees the same row numbers

    def hashes(size: int) -> Column:
        # The leading null stands for the document itself, so that one without hits keeps a row.
        starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - (size - 1))).otherwise(F.array().cast("array<int>"))
        return F.concat(F.array(F.lit(None).cast("long")), F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, size))))

    by_size = words.select(
        "row", "id", "text_hash", "words",
        F.inline(F.array(*(F.struct(F.lit(size).alias("span"), hashes(size).alias("hashes")) for size in sizes))),
    )
    scanned = by_size.select("row", "id", "text_hash", "words", "span", F.posexplode("hashes").alias("at", "hash"))
    found = None
    for part in range(rounds):
        known = windows.filter(F.pmod("hash", F.lit(rounds)) == part).withColumnRenamed("hash", "known_hash")
        # Words are compared after the join: as a join key they would be cut out for every window.
        verified = F.slice("words", F.greatest("at", F.lit(1)), F.col("span")) == F.col("window_words")
        matched = scanned.join(F.broadcast(known), F.col("hash") == F.col("known_hash"), "left")
        matched = matched.filter((F.col("at") == 0) | F.col("known_hash").isNotNull() & verified)
        matched = matched.select("row", "id", "text_hash", F.size("words").alias("n_words"), "at", "span", "items")
        found = matched if found is None else found.unionByName(matched)
    inside = F.when(F.col("at") > 0, F.sequence(F.col("at") - 1, F.col("at") + F.col("span") - 2))
    grouped = found.groupBy("row").agg(
        F.first("id").alias("id"),
        F.first("text_hash").alias("text_hash"),
        F.first("n_words").alias("n_words"),
        F.collect_set(inside).alias("hits"),
        F.collect_set("items").alias("items"),
    )
    return grouped.select(
        F.col("id").alias(id_col), "text_hash", "n_words",
        F.array_sort(F.array_distinct(F.flatten("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten("items")).cast("array<string>")).alias("items"),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """``docs`` without the benchmark's passages; all columns stay.

    ``remove`` is ``documents`` to drop every document with a hit, or ``spans`` to cut the hit words
    out of its text, each with the punctuation and space that follows it.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    hits = find_benchmark_words(docs, benchmark, id_col=id_col, text_col=text_col, **options).filter("size(hits) > 0")
    hits = hits.select(F.col(id_col).alias("hit_id"), F.col("text_hash").alias("hit_hash"), F.col("hits").alias("hit_words"))
    hits = hits.dropDuplicates(["hit_id", "hit_hash"])
    left, right = docs.alias("docs"), hits.alias("found")
    same = F.col(f"docs.{id_col}").eqNullSafe(F.col("found.hit_id")) & (
        F.xxhash64(F.col(f"docs.{text_col}")) == F.col("found.hit_hash")
    )
    if remove == "documents":
        return left.join(right, same, "left_anti")
    text, cut = F.col(f"docs.{text_col}"), F.col("found.hit_words")
    pieces = F.regexp_extract_all(text, F.lit(f"({WORD}+{NO_WORD}*)"), F.lit(1))
    kept = F.filter(pieces, lambda piece, i: ~F.array_contains(cut, i))
    cleaned = F.concat(F.regexp_extract(text, f"^{NO_WORD}*", 0), F.array_join(kept, ""))
    columns = [F.when(cut.isNull(), text).otherwise(cleaned).alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns]
    return left.join(right, same, "left").select(*columns)
