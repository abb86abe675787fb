"""From review records to the rating cells every model trains on.

A customer's rating of a rule system is the number of the system's products
the customer reviewed.  The system labels are numbered densely in code-point
order (the system dictionary); the cells are kept in long form
``(user_id, item_id, rating)`` throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diceforge.operators.indexing import range_index
from diceforge.session import broadcast_bounded

CELL_COLUMNS = ["user_id", "item_id", "rating"]


# ---------------------------------------------------------------- review store side


def system_dictionary(reviews: DataFrame, system_col: str = "system", offset: int = 0) -> DataFrame:
    """Distinct non-null labels, exactly as stored, numbered from ``offset`` in code-point order.

    Columns: ``system string, item_id long``.
    """
    labels = reviews.select(F.col(system_col).alias("system"))
    return range_index(labels, "system", "item_id", offset=offset)


def encode_systems(reviews: DataFrame, dictionary: DataFrame, dictionary_size: int | None = None) -> DataFrame:
    """Replace each review's label by its dictionary id.

    Reviews with a null label give no row.  A non-null label missing from the
    dictionary fails the job instead of being dropped or nulled.
    Columns: ``doc_id, user_id, product_id, item_id``.
    """
    labelled = reviews.where(F.col("system").isNotNull())
    joined = labelled.join(broadcast_bounded(dictionary, dictionary_size), "system", "left")
    return joined.select(
        "doc_id",
        F.col("cust_id").alias("user_id"),
        "product_id",
        F.when(F.col("item_id").isNull(), F.raise_error(F.concat(F.lit("label missing from the dictionary: "), F.col("system"))))
        .otherwise(F.col("item_id"))
        .cast("long")
        .alias("item_id"),
    )


def label_counts(reviews: DataFrame, user_col: str = "cust_id") -> DataFrame:
    """Review rows per customer and exact label (null labels ignored), every row counted.

    Aggregating before the dictionary join keeps the join small; partial
    aggregation absorbs hot labels and heavy customers map-side.
    """
    return (
        reviews.where(F.col("system").isNotNull())
        .groupBy(F.col(user_col).alias("user_id"), "system")
        .agg(F.count(F.lit(1)).alias("rating"))
    )


def implicit_ratings(reviews: DataFrame, dictionary: DataFrame, dictionary_size: int | None = None) -> DataFrame:
    """Count each customer's reviews per encoded system, with no dedup and no scaling.

    Columns: ``user_id long, item_id long, rating long``; one row per pair with rating >= 1.
    """
    counts = label_counts(reviews)
    joined = counts.join(broadcast_bounded(dictionary, dictionary_size), "system", "left")
    return joined.select(
        "user_id",
        F.when(F.col("item_id").isNull(), F.raise_error(F.concat(F.lit("label missing from the dictionary: "), F.col("system"))))
        .otherwise(F.col("item_id"))
        .cast("long")
        .alias("item_id"),
        F.col("rating").cast("long"),
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Each customer's ratings as one map from item id to rating (at most one entry per system)."""
    return ratings.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("item_id"), F.col("rating")))).alias("profile")
    )


# ---------------------------------------------------------------- ratings file side


def utility_matrix(export: DataFrame, order_col: str | None = None) -> DataFrame:
    """One cell per (user, item) from exported rating lines.

    Repeated lines of a cell collapse to one.  Without ``order_col`` the lines
    of a cell must agree, otherwise the job fails; with it, the line with the
    largest ``order_col`` wins.  Cells rated 0 are absent.
    """
    keyed = export.where(F.col("user_id").isNotNull() & F.col("system_id").isNotNull())
    if order_col is None:
        cells = keyed.groupBy("user_id", F.col("system_id").alias("item_id")).agg(
            F.min("ratings").alias("_lo"), F.max("ratings").alias("_hi")
        )
        rating: Column = F.when(
            F.col("_lo") != F.col("_hi"),
            F.raise_error(F.lit("rating lines of one cell disagree; pass an order column")),
        ).otherwise(F.col("_lo"))
    else:
        cells = keyed.groupBy("user_id", F.col("system_id").alias("item_id")).agg(
            F.max_by("ratings", order_col).alias("_lo")
        )
        rating = F.col("_lo")
    return cells.select("user_id", "item_id", rating.cast("long").alias("rating")).where(
        F.col("rating").isNotNull() & (F.col("rating") != 0)
    )


def matrix_shape(export: DataFrame, user_col: str = "user_id", item_col: str = "system_id") -> DataFrame:
    """``m = max user + 1`` and ``n = max item + 1``; unused ids below the largest count."""
    return export.agg(
        (F.coalesce(F.max(user_col), F.lit(-1)) + 1).cast("long").alias("m"),
        (F.coalesce(F.max(item_col), F.lit(-1)) + 1).cast("long").alias("n"),
    )


def user_activity(cells: DataFrame) -> DataFrame:
    """Systems rated per customer (not the sum of ratings), with the total beside it."""
    return cells.groupBy("user_id").agg(
        F.countDistinct("item_id").cast("long").alias("systems"),
        F.sum("rating").cast("long").alias("total"),
    )


def distinct_users(cells: DataFrame) -> DataFrame:
    return cells.select("user_id").distinct()


def most_active_users(cells: DataFrame) -> DataFrame:
    """Every customer tied at the largest number of rated systems."""
    activity = user_activity(cells).select("user_id", "systems")
    top = activity.agg(F.max("systems").alias("_top"))
    # One row, so the broadcast is trivially bounded.
    return activity.join(F.broadcast(top), F.col("systems") == F.col("_top")).select("user_id", "systems")


def ratings_for_users(cells: DataFrame, users: DataFrame) -> DataFrame:
    """Cells of the listed users; repeats in the list change nothing."""
    return cells.join(users.select("user_id"), "user_id", "left_semi")


def subtract_entries(full: DataFrame, other: DataFrame) -> DataFrame:
    """Cells of ``full`` whose (user, item) pair is not in ``other``."""
    return full.join(other.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")


def normalize_ratings(cells: DataFrame) -> DataFrame:
    """Share of the user's reviews, fraction of the user's largest count, and log(1 + rating)."""
    per_user = cells.groupBy("user_id").agg(F.sum("rating").alias("_sum"), F.max("rating").alias("_max"))
    return cells.join(per_user, "user_id").select(
        "user_id",
        "item_id",
        "rating",
        (F.col("rating") / F.col("_sum")).alias("share"),
        (F.col("rating") / F.col("_max")).alias("scaled"),
        F.log1p(F.col("rating").cast("double")).alias("log_rating"),
    )


def rating_pairs(cells: DataFrame, keep_label: bool = True) -> DataFrame:
    """Cells as 32-bit ids with a float rating (or bare pairs); ids beyond 32 bits fail the job."""

    def as_int(name: str) -> Column:
        c = F.col(name)
        return (
            F.when((c < F.lit(-(2**31))) | (c > F.lit(2**31 - 1)), F.raise_error(F.concat(F.lit(f"{name} does not fit 32 bits: "), c.cast("string"))))
            .otherwise(c)
            .cast("int")
            .alias(name)
        )

    cols = [as_int("user_id"), as_int("item_id")]
    if keep_label:
        cols.append(F.col("rating").cast("float").alias("rating"))
    return cells.select(*cols)


def preview(cells: DataFrame, n: int = 9, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` cells in the stated order, numbered from 1 (a top-k, not a scan of all rows)."""
    order = order or ["user_id", "item_id"]
    first = cells.orderBy(*order).limit(n)
    # At most n rows remain, so this window is tiny.
    return first.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
