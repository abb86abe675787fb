"""Item-item cosine collaborative filtering.

``sim(i, j) = sum_u r_ui r_uj / (|r_i| |r_j|)`` with no centring; the norms run
over every user.  The numerator is the item Gram matrix ``X^T X`` of the
user-by-item rating matrix.  The item ids are cut into tiles of fixed width.
Each task multiplies its users' cells of one pair of tiles at a time as dense
matrices and emits one partial sum per item pair; a grouped sum adds the
partials.  Task memory is one product of two tiles, whatever the number of
items or the users' activity.

Predictions multiply each user's ratings by the neighbourhood weights.  The
users are dealt into blocks, each block gets its own copy of the neighbourhoods,
and a task adds up a few users at a time, so that the products of ratings and
weights are never stored or sent.  In a very large catalogue a block gets the
weights of the items that its users rated only.

Where an item either was chosen or not, :func:`nearest_by_common_users` finds the
neighbourhoods of a large catalogue without listing the pairs of items: a task has
all users of its items, and so adds up an item's whole row and keeps the nearest.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diceforge.functions.hashing import u01
from diceforge.session import BROADCAST_BYTE_LIMIT, broadcast_bounded, scalar

GRAM_SCHEMA = "item_id long, neighbor_id long, dot double"
TILE_WIDTH = 512
MIN_TASKS_PER_TILE_PAIR = 4  # so that the users of two popular tiles do not all meet in one task
CELLS_PER_BLOCK = 50_000  # rating cells whose users are predicted together
PRODUCTS_AT_ONCE = 2_000_000  # numbers that one step of a block's predictions holds
DENSE_FROM = 16  # a block adds up in a full matrix of users and items unless that has so many times more cells than products


def _tile_products(width: int):
    """Sums of products over a task's users, for rows ordered by their pair of tiles."""

    def dense(cells: pa.ListArray) -> np.ndarray:
        flat = cells.flatten()
        users = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
        block = np.zeros((len(cells), width))
        np.add.at(block, (users, flat.field("column").to_numpy()), flat.field("rating").to_numpy())
        return block

    def item_pairs(tiles: tuple[int, int], sums: np.ndarray) -> pa.RecordBatch:
        i, j = np.nonzero(np.triu(sums) if tiles[0] == tiles[1] else sums)
        columns = [i + tiles[0] * width, j + tiles[1] * width, sums[i, j]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item_id", "neighbor_id", "dot"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, None
        for batch in batches:
            tiles = np.column_stack([batch["tile"].to_numpy(), batch["other_tile"].to_numpy()])
            starts = np.flatnonzero(np.r_[True, (tiles[1:] != tiles[:-1]).any(axis=1)]) if len(tiles) else []
            for start, end in zip(starts, [*starts[1:], len(tiles)]):
                pair = tuple(tiles[start].tolist())
                if pair != current:
                    if current is not None:
                        yield item_pairs(current, sums)
                    current, sums = pair, np.zeros((width, width))
                rows = batch.slice(start, end - start)
                sums += dense(rows["cells"]).T @ dense(rows["other_cells"])
        if current is not None:
            yield item_pairs(current, sums)

    return run


def item_gram(cells: DataFrame, tile_width: int = TILE_WIDTH, n_items: int | None = None) -> DataFrame:
    """Upper triangle (diagonal included) of the item Gram matrix: ``item_id <= neighbor_id``.

    Where the catalogue (``n_items``) takes several tiles, each pair of tiles goes to a few tasks, and each task adds up
    a few pairs of tiles. So the partial sums do not multiply with the number of tasks.
    """
    partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    cell = F.struct(
        (F.col("item_id") % tile_width).cast("int").alias("column"), F.col("rating").cast("double").alias("rating")
    )
    per_user = (
        cells.repartition(partitions, "user_id")
        .groupBy("user_id", F.floor(F.col("item_id") / tile_width).alias("tile"))
        .agg(F.collect_list(cell).alias("cells"))
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("tile", "cells")).alias("tiles"))
    )
    tile_pairs = (
        per_user.select("user_id", "tiles", F.explode("tiles").alias("one"))
        .select("user_id", "one", F.explode("tiles").alias("other"))
        .where("one.tile <= other.tile")
        .select(
            "one.tile", "one.cells", F.col("other.tile").alias("other_tile"), F.col("other.cells").alias("other_cells"), "user_id"
        )
    )
    tiles = math.ceil((n_items or 0) / tile_width)
    if tiles > 1:
        groups = max(MIN_TASKS_PER_TILE_PAIR, partitions // (tiles * (tiles + 1) // 2))
        tile_pairs = tile_pairs.repartition(partitions, "tile", "other_tile", F.pmod(F.xxhash64("user_id"), F.lit(groups)))
    tile_pairs = tile_pairs.drop("user_id").sortWithinPartitions("tile", "other_tile")
    partials = tile_pairs.mapInArrow(_tile_products(tile_width), GRAM_SCHEMA)
    return partials.groupBy("item_id", "neighbor_id").agg(F.sum("dot").alias("dot"))


def item_similarity(cells: DataFrame, n_items: int | None = None) -> DataFrame:
    """Cosine similarity for every ordered item pair with sim > 0, each item with itself at 1.

    Columns: ``item_id long, neighbor_id long, sim double``.
    """
    products = item_gram(cells, n_items=n_items).where(F.col("dot") > 0).persist()
    return cosine_from_products(products, n_items).drop("dot")


def cosine_from_products(products: DataFrame, n_items: int | None = None) -> DataFrame:
    """Add ``sim`` to the sums of products ``dot`` of :func:`item_gram`, and give each pair in both orders.

    Other columns are kept. ``products`` is read three times, so it should be stored or persisted.
    """
    norms = products.where(F.col("item_id") == F.col("neighbor_id")).select(
        F.col("item_id").alias("_i"), F.sqrt("dot").alias("_norm")
    )
    cosine = F.least(F.lit(1.0), F.col("dot") / (F.col("_ni") * F.col("_norm")))  # rounding may pass 1
    upper = (
        products.where(F.col("dot") > 0)
        .join(broadcast_bounded(norms, n_items), F.col("item_id") == F.col("_i"))
        .drop("_i")
        .withColumnRenamed("_norm", "_ni")
        .join(broadcast_bounded(norms, n_items), F.col("neighbor_id") == F.col("_i"))
        .withColumn("sim", F.when(F.col("item_id") == F.col("neighbor_id"), F.lit(1.0)).otherwise(cosine))
        .select(*products.columns, "sim")
    )
    swapped = {"item_id": "neighbor_id", "neighbor_id": "item_id"}
    mirrored = upper.where(F.col("item_id") != F.col("neighbor_id")).select(
        *[F.col(swapped.get(name, name)).alias(name) for name in upper.columns]
    )
    return upper.unionByName(mirrored)


def item_neighborhoods(sim: DataFrame, size: int = 75, include_self: bool = True) -> DataFrame:
    """The ``size`` most similar items of each item (itself included unless asked otherwise).

    Order: sim rounded to 12 decimals descending, then neighbour id descending.
    Columns: ``item_id, rank, neighbor_id, sim``.
    """
    rows = sim if include_self else sim.where(F.col("item_id") != F.col("neighbor_id"))
    order = Window.partitionBy("item_id").orderBy(F.round("sim", 12).desc(), F.col("neighbor_id").desc())
    return (
        rows.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= size)
        .select("item_id", "rank", "neighbor_id", "sim")
    )


def _nearest_rows(size: int):
    """Neighbourhoods of one block's items from the items of every user who has one of them."""

    def run(users: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("item_id")
        items, norm = counts["item_id"].to_numpy(), np.sqrt(counts["users"].to_numpy())
        own = np.flatnonzero(counts["own"].to_numpy())
        lists = users["items"].combine_chunks()
        ends = np.r_[0, lists.value_lengths().to_numpy().cumsum()].astype(np.int64)
        chosen = np.searchsorted(items, lists.flatten().to_numpy()).astype(np.int32)
        is_own = np.zeros(len(items), bool)
        is_own[own] = True
        cells = np.flatnonzero(is_own[chosen])  # where the users' lists name one of the block's items
        cells = cells[np.argsort(chosen[cells], kind="stable")]
        user = np.searchsorted(ends, cells, side="right") - 1
        begins, stops = (np.searchsorted(chosen[cells], own, side=side) for side in ("left", "right"))
        found = []
        for item, begin, stop in zip(own, begins, stops):
            low = ends[user[begin:stop]]
            n = ends[user[begin:stop] + 1] - low
            met = np.sort(chosen[np.arange(n.sum()) + np.repeat(low - n.cumsum() + n, n)])
            starts = np.flatnonzero(np.r_[True, met[1:] != met[:-1]]) if len(met) else np.zeros(0, int)
            other, common = met[starts], np.diff(np.r_[starts, len(met)])
            sim = np.minimum(1.0, common / (norm[item] * norm[other]))  # rounding may pass 1
            others = other != item
            other, sim = np.r_[other[others], item], np.r_[sim[others], 1.0]
            rounded = sim.round(12)
            if len(sim) > size:
                near = np.flatnonzero(rounded >= np.partition(rounded, -size)[-size])
                other, sim, rounded = other[near], sim[near], rounded[near]
            best = np.lexsort((-other, -rounded))[:size]
            found.append((np.full(len(best), item), np.arange(1, len(best) + 1), other[best], sim[best]))
        item, rank, other, sim = (np.concatenate(part) for part in zip(*found)) if found else [np.zeros(0, int)] * 3 + [np.zeros(0)]
        return pa.table({"item_id": items[item], "rank": rank.astype(np.int32), "neighbor_id": items[other], "sim": sim})

    return run


def nearest_by_common_users(chosen: DataFrame, size: int = 75) -> DataFrame:
    """:func:`item_neighborhoods` by cosine of distinct ``user_id, item_id`` pairs, for catalogues of any size.

    The items are dealt into blocks. A block gets the item lists of all users who chose one of its items, adds up the
    common users of one item with all others at a time and returns the nearest. What is sent is a copy of a user's
    list per block at most; the pairs of items, whose number grows with the square of the lists, are not.
    """
    partitions = int(chosen.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    blocks = chosen.sparkSession.range(partitions).withColumnRenamed("id", "block")
    block_of = lambda item: F.pmod(item, F.lit(partitions)).cast("long")
    counts = chosen.groupBy("item_id").agg(F.count(F.lit(1)).alias("users")).crossJoin(F.broadcast(blocks))
    lists = chosen.groupBy("user_id").agg(F.collect_list("item_id").alias("items")).where(F.size("items") > 1)
    needed = F.explode(F.array_distinct(F.transform("items", block_of))).alias("block")
    by_block = lists.select(needed, "items").repartition(partitions, "block").groupBy("block")
    copies = counts.withColumn("own", block_of(F.col("item_id")) == F.col("block")).repartition(partitions, "block").groupBy("block")
    return by_block.cogroup(copies).applyInArrow(_nearest_rows(size), "item_id long, rank int, neighbor_id long, sim double")


def _block_predictions(average: bool, flag_rated: bool, most: int | None):
    """Predictions for one block of users from their cells and the neighbourhoods."""

    def run(cells: pa.Table, hoods: pa.Table) -> pa.Table:
        encoded = pc.dictionary_encode(cells["user_id"].combine_chunks(), null_encoding="encode")
        order = np.argsort(encoded.indices.to_numpy(), kind="stable")
        user, rated_item = encoded.indices.to_numpy()[order], cells["item_id"].to_numpy()[order]
        rating = cells["rating"].to_numpy()[order]
        near = hoods.sort_by("neighbor_id").combine_chunks()
        neighbor, lists = near["neighbor_id"].to_numpy(), near["near"].combine_chunks()
        ends = np.r_[0, lists.value_lengths().to_numpy().cumsum()].astype(np.int64)
        flat = lists.flatten()
        sim = flat.field("sim").to_numpy()
        items, target = np.unique(flat.field("item_id").to_numpy(), return_inverse=True)
        first = ends[np.searchsorted(neighbor, rated_item)]
        counts = ends[np.searchsorted(neighbor, rated_item, side="right")] - first

        found = []
        starts = np.flatnonzero(np.r_[True, user[1:] != user[:-1]]) if len(user) and len(items) else np.zeros(0, int)
        products = np.add.reduceat(counts, starts) if len(starts) else starts
        dense = len(starts) * len(items) <= DENSE_FROM * products.sum()
        work = (np.maximum(products, len(items)) if dense else products).cumsum()
        for slice_starts in np.split(starts, np.flatnonzero(np.diff(work // PRODUCTS_AT_ONCE)) + 1) if len(starts) else []:
            low, users = slice_starts[0], len(slice_starts)
            high = np.searchsorted(user, user[slice_starts[-1]], side="right")
            row, n = user[low:high] - user[low], counts[low:high]
            entry = np.arange(n.sum()) + np.repeat(first[low:high] - n.cumsum() + n, n)
            at = np.repeat(row, n) * len(items) + target[entry]
            cell, size = at, users * len(items)
            if not dense:
                cells_met, cell = np.unique(at, return_inverse=True)
                size = len(cells_met)
            total = np.bincount(cell, sim[entry] * np.repeat(rating[low:high], n), size)
            weight = np.bincount(cell, sim[entry], size)
            score = np.divide(total, weight, out=np.zeros_like(total), where=weight > 0) if average else total
            column = np.searchsorted(items, rated_item[low:high]).clip(max=len(items) - 1)
            known = items[column] == rated_item[low:high]
            own = row[known] * len(items) + column[known]
            rated = np.zeros(size, bool)
            rated[own if dense else np.flatnonzero(np.isin(cells_met, own))] = True
            kept = weight > 0
            if most is not None:
                kept &= ~rated & (score > 0)
                if dense and len(items) > most:  # only what reaches the user's last place needs sorting
                    order = np.where(kept, -score.round(12), np.inf).reshape(users, -1)
                    kept &= (order <= np.partition(order, most - 1, axis=1)[:, most - 1 : most]).ravel()
            kept = np.flatnonzero(kept)
            rows, columns = np.divmod(kept if dense else cells_met[kept], len(items))
            score, rated = score[kept], rated[kept]
            if most is not None:
                best = np.lexsort((columns, -score.round(12), rows))
                best = best[np.arange(len(best)) - np.searchsorted(rows[best], rows[best]) < most]
                rows, columns, score, rated = rows[best], columns[best], score[best], rated[best]
            found.append((rows + user[low], items[columns], score, rated))
        empty = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0, bool))]
        users, ids, scores, flags = (np.concatenate(part) for part in zip(*(found or empty)))
        columns = {"user_id": encoded.dictionary.take(pa.array(users)), "item_id": ids, "prediction": scores}
        return pa.table(columns | ({"rated": flags} if flag_rated else {}))

    return run


def predict_item_cf(
    history: DataFrame,
    neighborhoods: DataFrame,
    n_items: int | None = None,
    size: int | None = None,
    flag_rated: bool = False,
    average: bool = True,
    most: int | None = None,
) -> DataFrame:
    """Similarity-weighted mean of each user's ratings over each item's neighbourhood.

    For user u and item i, S is the set of i's neighbours that u rated;
    ``prediction = sum_S sim * r / sum_S sim``.  Pairs with empty S are 0 and not
    listed.  With ``flag_rated`` a boolean ``rated`` column tells whether u rated i,
    computed in the same step (no extra join). With ``average=False`` the prediction is ``sum_S sim * r``.
    A caller that goes on to :func:`top_unrated` says with ``most`` how many items it will take; rows that
    cannot be among them may then be left out.
    Columns: ``user_id, item_id, prediction`` (+ ``rated``).
    """
    partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    # Each block gets a copy of the weights, so their number follows the cells and the cores, not the shuffle partitions.
    cores = history.sparkSession.sparkContext.defaultParallelism
    blocks = max(2 * min(partitions, cores), math.ceil(history.count() / CELLS_PER_BLOCK))
    block = F.pmod(F.xxhash64("user_id"), F.lit(blocks)).alias("block")
    rated = history.where(F.col("item_id").isNotNull()).select("user_id", "item_id", F.col("rating").cast("double").alias("rating"), block)
    near = neighborhoods.groupBy("neighbor_id").agg(F.collect_list(F.struct("item_id", "sim")).alias("near"))
    if n_items is None or size is None or n_items * size * 32 > BROADCAST_BYTE_LIMIT:
        copies = rated.select(F.col("block").alias("for_block"), F.col("item_id").alias("neighbor_id")).distinct().join(near, "neighbor_id")
    else:
        copies = near.crossJoin(F.broadcast(history.sparkSession.range(blocks).withColumnRenamed("id", "for_block")))
    user_type = history.schema["user_id"].dataType.simpleString()
    schema = f"user_id {user_type}, item_id long, prediction double" + (", rated boolean" if flag_rated else "")
    by_block = rated.repartition(partitions, "block").groupBy("block")
    copies = copies.select("for_block", "neighbor_id", "near").repartition(partitions, "for_block").groupBy("for_block")
    return by_block.cogroup(copies).applyInArrow(_block_predictions(average, flag_rated, most), schema)


def top_unrated(predictions: DataFrame, n: int = 5) -> DataFrame:
    """Each user's ``n`` unrated items with the highest positive prediction.

    Predictions are compared rounded to 12 decimals, ties by smaller item id.
    Expects the ``rated`` flag of :func:`predict_item_cf`.
    """
    order = Window.partitionBy("user_id").orderBy(F.round("prediction", 12).desc(), F.col("item_id").asc())
    return (
        predictions.where(~F.col("rated") & (F.col("prediction") > 0))
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("user_id", "rank", "item_id", "prediction")
    )


def predict_pairs(history: DataFrame, neighborhoods: DataFrame, pairs: DataFrame, n_items: int | None = None,
                  size: int | None = None) -> DataFrame:
    """Item-item predictions for given ``user_id, item_id`` pairs only, 0 where no neighbour was rated.

    Starts from the pairs: each pair meets at most ``size`` neighbours, and only
    those are looked up in the user's history, so the work is bounded by
    pairs x size whatever the size of the catalogue.
    Columns: the pair columns plus ``prediction`` and ``prediction_from_others``, which leaves the user's
    own rating of the item out.
    """
    bound = None if n_items is None or size is None else n_items * size
    hood = broadcast_bounded(neighborhoods.select("item_id", F.col("neighbor_id").alias("_nb"), "sim"), bound)
    keys = pairs.select("user_id", "item_id").distinct()
    rated = history.select("user_id", F.col("item_id").alias("_nb"), F.col("rating").cast("double").alias("_r"))
    weighted, other = F.col("sim") * F.col("_r"), F.col("_nb") != F.col("item_id")
    means = (
        keys.join(hood, "item_id")
        .join(rated, ["user_id", "_nb"])
        .groupBy("user_id", "item_id")
        .agg(
            F.try_divide(F.sum(weighted), F.sum("sim")).alias("prediction"),
            F.try_divide(F.sum(F.when(other, weighted)), F.sum(F.when(other, F.col("sim")))).alias("prediction_from_others"),
        )
    )
    return pairs.join(means, ["user_id", "item_id"], "left").fillna(0.0, ["prediction", "prediction_from_others"])


def approx_item_similarity(cells: DataFrame, threshold: float = 0.05, seed: int = 11, oversample: float = 100.0) -> DataFrame:
    """Cosine similarity estimated by DIMSUM sampling (Zadeh and Goel), for very large catalogues.

    Each rating cell of item j is kept with probability ``p_j = min(1, sqrt(g) / |c_j|)``
    and scaled by ``1 / min(sqrt(g), |c_j|)``, with ``g = oversample * ln(n) / threshold``;
    the Gram matrix of the kept, scaled cells is then an unbiased estimate of
    the cosine matrix.  Items whose norm is below ``sqrt(g)`` keep every cell,
    so their pairs are exact; heavy items are thinned, which bounds the work
    by the catalogue size instead of the number of users.  Pairs with no
    common user never appear.  Draws hash (seed, user, item), so a run is
    repeatable.
    Columns: ``item_id long, neighbor_id long, sim double`` for both orders, item != neighbour.
    """
    stats = cells.groupBy("item_id").agg(F.sqrt(F.sum(F.col("rating").cast("double") ** 2)).alias("_norm"))
    n_items = int(scalar(stats.agg(F.coalesce(F.max("item_id"), F.lit(-1)) + 1)))
    if n_items <= 0:
        return cells.sparkSession.createDataFrame([], "item_id long, neighbor_id long, sim double")
    gamma = oversample * math.log(max(n_items, 2)) / threshold
    root = math.sqrt(gamma)
    sampled = (
        cells.join(broadcast_bounded(stats, n_items), "item_id")
        .where(u01(seed, "user_id", "item_id") < F.least(F.lit(1.0), F.lit(root) / F.col("_norm")))
        .select("user_id", "item_id", (F.col("rating") / F.least(F.lit(root), F.col("_norm"))).alias("rating"))
    )
    upper = item_gram(sampled, n_items=n_items).where(F.col("item_id") != F.col("neighbor_id"))
    est = upper.select("item_id", "neighbor_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("dot"))).alias("sim"))
    mirrored = est.select(F.col("neighbor_id").alias("item_id"), F.col("item_id").alias("neighbor_id"), "sim")
    return est.unionByName(mirrored)
