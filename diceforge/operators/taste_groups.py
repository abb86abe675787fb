"""Customers and systems grouped by shared taste, with the strength of each pair of groups learned from the data.

The matrix holds ``ln(1 + rating)`` where a customer rated a system and 0 elsewhere. Groups on both sides are sought so
that every block (a customer group with a system group) is as constant as possible: the sum of squared differences
between the matrix and the block means. With one side's groups fixed, an id of the other side is judged by its total in
each of them, so zeros are never listed: a half-pass is one join and one grouped sum over the rated cells.

The search ends in a local minimum that depends on where it starts, so several starts run side by side in the same jobs
and the lowest wins. A start spreads its first groups over ids that differ: the next centre is drawn with a chance in
proportion to its squared distance from the nearest centre (k-means++). Rows that are alike therefore start in one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diceforge.functions.hashing import u01
from diceforge.session import scratch_path

# Numbers that a customer's row is condensed to before the first groups are drawn.
PROJECTIONS = 12
MEMBERS_SCHEMA = "side string, id long, group int, strengths array<double>"


@dataclass
class TasteGroups:
    """``members``: side, id, group, strengths; ``strengths``: one row a pair of groups; ``sums``: the sum after each half-pass."""

    members: DataFrame
    strengths: DataFrame
    sums: DataFrame


def _distances(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances (ids, starts, centres); 0 where only rounding keeps two apart."""
    apart = ((profiles[:, :, None] - centres) ** 2).sum(axis=3)
    return np.where(apart > 1e-18 * (1 + (profiles**2).sum(axis=2)[:, :, None]), apart, 0.0)


def _first_groups(rows: DataFrame, starts: int, groups: int, seed: int) -> DataFrame:
    """``rows`` (id, profiles) with ``groups``: per start the nearest of the centres drawn among the rows.

    ``profiles`` holds one profile a start, one after another.
    """
    shaped = lambda batch: np.stack(batch["profiles"].to_list()).reshape(len(batch), starts, -1)
    centres = None  # starts, centres so far, numbers

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each batch's draw for every start: the smallest of exponential draws over their weights is a draw by weight."""
        for batch in batches:
            if len(batch):
                profiles, draws = shaped(batch), -np.log(np.stack(batch["draws"].to_list()) + 1e-10)
                weights = np.ones_like(draws) if centres is None else _distances(profiles, centres).min(axis=2)
                draws = np.where(weights > 0, draws / np.where(weights > 0, weights, 1), np.inf)
                at, every = draws.argmin(axis=0), np.arange(starts)
                yield pd.DataFrame({"start": every, "draw": draws[at, every], "id": batch["id"].to_numpy()[at], "profile": list(profiles[at, every])})

    for turn in range(groups):
        draws = F.array(*[u01(seed, start, turn, "id") for start in range(starts)]).alias("draws")
        picks = rows.select("id", "profiles", draws).mapInPandas(drawn, "start int, draw double, id long, profile array<double>")
        best = picks.groupBy("start").agg(F.min_by("profile", F.struct("draw", "id")).alias("centre")).orderBy("start").collect()
        found = np.array([row.centre for row in best])[:, None]
        centres = found if centres is None else np.concatenate([centres, found], axis=1)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(groups=list(_distances(shaped(batch), centres).argmin(axis=2)))

    return rows.mapInPandas(nearest, f"{_schema(rows)}, groups array<int>")


def _schema(rows: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)


def _moved(rows: DataFrame, strengths: np.ndarray, members: np.ndarray) -> DataFrame:
    """``rows`` (id, totals, before) with the ``groups`` of the lowest cost; ties and rounding leave an id where it is."""
    fixed = (strengths**2 * members[:, None, :]).sum(axis=2)  # starts, groups

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                totals, before = np.stack(batch["totals"].to_list()).reshape(len(batch), *fixed.shape), np.stack(batch["before"].to_list())
                costs = fixed - 2 * np.einsum("nsh,sgh->nsg", totals, strengths)
                lowest = costs.min(axis=2)
                stays = np.take_along_axis(costs, before[:, :, None], axis=2)[:, :, 0] <= lowest + 1e-9 * (1 + np.abs(lowest))
                yield batch.assign(groups=list(np.where(stays, before, costs.argmin(axis=2)).astype(np.int32)))

    return rows.mapInPandas(chosen, f"{_schema(rows)}, groups array<int>")


def _tally(side: DataFrame, starts: int, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per start and group: members, and totals in each group of the other side; and how many ids changed group in each start."""
    each = F.explode(F.array(*[
        F.struct(F.lit(s).alias("start"), F.col("groups")[s].alias("group"), F.slice("totals", s * groups + 1, groups).alias("totals"),
                 (F.col("groups")[s] != F.col("before")[s]).cast("int").alias("moved")) for s in range(starts)]))
    found = side.select(each.alias("x")).select("x.*").groupBy("start", "group").agg(
        F.count(F.lit(1)).alias("n"), F.sum("moved").alias("moved"), F.array(*[F.sum(F.col("totals")[h]) for h in range(groups)]).alias("totals"))
    members, totals, moved = np.zeros((starts, groups)), np.zeros((starts, groups, groups)), np.zeros(starts)
    for row in found.collect():  # at most starts x groups rows
        members[row.start, row.group], totals[row.start, row.group] = row.n, row.totals
        moved[row.start] += row.moved
    return members, totals, moved


def group_tastes(cells: DataFrame, groups: int = 4, starts: int = 6, seed: int = 5) -> TasteGroups:
    """Group the users and items of ``cells`` (``user_id, item_id, rating``; one cell a pair, ratings above -1).

    Ends when no user or item of the lowest start would lower the sum by changing group. A group may be empty, with
    strengths of 0. Without cells all three tables are empty. The tables stay in the shared scratch folder.
    """
    spark, path = cells.sparkSession, scratch_path(cells.sparkSession, "taste-groups")
    cells = cells.select("user_id", "item_id", F.log1p(F.col("rating").cast("double")).alias("value")).persist()
    squares = cells.agg(F.sum(F.col("value") ** 2)).first()[0]
    if squares is None:
        empty = lambda schema: spark.createDataFrame([], schema)
        return TasteGroups(empty(MEMBERS_SCHEMA), empty("user_group int, item_group int, strength double"), empty("pass int, side string, sum double"))
    written = 0

    def kept(rows: DataFrame) -> DataFrame:
        nonlocal written
        written += 1
        rows.write.parquet(f"{path}/step={written}")
        return spark.read.parquet(f"{path}/step={written}")

    def totals(key: str, other_key: str, other: DataFrame) -> DataFrame:
        """Each id's total in every group of the other side, for every start."""
        joined = cells.join(other.select(F.col("id").alias(other_key), "groups"), other_key)
        sums = [F.sum(F.when(F.col("groups")[s] == h, F.col("value")).otherwise(0.0)) for s in range(starts) for h in range(groups)]
        return joined.groupBy(F.col(key).alias("id")).agg(F.array(*sums).alias("totals"))

    thrown = [F.sum(F.col("value") * (u01(seed, "item_id", d) - 0.5)) for d in range(PROJECTIONS)]
    profiles = F.flatten(F.array_repeat(F.array(*thrown), starts)).alias("profiles")
    condensed = kept(cells.groupBy(F.col("user_id").alias("id")).agg(profiles))
    users = kept(_first_groups(condensed, starts, groups, seed).select("id", "groups"))
    counts = users.agg(*[F.count(F.when(F.col("groups")[s] == g, 1)) for s in range(starts) for g in range(groups)]).first()
    n_users = np.array(counts, dtype=float).reshape(starts, groups)
    # Differences in the mean count once for every member of a group, as they do in the sum to lower.
    scale = F.array(*[F.lit(float(x)) for x in 1 / np.sqrt(np.maximum(n_users, 1)).ravel()])
    items = kept(totals("item_id", "user_id", users).withColumn("profiles", F.zip_with("totals", scale, lambda x, y: x * y)))
    items = kept(_first_groups(items, starts, groups, seed + 1).select("id", "totals", "groups", F.col("groups").alias("before")))
    n_items, by_item, _ = _tally(items, starts, groups)
    blocks = by_item.transpose(0, 2, 1)  # start, user group, item group

    def sums_now() -> np.ndarray:
        return squares - (blocks**2 / np.maximum(n_users[:, :, None] * n_items[:, None, :], 1)).sum(axis=(1, 2))

    history, still = [("start", sums_now())], np.zeros(starts)
    while still[np.argmin(history[-1][1])] < 2:
        side = "item" if history[-1][0] == "user" else "user"
        strengths = blocks / np.maximum(n_users[:, :, None] * n_items[:, None, :], 1)
        if side == "user":
            rows = totals("user_id", "item_id", items).join(users.select("id", F.col("groups").alias("before")), "id")
            users = kept(_moved(rows, strengths, n_items))
            n_users, blocks, changes = _tally(users, starts, groups)
        else:
            rows = totals("item_id", "user_id", users).join(items.select("id", F.col("groups").alias("before")), "id")
            items = kept(_moved(rows, strengths.transpose(0, 2, 1), n_users))
            n_items, by_item, changes = _tally(items, starts, groups)
            blocks = by_item.transpose(0, 2, 1)
        history.append((side, sums_now()))
        still = np.where(changes > 0, 0, still + 1)
    cells.unpersist()

    best = int(np.argmin(history[-1][1]))
    strengths = (blocks / np.maximum(n_users[:, :, None] * n_items[:, None, :], 1))[best]

    def members(side: str, rows: DataFrame, table: np.ndarray) -> DataFrame:
        group = F.col("groups")[best]
        return rows.select(F.lit(side).alias("side"), "id", group.alias("group"), F.array(*[F.array(*[F.lit(float(x)) for x in row]) for row in table])[group].alias("strengths"))

    pairs = [(g, h, float(strengths[g, h])) for g in range(groups) for h in range(groups)]
    steps = [(at, side, float(sums[best])) for at, (side, sums) in enumerate(history)]
    return TasteGroups(
        members("user", users, strengths).unionByName(members("item", items, strengths.T)),
        kept(spark.createDataFrame(pairs, "user_group int, item_group int, strength double").coalesce(1)),
        kept(spark.createDataFrame(steps, "pass int, side string, sum double").coalesce(1)),
    )
