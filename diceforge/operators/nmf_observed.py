"""Biased non-negative factorization over rated cells only.

Minimizes, with ``mu`` the mean rating,

    sum over rated cells of (rating - mu - b_u - b_i - W_u . H_i)^2
    + reg * (sum b_u^2 + sum b_i^2 + |W|^2 + |H|^2),   W >= 0, H >= 0

With one side fixed, each id of the other side has its own small least-squares problem. A pass is one Spark job:
every user is solved from the cells beside the current item factors, users add up what the items need to know of
them, and every item is solved from those sums. Only item factors are kept between passes, in a table. Each pass
starts a step further along the way of the one before (Nesterov's method); a pass that does not lower the
objective is undone, and the next one starts without such a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from diceforge.functions.hashing import u01
from diceforge.session import scratch_path

# Cells whose products one task holds at a time; a user with more is taken alone.
CELLS_AT_ONCE = 50_000


def _solve(gram: np.ndarray, target: np.ndarray, x: np.ndarray, reg: float, sweeps: int) -> np.ndarray:
    """Coordinate descent for many ids at once; the first coordinate is the bias, which may be negative."""
    x = x.copy()
    for _ in range(sweeps):
        for a in range(x.shape[1]):
            own = gram[:, a, a]
            x[:, a] = (target[:, a] - (gram[:, a] * x).sum(axis=1) + own * x[:, a]) / (own + reg)
            if a:
                x[:, a] = x[:, a].clip(0)
    return x


def _sums_of_products(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(rows[:, :, None] * rows[:, None, :], starts)


def _terms(states: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    """Per cell: 1, the factors, and what is left of the rating after the bias of the side with ``states``."""
    return np.column_stack([np.ones(len(ratings)), states[:, 1:], ratings - states[:, 0]])


def _solved_users(rows: pd.DataFrame, size: int, reg: float, sweeps: int) -> Iterator[tuple]:
    """Slices of users with their solution: ids, states, and each cell's user position, item and rating."""
    lengths = rows["items"].map(len).to_numpy()
    for _, part in rows.groupby(lengths.cumsum() // CELLS_AT_ONCE):
        counts = part["items"].map(len).to_numpy()
        items, ratings = np.concatenate(part["items"].to_list()), np.concatenate(part["ratings"].to_list())
        states = np.concatenate(part["states"].to_list()).reshape(-1, size)
        sums = _sums_of_products(_terms(states, ratings), np.r_[0, counts[:-1].cumsum()])
        solved = _solve(sums[:, :size, :size], sums[:, :size, size], np.zeros((len(part), size)), reg, sweeps)
        yield part["user_id"].to_numpy(), solved, np.repeat(np.arange(len(part)), counts), items, ratings


def _moved(step: float) -> Column:
    """The item state that a pass starts from: ``step`` further from ``old`` through ``new``, factors not below 0."""
    ahead = F.zip_with("new", "old", lambda new, old: new + step * (new - old))
    return F.transform(ahead, lambda x, at: F.when(at > 0, F.greatest(x, F.lit(0.0))).otherwise(x))


def fit_observed(cells: DataFrame, k: int = 4, reg: float = 0.1, max_passes: int | None = None, tolerance: float = 1e-3,
                 seed: int = 5, sweeps: int = 60, patience: int = 3) -> tuple[DataFrame, list[float]]:
    """Fit the objective; returns ``side, id, bias, factors`` rows and the objective after every pass that lowered it.

    Ends when ``patience`` passes in a row each lower the objective by less than ``tolerance`` of its value. The
    objective has many local minima; items start from random factors in proportion to the root of their largest
    rating, from which different seeds end close to each other. No cells give no rows.
    """
    spark = cells.sparkSession
    size, path = k + 1, scratch_path(spark, "observed-nmf")
    cells = cells.select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))
    mu = cells.agg(F.avg("rating")).first()[0] or 0.0
    apart = cells.withColumn("rating", F.col("rating") - mu).repartition("user_id").persist()
    entries = [f"p{at}" for at in range((size + 1) ** 2)]
    products = "".join(f", {name} double" for name in entries)

    def beside(items: DataFrame) -> DataFrame:
        """Each user's cells with the state of their items; a user has at most one cell an item."""
        joined = apart.join(items.select(F.col("id").alias("item_id"), "start"), "item_id")
        return joined.groupBy("user_id").agg(F.collect_list("item_id").alias("items"), F.collect_list("rating").alias("ratings"),
                                             F.flatten(F.collect_list("start")).alias("states"))

    def told_to_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, solved, user, items, ratings in _solved_users(rows, size, reg, sweeps):
                order = np.argsort(items, kind="stable")
                ids, starts = np.unique(items[order], return_index=True)
                sums = _sums_of_products(_terms(solved[user], ratings)[order], starts).reshape(len(ids), -1)
                # The slice's penalty travels with its first item.
                penalty = np.where(np.arange(len(ids)) == 0, reg * (solved**2).sum(), 0.0)
                yield pd.DataFrame({"id": ids, **dict(zip(entries, sums.T)), "penalty": penalty})

    def solved_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                sums = rows[entries].to_numpy().reshape(-1, size + 1, size + 1)
                gram, target = sums[:, :size, :size], sums[:, :size, size]
                new = _solve(gram, target, np.stack(rows["start"].to_list()), reg, sweeps)
                errors = sums[:, size, size] - 2 * (target * new).sum(axis=1) + np.einsum("ra,rab,rb->r", new, gram, new)
                objective = errors + reg * (new**2).sum(axis=1) + rows["penalty"]
                yield pd.DataFrame({"id": rows["id"], "start": rows["start"], "old": rows["old"], "new": list(new), "objective": objective})

    def solved_users(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for ids, solved, *_ in _solved_users(rows, size, reg, sweeps):
                yield pd.DataFrame({"id": ids, "bias": solved[:, 0], "factors": list(solved[:, 1:])})

    first = [F.lit(0.0)] + [u01(seed, "item_id", a) * F.sqrt(F.abs(F.max("rating") + mu)) for a in range(k)]
    start = apart.groupBy("item_id").agg(F.array(*first).alias("start")).select(F.col("item_id").alias("id"), "start", F.col("start").alias("old"))
    start.write.parquet(f"{path}/start")
    start = spark.read.parquet(f"{path}/start")
    state = "id long, start array<double>, old array<double>, new array<double>, objective double"

    best, history, momentum, quiet, passes = None, [], 1.0, 0, 0
    while quiet < patience and (max_passes is None or passes < max_passes):
        sums = beside(start).mapInPandas(told_to_items, f"id long{products}, penalty double").groupBy("id").agg(
            *[F.sum(name).alias(name) for name in [*entries, "penalty"]])
        seen = Observation()
        solved = sums.join(start, "id").mapInPandas(solved_items, state).observe(seen, F.sum("objective").alias("objective"))
        solved.write.parquet(f"{path}/pass={passes}")
        objective, passes = seen.get["objective"] or 0.0, passes + 1
        gain = history[-1] - objective if history else float("inf")
        quiet = quiet + 1 if gain <= tolerance * objective else 0
        step = 0.0
        if gain >= 0:
            best = spark.read.schema(state).parquet(f"{path}/pass={passes - 1}")
            history.append(objective)
            following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
            step, momentum = float((momentum - 1) / following), following
        else:
            momentum = 1.0
        start = best.select("id", _moved(step).alias("start"), F.col("new").alias("old"))

    apart.unpersist()
    users = beside(best).mapInPandas(solved_users, "id long, bias double, factors array<double>")
    items = best.select("id", F.element_at("new", 1).alias("bias"), F.slice("new", 2, k).alias("factors"))
    return users.select(F.lit("user").alias("side"), "*").unionByName(items.select(F.lit("item").alias("side"), "*")), history
