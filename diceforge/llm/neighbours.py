"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Vectors are centred, scaled to length one and rotated into more dimensions at random; a code keeps one
sign bit of each. With two correction scalars per vector a code gives an unbiased estimate of the inner
product with a query and a bound on its error. Vectors whose upper bound reaches the ``k``-th best
lower bound are ranked again by their exact inner product.

Queries and vectors are packed into blocks of fixed size, and every pair of blocks is one unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rotation:
    """``centre`` (d) and ``axes`` (d x bits) with orthonormal rows; ``bits`` is a multiple of 8."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def random(cls, centre: np.ndarray, bits: int, seed: int = 11) -> Rotation:
        bits = -(-max(bits, len(centre)) // 8) * 8
        normal = np.random.default_rng(seed).normal(size=(bits, len(centre)))
        return cls(centre, np.linalg.qr(normal)[0].T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed sign bits, distance to the centre, and overlap of the direction with its code."""
        apart = vectors - self.centre
        length = np.linalg.norm(apart, axis=1)
        turned = (apart / np.where(length > 0, length, 1)[:, None]) @ self.axes
        overlap = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
        return np.packbits(turned > 0, axis=1), length, np.where(length > 0, overlap, 1)

    def estimate(
        self, queries: np.ndarray, codes: np.ndarray, length: np.ndarray, overlap: np.ndarray, sureness: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of all queries with all coded vectors, and how far each may be off.

        The error of an estimate is about normal with the spread that this bound multiplies by
        ``sureness``.
        """
        bits = self.axes.shape[1]
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        turned = (queries @ self.axes).astype(np.float32)
        raw = turned @ signs.T / np.sqrt(bits)
        found = (queries @ self.centre)[:, None] + raw * (length / overlap)
        spread = length * np.sqrt(np.maximum(1 - overlap**2, 0)) / overlap / np.sqrt(bits - 1)
        return found, sureness * np.linalg.norm(queries, axis=1)[:, None] * spread + 1e-5 * (1 + np.abs(found))


def best_of_block(
    rotation: Rotation, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
    codes: tuple[np.ndarray, np.ndarray, np.ndarray], k: int, sureness: float,
) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest vectors of one block for each query of another; ties go to the smaller id."""
    found, error = rotation.estimate(queries, *codes, sureness)
    own = query_ids[:, None] == ids[None, :]
    low = np.where(own, -np.inf, found - error)
    floor = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
    open_ = ~own & (found + error >= floor[:, None])
    for i, query in enumerate(queries):
        at = np.flatnonzero(open_[i])
        exact = np.einsum("ij,j->i", vectors[at], query)
        for j in np.lexsort((ids[at], -exact))[:k]:
            yield int(query_ids[i]), int(ids[at[j]]), float(exact[j])


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    bits: int = 256,
    sureness: float = 4.0,
    block: int = 4096,
    query_block: int = 512,
) -> DataFrame:
    """Search each row of ``queries`` among all rows of ``vectors`` with another id.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the exact inner product in double
    precision; equal scores go by the smaller id. Vectors that are null, zero, or hold a null or a
    non-finite number take no part, nor do rows with a null id. Of rows that repeat an id, one takes
    part. All vectors must have the length of the most common kind; others take no part either.
    """
    usable = _usable(vectors, id_col, vector_col)
    lengths = usable.groupBy(F.size("vector")).count().orderBy(F.desc("count"), F.size("vector")).limit(1).collect()
    spark = vectors.sparkSession
    schema = f"query_id long, {id_col} long, score double"
    if not lengths:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    size = lengths[0][0]
    usable = usable.filter(F.size("vector") == size)
    asked = _usable(queries, id_col, vector_col).filter(F.size("vector") == size)
    means = usable.select([F.avg(F.element_at("vector", i + 1)) for i in range(size)]).first()
    rotation = Rotation.random(np.array(means, dtype=np.float64), bits)

    def packed(rows: DataFrame, blocks: int) -> DataFrame:
        return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")).agg(
            F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("numbers")
        )

    n_query_blocks = max(1, -(-asked.count() // query_block))
    query_blocks = packed(asked, n_query_blocks)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, numbers in zip(batch["ids"], batch["numbers"]):
                codes, length, overlap = rotation.encode(np.asarray(numbers).reshape(len(ids), size))
                yield pd.DataFrame({
                    "ids": [ids], "numbers": [numbers], "codes": [codes.tobytes()], "length": [length], "overlap": [overlap],
                })

    index = packed(usable, -(-lengths[0][1] // block)).select("ids", "numbers").mapInPandas(
        coded, "ids array<long>, numbers array<double>, codes binary, length array<double>, overlap array<double>"
    )
    pairs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))).join(
        query_blocks.select("block", F.col("ids").alias("query_ids"), F.col("numbers").alias("query_numbers")), "block"
    )

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                shape = lambda ids, numbers: (np.asarray(ids), np.asarray(numbers).reshape(len(ids), size))
                codes = np.frombuffer(row.codes, np.uint8).reshape(len(row.ids), -1), row.length, row.overlap
                best = best_of_block(
                    rotation, *shape(row.query_ids, row.query_numbers), *shape(row.ids, row.numbers), codes, k, sureness
                )
                yield pd.DataFrame(best, columns=["query_id", id_col, "score"])

    best = pairs.mapInPandas(searched, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", id_col, "score")


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared, one for each id."""
    vector = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    kept = rows.filter(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    return kept.groupBy("id").agg(F.min("vector").alias("vector"))
