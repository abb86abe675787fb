"""Global positions without a single-partition window.

Two tools number rows in a total order while keeping the work spread over
many tasks:

* ``range_index`` numbers distinct values 0, 1, 2, ... in ascending order by
  range-partitioning them, counting each partition, and adding the counts of
  the partitions before it to a per-partition row number.
* ``hash_cut`` labels the first ``floor(fraction * N)`` rows of an order whose
  leading key is a uniform hash draw.  Rows are bucketed by the draw; only the
  one bucket that straddles the cut is ranked row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diceforge.session import broadcast_bounded

# Target rows per bucket when ranking the bucket that straddles a cut.
ROWS_PER_BUCKET = 500_000


def ordered_index(df: DataFrame, order: list[Column], out: str, offset: int = 0, partitions: int | None = None) -> DataFrame:
    """Number all rows of ``df`` from ``offset`` in the total order ``order`` (ties must not occur).

    Rows are range-partitioned on the order, each partition is counted, and a
    row's index is the count of the partitions before it plus its row number
    inside its own partition; no step sees more than one partition's rows.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = df.repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id()).persist()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is bounded by the partition count.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    local = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(broadcast_bounded(offsets, partitions), "_part")
        .withColumn(out, (F.lit(offset) + F.col("_offset") + F.row_number().over(local) - 1).cast("long"))
        .drop("_part", "_offset")
    )


def range_index(values: DataFrame, col: str, out: str, offset: int = 0, partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``col`` from ``offset`` in ascending (binary) order.

    Columns: ``col`` and ``out`` (long).
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    return ordered_index(distinct, [F.col(col).asc()], out, offset, partitions).select(col, out)


def hash_cut(
    df: DataFrame,
    draw: Column,
    keys: list[str],
    fraction: float,
    first_label: str,
    rest_label: str,
    out: str = "split",
) -> DataFrame:
    """Label the first ``floor(fraction * N)`` rows in order of (draw, keys...).

    ``draw`` must be uniform on [0, 1) and a function of the row's keys, so that
    buckets of equal width hold about equal numbers of rows.  Exactly
    ``floor(fraction * N)`` rows get ``first_label``; the rest get ``rest_label``.
    """
    d = df.withColumn("_draw", draw)
    total = d.count()
    cut = math.floor(fraction * total)
    buckets = max(1, min(1 << 20, math.ceil(total / ROWS_PER_BUCKET)))
    d = d.withColumn("_bucket", F.floor(F.col("_draw") * buckets).cast("long"))
    counts = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # Bounded by the number of buckets, so a running total over it is cheap.
    cum = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    boundary = cum.where((F.col("_before") <= cut) & (F.col("_before") + F.col("_n") > cut)).first()
    if boundary is None:
        # The cut lies at the very end (cut == total): everything is in the first part.
        labelled = d.withColumn(out, F.lit(first_label) if cut >= total else F.lit(rest_label))
        return labelled.drop("_draw", "_bucket")
    b, before = boundary["_bucket"], boundary["_before"]
    inside = d.where(F.col("_bucket") == b)
    order = Window.partitionBy("_bucket").orderBy(F.col("_draw").asc(), *[F.col(k).asc() for k in keys])
    inside = inside.withColumn(
        out,
        F.when(F.lit(before) + F.row_number().over(order) <= cut, F.lit(first_label)).otherwise(F.lit(rest_label)),
    )
    outside = d.where(F.col("_bucket") != b).withColumn(
        out, F.when(F.col("_bucket") < b, F.lit(first_label)).otherwise(F.lit(rest_label))
    )
    return outside.unionByName(inside).drop("_draw", "_bucket")
