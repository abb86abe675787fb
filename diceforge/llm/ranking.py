"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diceforge.session import scratch_path


def ranked_in_groups(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0, in each group by ``order``, and ``size``, the rows of the group.

    ``group`` has no nulls and is settled by the first column of ``order``. Rows are written out in sorted
    ranges, and each range counts its rows of each group, so a group may be larger than a task can hold.
    """
    path = scratch_path(rows.sparkSession, "ranked")
    rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranged = rows.sparkSession.read.parquet(path)
    of_group = Window.partitionBy(group)
    counts = ranged.groupBy("range", group).agg(F.count("*").alias("rows")).select(
        "range", group, F.sum("rows").over(of_group).alias("size"),
        (F.sum("rows").over(of_group.orderBy("range")) - F.col("rows")).alias("before"),
    )
    nth = F.row_number().over(Window.partitionBy("range", group).orderBy(*order))
    ranked = ranged.withColumn("nth", nth).join(counts, ["range", group])
    return ranked.withColumn("rank", F.col("before") + F.col("nth") - 1).drop("range", "before", "nth")
