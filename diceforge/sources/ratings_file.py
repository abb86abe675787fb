"""The header-less, pipe-separated ratings file the model jobs exchange.

One line per cell, ``user_id|item_id|rating`` as plain decimal integers, lines
ending in CR LF, in no particular order.  Reading validates every line and
sets malformed ones aside with a reason instead of failing or guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_PATTERN = r"^-?[0-9]+\|-?[0-9]+\|-?[0-9]+$"


def rating_lines(ratings: DataFrame, user_col: str = "user_id", item_col: str = "item_id", rating_col: str = "rating") -> DataFrame:
    """The text line of each distinct cell, in column ``line``."""
    return ratings.select(
        F.concat_ws("|", F.col(user_col).cast("string"), F.col(item_col).cast("string"), F.col(rating_col).cast("string")).alias("line")
    ).distinct()


def write_ratings_csv(ratings: DataFrame, path: str, mode: str = "errorifexists", **cols) -> None:
    """Write the cells as a folder of CR LF text files (exact repeated rows once).

    By default an existing folder is an error; ``mode="ignore"`` keeps it.
    """
    rating_lines(ratings, **cols).write.mode(mode).option("lineSep", "\r\n").text(path)


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of a ratings folder, without their line ends."""
    return spark.read.text(path).select(F.regexp_replace("value", "\r$", "").alias("line"))


def parse_rating_lines(lines: DataFrame):
    """Split lines into typed rows and rejected lines.

    Returns ``(rows, rejected)``: ``rows`` has ``user_id, item_id, rating``
    (long); ``rejected`` has ``line, reason`` for empty lines, lines without
    exactly three integer fields, and values beyond 64 bits.
    """
    parts = F.split(F.col("line"), r"\|", -1)
    shaped = lines.select(
        "line",
        F.col("line").rlike(LINE_PATTERN).alias("_ok"),
        F.size(parts).alias("_fields"),
        F.try_element_at(parts, F.lit(1)).try_cast("long").alias("user_id"),
        F.try_element_at(parts, F.lit(2)).try_cast("long").alias("item_id"),
        F.try_element_at(parts, F.lit(3)).try_cast("long").alias("rating"),
    )
    valid = F.col("_ok") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    reason = (
        F.when(F.col("line") == "", F.lit("empty line"))
        .when(F.col("_fields") != 3, F.lit("wrong field count"))
        .when(~F.col("_ok"), F.lit("non-integer field"))
        .otherwise(F.lit("value out of range"))
    )
    rows = shaped.where(valid).select("user_id", "item_id", "rating")
    rejected = shaped.where(~valid).select("line", reason.alias("reason"))
    return rows, rejected


def read_ratings_csv(spark: SparkSession, path: str):
    """Read a ratings folder: ``(rows, rejected)`` as in :func:`parse_rating_lines`."""
    return parse_rating_lines(read_rating_lines(spark, path))


def load_ratings(spark: SparkSession, path: str, rejects_path: str) -> DataFrame:
    """The typed rows of a ratings folder.

    Malformed lines are set aside in the table ``lines`` below ``rejects_path`` and counted per reason in ``counts``.
    """
    rows, rejected = read_ratings_csv(spark, path)
    rejected.write.parquet(f"{rejects_path}/lines")
    kept = spark.read.schema(rejected.schema).parquet(f"{rejects_path}/lines")
    kept.groupBy("reason").agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{rejects_path}/counts")
    return rows


def read_ratings_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A pipe-separated file of unknown column types, as columns ``_c0``, ``_c1``, ...

    Each column gets the first of int, bigint, double and string that holds every value of the whole file.
    """
    guessed = spark.read.csv(path, sep="|", inferSchema=True)
    kinds = {name: "double" if kind.startswith("decimal") else kind for name, kind in guessed.dtypes}
    schema = ", ".join(f"{name} {kind if kind in ('int', 'bigint', 'double') else 'string'}" for name, kind in kinds.items())
    return spark.read.schema(schema).csv(path, sep="|") if kinds else guessed
