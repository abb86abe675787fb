"""The words that set a rule system's reviews apart from those of all other systems."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diceforge.session import cut_lineage
from diceforge.sources import tables

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
NO_TEXT = ["", "lstr[i]"]  # what is stored where a review has no text


def words_of(text: str) -> set[str]:
    """Runs of letters, marks and digits, whatever their case and typographic form."""
    return set(WORD.findall(unicodedata.normalize("NFKC", text).casefold()))


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        rows["word"] = rows.pop("review").map(lambda text: sorted(words_of(text)))
        yield rows


def log_likelihood_ratio(both: Column, of_system: Column, with_word: Column, total: Column) -> Column:
    """How far system and word are from being independent, from the counts of a 2 x 2 table (Dunning's test)."""

    def term(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)

    return 2 * (
        term(both, of_system, with_word)
        + term(of_system - both, of_system, total - with_word)
        + term(with_word - both, total - of_system, with_word)
        + term(total - of_system - with_word + both, total - of_system, total - with_word)
    )


def distinctive_words(docs: DataFrame, most: int = 20) -> DataFrame:
    """``system, rank, word, reviews, score``: each system's words that are more frequent in its reviews than in all.

    The documents of one customer, product and system are one review. Scores are compared rounded to 6 decimals, ties
    go by code point.
    """
    texts = docs.filter(F.col("system").isNotNull() & F.col("review").isNotNull() & ~F.col("review").isin(NO_TEXT))
    review = ["system", "cust_id", "product_id"]
    texts = texts.select(*review, "review")
    sizes = texts.select(review).distinct().groupBy("system").agg(F.count("*").cast("double").alias("of_system"))
    total = F.lit(sizes.agg(F.sum("of_system")).first()[0] or 0.0)
    words = texts.mapInPandas(_split, "system string, cust_id long, product_id long, word array<string>")
    counts = cut_lineage(
        words.withColumn("word", F.explode("word")).distinct().groupBy("system", "word").agg(F.count("*").alias("reviews"))
    )
    overall = counts.groupBy("word").agg(F.sum("reviews").cast("double").alias("with_word"))
    both = F.col("reviews").cast("double")
    scored = (
        counts.join(overall, "word").join(sizes, "system")
        .filter(both * total > F.col("with_word") * F.col("of_system"))
        .withColumn("score", log_likelihood_ratio(both, F.col("of_system"), F.col("with_word"), total))
    )
    order = Window.partitionBy("system").orderBy(F.round("score", 6).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select("system", "rank", "word", "reviews", "score")


def system_review_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinctive_words(tables.review_docs(spark, folder))
