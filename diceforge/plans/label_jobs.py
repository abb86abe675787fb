"""Ratings per rule system instead of per stored label.

Scraped labels differ in case and spacing, and some hold the names of two systems with nothing
between them. The labels of the whole store tell which: a label is fused if it splits into two others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.functions.labels import label_norm, label_spelling
from diceforge.session import cut_lineage, scratch_path
from diceforge.sources import saved, tables


def fused_labels(norms: DataFrame) -> DataFrame:
    """The values of ``norm`` that two others make up when joined: ``norm, parts``, the longest first part winning."""
    cuts = norms.select("norm", F.explode(F.sequence(F.lit(1), F.length("norm") - 1)).alias("cut")).where(F.length("norm") > 1)
    split = cuts.select(
        "norm", "cut", F.expr("left(norm, cut)").alias("first"), F.expr("substring(norm, cut + 1)").alias("second")
    )
    fitting = split.join(norms.select(F.col("norm").alias("first")), "first", "left_semi").join(
        norms.select(F.col("norm").alias("second")), "second", "left_semi"
    )
    return fitting.groupBy("norm").agg(F.max_by(F.array("first", "second"), "cut").alias("parts"))


def systems_of_norms(norms: DataFrame) -> DataFrame:
    """``norm, part``: each norm with the systems it stands for, which are itself unless it is fused."""
    fused = cut_lineage(fused_labels(norms)).withColumnRenamed("norm", "part")
    found = norms.select("norm", F.col("norm").alias("part"))
    while not found.join(fused, "part", "left_semi").isEmpty():  # parts are shorter than their norm, so this ends
        parts = F.explode(F.coalesce("parts", F.array("part")))
        found = cut_lineage(found.join(fused, "part", "left").select("norm", parts.alias("part")).distinct())
    return found


def label_systems(docs: DataFrame) -> DataFrame:
    """``label, system``: the systems that each stored label stands for, by their most frequent spelling.

    Null labels and labels of nothing but white space stand for none. Of spellings equally frequent the
    first in code-point order is the name.
    """
    counts = docs.where(F.col("system").isNotNull()).groupBy(F.col("system").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    labels = cut_lineage(
        counts.select("label", "n", label_norm("label").alias("norm"), label_spelling("label").alias("spelling")).where("norm != ''")
    )
    spellings = labels.groupBy("norm", "spelling").agg(F.sum("n").alias("n"))
    names = spellings.groupBy(F.col("norm").alias("part")).agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("system"))
    systems = systems_of_norms(labels.select("norm").distinct())
    return labels.join(systems, "norm").join(names, "part").select("label", "system")


def clean_system_ratings(spark: SparkSession, docs: DataFrame, mapping_path: str) -> DataFrame:
    """How many distinct products each customer reviewed per system: ``user_id, system, rating``.

    The mapping from labels to systems is saved at ``mapping_path``.
    """
    mapping = saved.save(spark, label_systems(docs), mapping_path).select("label", "system")
    reviewed = docs.select(F.col("cust_id").alias("user_id"), "product_id", F.col("system").alias("label"))
    counts = reviewed.join(mapping, "label").groupBy("user_id", "system").agg(F.countDistinct("product_id").alias("rating"))
    return counts.where("rating > 0")


def clean_system_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_system_ratings(spark, tables.review_docs(spark, folder), scratch_path(spark, "label-systems"))
