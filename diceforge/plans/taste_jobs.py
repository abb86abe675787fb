"""Groups of customers and systems by shared taste, from the exported ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diceforge.operators.taste_groups import group_tastes
from diceforge.plans.ratings_jobs import load_cells


def group_customers_systems_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's and system's group, and how strongly it takes to each of the four groups of the other side."""
    return group_tastes(load_cells(spark, folder)).members
