"""Similarities kept up to date, against SQL over all reviews at once."""

from __future__ import annotations

import datetime as dt

import pytest

from diceforge.operators import item_cf
from diceforge.plans import similarity_upkeep as upkeep
from diceforge.sources.tables import REVIEW_DOCS_SCHEMA
from table_checks import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_refreshes_equal_a_full_computation(spark, folder):
    folder = f"{data_dir()}/{folder}"
    assert_same_rows(upkeep.refresh_item_similarity_job(spark, folder).toPandas(), duck(folder, upkeep.REFRESH_ITEM_SIMILARITY_SQL))


def test_products_of_several_tiles_equal_those_of_one(spark):
    rows = [(u, (u * 7 + k * k) % 90, k + 1) for u in range(50) for k in range(u % 9)]
    cells = spark.createDataFrame(rows, "user_id long, item_id long, rating long").groupBy("user_id", "item_id").agg({"rating": "max"})
    cells = cells.withColumnRenamed("max(rating)", "rating")
    one, many = (item_cf.item_gram(cells, width, n_items=90).toPandas() for width in (512, 16))
    assert_same_rows(many, one)
