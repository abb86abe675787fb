from __future__ import annotations

import pytest

from diceforge.operators import item_cf
from diceforge.plans import product_jobs
from diceforge.sources.tables import REVIEW_DOCS_SCHEMA, review_docs
from table_checks import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_products_match_sql(spark, folder):
    folder = f"{data_dir()}/{folder}"
    assert_same_rows(product_jobs.recommend_products_job(spark, folder).toPandas(), duck(folder, product_jobs.RECOMMEND_PRODUCTS_SQL))


def test_repeated_documents_change_nothing_and_no_reviews_give_none(spark):
    docs = review_docs(spark, f"{data_dir()}/sf0.001")
    once, twice = (product_jobs.recommend_products(rows).toPandas() for rows in (docs, docs.unionAll(docs)))
    assert_same_rows(twice, once)
    assert product_jobs.recommend_products(spark.createDataFrame([], REVIEW_DOCS_SCHEMA)).count() == 0


def test_products_are_recommended_without_a_list_of_their_pairs(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(item_cf, "item_gram", None)  # it gives a row for every two products with a common customer
    assert product_jobs.recommend_products_job(spark, sf_tiny).count() > 0
