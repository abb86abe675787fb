"""Reasons, changes and comparisons of recommendations."""

from datetime import datetime

import pytest

from table_checks import assert_same_rows, duck
from diceforge.plans import evaluation_jobs, recommend
from diceforge.sources import tables


def test_reasons_add_up_to_each_prediction(spark, sf_tiny):
    reasons = recommend.explain_recommendations_job(spark, sf_tiny).toPandas()
    top = duck(sf_tiny, recommend.RECOMMEND_NEXT_SYSTEMS_SQL).set_index(["user_id", "rank"])
    sums = reasons.groupby(["user_id", "rank"])["contribution"].sum()
    assert sums.to_dict() == pytest.approx(top["prediction"].to_dict())
    reviewed = duck(sf_tiny, "SELECT cust_id, system, count(*) AS n FROM review_docs GROUP BY ALL").set_index(["cust_id", "system"])["n"].to_dict()
    for r in reasons.itertuples():
        assert reviewed[r.user_id, r.because_system] == r.rating and (r.user_id, r.system) not in reviewed


def test_customers_on_the_stream_get_systems_by_stored_similarities(spark, sf_tiny, tmp_path):
    events, reviews = f"{sf_tiny}/review_events.parquet", tables.review_docs(spark, sf_tiny)
    expected = duck(sf_tiny, recommend.RECOMMEND_EVENT_CUSTOMERS_SQL)
    assert len(expected)
    for _ in range(2):  # the second run finds no new events and gives the same lists
        assert_same_rows(recommend.recommend_event_customers(spark, events, reviews, str(tmp_path)).toPandas(), expected)


def test_only_changed_lists_are_reported_and_all_are_published(spark, tmp_path):
    lists = lambda rows: spark.createDataFrame(rows, "user_id long, systems array<string>")
    path = str(tmp_path / "published")
    first = [(1, ["A", "B"]), (2, ["A"]), (3, ["C"])]
    assert recommend.publish_changes(spark, lists(first), path).count() == 3
    assert recommend.publish_changes(spark, lists(first), path).count() == 0
    changed = recommend.publish_changes(spark, lists([(1, ["B", "A"]), (2, ["A"]), (4, ["D"])]), path).collect()
    assert sorted(tuple(r) for r in changed) == [(1, ["A", "B"], ["B", "A"]), (3, ["C"], []), (4, [], ["D"])]
    assert recommend.publish_changes(spark, lists([(1, ["B", "A"]), (2, ["A"]), (4, ["D"])]), path).count() == 0


def test_changed_lists_end_as_the_lists_of_all_reviews(spark, sf_tiny):
    changes = recommend.publish_recommendation_changes_job(spark, sf_tiny).collect()
    top = duck(sf_tiny, recommend.RECOMMEND_NEXT_SYSTEMS_SQL).sort_values("rank").groupby("user_id")["system"].agg(set).to_dict()
    assert changes
    for r in changes:
        assert r.old_systems != r.new_systems and set(r.new_systems) == top.get(r.user_id, set())


def test_overlap_of_two_recommenders(spark, sf_tiny):
    for r in evaluation_jobs.recommend_als_vs_cf_overlap_job(spark, sf_tiny).collect():
        assert r.shared == len(set(r.als_items) & set(r.cf_items)) and len(r.als_items) <= 5 >= len(r.cf_items)


def test_backtest_hides_the_last_system_taken_up(spark):
    """Customers 1 to 3 know A and B; customer 4 took up A, then B, then reviewed A again: B is hidden."""
    day = lambda n: datetime(2020, 1, n)
    rows = [(u, s, d) for u in (1, 2, 3) for s, d in (("A", 1), ("B", 2), ("C", 3))] + [(4, "A", 1), (4, "B", 2), (4, "A", 3), (5, "B", 1)]
    docs = spark.createDataFrame([(str(i), u, i, s, None, day(d)) for i, (u, s, d) in enumerate(rows)], tables.REVIEW_DOCS_SCHEMA)
    out = evaluation_jobs.backtest_top_five(docs).orderBy("top_n").collect()
    assert [r.top_n for r in out] == [1, 2, 3, 4, 5] and {r.users for r in out} == {4}
    # C is hidden from all who rated it, so no model can know it; B is the only other system for customer 4.
    assert {(r.popular_hits, r.item_cf_hits, r.als_hits) for r in out} == {(1, 1, 1)}
