"""Merged and split system labels, on rows made up for these tests."""

from datetime import datetime

from diceforge.plans import label_jobs
from diceforge.session import scratch_path
from diceforge.sources import saved, tables


def _docs(spark, rows):
    day = datetime(2020, 1, 1)
    return spark.createDataFrame([(str(i), *row, None, day) for i, row in enumerate(rows)], tables.REVIEW_DOCS_SCHEMA)


def test_spellings_merge_and_fused_labels_split(spark):
    docs = _docs(spark, [
        (1, 10, "Alpha 3e"), (1, 10, "alpha  3E\n"), (1, 11, " Alpha 3e"), (1, 12, "Beta"), (1, 12, "Alpha 3eBeta"),
        (2, 20, "Alpha 3eBetaGamma"), (2, 21, "gamma"), (2, 22, "Gamma"), (2, 23, None), (2, 24, "  "), (3, 30, "D&amp;D"), (3, 31, "D&D"),
    ])
    path = scratch_path(spark, "t-labels")
    found = {(r.user_id, r.system): r.rating for r in label_jobs.clean_system_ratings(spark, docs, path).collect()}
    assert found == {
        (1, "Alpha 3e"): 3, (1, "Beta"): 1, (2, "Alpha 3e"): 1, (2, "Beta"): 1, (2, "Gamma"): 3, (3, "D&D"): 2,
    }
    mapping = saved.read_saved(spark, path).where("label = 'Alpha 3eBetaGamma'")
    assert {r.system for r in mapping.collect()} == {"Alpha 3e", "Beta", "Gamma"}


def test_the_longest_first_part_holds(spark):
    norms = spark.createDataFrame([(n,) for n in ("a", "ab", "bc", "c", "abc")], "norm string")
    found = {(r.norm, r.part) for r in label_jobs.systems_of_norms(norms).collect()}
    assert found == {("a", "a"), ("ab", "ab"), ("bc", "bc"), ("c", "c"), ("abc", "ab"), ("abc", "c")}


def test_a_store_without_labels_gives_no_ratings(spark):
    for rows in ([], [(1, 10, None)]):
        assert label_jobs.clean_system_ratings(spark, _docs(spark, rows), scratch_path(spark, "t-labels")).count() == 0
