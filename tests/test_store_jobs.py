"""Review-store jobs against their DuckDB reference queries, plus brute-force checks."""

import unicodedata
from datetime import datetime, timezone

import pytest

from table_checks import assert_same_rows, duck
from diceforge.functions.labels import normalize_label
from diceforge.plans import store_jobs
from diceforge.sources import ratings_file
from diceforge.sources.tables import REVIEW_DOCS_SCHEMA

CASES = [
    (store_jobs.read_review_store_job, store_jobs.READ_REVIEW_STORE_SQL),
    (store_jobs.system_dictionary_job, store_jobs.SYSTEM_DICTIONARY_SQL),
    (store_jobs.encode_systems_job, store_jobs.ENCODE_SYSTEMS_SQL),
    (store_jobs.implicit_ratings_job, store_jobs.IMPLICIT_RATINGS_SQL),
    (store_jobs.load_or_build_dictionary_job, store_jobs.SYSTEM_DICTIONARY_SQL),
    (store_jobs.export_system_ratings_job, store_jobs.EXPORT_SYSTEM_RATINGS_SQL),
    (store_jobs.high_water_mark_job, store_jobs.HIGH_WATER_MARK_SQL),
    (store_jobs.resume_crawl_pending_job, store_jobs.RESUME_CRAWL_PENDING_SQL),
    (store_jobs.dedupe_review_store_job, store_jobs.DEDUPE_REVIEW_STORE_SQL),
    (store_jobs.append_reviews_keyed_job, store_jobs.APPEND_REVIEWS_KEYED_SQL),
    (store_jobs.system_popularity_job, store_jobs.SYSTEM_POPULARITY_SQL),
    (store_jobs.time_split_ratings_job, store_jobs.TIME_SPLIT_RATINGS_SQL),
    (store_jobs.refresh_ratings_upsert_job, store_jobs.REFRESH_RATINGS_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_store_job_matches_reference_sql(spark, sf_small, job, sql):
    actual = job(spark, sf_small).toPandas()
    expected = duck(sf_small, sql)
    assert_same_rows(actual, expected)


def test_user_profile_map_equals_cells(spark, sf_small):
    profiles = store_jobs.user_profile_map_job(spark, sf_small).collect()
    cells = duck(sf_small, store_jobs.IMPLICIT_RATINGS_SQL)
    expected = {}
    for rec in cells.itertuples(index=False):
        expected.setdefault(rec.user_id, {})[rec.item_id] = rec.rating
    assert {r.user_id: dict(r.profile) for r in profiles} == expected


def test_label_variants_brute_force(spark, sf_small):
    actual = store_jobs.system_label_variants_job(spark, sf_small).toPandas()
    counts = duck(sf_small, "SELECT system, count(*) AS rows FROM review_docs WHERE system IS NOT NULL GROUP BY system")
    counts["norm"] = counts["system"].map(normalize_label)
    shared = counts.groupby("norm")["system"].transform("count") >= 2
    expected = counts[shared][["system", "norm", "rows"]]
    assert_same_rows(actual, expected)
    assert len(actual) > 0


def test_normalize_label_rules():
    assert normalize_label("  Draketh  Legends\n5e ") == "draketh legends 5e"
    assert normalize_label("Swords &amp; Sorcery") == "swords & sorcery"
    assert normalize_label("ＡＢＣ") == "abc"
    assert normalize_label("Straße") == "strasse"
    assert normalize_label(unicodedata.normalize("NFD", "Café")) == "café"


def test_approx_reviewers_within_bound(spark, sf_small):
    est = store_jobs.approx_reviewers_per_system_job(spark, sf_small).toPandas()
    exact = duck(sf_small, "SELECT system, count(DISTINCT cust_id) AS reviewers FROM review_docs WHERE system IS NOT NULL GROUP BY system")
    merged = est.merge(exact, on="system", how="outer")
    assert len(merged) == len(exact) == len(est)
    assert ((merged.reviewers_est - merged.reviewers).abs() <= 0.05 * merged.reviewers + 2).all()


def test_ratings_file_round_trip_rejects_malformed(spark, tmp_path):
    good = spark.createDataFrame([(1, 0, 2), (1, 1, 1), (2, 2, 3), (2, 2, 3)], "user_id long, item_id long, rating long")
    path = str(tmp_path / "ratings")
    ratings_file.write_ratings_csv(good, path)
    raw = open(next(p for p in (tmp_path / "ratings").iterdir() if p.name.startswith("part") and p.stat().st_size), "rb").read()
    assert b"\r\n" in raw
    lines = ratings_file.read_rating_lines(spark, path)
    odd = spark.createDataFrame([("1|2",), ("a|1|1",), ("",), ("1|2|3|4",), ("99999999999999999999|1|1",), ("7|8|9",)], "line string")
    rows, rejected = ratings_file.parse_rating_lines(lines.unionByName(odd))
    assert sorted(map(tuple, rows.collect())) == [(1, 0, 2), (1, 1, 1), (2, 2, 3), (7, 8, 9)]
    reasons = dict(rejected.collect())
    assert reasons == {"1|2": "wrong field count", "a|1|1": "non-integer field", "": "empty line",
                       "1|2|3|4": "wrong field count", "99999999999999999999|1|1": "value out of range"}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_reviewers_within_the_stated_error(spark, folder_name):
    from table_checks import data_dir

    folder = f"{data_dir().rstrip('/')}/{folder_name}"
    est = store_jobs.approx_reviewers_per_system_job(spark, folder).toPandas().set_index("system")["reviewers_est"]
    exact = duck(folder, "SELECT system, count(DISTINCT cust_id) AS n FROM review_docs WHERE system IS NOT NULL GROUP BY system")
    exact = exact.set_index("system")["n"]
    assert sorted(est.index) == sorted(exact.index)
    for label, n in exact.items():
        assert abs(est[label] - n) <= 0.05 * n + 2, (label, est[label], n)
    docs = store_jobs.tables.review_docs(spark, folder)
    doubled = store_jobs.approx_reviewers_per_system(docs.unionByName(docs)).toPandas().set_index("system")["reviewers_est"]
    assert doubled.sort_index().tolist() == est.sort_index().tolist()


def test_repeated_refreshes_equal_a_full_count(spark, tmp_path):
    day = lambda n: datetime(2020, 1, n, tzinfo=timezone.utc)
    rows = [("a", 1, 1, "Beta", day(1)), ("b", 1, 2, "Beta", day(1)), ("c", 2, 1, "Beta", day(5)), ("d", 1, 3, "Alpha", day(5)),
            ("e", 1, 4, None, day(5)), ("f", 1, 5, "Beta", day(9)), ("g", 3, 5, "Gamma", day(9))]
    docs = spark.createDataFrame([(*r[:4], "", r[4]) for r in rows], REVIEW_DOCS_SCHEMA)
    refresh = lambda until: sorted(tuple(r) for r in store_jobs.refresh_ratings(spark, docs, str(tmp_path), until).collect())
    assert refresh(day(1)) == []
    assert refresh(day(2)) == [(1, 0, 2, True)]
    assert refresh(day(6)) == [(1, 0, 2, False), (1, 1, 1, True), (2, 0, 1, True)]
    assert refresh(None) == [(1, 0, 3, True), (1, 1, 1, False), (2, 0, 1, False), (3, 2, 1, True)]
    assert refresh(None) == [(1, 0, 3, False), (1, 1, 1, False), (2, 0, 1, False), (3, 2, 1, False)]


def test_malformed_lines_are_set_aside_and_counted(spark, tmp_path):
    # Lines made up for the test.
    spark.createDataFrame([("1|2|3",), ("1|2",), ("1",), ("x|2|3",)], "value string").write.text(str(tmp_path / "in"))
    rows = ratings_file.load_ratings(spark, str(tmp_path / "in"), str(tmp_path / "bad"))
    assert [tuple(r) for r in rows.collect()] == [(1, 2, 3)]
    assert dict(spark.read.parquet(str(tmp_path / "bad/counts")).collect()) == {"wrong field count": 2, "non-integer field": 1}


def test_inferred_types_hold_every_value(spark, tmp_path):
    lines = ["1|1|1|1|2020-01-01"] * 50 + ["2|3000000000|0.5|x|2020-01-02"]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(str(tmp_path / "in"))
    rows = ratings_file.read_ratings_inferred(spark, str(tmp_path / "in"))
    assert [kind for _, kind in rows.dtypes] == ["int", "bigint", "double", "string", "string"]
    assert rows.count() == 51
