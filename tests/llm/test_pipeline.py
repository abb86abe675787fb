from __future__ import annotations

import corpus_pipeline
from diceforge.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


def test_all_stages_over_real_documents(spark, tables):
    folder = f"{tables}/sf0.01"
    docs = jobs.read(spark, folder, "documents")
    leaks = {r.doc_id for r in jobs.find_contamination_job(spark, folder).filter("contaminated").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    good = {r.doc_id for r in jobs.read(spark, folder, "labels").filter("quality = 1").collect()}
    groups = {r.doc_id: r.component_id for r in jobs.near_duplicates_job(spark, folder).collect()}
    assert len(ids) == len(rows) < docs.count() and not ids & leaks
    assert all(r.round_trip for r in rows)
    assert len({groups[i] for i in ids}) == len(ids)
    kept_groups = {groups[i] for i in ids}
    lost = {i for i in good if i not in leaks and groups[i] not in kept_groups}
    assert len(lost) <= 0.03 * len(good)


def test_stages_take_odd_and_empty_tables(spark, tmp_path):
    rows = [
        (1, "The cat and the dog sat.", "en", None, 3, "x"), (1, "The cat and the dog sat.", "en", None, 3, "x"),
        (2, "the CAT and the dog sat.", None, "a", None, "x"), (3, None, "en", "a", 0, "x"), (4, "", "en", "a", 0, "x"),
        (None, "A text without an id of its own", "en", "a", 0, None), (5, "one two three four five six seven eight nine ten", "en", "b", 1, "x"),
    ]
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "One two three four five six seven eight nine TEN!")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, given in (("full", rows), ("empty", [])):
        docs = spark.createDataFrame(given, SCHEMA)
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, docs, folder)
            assert i == len(corpus_pipeline.STAGES) - 1 or out.columns == docs.columns
            out.write.parquet(f"{folder}/{name}{i}")
            docs = spark.read.parquet(f"{folder}/{name}{i}")
        left = sorted((r.doc_id for r in docs.collect()), key=str)
        assert left == ([1, None] if given else [])


def test_texts_that_share_an_id_with_a_copy_stay(spark, tmp_path):
    a, b = "The cat and the dog sat on the mat.", "Nobody knows why rivers bend to the left in spring."
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (5, b), (None, b)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, b), (3, a), (5, b)]
