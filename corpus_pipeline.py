"""The corpus pipeline: from raw documents to tokens, one written table per stage.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last return the columns of
``docs``. Stages keep rows with nulls unless their own decision drops them, and work on empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.llm import decontamination, jobs, language, quality, simhash
from diceforge.session import cut_lineage, scratch_path


def _name_beside(docs: DataFrame, wanted: str) -> str:
    """A column name that ``docs`` does not have."""
    while wanted.lower() in map(str.lower, docs.columns):
        wanted += "_"
    return wanted


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labelled ones, scores below 0.3."""
    net = quality.fit_quality(docs, jobs.read(spark, folder, "labels"))
    return docs.filter(net.probability(F.col("text")) >= 0.3)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the predicted language into ``lang``; drop texts without letters or near no known language."""
    profiles = language.fit_profiles(docs)
    found = _name_beside(docs, "found")
    marked = docs.withColumn(found, profiles.predict(F.col("text")))
    return marked.filter(F.col(f"{found}.closeness") > 0).withColumn("lang", F.col(f"{found}.lang")).drop(found)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Where ids repeat, each row counts with its own text: of rows that repeat an id and have one fingerprint one stays.
    Apart from that, rows with a null id stay.
    """
    groups = cut_lineage(simhash.near_duplicates(docs, shingle_words=3, radius=3))
    copies = groups.filter("doc_id != component_id").select("doc_id", "fingerprint").distinct()
    if groups.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    mark = _name_beside(docs, "fingerprint")
    marked = docs.withColumn(mark, simhash.fingerprint_text(F.col("text"), shingle_words=3))
    kept = marked.join(copies.withColumnRenamed("fingerprint", mark), ["doc_id", mark], "left_anti")
    return kept.dropDuplicates(["doc_id", mark]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a window of ten words of a benchmark item."""
    return decontamination.remove_contaminated(docs, jobs.read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's piece ids, checked by decoding."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared scratch folder."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
