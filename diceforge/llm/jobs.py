"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diceforge.llm import decontamination, language, language_model, licences, neighbours, quality, sharding, simhash
from diceforge.llm.pieces import PieceCodec
from diceforge.session import scratch_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents")
    profiles = language.fit_profiles(docs.filter(~held_out(5, 0)))
    found = language.identify_language(docs, profiles)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "closeness")


def scan_licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document declares, with the paragraphs that do so."""
    docs = read(spark, folder, "documents")
    return licences.scan_licences(docs, licences.fit_licence_classifier(docs))


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal size, and every document's place in them."""
    docs = read(spark, folder, "documents")
    slot_map = sharding.balance(docs, scratch_path(spark, "slot-map"), n_shards=16)
    return sharding.shard_index(docs, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, radius=3)


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a network trained on four fifths of the labelled ones."""
    docs = read(spark, folder, "documents")
    net = quality.fit_quality(docs.filter(~held_out(5, 0)), read(spark, folder, "labels"))
    scored = quality.score_quality(docs, net)
    return scored.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def encode_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives the text back."""
    return encode_documents(read(spark, folder, "documents"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``piece_ids`` and ``round_trip`` (null for a null text) of every row."""
    coded = docs.select("doc_id", PieceCodec(docs.sparkSession).encode_and_check(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").alias("n_pieces"), F.col("coded.ids").alias("piece_ids"), "coded.round_trip"
    )


def score_language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model learned from six sevenths of them."""
    scored, corpus = language_model.score_texts(read(spark, folder, "documents"), ~held_out(7, 2))
    return scored.select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def nearest_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def find_contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = decontamination.find_benchmark_words(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
