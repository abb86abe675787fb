from __future__ import annotations

import os
import random

import sentencepiece
from pyspark.sql import functions as F

from diceforge.llm.pieces import MODEL_FILE, PieceCodec, Pieces

ALPHABET = "  \n\tabcdeghilmnoprstu.,ÉéçüßЖж中文🙂\x00▁0123ﬁ"


def made_up_texts() -> list[str]:
    """Random strings, made up for the test, with characters in and outside the vocabulary."""
    rng = random.Random(0)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(60))) for _ in range(5000)]
    return [*texts, *(" " * n for n in range(40)), *("a" + " " * n + "b" for n in range(40)), "the cat " * 40_000]


def test_ids_are_the_librarys_and_decode_to_the_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        pieces = Pieces(file.read())
    texts = made_up_texts()
    for text, ids in zip(texts, pieces.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert pieces.decode(ids.tolist()) == text.replace("▁", " ")


def test_columns_round_trip_over_odd_rows(spark):
    codec = PieceCodec(spark)
    texts = [None, "", " ", " two  spaces ", "x" * 100_000, "same", "same"]
    frame = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    coded = frame.select("doc_id", "text", codec.encode(F.col("text")).alias("ids"))
    rows = coded.select("doc_id", "text", "ids", codec.decode(F.col("ids")).alias("back")).orderBy("doc_id").collect()
    assert [r.back for r in rows] == texts
    assert rows[0].ids is None and rows[1].ids == []
    checked = frame.select("doc_id", codec.encode_and_check(F.col("text")).alias("coded")).orderBy("doc_id").collect()
    assert [(r.coded.ids, r.coded.round_trip) for r in checked] == [(r.ids, None if r.text is None else True) for r in rows]
    assert coded.limit(0).count() == 0
