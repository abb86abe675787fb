from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from diceforge.llm import minhash


def shingles(text, size=5):
    words = text.lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def shared(a, b):
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def test_likeness_estimates_the_share_of_common_shingles():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    errors = []
    for n in (8, 30, 200, 3000):
        for kept in (0.0, 0.3, 0.7, 0.9, 1.0):
            for _ in range(12):
                a = [rng.choice(words) for _ in range(n)]
                b = a[: int(kept * n)] + [rng.choice(words) for _ in range(n - int(kept * n))]
                a, b = " ".join(a), " ".join(b)
                prints = [np.frombuffer(minhash.fingerprint(t.encode()), np.uint8)[None] for t in (a, b)]
                errors.append(minhash.estimate(*prints)[0] - shared(a, b))
    assert abs(np.mean(errors)) < 0.01
    assert np.sqrt(np.mean(np.square(errors))) < 0.05 and max(map(abs, errors)) < 0.25


def test_every_empty_bin_borrows_from_a_filled_one():
    for n in (1, 2, 40, 5000):
        hashes = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
        bins = minhash.filled_bins(hashes)
        assert set(bins.tolist()) <= set(hashes.tolist())
        for value in hashes:
            own = hashes[hashes % 256 == value % 256].min()
            assert bins[value % 256] == own


def test_columns_take_nulls_and_long_texts(spark):
    texts = [None, "", " \n", "one", "ONE", "two", "a b c d e f g", "long text " * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    marked = rows.withColumn("print", minhash.fingerprint_column(F.col("text")))
    prints = {r.doc_id: bytes(r.print) for r in marked.collect()}
    assert {len(p) for p in prints.values()} == {128}
    assert prints[0] == prints[1] == prints[2] and prints[3] == prints[4] and len(set(prints.values())) == 5
    missing = F.when(F.col("doc_id") > 0, F.col("print"))
    found = [r[0] for r in marked.orderBy("doc_id").select(minhash.likeness_column(missing, F.lit(prints[3]))).collect()]
    assert found[0] is None and found[3] == found[4] == 1
    assert found[1] < 0.1 and found[5] < 0.1
    assert marked.limit(0).select(minhash.likeness_column(missing, F.col("print"))).collect() == []


def test_a_text_of_one_word_is_unlike_other_words():
    prints = np.stack([np.frombuffer(minhash.fingerprint(f"word{i}".encode()), np.uint8) for i in range(300)])
    assert minhash.estimate(prints[:-1], prints[1:]).max() == pytest.approx(0, abs=0.12)
