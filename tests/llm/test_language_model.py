from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from diceforge.llm.language_model import PRIOR, score_texts


def texts(seed, n):
    rng = random.Random(seed)
    common = [f"c{i}" for i in range(8)]
    make = lambda: " ".join(
        rng.choice(["of the", "in a big", *common, f"R{rng.randrange(400)}"]) for _ in range(rng.randrange(60))
    )
    return [make() for _ in range(n)]


class PlainModel:
    """The same model with all counts in dictionaries."""

    def __init__(self, corpus):
        rows = [[None, *(t or "").lower().split(), None] for t in corpus]
        self.words = Counter(w for row in rows for w in row[1:])
        self.pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
        self.tokens = sum(self.words.values())
        self.unseen = (sum(c == 1 for c in self.words.values()) + 1) / (self.tokens + 2)

    def word(self, w):
        return self.words[w] / self.tokens * (1 - self.unseen) if self.words[w] else self.unseen

    def follow(self, before, w):
        return (self.pairs[before, w] + PRIOR * self.word(w)) / (self.words[before] + PRIOR)

    def score(self, text):
        row = [None, *(text or "").lower().split(), None]
        return sum(math.log10(self.follow(*pair)) for pair in zip(row, row[1:]))


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_scores_match_a_model_in_dictionaries(spark, block_bytes):
    train = [*texts(1, 300), None]
    new = [*texts(2, 60), None, "", " unseen words only ", "c1 " * 50_000]
    model = PlainModel(train)
    rows = [(-1, t, True, "x") for t in train] + [(i, t, False, "x") for i, t in enumerate(new)]
    rows += [(0, new[0], None, "x"), (None, new[1], False, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, block string").repartition(5)
    scored, totals = score_texts(docs, F.col("learn"), block_bytes=block_bytes)
    found = scored.collect()
    assert len(found) == len(rows) and (totals.tokens, totals.types) == (model.tokens, len(model.words))
    by_id = {r.doc_id: r for r in found}
    for i, text in [*enumerate(new), (None, new[1])]:
        tokens, row = [*(text or "").lower().split(), None], by_id[i]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in model.words for t in tokens))
        assert row.base_score == pytest.approx(sum(math.log10((model.words[t] + 1) / (model.tokens + len(model.words) + 1)) for t in tokens))
        assert row.score == pytest.approx(model.score(text))
    natural = [r for r in found if r.doc_id is not None and 0 <= r.doc_id < 60]
    assert sum(r.score for r in natural) > 0.9 * sum(r.base_score for r in natural)


def test_probabilities_after_every_word_add_up_to_one():
    model = PlainModel(texts(3, 50))
    for before in [None, "of", "c1", "never seen"]:
        assert sum(model.follow(before, w) for w in [*model.words, "new"]) == pytest.approx(1)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(nothing, F.lit(True))[0].count() == 0
    one = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = score_texts(one, F.lit(False))[0].collect()
    assert len(rows) == 2 and all(r.n_known == 0 and math.isfinite(r.score) for r in rows)
