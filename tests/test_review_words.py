from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from diceforge.plans import review_words
from diceforge.sources.tables import REVIEW_DOCS_SCHEMA, review_docs
from table_checks import data_dir


def by_hand(rows):
    reviews = defaultdict(set)
    for r in rows:
        if r.system is not None and r.review not in (None, "", "lstr[i]"):
            reviews[r.system, r.cust_id, r.product_id] |= review_words.words_of(r.review)
    total, sizes = len(reviews), Counter(system for system, *_ in reviews)
    with_word = Counter(word for words in reviews.values() for word in words)
    both = Counter((key[0], word) for key, words in reviews.items() for word in words)
    ranked = defaultdict(list)
    for (system, word), n in both.items():
        s, w = sizes[system], with_word[word]
        if n * total > s * w:
            cells = [(n, s, w), (s - n, s, total - w), (w - n, total - s, w), (total - s - w + n, total - s, total - w)]
            score = 2 * sum(o * math.log(o * total / (row * column)) for o, row, column in cells if o)
            ranked[system].append((-round(score, 6), word, n))
    return {(system, i): (word, n, -score) for system, words in ranked.items() for i, (score, word, n) in enumerate(sorted(words)[:20], 1)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_words_match_a_count_by_hand(spark, folder):
    docs = review_docs(spark, f"{data_dir()}/{folder}")
    expected = by_hand(docs.collect())
    found = {(r.system, r.rank): (r.word, r.reviews, r.score) for r in review_words.distinctive_words(docs).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    for key, (word, n, score) in expected.items():
        assert found[key] == (word, n, pytest.approx(score, abs=2e-6)), key


def test_case_and_form_do_not_matter_and_no_reviews_give_none(spark):
    assert review_words.words_of("STRASSE straße ﬁne FINE Ⅻ 3½") == {"strasse", "fine", "xii", "31", "2"}
    assert review_words.distinctive_words(spark.createDataFrame([], REVIEW_DOCS_SCHEMA)).count() == 0
