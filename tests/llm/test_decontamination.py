from __future__ import annotations

import random
import re

import pytest

from diceforge.llm.decontamination import find_benchmark_words, remove_contaminated

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_brute_force(text, items, window=10):
    found, hit = words(text), set()
    ids = set()
    for item_id, item in items:
        cut = words(item)
        for start in range(max(1, len(cut) - window + 1)):
            piece = cut[start : start + window]
            for at in range(len(found) - len(piece) + 1):
                if piece and found[at : at + len(piece)] == piece:
                    hit |= set(range(at, at + len(piece)))
                    ids.add(str(item_id))
    return len(found), sorted(hit), sorted(ids)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["É", "éa", "to", "be", "X9", "ß", "of", "rose", "İs", "sun"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 3, 25, 14])] + [(9, None), (10, ""), (11, "...")]
    items += [(12, items[0][1][:60]), (13, items[1][1])]
    docs = [text(n) for n in (0, 1, 5, 9, 10, 200, 400)]
    docs += [f"{text(20)}, {items[0][1].upper()}! {text(8)}", f"({items[2][1].replace(' ', '--')})", items[3][1], None, "", "?!", items[1][1] * 3]
    docs += [text(30_000)]
    docs = [*enumerate(docs), (7, docs[7]), (None, items[0][1])]
    return items, docs


@pytest.mark.parametrize("broadcast_windows", [200_000, 20])
def test_hits_match_brute_force(spark, rows, broadcast_windows):
    items, docs = rows
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    found = find_benchmark_words(frame, benchmark, broadcast_windows=broadcast_windows).collect()
    key = lambda row: (row[0] is None, row[0], row[1:])
    assert sorted(((r.doc_id, r.n_words, r.hits, r.items) for r in found), key=key) == sorted(
        ((i, *by_brute_force(t, items)) for i, t in docs), key=key
    )


def test_documents_or_spans_are_removed(spark, rows):
    items, docs = rows
    items = [i for i in items if i[0] in (0, 2)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, hit_id string")
    clean = remove_contaminated(frame, benchmark)
    assert clean.columns == frame.columns
    expected = [(i, t) for i, t in docs if not by_brute_force(t, items)[1]]
    key = lambda row: (row[0] is None, row)
    assert sorted([(r.doc_id, r.text) for r in clean.collect()], key=key) == sorted(expected, key=key)
    cut = remove_contaminated(frame, benchmark, remove="spans").collect()
    assert len(cut) == len(docs)
    for row in cut:
        text = next(t for i, t in docs if i == row.doc_id)
        _, hit, _ = by_brute_force(text, items)
        assert words(row.text) == [w for i, w in enumerate(words(text)) if i not in set(hit)]
        assert hit or row.text == text


def test_empty_tables(spark, rows):
    benchmark = spark.createDataFrame(rows[0], "item_id long, text string")
    frame = spark.createDataFrame(rows[1], "doc_id long, text string")
    assert find_benchmark_words(frame.limit(0), benchmark).count() == 0
    assert remove_contaminated(frame, benchmark.limit(0)).count() == len(rows[1])
