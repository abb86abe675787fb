from __future__ import annotations

import itertools
import random

import xxhash

from diceforge.llm import simhash
from diceforge.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def groups_by_brute_force(values: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest reachable id per id, by comparing all pairs until nothing changes."""
    reach = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(values, 2):
            low = min(reach[a], reach[b])
            if (values[a] ^ values[b]).bit_count() <= radius and (reach[a], reach[b]) != (low, low):
                reach[a] = reach[b] = low
                changed = True
    return reach


def test_fingerprint_is_the_bitwise_majority_of_shingle_hashes():
    text = "The  cat SAT\ton the\nmat\x0b the cat sat É É É"
    words = "the cat sat on the mat the cat sat É É É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b"One  two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b"") == simhash.fingerprint(b" \n") == 0


def test_some_mask_ignores_any_three_bits():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for bits in itertools.combinations(range(64), 3):
        assert any(not mask & sum(1 << b for b in bits) for mask in masks)
    for bits in itertools.combinations(range(64), 3):
        changed = sum(1 << b for b in bits)
        if not changed & masks[0]:
            assert any(not changed & mask for mask in simhash.finer_masks(masks[0], 3))


def test_links_connect_exactly_the_close_values_in_small_and_split_buckets(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(63) for _ in range(6)]
    values = {c ^ sum(1 << b for b in rng.sample(range(40), rng.randint(0, 6))) for c in centres for _ in range(40)}
    values = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame([(v,) for v in values.values()], "print long")
    expected = groups_by_brute_force(values, 3)
    for limit in (8, 512):
        found = connected_components(simhash.near_links(frame, 3, bucket_limit=limit)).collect()
        lowest = {r.node: r.component for r in found}
        assert {i: lowest.get(v, v) for i, v in values.items()} == {i: values[expected[i]] for i in values}


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 40)]
    found = connected_components(spark.createDataFrame([*chain, *star, (7, 7), (70, 70), (5, 1)], "a long, b long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) == 61 + 39
    assert dict(rows) == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 40)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_match_brute_force_over_odd_rows(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choices(WORDS, k=200)) for _ in range(5)]
    texts = [*base, *base[:2], base[0] + " end", base[1].upper(), None, "", "  ", "one", "a b", "word " * 30_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "alone here", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicates(frame).collect()
    prints = {i: simhash.fingerprint(t and t.encode()) for i, t in enumerate(texts)}
    expected = groups_by_brute_force(prints, 3)
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", expected[row.doc_id])
    assert simhash.near_duplicates(frame.limit(0)).count() == 0
