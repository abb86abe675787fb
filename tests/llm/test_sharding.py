from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from diceforge.llm.sharding import SlotMap, balance, shard_index, with_shard, write_shards


def frame(spark, n=3000):
    rows = [(i, "é" * (i % 97) + "x" * (i % 13), i) for i in range(n)]
    rows += [(None, "no id", 0), (None, None, 0), (5, rows[5][1], 0), (n, "", 0), (n + 1, "long " * 2000, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard long")


def test_index_is_balanced_whole_and_gapless(spark, tmp_path):
    docs = frame(spark)
    slot_map = balance(docs, str(tmp_path / "map"), n_shards=8, n_slots=512)
    rows = shard_index(docs, slot_map).collect()
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, None if r.text is None else zlib.crc32(r.text.encode())) for r in docs.collect())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == texts
    load, places, shard_of = Counter(), defaultdict(list), {}
    for r in rows:
        load[r.shard] += r["size"]
        places[r.shard].append(r.position)
        assert shard_of.setdefault(r.virtual_slot, r.shard) == r.shard == slot_map.shards[r.virtual_slot]
    assert set(load) == set(range(8)) and max(load.values()) <= 1.01 * min(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_an_edit_moves_few_slots_and_old_versions_stay(spark, tmp_path):
    sizes = [100 + slot % 7 for slot in range(600)]
    first = SlotMap.even(600, 6).rebalanced(sizes, 6)
    sizes[0] += 900
    second = first.rebalanced(sizes, 6)
    moved = sum(a != b for a, b in zip(first.shards, second.shards))
    assert second.version == first.version + 1 and 0 < moved <= 20
    grown = second.rebalanced(sizes, 7)
    assert all(b == 6 for a, b in zip(second.shards, grown.shards) if a != b)
    shrunk = grown.rebalanced(sizes, 5)
    assert set(shrunk.shards) == set(range(5))
    for slot_map in (first, second):
        slot_map.save(spark, str(tmp_path / "map"))
    assert SlotMap.load(spark, str(tmp_path / "map")) == second
    assert SlotMap.load(spark, str(tmp_path / "map"), first.version) == first


def test_balancing_again_edits_the_stored_map(spark, tmp_path):
    path, docs = str(tmp_path / "map"), frame(spark)
    first = balance(docs, path, n_shards=4, n_slots=64)
    more = docs.unionByName(docs.filter("doc_id % 50 = 7").selectExpr("doc_id", "repeat(text, 9) AS text", "shard"))
    second = balance(more, path, n_shards=4, n_slots=64)
    third = balance(more, path, n_shards=4, n_slots=64)
    assert [m.version for m in (first, second, third)] == [1, 2, 3] and third.shards == second.shards
    assert 0 < sum(a != b for a, b in zip(first.shards, second.shards)) < 20
    assert SlotMap.load(spark, path) == third and SlotMap.load(spark, path, 1) == first
    with pytest.raises(ValueError):
        second.save(spark, path)
    with pytest.raises(ValueError):
        balance(docs, path, n_shards=4, n_slots=128)


def test_written_shards_hold_all_rows_and_empty_tables_work(spark, tmp_path):
    docs = frame(spark, 200)
    assert with_shard(docs, SlotMap.even(64, 4)).columns == ["doc_id", "text", "given_shard", "shard"]
    slot_map = SlotMap.even(64, 4)
    write_shards(docs, slot_map, str(tmp_path / "out"))
    written = Counter(map(tuple, spark.read.parquet(str(tmp_path / "out")).select("shard", "doc_id", "text").collect()))
    assert written == Counter(map(tuple, with_shard(docs, slot_map).select("shard", "doc_id", "text").collect()))
    empty = docs.limit(0)
    assert shard_index(empty, balance(empty, str(tmp_path / "none"))).count() == 0
