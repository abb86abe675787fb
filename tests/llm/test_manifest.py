from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from diceforge.llm import manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level, target):
    """Root over ``level`` and the siblings of node ``target``, by rebuilding every level whole."""
    siblings = []
    while len(level) > 1:
        mate = target ^ 1
        siblings.append(level[mate] if mate < len(level) else "")
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
        target //= 2
    return level[0], siblings


SCHEMA = "doc_id long, lang string, text string, root string, path int"


def paths_of(spark, rows, height=10):
    docs = spark.createDataFrame([(*row, "own", 1) for row in rows], SCHEMA).repartition(3)
    docs = docs.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = manifest.inclusion_paths(docs, part="lang", order="doc_id", leaf="leaf", height=height)
    folded = manifest.folded_root(F.col("entry.leaf"), F.col("path"))
    return found.select("entry.*", "subroot", F.col("root").alias("top"), manifest.path_digests(F.col("path")).alias("proof"), folded.alias("folded")).collect()


@pytest.mark.parametrize("height", [2, 10])
def test_paths_equal_those_of_whole_trees(spark, height):
    sizes = {None: 1, "": 2, "de": 16, "en": 37, "é": 5}
    rows = [(i * 3, lang, f"téxt {i}" if i % 4 else None) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", "no id"), (6, "en", "téxt 2"), (6, "en", "téxt 2 changed"), (9, "de", "long " * 50_000)]
    trees = {lang: sorted((-1 if r[0] is None else r[0], leaf_of(*r)) for r in rows if r[1] == lang) for lang in sizes}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [leaf for _, leaf in tree] for lang, tree in trees.items()}
    subroots = [climb(leaves[lang], 0)[0] for lang in order]
    found = paths_of(spark, rows, height)
    assert len(found) == len(rows)
    for row in found:
        subroot, inside = climb(leaves[row.lang], leaves[row.lang].index(row.leaf))
        root, above = climb(subroots, order.index(row.lang))
        assert (row.subroot, row.top, row.folded) == (subroot, root, root)
        proofs = ["".join(climb(leaves[row.lang], i)[1] + above) for i, leaf in enumerate(leaves[row.lang]) if leaf == row.leaf]
        assert row.proof in proofs


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    (row,) = paths_of(spark, [(1, None, None)])
    assert (row.subroot, row.top, row.proof) == (row.leaf, row.leaf, "") and row.leaf == leaf_of(1, None, None)
    assert paths_of(spark, []) == []


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = spark.createDataFrame([(i, "en", f"t{i}") for i in range(9)], "doc_id long, lang string, text string")
    leaf = lambda text: manifest.row_digest(F.col("doc_id"), text)
    changed = F.when(F.col("doc_id") == 4, F.lit("other")).otherwise(F.col("text"))
    rows = rows.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), leaf(changed).alias("now"))
    found = manifest.inclusion_paths(rows, "lang", "doc_id", "leaf")
    broken = found.filter(manifest.folded_root(F.col("entry.now"), F.col("path")) != F.col("root")).collect()
    assert [row.entry.doc_id for row in broken] == [4]
