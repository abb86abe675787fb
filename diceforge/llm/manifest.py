"""A Merkle manifest of a dataset: one root digest that vouches for every row.

The rows of each part of the data (a language, say) are the leaves of a tree of their own, ordered by
id, and the parts' roots are the leaves of the tree above. Two neighbouring nodes become their parent
by hashing their digests together; a last node without a neighbour is hashed alone.

Every node is labelled with the interval of leaf ranks that it covers. An interval that contains a
node belongs to an ancestor, and what a parent covers beyond the node is the node's sibling. Levels
are handled in bands: within a band, each top node and the bottom nodes in its interval form a block of
bounded size, built by one task. Going up, blocks hand on their top node; going down, a join attaches to
each block the node above that contains it, with the siblings found so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diceforge.llm.ranking import ranked_in_groups
from diceforge.session import scratch_path

class Node(NamedTuple):
    first: int  # ranks of the leaves that the node covers
    last: int
    digest: str


def encoded(*values: Column) -> Column:
    """The values as one text that no other values share: byte count, colon and value, or a dash for null."""
    texts = [value.cast("string") for value in values]
    return F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def row_digest(*values: Column) -> Column:
    """The leaf of a row with these values."""
    return F.sha2(encoded(*values), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; equal to the dataset's root if nothing has changed."""

    def parent(digest: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)), 256)

    return F.aggregate(path, leaf, parent)


def path_digests(path: Column) -> Column:
    """The digests of the siblings on ``path``, from the leaf to the root, in one text."""
    return F.array_join(F.transform(path, lambda step: F.substring(step, 2, 64)), "")


def inclusion_paths(rows: DataFrame, part: str, order: str, leaf: str, height: int = 10) -> DataFrame:
    """Build the trees over ``rows`` and find every row's way to the root.

    ``leaf`` names the column of row digests, ``part`` and ``order`` those that sort rows into trees; nulls
    are a part of their own and come first. Rows that share an id are ordered by digest, so equal rows are
    interchangeable. Returns a row per row: ``entry`` (the given row, a struct, so that no name can clash),
    ``subroot`` and ``root`` (digests of its part and of the dataset) and ``path``: for each level one text,
    the sibling's digest after ``<`` if it stands on the left or ``>`` if on the right, or ``>`` alone where
    there is none. An empty table gives an empty result. A task builds blocks of at most ``2 ** height`` nodes.
    """
    path = scratch_path(rows.sparkSession, "manifest")
    entries = rows.select(
        encoded(F.col(part)).alias("tree"), F.col(part).alias("part"), F.col(order).alias("place"),
        F.col(leaf).alias("digest"), F.struct("*").alias("entry"),
    )
    floors, tops = _grow(_leaves(entries), f"{path}/parts", height)
    parts = tops.select(
        F.lit("").alias("tree"), "part", F.lit(0).alias("place"), "digest", F.struct("tree", "digest", "band").alias("entry")
    )
    top_floors, root = _grow(_leaves(parts), f"{path}/top", height)
    nothing = F.array().cast("array<string>").alias("path")
    zero = F.lit(0).cast("long").alias("first")
    summit = root.select("tree", "first", "band", nothing, F.lit("").alias("subroot"), F.col("digest").alias("root"))
    parts = _descend(top_floors, summit, height).select("entry.*", "path", "root")
    return _descend(floors, parts.select("tree", zero, "band", "path", F.col("digest").alias("subroot"), "root"), height)


def _leaves(entries: DataFrame) -> DataFrame:
    ranked = ranked_in_groups(entries, "tree", ["part", "place", "digest"]).drop("place")
    return ranked.withColumn("last", F.col("rank")).withColumnRenamed("rank", "first")


def _block(band: int, height: int) -> Column:
    """The number of the block of a band that holds a node."""
    return F.shiftright("first", height * (band + 1)).alias("block")


def _grow(leaves: DataFrame, path: str, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The bottom nodes of every band of levels, and the top node of every tree with the band that it ends."""
    spark, floors, tops = leaves.sparkSession, [leaves], None
    part = leaves.schema["part"].dataType.simpleString()
    schema = f"tree string, part {part}, size long, first long, last long, digest string"
    while True:
        band = len(floors) - 1
        grown = floors[-1].drop("entry").groupBy("tree", _block(band, height)).applyInArrow(_top_of_block(band, height), schema)
        grown.write.parquet(f"{path}/band={band}")
        grown = spark.read.schema(schema).parquet(f"{path}/band={band}")
        whole = F.col("last") - F.col("first") + 1 == F.col("size")
        ended = grown.filter(whole).withColumn("band", F.lit(band))
        tops = ended if tops is None else tops.unionByName(ended)
        rest = grown.filter(~whole)
        if rest.isEmpty():
            return floors, tops
        floors.append(rest)


def _descend(floors: list[DataFrame], known: DataFrame, height: int) -> DataFrame:
    """Every leaf's ``entry`` and path to the root.

    ``known`` holds the nodes whose path is known, at first the trees' tops; ``band`` is the one that ends there.
    """
    for band in reversed(range(len(floors))):
        floor = floors[band].drop("part")
        own = "tree string, first long" if band else f"entry {floor.schema['entry'].dataType.simpleString()}"
        above = known.filter(F.col("band") == band).groupBy("tree", _block(band, height))
        found = floor.groupBy("tree", _block(band, height)).cogroup(above).applyInArrow(
            _paths_of_block(band, height), f"{own}, path array<string>, subroot string, root string"
        )
        known = found.withColumn("band", F.lit(band - 1)).unionByName(known.filter(F.col("band") < band)) if band else found
    return known


def _parents(level: list[Node]) -> list[Node]:
    pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
    digest = lambda nodes: hashlib.sha256("".join(node.digest for node in nodes).encode()).hexdigest()
    return [Node(pair[0].first, pair[-1].last, digest(pair)) for pair in pairs]


def _levels(block: pa.Table, band: int, height: int) -> list[list[Node]]:
    """All nodes of a block, level by level: up to the band's end, or to the tree's top if that comes first."""
    rows = sorted(zip(*(block.column(name).to_pylist() for name in Node._fields)))
    levels = [[Node(*row) for row in rows]]
    whole = block.column("size")[0].as_py() <= 1 << height * (band + 1)
    while len(levels) <= height and not (whole and len(levels[-1]) == 1):
        levels.append(_parents(levels[-1]))
    return levels


def _top_of_block(band: int, height: int) -> Callable[[pa.Table], pa.Table]:
    def top(block: pa.Table) -> pa.Table:
        (node,) = _levels(block, band, height)[-1]
        labels = [pa.array([value]) for value in node]
        return pa.Table.from_arrays([*block.select(["tree", "part", "size"]).slice(0, 1).columns, *labels], ["tree", "part", "size", *Node._fields])

    return top


def sibling_paths(levels: list[list[Node]]) -> list[list[str]]:
    """For each node of the lowest level, its ancestors' siblings in each level but the highest."""
    paths: list[list[str]] = [[] for _ in levels[0]]
    for level, parents in zip(levels, levels[1:]):
        starting = {node.first: node for node in level}
        steps = {}
        for parent in parents:
            left = starting[parent.first]
            right = starting.get(left.last + 1) if left.last < parent.last else None  # what the parent covers beyond it
            steps[left.last] = ">" + (right.digest if right else "")
            if right:
                steps[right.last] = "<" + left.digest
        ends = iter(sorted(steps))
        end = next(ends)
        for node, path in zip(levels[0], paths):
            if node.first > end:
                end = next(ends)
            path.append(steps[end])  # the step of the ancestor whose interval contains the node
    return paths


def _paths_of_block(band: int, height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def paths(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("first")
        top = above.select(["path", "subroot", "root"]).to_pylist()[0]
        found = [path + top["path"] for path in sibling_paths(_levels(block, band, height))]
        names = ["tree", "first"] if band else ["entry"]
        ends = [pa.array([top[name]] * len(found), pa.string()) for name in ("subroot", "root")]
        return pa.Table.from_arrays(
            [*block.select(names).columns, pa.array(found, pa.list_(pa.string())), *ends], [*names, "path", "subroot", "root"]
        )

    return paths
