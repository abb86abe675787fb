"""Sharding by fixed virtual slots.

Records are hashed into thousands of slots, and a small table says which shard holds each slot.
Balancing edits that table: only the records of the moved slots change their shard. Every edit is
stored as a new version, so that a reader of an older version still finds its records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diceforge.sources.saved import read_if_there


MAP_SCHEMA = "version int, slot int, shard int"


@dataclass(frozen=True)
class SlotMap:
    """The shard of every slot, in the order of the slots."""

    version: int
    shards: tuple[int, ...]

    @classmethod
    def even(cls, n_slots: int, n_shards: int) -> SlotMap:
        """The first version: slots dealt to shards in turn."""
        return cls(0, tuple(slot % n_shards for slot in range(n_slots)))

    def rebalanced(self, slot_bytes: Sequence[int], n_shards: int, tolerance: float = 0.001) -> SlotMap:
        """The next version, with slots moved until shard sizes differ by at most ``tolerance`` of their mean.

        Each move takes one slot from the largest shard to the smallest, the slot whose size is
        nearest to half of their difference. It ends earlier if no move would bring them closer.
        Slots of shards from ``n_shards`` on are dealt out first, the largest to the smallest shard.
        """
        shards = list(self.shards)
        load = [0] * n_shards
        for slot, shard in enumerate(shards):
            if shard < n_shards:
                load[shard] += slot_bytes[slot]
        homeless = [slot for slot, shard in enumerate(shards) if shard >= n_shards]
        for slot in sorted(homeless, key=lambda s: (-slot_bytes[s], s)):
            shards[slot] = load.index(min(load))
            load[shards[slot]] += slot_bytes[slot]
        while (gap := max(load) - min(load)) > tolerance * sum(load) / n_shards:
            largest, smallest = load.index(max(load)), load.index(min(load))
            movable = [s for s, shard in enumerate(shards) if shard == largest and 0 < slot_bytes[s] < gap]
            if not movable:
                break
            slot = min(movable, key=lambda s: (abs(2 * slot_bytes[s] - gap), s))
            shards[slot] = smallest
            load[largest] -= slot_bytes[slot]
            load[smallest] += slot_bytes[slot]
        return replace(self, version=self.version + 1, shards=tuple(shards))

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this version to the map table at ``path``; earlier versions stay, and an existing one is an error."""
        if not read_if_there(spark, path, MAP_SCHEMA).filter(F.col("version") == self.version).isEmpty():
            raise ValueError(f"version {self.version} of the slot map exists")
        rows = [(self.version, slot, shard) for slot, shard in enumerate(self.shards)]
        table = spark.createDataFrame(rows, MAP_SCHEMA)
        table.coalesce(1).write.mode("append").partitionBy("version").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
        """A stored version, by default the latest."""
        table = spark.read.schema(MAP_SCHEMA).parquet(path)
        if version is None:
            version = table.agg(F.max("version")).first()[0]
        rows = table.filter(F.col("version") == version).orderBy("slot").collect()
        return cls(version, tuple(row.shard for row in rows))


def slot_column(id_: Column, text: Column, n_slots: int) -> Column:
    """The slot of a record: by its id, or by its text if the id is null."""
    return F.pmod(F.xxhash64(F.coalesce(id_.cast("string"), text)), F.lit(n_slots)).cast("int")


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text, none if it is null, and one for the record's end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def balance(
    docs: DataFrame, path: str, n_shards: int = 16, n_slots: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> SlotMap:
    """Measure the slots of ``docs``, move slots between shards and store the map's next version at ``path``.

    The map stored there is edited, so few records change their shard; ``n_slots`` must be that map's. Without one, an even
    map is stored first.
    """
    spark = docs.sparkSession
    if read_if_there(spark, path, MAP_SCHEMA).isEmpty():
        SlotMap.even(n_slots, n_shards).save(spark, path)
    stored = SlotMap.load(spark, path)
    if len(stored.shards) != n_slots:
        raise ValueError(f"the stored map has {len(stored.shards)} slots, not {n_slots}")
    slot = slot_column(F.col(id_col), F.col(text_col), n_slots)
    sizes = docs.groupBy(slot.alias("slot")).agg(F.sum(record_bytes(F.col(text_col)))).collect()
    slot_bytes = [0] * n_slots
    for row in sizes:
        slot_bytes[row[0]] = row[1]
    balanced = stored.rebalanced(slot_bytes, n_shards)
    balanced.save(spark, path)
    return balanced


def with_shard(docs: DataFrame, slot_map: SlotMap, id_col: str = "doc_id", text_col: str = "text", name: str = "shard") -> DataFrame:
    """``docs`` with its shard in a further column; no shuffle. A column that already has its name becomes ``given_<name>``."""
    docs = docs.withColumnRenamed(name, f"given_{name}")
    shards = F.array(*map(F.lit, slot_map.shards))
    return docs.withColumn(name, shards[slot_column(F.col(id_col), F.col(text_col), len(slot_map.shards))])


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the records to a new folder ``path``, one subfolder ``shard=N`` for each shard."""
    with_shard(docs, slot_map, id_col, text_col).write.partitionBy("shard").parquet(path)


def shard_index(docs: DataFrame, slot_map: SlotMap, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every record lies: its shard and its position there, counted from 0 without gaps.

    Returns a row per row of ``docs``: ``id_col``, ``size`` (bytes), ``text_crc32`` (null for a null
    text), ``virtual_slot``, ``shard`` and ``position``. Records are numbered slot by slot, so no
    task sorts more than one slot. Within a slot they go by id, then by text checksum.
    """
    spark, text, n_slots = docs.sparkSession, F.col(text_col), len(slot_map.shards)
    rows = docs.select(
        F.col(id_col).alias("id"),
        record_bytes(text).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_column(F.col(id_col), text, n_slots).alias("virtual_slot"),
    )
    counts = {row[0]: row[1] for row in rows.groupBy("virtual_slot").count().collect()}
    filled, places = [0] * (max(slot_map.shards) + 1), []
    for slot, shard in enumerate(slot_map.shards):
        places.append((slot, shard, filled[shard]))
        filled[shard] += counts.get(slot, 0)
    places = F.broadcast(spark.createDataFrame(places, "virtual_slot int, shard int, before long"))
    order = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")
    return (
        rows.withColumn("nth", F.row_number().over(order))
        .join(places, "virtual_slot")
        .select(
            F.col("id").alias(id_col), "size", "text_crc32", "virtual_slot", "shard",
            (F.col("before") + F.col("nth") - 1).alias("position"),
        )
    )
