"""Sharding over fixed virtual slots.

Rows are hashed into a fixed number of slots. A small, versioned table says
which shard owns each slot; only that table changes when shards are added or
have drifted apart, so most rows never move. Slots are dealt so that shards
hold nearly the same number of bytes.

Defined results: a null text has size 1, an empty one too. Rows with a null id
are hashed like any others. Repeated rows are separate rows. An empty table
gives an empty result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from starledger.session import scratch_path, write_and_read

SLOTS = 4096
MAP_SCHEMA = T.StructType([T.StructField(n, T.IntegerType()) for n in ("slot", "shard", "shards")])


@dataclass(frozen=True)
class SlotMap:
    """Which shard owns each slot: ``owners[slot]``. ``version`` grows with every edit."""

    version: int
    shards: int
    owners: tuple[int, ...]

    def save(self, spark: SparkSession, folder: str) -> str:
        """Write this version beside the earlier ones; return its path."""
        path = f"{folder.rstrip('/')}/version={self.version}"
        rows = [(slot, shard, self.shards) for slot, shard in enumerate(self.owners)]
        spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int) -> SlotMap:
        """Read one stored version: one row per slot."""
        rows = spark.read.schema(MAP_SCHEMA).parquet(f"{folder.rstrip('/')}/version={version}").collect()
        return cls(version, rows[0]["shards"], tuple(r["shard"] for r in sorted(rows)))


def deal(sizes: list[int], shards: int) -> SlotMap:
    """The first map: the largest slot first, each to the shard with the fewest bytes."""
    owners = [0] * len(sizes)
    loads = [(0, shard) for shard in range(shards)]
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        load, shard = loads[0]
        owners[slot] = shard
        heapq.heapreplace(loads, (load + sizes[slot], shard))
    return SlotMap(1, shards, tuple(owners))


def rebalance(current: SlotMap, sizes: list[int], shards: int) -> SlotMap:
    """The next version for ``shards`` shards (as many as now, or more), moving few slots.

    Slots move from the fullest to the emptiest shard while that narrows the
    gap between the two.
    """
    if shards < current.shards:
        raise ValueError("a slot map can't lose shards")
    owners = list(current.owners)
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(owners):
        held[shard].add(slot)
    loads = [sum(sizes[s] for s in slots) for slots in held]
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        fits = [s for s in held[full] if 0 < sizes[s] < gap]
        if not fits:
            return SlotMap(current.version + 1, shards, tuple(owners))
        slot = min(fits, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        held[full].remove(slot)
        held[empty].add(slot)
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]
        owners[slot] = empty


def sized_rows(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of every row; size is UTF-8 bytes plus 1."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # The checksum spreads different rows that share an id.
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_totals(rows: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of each slot: at most ``slots`` small rows reach the driver."""
    sizes, counts = [0] * slots, [0] * slots
    for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        sizes[r["virtual_slot"]], counts[r["virtual_slot"]] = r["size"], r["n"]
    return sizes, counts


def shard_rows(docs: DataFrame, shards: int, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """Give each row its shard and its gapless place there (``slot``).

    The slot map is stored as version 1 in ``map_folder``, by default a fresh
    folder under the shared checkpoint folder.
    """
    spark = docs.sparkSession
    rows, _ = write_and_read(sized_rows(docs, slots), "sized-rows")
    sizes, counts = slot_totals(rows, slots)
    slot_map = deal(sizes, shards)
    slot_map.save(spark, map_folder or scratch_path(spark, "slot-map"))

    filled, firsts = [0] * shards, []
    for slot, shard in enumerate(slot_map.owners):
        firsts.append((slot, shard, filled[shard]))
        filled[shard] += counts[slot]
    places = spark.createDataFrame(firsts, "virtual_slot int, shard int, first long")
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        rows.withColumn("in_slot", in_slot)
        .join(F.broadcast(places), "virtual_slot")  # one row per slot
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first") + F.col("in_slot")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "virtual_slot",
        )
    )
