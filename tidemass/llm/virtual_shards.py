"""Shards of near equal size through a fixed number of virtual slots.

A record's slot is a hash of its number and never changes. A small versioned table maps
slots to shards. To rebalance, or to add shards, only that table is edited, and only the
records of the slots that it moves have to be copied.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemass.session import fresh_folder

SLOTS = 4096
SHARDS = 24
#: Bytes that a record takes besides its text.
OVERHEAD = 8

MAP = "version int, slot int, shard int, bytes long, rows long"


def slot_of(slots: int = SLOTS) -> Column:
    """The slot of a record, by its number and text: many records may share a number or have none."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def size_of() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD


def slot_sizes(docs: DataFrame, slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot: at most ``slots`` pairs of numbers."""
    sizes = docs.select(slot_of(slots).alias("slot"), size_of().alias("size")).groupBy("slot").agg(F.sum("size"), F.count("*"))
    return {slot: (size, rows) for slot, size, rows in sizes.collect()}


def edit_map(shard_of: dict[int, int], sizes: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """A map whose shards have near equal bytes, with few slots moved.

    ``shard_of`` may miss slots and name shards that no longer exist; such slots are placed
    anew. Then the fullest shard hands slots to the emptiest while that brings them closer.
    """
    size = lambda slot: sizes.get(slot, (0, 0))[0]
    held: list[list[int]] = [[] for _ in range(shards)]
    loose = []
    for slot, shard in sorted(shard_of.items()):
        (held[shard] if 0 <= shard < shards else loose).append(slot)
    loose += [slot for slot in sizes if slot not in shard_of]
    load = [sum(map(size, own)) for own in held]
    queue = [(x, shard) for shard, x in enumerate(load)]
    heapq.heapify(queue)
    for slot in sorted(loose, key=lambda x: (-size(x), x)):
        _, shard = heapq.heappop(queue)
        held[shard].append(slot)
        load[shard] += size(slot)
        heapq.heappush(queue, (load[shard], shard))
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        movable = [slot for slot in held[full] if 0 < size(slot) < gap]
        if not movable:
            return {slot: shard for shard, own in enumerate(held) for slot in own}
        slot = min(movable, key=lambda x: (abs(gap - 2 * size(x)), x))
        held[full].remove(slot)
        held[empty].append(slot)
        load[full] -= size(slot)
        load[empty] += size(slot)


def write_map(spark: SparkSession, folder: str, version: int, shard_of: dict[int, int], sizes: dict[int, tuple[int, int]]) -> None:
    """Add a version to the stored map. Earlier versions stay readable."""
    rows = [(version, slot, shard, *sizes.get(slot, (0, 0))) for slot, shard in sorted(shard_of.items())]
    spark.createDataFrame(rows, MAP).coalesce(1).write.mode("append").parquet(folder)


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """One version of the map, by default the last."""
    stored = spark.read.schema(MAP).parquet(folder)
    wanted = stored.agg(F.max("version")).first()[0] if version is None else version
    return stored.filter(F.col("version") == F.lit(wanted))


def plan_shards(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, folder: str | None = None) -> DataFrame:
    """The stored map for ``docs``: first all slots in turn (version 0), then rebalanced (1).

    ``folder`` must be new; without one, a new folder in the session's shared work folder
    is taken.
    """
    spark = docs.sparkSession
    folder = folder or fresh_folder(spark, "slots")
    sizes = slot_sizes(docs, slots)
    first = {slot: slot % shards for slot in range(slots)}
    write_map(spark, folder, 0, first, sizes)
    write_map(spark, folder, 1, edit_map(first, sizes, shards), sizes)
    return read_map(spark, folder)


def with_shards(docs: DataFrame, slot_map: DataFrame) -> DataFrame:
    """All columns of ``docs`` and ``virtual_slot, shard``, without moving a row.

    Columns of ``docs`` with these names are replaced. The map has a row for each slot, so
    it is small enough to go to every task.
    """
    known = slot_map.select(F.col("slot").alias("virtual_slot"), "shard")
    slots = slot_map.count()
    return docs.drop("virtual_slot", "shard").withColumn("virtual_slot", slot_of(slots)).join(F.broadcast(known), "virtual_slot")


def placed(docs: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot, shard, position`` of every record.

    Positions count from 0 in each shard without gaps. Records are counted within their
    virtual slots, so no task needs a whole shard. A null text has no bytes. Repeated rows
    have places of their own, in any order.
    """
    sized = docs.select("doc_id", "text").withColumn("size", size_of())
    sized = sized.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    offsets = slot_map.select(F.col("slot").alias("virtual_slot"), F.coalesce(before, F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    small = with_shards(sized, slot_map).drop("text").withColumn("inside", inside)
    return small.join(F.broadcast(offsets), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("offset") + F.col("inside")).cast("long").alias("position")
    )
