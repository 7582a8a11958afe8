"""Deal documents into shards of equal size that can be rebalanced by moving little.

A record's hash picks one of some thousand fixed slots. The slots' bytes are
added up, and a small map says which shard holds each slot. The map is stored in
numbered versions. When the corpus or the number of shards changes, the map is
edited: shards that hold too much give up some slots, all others stay where they
are, and records of untouched slots never move. All of it is Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.llm.common import settled

#: Slots of a map; a power of two. Each holds about a 340th of one of 24 shards.
SLOTS = 8192
#: Records of one slot that are numbered together.
CELL = 100_000


def record_hash(*columns: str) -> Column:
    """What decides a record's slot. NULLs count; only rows equal in all columns share a hash."""
    return F.xxhash64(*columns)


def slot_of(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame, slot: str = "slot", size: str = "size") -> DataFrame:
    """``slot, rows, bytes`` for every slot, those without records too."""
    every = records.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    sums = records.groupBy(F.col(slot).alias("slot")).agg(
        F.count("*").alias("rows"), F.sum(size).alias("bytes"))
    return every.join(sums, "slot", "left").fillna(0, ["rows", "bytes"])


def balance(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A slot map, ``slot, rows, bytes, shard``, whose shards hold nearly equal bytes.

    With a ``current`` map, a shard keeps its largest slots up to an equal share
    of the bytes. What no shard keeps goes, the largest first, to the shard that
    holds least. Ties go by slot and shard number, so equal input gives an equal
    map. Shards of ``current`` beyond the new number are emptied.
    """
    if current is None:
        held = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        held = sizes.join(current.select("slot", "shard"), "slot", "left")
    equal = F.sum("bytes").over(Window.partitionBy()) / shards  # a few thousand rows
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(largest_first) <= F.col("equal"))
    held = held.withColumn("equal", equal).withColumn("shard", F.when(stays, F.col("shard")))

    entry = F.struct((-F.col("bytes")).alias("order"), "slot", "rows", "bytes", "shard")
    one = held.agg(F.array_sort(F.collect_list(entry)).alias("slots"))
    one = one.select(F.filter("slots", lambda s: s.shard.isNotNull()).alias("kept"),
                     F.filter("slots", lambda s: s.shard.isNull()).alias("open"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.aggregate(
        F.filter("kept", lambda s: s.shard == i), F.lit(0).cast("long"), lambda n, s: n + s.bytes))

    def place(state: Column, s: Column) -> Column:
        least = (F.array_position(state.loads, F.array_min(state.loads)) - 1).cast("int")
        return F.struct(
            F.transform(state.loads, lambda n, i: n + F.when(i == least, s.bytes).otherwise(0)).alias("loads"),
            F.concat(state.shards, F.array(least)).alias("shards"))

    start = F.struct(loads.alias("loads"), F.expr("cast(array() as array<int>)").alias("shards"))
    placed = F.aggregate("open", start, place, lambda state: state.shards)
    moved = F.zip_with("open", placed, lambda s, shard: s.withField("shard", shard))
    return (one.select(F.explode(F.concat("kept", moved)).alias("s"))
            .select("s.slot", "s.rows", "s.bytes", "s.shard"))


def latest_map(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the slot map stored at ``path``."""
    maps = spark.read.parquet(path)
    return maps.filter(F.col("version") == maps.agg(F.max("version")).first()[0])


def store_map(slots: DataFrame, path: str, version: int) -> DataFrame:
    """Write a slot map as one version (one file, so readers see it whole) and read it back.

    A version that exists already is an error; maps are never written over.
    """
    slots.coalesce(1).write.parquet(f"{path}/version={version}")
    return latest_map(slots.sparkSession, path)


def rebalance(records: DataFrame, path: str, shards: int) -> DataFrame:
    """Edit the newest map at ``path`` for today's ``records`` (``slot``, ``size``) and store it."""
    current = settled(latest_map(records.sparkSession, path))
    return store_map(balance(slot_sizes(records), shards, current), path,
                     current.first()["version"] + 1)


def assign_shards(records: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``shard`` to records that have a ``slot``; the map is a few thousand rows."""
    return records.join(F.broadcast(slots.select("slot", "shard")), "slot")


def number_in_shard(records: DataFrame, hashed: str, order: list[str], name: str = "place") -> DataFrame:
    """Number each shard's records from 0 without gaps, slot by slot.

    ``records`` needs ``shard``, ``slot`` and the hash ``hashed``. A slot that grows
    large is numbered in several cells, so no task ever sorts a whole shard.
    """
    records = settled(records)
    cells = -(-records.count() // (SLOTS * CELL)) or 1
    records = records.withColumn("cell", F.pmod(F.shiftright(hashed, 13), F.lit(cells)))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("slot", "cell")) - F.col("n")
    starts = (records.groupBy("shard", "slot", "cell").agg(F.count("*").alias("n"))
              .select("slot", "cell", before.alias("start")))
    own = F.row_number().over(Window.partitionBy("slot", "cell").orderBy(*order)) - 1
    return (records.withColumn("own", own).join(starts, ["slot", "cell"])
            .withColumn(name, F.col("start") + F.col("own")).drop("cell", "start", "own"))
