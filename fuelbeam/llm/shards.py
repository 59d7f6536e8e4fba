"""Assigns rows to shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Multiplier of the generator in Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm".
_MULTIPLIER = 2862933555777941757
_LOW = (1 << 32) - 1


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """``state * multiplier + 1`` modulo 2**64 in 32-bit halves, so no product overflows a long."""
    a1, a0 = (_MULTIPLIER >> 16) & 0xFFFF, _MULTIPLIER & 0xFFFF
    b1, b0 = _MULTIPLIER >> 48, (_MULTIPLIER >> 32) & 0xFFFF

    def low_half(x: Column, m1: int, m0: int) -> Column:
        return F.shiftleft((x * m1).bitwiseAND(0xFFFF), 16) + x * m0

    middle = low * a1
    bottom = low * a0 + 1 + F.shiftleft(middle.bitwiseAND(0xFFFF), 16)
    top = F.shiftright(middle, 16) + F.shiftright(bottom, 32) + low_half(high, a1, a0) + low_half(low, b1, b0)
    return top.bitwiseAND(F.lit(_LOW)), bottom.bitwiseAND(F.lit(_LOW))


def jump_hash(key: Column, shards: int) -> Column:
    """The shard 0..shards-1 of a 64-bit key.

    When shards are appended a key either stays or moves to a new shard.
    """

    def step(state: Column, _: Column) -> Column:
        high, low = _next_state(state["high"], state["low"])
        jump = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1)))
        moved = F.struct(high.alias("high"), low.alias("low"), state["next"].alias("shard"), jump.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"),
        key.bitwiseAND(F.lit(_LOW)).alias("low"),
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
    )
    # A key jumps about ln(shards) times. The rare longer ways go on in a second loop.
    usual = min(shards, 24)
    first = F.aggregate(F.sequence(F.lit(1), F.lit(usual)), start, step)
    if shards > usual:
        rest = F.sequence(F.lit(1), F.lit(shards - usual))
        first = F.transform(F.array(first), lambda s: F.when(s["next"] < shards, F.aggregate(rest, s, step)).otherwise(s))[0]
    return first["shard"].cast("int")


def shard_of(id_col: str, shards: int) -> Column:
    """The shard of a document, from its id and the number of shards alone."""
    return jump_hash(F.xxhash64(F.col(id_col)), shards)


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", buckets: int = 256
) -> DataFrame:
    """Shard, place and size of every document: ``(id_col, size, text_crc32, law, shard, slot, grown_shard)``.

    ``size`` is the UTF-8 length plus 8; ``grown_shard`` is the shard if one
    more is appended. ``slot`` numbers the documents of a shard from 0 without
    gaps: each shard is counted in ``buckets`` parts by a hash of the row, and
    a part starts where the parts before it end, so no task sorts a whole
    shard.

    A null text is empty. Null ids share one shard. Repeated rows are placed
    one after the other, in any order.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(id_col, shards).alias("shard"),
        shard_of(id_col, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(id_col, F.lit("bucket")), F.lit(buckets)).alias("bucket"),
    )
    counts = docs.groupBy(
        shard_of(id_col, shards).alias("shard"), F.pmod(F.xxhash64(id_col, F.lit("bucket")), F.lit(buckets)).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "bucket").orderBy("id", "text_crc32", "size")
    numbered = rows.withColumn("place", F.row_number().over(within) - 1)
    # At most shards * buckets offsets.
    return numbered.join(F.broadcast(offsets), ["shard", "bucket"]).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("offset") + F.col("place")).cast("long").alias("slot"),
        "grown_shard",
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder ``shard=N`` per shard."""
    docs.withColumn("shard", shard_of(id_col, shards)).write.partitionBy("shard").parquet(path)
