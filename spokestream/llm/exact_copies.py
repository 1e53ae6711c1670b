"""Exact de-duplication behind a Bloom filter of repeated hashes.

A first pass over narrow hashes builds a filter that holds every hash which
may occur twice.  A second pass tests each row against it: rows outside the
filter are certainly unique and pass straight through, only the others are
shuffled and grouped.  A false positive costs a shuffled row, never a result.

Null and empty texts are equal to each other.  A null id sorts after all
others.  Of repeated rows (same id, same text) one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestream.session import materialize

SPACES = r"[\x20\x09-\x0D]+"

BITMAP_BITS = 32768  # bits of one bitmap of bitmap_construct_agg
FILTER_BITS_PER_ROW = 16
MAX_FILTER_BITS = 2 ** 28  # 32 MB, the most that is sent to every executor


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _slots(key: Column, bits: int) -> list[Column]:
    """Two positions of a hash, one in each half of the filter, from 1 on."""
    half = bits // 2
    return [F.pmod(key, F.lit(half)) + 1,
            F.pmod(F.xxhash64(key), F.lit(half)) + half + 1]


def filter_bits(rows: int) -> int:
    """Size of the filter for so many rows: a power of two between one bitmap
    for each half and ``MAX_FILTER_BITS``; a full filter only lets more rows
    into the shuffle."""
    bits = 2 * BITMAP_BITS
    while bits < min(rows * FILTER_BITS_PER_ROW, MAX_FILTER_BITS):
        bits *= 2
    return bits


def repeated_filter(keys: DataFrame, bits: int) -> DataFrame:
    """One row with one array of bitmaps in which the positions that at least
    two of the hashes in the only column of ``keys`` fall on are set."""
    key = F.col(keys.columns[0])
    slots = keys.select(F.explode(F.array(*_slots(key, bits))).alias("slot"))
    twice = slots.groupBy("slot").count().where("count > 1")
    maps = twice.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
    every = keys.sparkSession.range(1, bits // BITMAP_BITS + 1).withColumnRenamed("id", "bucket")
    ordered = F.array_sort(F.collect_list(F.struct("bucket", "bitmap")))
    return every.join(maps, "bucket", "left").agg(
        F.transform(ordered, lambda x: x["bitmap"]).alias("filter"))


def may_repeat(filter_: Column, key: Column, bits: int) -> Column:
    """Whether a hash may occur twice; false only for unique ones."""
    def is_set(slot: Column) -> Column:
        bitmap = F.get(filter_, (F.bitmap_bucket_number(slot) - 1).cast("int"))
        at = F.bitmap_bit_position(slot)
        byte = F.conv(F.hex(F.substring(bitmap, (at / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.coalesce(
            F.getbit(byte.cast("int"), F.pmod(at, F.lit(8)).cast("int")) == 1, F.lit(False))

    first, second = _slots(key, bits)
    return is_set(first) & is_set(second)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row its group of equal texts: ``id``, ``keep_id`` (smallest id
    of the group), ``group_size``, ``kept`` and ``text_sha256``."""
    prints = materialize(docs.select(
        F.col(id_col).alias("id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256")))
    key, bits = F.xxhash64("text_sha256"), filter_bits(prints.count())
    found = repeated_filter(prints.select(key), bits)
    tested = prints.withColumn("maybe", may_repeat(found.scalar(), key, bits))
    alone = tested.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = tested.where("maybe").drop("maybe")
    groups = maybe.groupBy("text_sha256").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # repeated rows are counted first and written out again last, one of them as kept
    repeats = maybe.groupBy("text_sha256", "id").agg(F.count(F.lit(1)).alias("times"))
    shared = (repeats.join(groups, "text_sha256")
              .select("*", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("nth"))
              .select("id", "keep_id", "group_size",
                      (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
                      "text_sha256"))
    return alone.unionByName(shared)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay when of equal texts only the smallest id is kept,
    with all their columns."""
    bits = filter_bits(docs.count())
    found = repeated_filter(docs.select(F.xxhash64(normalised(F.col(text_col)))), bits)
    rows = docs.select(F.struct("*").alias("row"))
    text = normalised(F.col("row")[text_col])
    maybe = may_repeat(found.scalar(), F.xxhash64(text), bits)
    own_id = F.col("row")[id_col]
    first = (rows.where(maybe).groupBy(F.sha2(text, 256))
             .agg(F.min_by("row", F.struct(own_id.isNull(), own_id)).alias("row")).select("row"))
    return rows.where(~maybe).unionByName(first).select("row.*")
