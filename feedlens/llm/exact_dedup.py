"""Exact deduplication through an extendible-hash index kept in shared files.

Every text gets a hash key. A directory maps key prefixes to buckets; while a bucket
holds more distinct keys than ``capacity``, the directory doubles and only the overfull
buckets split. Each bucket is a range of keys with one owner task. Texts that share a
key form a chain, whose members are told apart by comparing their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.plans.storage import stage

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = "[ \\t-\\r]+"
# The directory is broadcast; with at most this many buckets wanted it stays near a megabyte.
MAX_BUCKETS = 1 << 14


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _slot(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - depth)


def directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The extendible-hash directory over the distinct values of column ``key``.

    Returns (slots, depth): one row per used slot of a directory of 2**depth slots with
    the bucket it points to, and that depth. Slots whose common prefix holds at most
    ``capacity`` keys share a bucket. Empty input gives no slots.
    """
    total = keys.count()
    capacity = max(capacity, math.ceil(total / MAX_BUCKETS))
    depth = max(1, math.ceil(math.log2(max(1, total) / capacity)))
    while True:
        slots = keys.groupBy(_slot(F.col("key"), depth).alias("slot")).agg(F.count("*").alias("keys"))
        if (slots.agg(F.max("keys")).first()[0] or 0) <= capacity or depth == 63:
            break
        depth += 1  # doubling: every slot becomes two, and overfull buckets split
    # A slot's bucket is its shortest prefix that is not overfull.
    bucket = F.struct(F.lit(depth).alias("bits"), F.col("slot").alias("prefix"))
    for bits in range(depth - 1, -1, -1):
        prefix = F.shiftrightunsigned("slot", depth - bits)
        held = F.sum("keys").over(Window.partitionBy(prefix))
        bucket = F.when(held <= capacity, F.struct(F.lit(bits).alias("bits"), prefix.alias("prefix"))).otherwise(bucket)
    return slots.select("slot", bucket.alias("bucket")), depth


def exact_duplicates(
    docs: DataFrame,
    capacity: int = 1_000_000,
    normalise: Callable[[Column], Column] = without_white_space,
    hash_key: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group rows of ``docs`` (doc_id, text) whose normalised texts are equal.

    Returns one row per input row: doc_id, keep_id (of the group, the row with the most
    code points, then the smallest doc_id), group_size, kept, text_sha256 (lowercase hex
    of the normalised text). A null text counts as empty; empty texts equal each other.
    Rows that repeat a doc_id share its fate; a null doc_id loses ties. Other columns are
    ignored and an empty table gives no rows.

    Copies combine inside each task before the one shuffle that carries texts, so a text
    that a third of all rows hold is compared once per task. What returns the answer to
    every row is a join on fixed-width columns.
    """
    texts = docs.select("doc_id", normalise(F.col("text")).alias("plain"), F.length(F.coalesce("text", F.lit(""))).alias("chars"))
    entries = stage(
        texts.select("doc_id", hash_key(F.col("plain")).alias("key"), F.unhex(F.sha2("plain", 256)).alias("digest")),
        "dedup-entries",
    )
    slots, depth = directory(entries.select("key").distinct(), capacity)
    # Grouping by the text itself compares bytes; the chain of a key is its group of rows.
    chained = (
        texts.groupBy(hash_key(F.col("plain")).alias("key"), "plain", "chars")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        .select("key", F.unhex(F.sha2("plain", 256)).alias("digest"), "chars", "copies", "first_id")
        .groupBy("key", "digest")
        .agg(
            F.max(F.struct("chars", (-F.col("first_id")).alias("before"), "first_id")).alias("best"),
            F.sum("copies").alias("group_size"),
        )
        .withColumn("slot", _slot(F.col("key"), depth))
        .join(F.broadcast(slots), "slot")
    )
    index = stage(
        chained.select("bucket", "key", "digest", F.col("best.first_id").alias("keep_id"), "group_size")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key"),
        "dedup-index",
    )
    return entries.join(index, ["key", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
