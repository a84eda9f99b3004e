"""Turn messages that quote each other into conversations without quotes.

Lines that start with ``>`` quote another message, ``> >`` one that was quoted there. A
message answers the one whose words it quotes at the first level, or at the next one that is
known where that message is missing. Quoted sentences are normalised, hashed and joined to the
sentences that messages say themselves, in the same conversation or in another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_if_small
from feedlens.plans.storage import stage

# Quote marks at the start of a line, with or without spaces between them.
MARKS = r"^(?:[ \t]*>)+[ \t]?"
# "On Monday, Ann wrote:" before a quote.
INTRODUCTION = r"(?i)^(on\b.{0,200}\bwrote|am\b.{0,200}\bschrieb.{0,100}|le\b.{0,200}\ba écrit)\s*:\s*$"


# Shorter sentences, such as thanks and greetings, are looked for in their own conversation only.
TELLING_LETTERS = 20


def quote_level(line: Column) -> Column:
    """How deep a line is quoted; 0 is the writer's own text."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def text_at_level(text: Column, level: int | Column) -> Column:
    """The lines of ``text`` quoted ``level`` times, without their marks."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda x: quote_level(x) == level)
    if isinstance(level, int) and level == 0:
        lines = F.filter(lines, lambda x: ~x.rlike(INTRODUCTION))
    return F.trim(F.array_join(F.transform(lines, lambda x: F.regexp_replace(x, MARKS, "")), "\n"))


def passages(text: Column) -> Column:
    """Hashes of the distinct sentences of ``text``: letters and digits in lower case, so that
    new line breaks, spaces and signs do not matter. A hash is odd where the sentence is long
    enough to tell whose it is."""
    sentences = F.split(F.regexp_replace(text, r"\s+", " "), r"(?<=[.!?]) ")
    plain = F.transform(sentences, lambda x: F.lower(F.regexp_replace(x, r"[^\p{L}\p{N}]+", "")))
    long = lambda x: (F.length(x) >= TELLING_LETTERS).cast("long")
    marked = lambda x: F.xxhash64(x).bitwiseAND(F.lit(-2).cast("long")).bitwiseOR(long(x))
    return F.array_distinct(F.transform(F.filter(plain, lambda x: x != ""), marked))


def thread_starts(replies: DataFrame) -> DataFrame:
    """Where each chain of replies began: conv_id, turn, thread.

    ``replies`` has conv_id, turn and an earlier reply_to, one row for each turn. Every round
    doubles how far back a turn points, and only turns that still moved take part in the next.
    """
    links = replies.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(True).alias("moved"))
    while not links.filter("moved").isEmpty():
        before = links.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("earlier"))
        further = links.filter("moved").join(before, ["conv_id", "thread"], "left")
        links = stage(
            links.filter("NOT moved").unionByName(
                further.select(
                    "conv_id", "turn", F.coalesce("earlier", "thread").alias("thread"), F.col("earlier").isNotNull().alias("moved")
                )
            ),
            "threads",
        )
    return links.drop("moved")


def reply_threads(messages: DataFrame) -> DataFrame:
    """Link each message to the one it quotes: conv_id, turn, role, text, reply_to, thread, quotes, reply_conv.

    ``messages`` has conv_id, turn (its place in time), role and text. ``text`` comes back
    without quotes and lines that introduce them. ``reply_to`` is the turn that first said most
    of the sentences quoted at the shallowest level of which any is found (the latest of ties),
    null where nothing is quoted or found; ``reply_conv`` is its conversation. Sentences that no
    earlier turn of the same conversation said are looked up in all others, unless they are short; there the one with
    the smallest conv_id stands for all that said them. ``thread`` is the turn of the same
    conversation that the chain of replies started from: ordered by conv_id, thread and turn, every reply follows
    what it answers. ``quotes`` counts the quoted lines. Messages with a null conv_id or turn
    are kept but not linked; a null text counts as empty; repeated rows are linked alike.
    """
    parted = messages.select(
        "conv_id",
        "turn",
        "role",
        text_at_level(F.col("text"), 0).alias("text"),
        F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: quote_level(x) > 0)).alias("quotes"),
    )
    said = (
        parted.select("conv_id", "turn", F.explode(passages(F.col("text"))).alias("passage"))
        .groupBy("conv_id", "passage")
        .agg(F.min("turn").alias("source"))
    )
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    levels = F.array_distinct(F.filter(F.transform(lines, quote_level), lambda level: level > 0))
    asked = (
        messages.select("conv_id", "turn", "text", F.explode(levels).alias("level"))
        .select("conv_id", "turn", "level", F.explode(passages(text_at_level(F.col("text"), F.col("level")))).alias("passage"))
        .filter("conv_id IS NOT NULL AND turn IS NOT NULL")
        .distinct()
    )
    looked = stage(
        asked.join(said, ["conv_id", "passage"], "left").withColumn("source", F.when(F.col("source") < F.col("turn"), F.col("source"))),
        "quoted-sentences",
    )
    missing = looked.filter("source IS NULL AND passage & 1 = 1").drop("source")
    place = F.struct("conv_id", F.col("source").alias("turn"))
    elsewhere = (
        said.filter("conv_id IS NOT NULL AND source IS NOT NULL")
        .join(broadcast_if_small(missing.select("passage").distinct()), "passage", "left_semi")
        .groupBy("passage")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
    )
    # The quoting conversation may itself be the first to hold the sentence.
    other = F.when(F.col("first.conv_id") != F.col("conv_id"), F.col("first")).otherwise(F.col("last"))
    outside = missing.join(elsewhere, "passage").withColumn("at", other).filter("at.conv_id != conv_id")
    found = looked.filter("source IS NOT NULL").select("conv_id", "turn", "level", F.lit(True).alias("inside"), place.alias("at"))
    found = found.union(outside.select("conv_id", "turn", "level", F.lit(False), "at"))
    best = F.max(F.struct(-F.col("level"), "inside", "held", "at.turn", "at.conv_id"))
    replies = stage(
        found.groupBy("conv_id", "turn", "level", "inside", "at")
        .agg(F.count("*").alias("held"))
        .groupBy("conv_id", "turn")
        .agg(best.alias("best"))
        .select("conv_id", "turn", F.col("best.turn").alias("reply_to"), F.col("best.conv_id").alias("reply_conv")),
        "replies",
    )
    threads = thread_starts(replies.filter("reply_conv = conv_id"))
    return (
        parted.join(replies, ["conv_id", "turn"], "left")
        .join(threads, ["conv_id", "turn"], "left")
        .select("conv_id", "turn", "role", "text", "reply_to", F.coalesce("thread", "turn").alias("thread"), "quotes", "reply_conv")
    )
