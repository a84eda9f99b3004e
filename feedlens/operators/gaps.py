"""Successive listings of a feed without a post in common: posts between them were probably missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.posts import POST_ID, is_post_child, listing_children
from feedlens.functions.json import json_string
from feedlens.operators.stats import utc_date


def listings(log: DataFrame) -> DataFrame:
    """Fetches that list a post with an id: feed_url, fetch_id, fetched_at, post_ids. No text is carried on."""
    ids = F.transform(listing_children(F.col("body")), lambda c: F.when(is_post_child(c), json_string(c, POST_ID)))
    rows = log.select("feed_url", "fetch_id", "fetched_at", F.array_distinct(F.array_compact(ids)).alias("post_ids"))
    return rows.filter(F.size("post_ids") > 0).dropDuplicates(["fetch_id"])


def feed_gaps(log: DataFrame) -> DataFrame:
    """Listings that share no post id with the feed's listing before: feed_url, fetch_id, fetched_at,
    previous_fetch_id, previous_fetched_at.

    A feed's listings are ordered by fetched_at, then fetch_id. Failed fetches, unusable bodies and
    listings without ids are passed over, so a gap may span them; the order of arrival and
    repeated deliveries do not matter.
    """
    day = utc_date(F.col("fetched_at")).alias("day")
    this = F.struct("fetched_at", "fetch_id", "post_ids")
    found = listings(log).select("feed_url", day, this.alias("this"))
    # A feed fetched very often is dealt by day; a day's first listing follows the last one of the
    # feed's day before.
    within = found.withColumn("before", F.lag("this").over(Window.partitionBy("feed_url", "day").orderBy("this.fetched_at", "this.fetch_id")))
    days = found.groupBy("feed_url", "day").agg(F.max_by("this", F.struct("this.fetched_at", "this.fetch_id")).alias("last"))
    last = days.select("feed_url", "day", F.lag("last").over(Window.partitionBy("feed_url").orderBy("day")).alias("last"))
    firsts = within.filter("before IS NULL").drop("before").join(last.withColumnRenamed("last", "before"), ["feed_url", "day"])
    pairs = within.filter("before IS NOT NULL").unionByName(firsts.filter("before IS NOT NULL"))
    return pairs.filter(~F.arrays_overlap("this.post_ids", "before.post_ids")).select(
        "feed_url",
        "this.fetch_id",
        "this.fetched_at",
        F.col("before.fetch_id").alias("previous_fetch_id"),
        F.col("before.fetched_at").alias("previous_fetched_at"),
    )
