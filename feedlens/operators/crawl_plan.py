"""When each subscribed feed must be fetched again so that no post is missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.gaps import listings


def crawl_plan(subscriptions: DataFrame, log: DataFrame) -> DataFrame:
    """One row per distinct url of the current ``subscriptions`` (file_name, url).

    Columns: url, subscribers (lists naming it), last_listing_at, posts_listed (different posts in
    the last listing), new_posts (different posts that came after the first listing), due_at (when as
    many new posts will have appeared as the last listing held, at the pace since the first; whole
    seconds, null without new posts). A url never listed has null times and zeros.
    """
    per_url = subscriptions.groupBy("url").agg(F.count_distinct("file_name").alias("subscribers"))
    found = listings(log).withColumnRenamed("feed_url", "url")
    order = F.struct("fetched_at", "fetch_id")
    ends = found.groupBy("url").agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.max_by(F.size("post_ids"), order).cast("long").alias("posts_listed")
    )
    # A post is new if the first listing, which comes before all others, did not have it.
    seen = found.select("url", order.alias("at"), F.explode("post_ids").alias("post_id")).groupBy("url", "post_id").agg(F.min("at").alias("at"))
    new = seen.join(ends.select("url", "first"), "url").filter("at != first").groupBy("url").agg(F.count("*").alias("new_posts"))
    none = F.lit(0).cast("long")
    plan = per_url.join(ends, "url", "left").join(new, "url", "left").select(
        "url",
        "subscribers",
        F.col("last.fetched_at").alias("last_listing_at"),
        F.coalesce("posts_listed", none).alias("posts_listed"),
        F.coalesce("new_posts", none).alias("new_posts"),
        F.unix_micros("first.fetched_at").alias("begin"),
        F.unix_micros("last.fetched_at").alias("end"),
    )
    # Whole numbers throughout, so that the cut to seconds is exact.
    seconds = F.expr(
        "(end * CAST(new_posts AS DECIMAL(38, 0)) + (end - begin) * CAST(posts_listed AS DECIMAL(38, 0)))"
        " DIV (NULLIF(new_posts, 0) * 1000000)"
    )
    return plan.withColumn("due_at", F.timestamp_seconds(seconds)).drop("begin", "end")
