"""Matching subscriptions to logged fetches.

A subscription's feed is the latest logged fetch of its exact URL. The latest fetch
per URL is found from narrow columns (URL, time, id) only; bodies are looked up
afterwards for the chosen fetches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_if_small


def latest_fetch_per_url(log: DataFrame) -> DataFrame:
    """Per feed_url, the fetch with the latest fetched_at (ties: larger fetch_id)."""
    latest = log.groupBy("feed_url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("latest"))
    return latest.select("feed_url", F.col("latest.fetch_id").alias("fetch_id"))


def resolve_fetch_ids(subscriptions: DataFrame, log: DataFrame) -> DataFrame:
    """Subscriptions with the fetch_id of their URL's latest fetch (NULL if never fetched).

    Both sides are narrow rows. Adaptive execution broadcasts the per-URL side when its
    measured size is small; otherwise the shuffle join splits a hot URL's partition.
    """
    latest = latest_fetch_per_url(log)
    return subscriptions.join(latest, subscriptions["url"] == latest["feed_url"], "left").drop("feed_url")


def feeds_resolve(subscriptions: DataFrame, log: DataFrame) -> DataFrame:
    """Each subscription with its latest logged response: fetch_id, body, ok (body present).

    Only the chosen fetches' bodies are read back from the log, once per fetch, and
    attached by fetch_id. The chosen ids are broadcast after a size check, so the log
    is filtered where it is read and its bodies never enter a shuffle.
    """
    resolved = resolve_fetch_ids(subscriptions, log)
    chosen = broadcast_if_small(resolved.select("fetch_id").filter(F.col("fetch_id").isNotNull()).distinct())
    bodies = log.join(chosen, "fetch_id", "left_semi").select("fetch_id", "body").distinct()
    return resolved.join(bodies, "fetch_id", "left").select(
        "file_id",
        "sub_pos",
        "feed_name",
        "url",
        "fetch_id",
        "body",
        F.col("body").isNotNull().alias("ok"),
    )
