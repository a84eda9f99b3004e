"""The issues table: one row per rejected input, in place of printed warnings.

Columns: stage, reason, source_id, subject, pos. Stages and reasons:

* subscriptions - ``file_not_found`` (a list without content), ``invalid_json`` (an upload that is
  not a JSON array),
  ``malformed_subscription`` (an element without a usable name or url)
* fetch - ``download_failed`` (a fetch without a body, or a subscription never fetched)
* parse - ``invalid_feed`` (a body without a ``data.children`` array),
  ``invalid_post`` (a child that is not a post)
* dictionary - ``file_not_loaded``, ``directory_not_found``
* pipeline - ``no_valid_subscriptions``, ``no_valid_posts`` (from the per-list job)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.posts import child_rows, parsed_responses

ISSUE_COLUMNS = ["stage", "reason", "source_id", "subject", "pos"]


def fetch_issues(summary: DataFrame) -> DataFrame:
    """``download_failed`` and ``invalid_feed`` rows, one per distinct fetch."""
    failed = summary.filter(~F.col("has_body")).select(
        F.lit("fetch").alias("stage"), F.lit("download_failed").alias("reason")
        , F.col("fetch_id").alias("source_id"), F.col("feed_url").alias("subject"), F.lit(None).cast("int").alias("pos")
    )
    invalid = summary.filter(F.col("has_body") & ~F.col("is_listing")).select(
        F.lit("parse").alias("stage"), F.lit("invalid_feed").alias("reason"),
        F.col("fetch_id").alias("source_id"), F.col("feed_url").alias("subject"), F.lit(None).cast("int").alias("pos")
    )
    return failed.unionByName(invalid)


def post_issue_rows(log: DataFrame) -> DataFrame:
    """``invalid_post`` per rejected listing child of every log row (copies repeat)."""
    rejected = child_rows(log).filter(~F.col("is_post")).select("fetch_id", "feed_url", "post_pos")
    return rejected.select(
        F.lit("parse").alias("stage"),
        F.lit("invalid_post").alias("reason"),
        F.col("fetch_id").alias("source_id"),
        F.col("feed_url").alias("subject"),
        F.col("post_pos").alias("pos"),
    )


def post_issues(log: DataFrame) -> DataFrame:
    """``invalid_post`` per rejected listing child, one per (fetch, position)."""
    return post_issue_rows(log).distinct()


def response_issues(responses: DataFrame) -> DataFrame:
    """Fetch and parse issues of parsed responses (see ``posts.parsed_responses``)."""

    def issue(stage: str, reason: str, pos: Column | None = None) -> Column:
        place = (F.lit(None) if pos is None else pos).cast("int").alias("pos")
        return F.struct(F.lit(stage).alias("stage"), F.lit(reason).alias("reason"), place)

    found = (
        F.when(~F.col("has_body"), F.array(issue("fetch", "download_failed")))
        .when(~F.col("is_listing"), F.array(issue("parse", "invalid_feed")))
        .otherwise(F.transform("rejected", lambda i: issue("parse", "invalid_post", i)))
    )
    rows = responses.select(F.col("fetch_id").alias("source_id"), F.col("feed_url").alias("subject"), F.inline(found))
    return rows.select(*ISSUE_COLUMNS)


def ingest_issues_of_log(log: DataFrame) -> DataFrame:
    """Fetch and parse issues of a fetch log, each once, from one pass over its bodies."""
    return response_issues(parsed_responses(log)).distinct()


def never_fetched(resolved: DataFrame) -> DataFrame:
    """``download_failed`` per subscription whose url was never fetched: its list, url and place in the list."""
    return resolved.filter("fetch_id IS NULL").select(
        F.lit("fetch").alias("stage"),
        F.lit("download_failed").alias("reason"),
        F.col("file_id").alias("source_id"),
        F.col("url").alias("subject"),
        F.col("sub_pos").alias("pos"),
    )
