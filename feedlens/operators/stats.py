"""Processing statistics of the fetch log, overall, per feed, per day and per list.

All figures come from ``fetch_summary``: one narrow row per distinct fetch with its
parse counters, computed inside each log row. Aggregating those rows moves only
counters through the shuffle, never bodies or post text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F




def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _sum(c: str) -> Column:
    return F.coalesce(F.sum(c), _zero()).cast("bigint")


def _int_mean(total: Column, n: Column) -> Column:
    """Integer mean truncated toward zero; 0 when ``n`` is 0."""
    return F.coalesce(F.try_divide(total, F.nullif(n, _zero())).cast("bigint"), _zero())


def feed_stats(summary: DataFrame) -> DataFrame:
    """Fetched (body present, parsable or not) and failed fetches."""
    return summary.agg(
        F.count_if("has_body").cast("bigint").alias("feeds_success"),
        F.count_if(~F.col("has_body")).cast("bigint").alias("feeds_failed"),
    )


def post_stats(summary: DataFrame) -> DataFrame:
    """Parsed posts and the posts the emptiness filter drops."""
    return summary.agg(
        _sum("posts_parsed").alias("posts_success"),
        (_sum("posts_parsed") - _sum("posts_valid")).alias("posts_filtered"),
    )


def avg_post_length(summary: DataFrame) -> DataFrame:
    """Integer mean UTF-16 length of valid posts (title plus body), 0 without valid posts."""
    return summary.agg(_int_mean(_sum("valid_chars"), _sum("posts_valid")).alias("avg_chars"))


def processing_stats(summary: DataFrame) -> DataFrame:
    """The six-figure report. ``posts_failed`` repeats ``feeds_failed``, as the report defines it."""
    failed = F.count_if(~F.col("has_body")).cast("bigint")
    return summary.agg(
        F.count_if("has_body").cast("bigint").alias("feeds_success"),
        failed.alias("feeds_failed"),
        _sum("posts_parsed").alias("posts_success"),
        failed.alias("posts_failed"),
        (_sum("posts_parsed") - _sum("posts_valid")).alias("posts_filtered"),
        _int_mean(_sum("valid_chars"), _sum("posts_valid")).alias("avg_chars"),
    )


def avg_post_length_by_feed(summary: DataFrame) -> DataFrame:
    """Per feed URL with valid posts: their number and integer mean length."""
    per = summary.groupBy("feed_url").agg(
        _sum("posts_valid").alias("valid_posts"), _sum("valid_chars").alias("chars")
    )
    return per.filter(F.col("valid_posts") > 0).select(
        "feed_url", "valid_posts", _int_mean(F.col("chars"), F.col("valid_posts")).alias("avg_chars")
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def fetch_log_quality(log: DataFrame, summary: DataFrame) -> DataFrame:
    """Per UTC day of fetched_at: log rows, distinct fetches, copies, late and failed fetches."""
    rows = log.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count("*").alias("log_rows")
    )
    lag = F.unix_micros("received_at") - F.unix_micros("fetched_at")
    hour = 3_600_000_000
    fetches = summary.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count("*").alias("fetches"),
        F.count_if(lag > hour).cast("bigint").alias("late_fetches"),
        F.count_if(lag > 72 * hour).cast("bigint").alias("very_late_fetches"),
        F.count_if(~F.col("has_body")).cast("bigint").alias("failed_fetches"),
        F.count_if(F.col("has_body") & ~F.col("is_listing")).cast("bigint").alias("invalid_feeds"),
    )
    return rows.join(fetches, "fetch_date").select(
        "fetch_date",
        "log_rows",
        "fetches",
        (F.col("log_rows") - F.col("fetches")).alias("duplicate_rows"),
        "late_fetches",
        "very_late_fetches",
        "failed_fetches",
        "invalid_feeds",
    )


def feed_health(summary: DataFrame) -> DataFrame:
    """Per feed URL: attempts, failures, unusable bodies, posts parsed and kept, last success."""
    return summary.groupBy("feed_url").agg(
        F.count("*").alias("fetches"),
        F.count_if(~F.col("has_body")).cast("bigint").alias("failed"),
        F.count_if(F.col("has_body") & ~F.col("is_listing")).cast("bigint").alias("invalid_feeds"),
        _sum("posts_parsed").alias("posts_parsed"),
        _sum("posts_valid").alias("posts_valid"),
        _sum("invalid_posts").alias("invalid_posts"),
        F.max(F.when(F.col("has_body"), F.col("fetched_at"))).alias("last_success_at"),
    )


def feeds_failing_latest(summary: DataFrame) -> DataFrame:
    """Feeds whose latest fetch failed, with the length of the failure streak ending there.

    Fetches of a feed are ordered by (fetched_at, fetch_id). One aggregate per feed
    finds its latest fetch and latest success; the streak is the fetches after that
    success. The failing feeds are joined back to the narrow fetch rows (adaptive
    execution broadcasts them when their measured size is small) and counted with a
    second aggregate, so a hot feed is combined map-side instead of sorted in one task.
    """
    k = F.struct("fetched_at", "fetch_id")
    per_feed = summary.groupBy("feed_url").agg(
        F.max(k).alias("last"), F.max(F.when(F.col("has_body"), k)).alias("last_ok")
    )
    failing = per_feed.filter(F.col("last_ok").isNull() | (F.col("last") > F.col("last_ok")))
    after = summary.select(
        "feed_url", k.alias("k"), F.struct("fetch_id", "fetched_at", "http_status", "error").alias("fetch")
    ).join(failing, "feed_url")
    after = after.filter(F.col("last_ok").isNull() | (F.col("k") > F.col("last_ok")))
    streak = after.groupBy("feed_url").agg(
        F.max_by("fetch", "k").alias("fetch"), F.count("*").alias("failures_in_row")
    )
    return streak.select(
        "feed_url", "fetch.fetch_id", "fetch.fetched_at", "fetch.http_status", "fetch.error", "failures_in_row"
    )


def post_length_histogram(lengths: DataFrame) -> DataFrame:
    """Valid posts per power-of-two bucket: the largest power of two not above the length."""
    bucket = F.expr("shiftleft(1L, length(bin(chars)) - 1)")
    return lengths.groupBy(bucket.alias("bucket_start")).agg(F.count("*").alias("posts"))


def feed_delivery_latency(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feed URL and UTC day of fetch: how long fetch-log rows took to arrive.

    Lateness is received_at - fetched_at in seconds over the distinct fetches.
    ``p50_seconds`` and ``p90_seconds`` are approximate percentiles (rank error at
    most n/``accuracy``), ``max_seconds`` is exact, and ``late_fetches`` counts
    fetches that arrived more than an hour late. Percentile sketches merge map-side,
    so a hot feed is combined before the shuffle.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    rows = summary.select("feed_url", utc_date(F.col("fetched_at")).alias("fetch_date"), lag.alias("lag"))
    return rows.groupBy("feed_url", "fetch_date").agg(
        F.count("*").alias("fetches"),
        F.percentile_approx("lag", 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx("lag", 0.9, accuracy).alias("p90_seconds"),
        F.max("lag").alias("max_seconds"),
        F.count_if(F.col("lag") > 3600).cast("bigint").alias("late_fetches"),
    )
