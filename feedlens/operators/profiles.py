"""Daily summaries of the posts, small enough to keep for ever, that add up to any range of days.

A day's summary holds its number of valid posts, a sketch of its different post ids and one of
its post lengths. Sketches of several days merge into the sketch of all their posts, so a range
of days is answered from the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import utf16_length
from feedlens.operators.stats import utc_date

SUMMARY = "day date, valid_posts long, post_ids binary, chars binary"
# Different posts are off by 0.8 percent in the middle, ranks of lengths by less than 0.5 percent.
ID_SKETCH_BITS = 14
LENGTH_SKETCH_SIZE = 800


def daily_summaries(valid_posts: DataFrame) -> DataFrame:
    """One row per UTC day of fetched_at with valid posts: day, valid_posts, post_ids, chars (sketches).

    ``valid_posts`` holds each fetch once, with ``post_id``; posts without one count, but are no
    different posts.
    """
    chars = utf16_length(F.col("title")) + utf16_length(F.col("selftext"))
    return valid_posts.groupBy(utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count("*").alias("valid_posts"),
        F.hll_sketch_agg("post_id", F.lit(ID_SKETCH_BITS)).alias("post_ids"),
        F.kll_sketch_agg_bigint(chars, F.lit(LENGTH_SKETCH_SIZE)).alias("chars"),
    )


def profile_by_range(summaries: DataFrame) -> DataFrame:
    """The posts of each range of summarised days: from_date, to_date, valid_posts, distinct_posts, median_chars, p90_chars.

    Each first day takes in one later day after the other, so every range costs one merge.
    """
    days = summaries.select(F.array_sort(F.collect_list("day"))).scalar()
    begun = F.filter("days", lambda d: d <= F.col("day"))
    ranges = summaries.withColumn("days", days).select(F.explode(begun).alias("from_date"), F.col("day").alias("to_date"), "valid_posts", "post_ids", "chars")
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = ranges.select(
        "from_date",
        "to_date",
        F.sum("valid_posts").over(so_far).alias("valid_posts"),
        F.hll_union_agg("post_ids").over(so_far).alias("post_ids"),
        F.kll_merge_agg_bigint("chars").over(so_far).alias("chars"),
    )
    return merged.select(
        "from_date",
        "to_date",
        "valid_posts",
        F.hll_sketch_estimate("post_ids").alias("distinct_posts"),
        F.kll_sketch_get_quantile_bigint("chars", F.lit(0.5)).alias("median_chars"),
        F.kll_sketch_get_quantile_bigint("chars", F.lit(0.9)).alias("p90_chars"),
    )
