"""The entity ranking as it stood at the end of each day.

A day's report uses the lists uploaded, and the feeds fetched, by its end. Neither changes for most
feeds from one day to the next, so nothing is counted day by day: each feed gives the periods in
which its subscriptions and its latest fetch stayed the same, a period adds its mentions on its
first day and takes them back after its last, and running sums give every day's counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_if_small
from feedlens.operators import entities as ent
from feedlens.operators.posts import valid_post_rows
from feedlens.operators.stats import utc_date
from feedlens.sources.subscriptions import subscriptions_scan, subscriptions_validate


def subscription_changes(files: DataFrame) -> DataFrame:
    """By how much the number of current subscriptions of each url changes: url, day, change.

    An upload counts from its day until the day of the next upload of its list.
    """
    day = utc_date(F.col("uploaded_at"))
    last = files.groupBy("file_name", day.alias("day")).agg(F.max(F.struct("uploaded_at", "file_id")).alias("upload"))
    following = F.lead("day").over(Window.partitionBy("file_name").orderBy("day"))
    current = last.select(F.col("upload.file_id").alias("file_id"), "day", following.alias("until"))
    named = subscriptions_validate(subscriptions_scan(files)).groupBy("file_id", "url").agg(F.count("*").alias("n"))
    return named.join(current, "file_id").select("url", F.explode(_turned(F.col("n"))).alias("c")).select("url", "c.*")


def _turned(amount: Column) -> Column:
    """``amount`` added on ``day`` and taken back on ``until``, if there is such a day."""
    both = F.array(
        F.struct(F.col("day").alias("day"), amount.alias("change")),
        F.struct(F.col("until").alias("day"), (-amount).alias("change")),
    )
    return F.filter(both, lambda c: c["day"].isNotNull())


def feed_periods(files: DataFrame, log: DataFrame) -> DataFrame:
    """Periods of unchanged feeds: fetch_id, day, until (exclusive, null for none), times subscribed."""
    fetched = log.groupBy(F.col("feed_url").alias("url"), utc_date(F.col("fetched_at")).alias("day")).agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("fetch")
    )
    changes = subscription_changes(files).groupBy("url", "day").agg(F.sum("change").alias("change"))
    # A url has at most one row a day here, however often it was fetched or listed.
    days = Window.partitionBy("url").orderBy("day")
    periods = changes.join(fetched, ["url", "day"], "full").select(
        F.last("fetch", ignorenulls=True).over(days)["fetch_id"].alias("fetch_id"),
        "day",
        F.lead("day").over(days).alias("until"),
        F.sum("change").over(days).alias("times"),
    )
    return periods.filter("times > 0 AND fetch_id IS NOT NULL")


def daily_ranking(files: DataFrame, log: DataFrame, dictionary: DataFrame, small: bool | None = None) -> DataFrame:
    """Each day's full ranking: run_date, rank_no, entity_type, entity_name, mentions, previous_rank.

    A day is one on which anything was fetched (``fetched_at``, UTC). Every list stands in its newest
    upload up to then, every feed in its latest fetch up to then; a feed listed twice counts
    twice, one whose latest fetch failed has no posts. ``previous_rank`` is the entity's rank on the
    day before among such days, null if it had none. Late log rows and repeated deliveries
    change nothing.
    """
    periods = feed_periods(files, log)
    chosen = broadcast_if_small(periods.select("fetch_id").distinct())
    ids = ent.mention_ids(valid_post_rows(log.join(chosen, "fetch_id", "left_semi")), dictionary, small=small)
    mentions = ent.count_mentions(ids, dictionary, "fetch_id", small=small)
    changes = (
        periods.join(mentions, "fetch_id")
        .select(*ent.ENTITY, F.explode(_turned(F.col("mentions") * F.col("times"))).alias("c"))
        .groupBy(*ent.ENTITY, F.col("c.day").alias("day"))
        .agg(F.sum("c.change").alias("change"))
    )
    per_entity = Window.partitionBy(*ent.ENTITY).orderBy("day")
    counts = changes.select(
        *ent.ENTITY, "day", F.lead("day").over(per_entity).alias("until"), F.sum("change").over(per_entity).alias("mentions")
    ).filter("mentions > 0")
    run_days = log.select(F.array_sort(F.collect_set(utc_date(F.col("fetched_at"))))).scalar()
    within = F.filter("run_days", lambda d: (d >= F.col("day")) & F.coalesce(d < F.col("until"), F.lit(True)))
    # The rows of a day are bounded by the dictionary.
    daily = Window.partitionBy("run_date").orderBy(*ent.report_order("mentions", *ent.ENTITY))
    dated = counts.withColumn("run_days", run_days).select(F.explode(within).alias("run_date"), *ent.ENTITY, "mentions", "run_days")
    ranked = dated.select(
        "run_date",
        F.row_number().over(daily).alias("rank_no"),
        *ent.ENTITY,
        "mentions",
        F.array_position("run_days", F.col("run_date")).alias("run"),
    )
    earlier = Window.partitionBy(*ent.ENTITY).orderBy("run")
    previous = F.when(F.lag("run").over(earlier) == F.col("run") - 1, F.lag("rank_no").over(earlier))
    return ranked.select("run_date", "rank_no", *ent.ENTITY, "mentions", previous.alias("previous_rank"))
