"""Composed jobs: each reads the input tables, writes its output tables and returns the main one.

* ``entity_report`` - valid posts and the dictionary in; counts, type summary,
  labelled report and dictionary issues out; returns the top-k ranking.
* ``posts_ingest`` - the fetch log in; posts, fetch and parse issues and the
  processing report out; returns the posts.
* ``feed_entity_report`` - the whole job per subscription list: validate, resolve
  each feed to its logged response, parse once, statistics, ranking and issues.
* ``posts_merge`` - one current row per post id, kept over many runs.

Every output is written as a new version of its table (see ``storage``): a rerun
after a stop leaves the same newest tables and no duplicates, and nothing is deleted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators import daily_report as dr
from feedlens.operators import entities as ent
from feedlens.operators import issues as iss
from feedlens.operators import posts as po
from feedlens.operators import profiles as pf
from feedlens.operators import resolve as rs
from feedlens.operators import stats as st
from feedlens.functions.sizing import broadcast_if_small, is_small
from feedlens.operators.run_issues import ReportRuns
from feedlens.plans.inputs import FeedInputs
from feedlens.plans.part_tables import PartTable
from feedlens.plans.storage import new_run_id, write_table
from feedlens.plans.upserts import upsert_posts, upsert_subscriptions
from feedlens.sources import dictionary as dic
from feedlens.sources import subscriptions as subs

# ---- entity report -------------------------------------------------------------------------


def entity_report_tables(t: FeedInputs, k: int | None = 10) -> dict[str, DataFrame]:
    """The counting job's tables: ranking (top k, or all when k is None), counts, summary, labels, issues."""
    counts = t.counts
    ranking = ent.entity_ranking(counts) if k is None else ent.entity_top_k(counts, k)
    return {
        "ranking": ranking,
        "entity_counts": counts,
        "type_summary": ent.entity_type_summary(counts, t.kinds),
        "labels": ent.entity_labels(counts),
        "issues": dic.dictionary_load_issues(t.lines, t.kinds, t.dir_name),
    }


def run_entity_report(
    spark: SparkSession, tables_dir: str, out_dir: str, dir_name: str = dic.DEFAULT_DIR, k: int | None = 10
) -> DataFrame:
    """Write the counting job's tables under ``out_dir`` and return the ranking table."""
    t = FeedInputs(spark, tables_dir, dir_name)
    tables = entity_report_tables(t, k)
    run = new_run_id()
    counts = write_table(tables["entity_counts"], f"{out_dir}/entity_counts", run)
    # The other tables derive from the written counts instead of matching again.
    ranking = ent.entity_ranking(counts) if k is None else ent.entity_top_k(counts, k)
    write_table(ent.entity_type_summary(counts, t.kinds), f"{out_dir}/type_summary", run)
    write_table(ent.entity_labels(counts), f"{out_dir}/labels", run)
    write_table(tables["issues"], f"{out_dir}/issues", run)
    return write_table(ranking, f"{out_dir}/ranking", run)


# ---- posts ingest ----------------------------------------------------------------------------

INGEST_COLUMNS = ["fetch_id", "post_pos", "feed_url", "fetched_at", "post_id", "title", "selftext"]


def ingested_posts(log: DataFrame) -> DataFrame:
    """Valid posts with their string id, one row per (fetch_id, post_pos)."""
    return po.valid_post_rows(log).select(*INGEST_COLUMNS).distinct()


def run_posts_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write posts, fetch/parse issues and the processing report; return the posts table."""
    log = FeedInputs(spark, tables_dir).log
    run = new_run_id()
    write_table(iss.ingest_issues_of_log(log), f"{out_dir}/issues", run)
    write_table(st.processing_stats(po.fetch_summary(log)), f"{out_dir}/processing_stats", run)
    return write_table(po.valid_post_rows(log).select(*INGEST_COLUMNS), f"{out_dir}/posts", run)


# ---- posts merge -----------------------------------------------------------------------------

def posts_merge(log: DataFrame) -> DataFrame:
    """One row per post id: the copy from the latest fetch, and how many parsed copies exist.

    Latest means largest fetched_at, then larger fetch_id, then smaller post_pos; a
    maximum, so the result does not depend on the order rows arrive in.
    """
    rows = po.post_rows(log).filter(F.col("post_id").isNotNull())
    copies = rows.select("post_id", *po.POST_KEY).distinct().groupBy("post_id").agg(F.count("*").alias("copies"))
    order = F.struct("fetched_at", "fetch_id", (-F.col("post_pos")).alias("neg_pos"))
    current = rows.groupBy("post_id").agg(
        F.max_by(F.struct("fetch_id", "post_pos", "feed_url", "fetched_at", "title", "selftext"), order).alias("p")
    )
    return current.join(copies, "post_id").select(
        "post_id", "p.fetch_id", "p.post_pos", "p.feed_url", "p.fetched_at", "p.title", "p.selftext", "copies"
    )


def post_edit_history(log: DataFrame) -> DataFrame:
    """Per post id: how often it was fetched, how many different texts it had, and when.

    Over all parsed copies of a post (valid or not, one per fetch and position):
    ``copies``; ``versions``, the number of distinct (title, selftext) texts, compared
    by their SHA-256 digest so that no text crosses the shuffle; ``first_seen_at`` and
    ``last_seen_at`` (fetch times); ``current_since``, the first fetch time of the
    newest text since the last copy with another one; and ``edited`` (more than one version).
    """
    rows = po.post_rows(log).filter(F.col("post_id").isNotNull())
    digest = F.sha2(F.to_json(F.struct("title", "selftext")), 256)
    copies = rows.select("post_id", *po.POST_KEY, "fetched_at", digest.alias("text")).distinct()
    newest = F.struct("fetched_at", "fetch_id", (-F.col("post_pos")).alias("neg_pos"))
    # All steps look at the copies of one post, so they share one shuffle and need no join.
    by_post = Window.partitionBy("post_id")
    placed = copies.withColumn("place", newest).withColumn("current_text", F.max_by("text", "place").over(by_post))
    other = F.max(F.when(F.col("text") != F.col("current_text"), F.col("place"))).over(by_post)
    since = F.when(F.col("last_other").isNull() | (F.col("place") > F.col("last_other")), F.col("fetched_at"))
    versions = F.count_distinct("text")
    return placed.withColumn("last_other", other).groupBy("post_id").agg(
        F.count("*").alias("copies"),
        versions.alias("versions"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.min(since).alias("current_since"),
        (versions > 1).alias("edited"),
    )


def run_posts_merge(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Take the log's posts into the tables under ``out_dir``, next to what earlier runs brought."""
    return upsert_posts(FeedInputs(spark, tables_dir).log, out_dir)


def run_subscriptions(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Take the uploaded lists into the table under ``out_dir``; return all current subscriptions."""
    return upsert_subscriptions(FeedInputs(spark, tables_dir).subscription_files, out_dir)


# ---- per-list job ---------------------------------------------------------------------------


def _validated(files: DataFrame) -> DataFrame:
    return subs.subscriptions_validate(subs.subscriptions_scan(files))


def resolved_fetches(files: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(subscriptions with their fetch_id, log rows of the chosen fetches only)."""
    resolved = rs.resolve_fetch_ids(_validated(files), log)
    chosen = broadcast_if_small(resolved.select("fetch_id").filter(F.col("fetch_id").isNotNull()).distinct())
    return resolved, log.join(chosen, "fetch_id", "left_semi")


def _total(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def processing_stats_by_file(resolved: DataFrame, responses: DataFrame) -> DataFrame:
    """The processing report per list, from the counters of each response; a feed listed twice counts twice."""
    summary = responses.select("fetch_id", "has_body", "posts_parsed", "posts_valid", "valid_chars")
    # Both sides are narrow rows; adaptive execution broadcasts the summary when its
    # measured size is small and otherwise keeps the shuffle join.
    joined = resolved.join(summary, "fetch_id", "left")
    ok = F.coalesce(F.col("has_body"), F.lit(False))
    failed = F.count_if(~ok).cast("bigint")
    return joined.groupBy("file_id").agg(
        F.count_if(ok).cast("bigint").alias("feeds_success"),
        failed.alias("feeds_failed"),
        _total("posts_parsed").alias("posts_success"),
        failed.alias("posts_failed"),
        (_total("posts_parsed") - _total("posts_valid")).alias("posts_filtered"),
        F.coalesce(F.try_divide(_total("valid_chars"), F.nullif(_total("posts_valid"), F.lit(0))).cast("bigint"), F.lit(0))
        .cast("bigint")
        .alias("avg_chars"),
    )


def ranking_by_file(
    resolved: DataFrame, posts: DataFrame, dictionary: DataFrame, k: int, small: bool | None = None
) -> DataFrame:
    """Each list's top-k entities over the valid ``posts`` of its resolved feeds.

    Entities are counted once per chosen fetch, then multiplied by how often each
    list names that fetch's feed, so a body shared by many lists is matched once.
    """
    if k <= 0:
        raise ValueError(f"k must be a positive integer, got {k}")
    if small is None:
        small = is_small(dictionary)
    ids = ent.detect(posts, dictionary, small=small)
    per_fetch = ent.count_mentions(ids, dictionary, "fetch_id", small=small).withColumnRenamed("mentions", "n")
    listings = resolved.filter(F.col("fetch_id").isNotNull()).groupBy("file_id", "fetch_id").agg(
        F.count("*").alias("times")
    )
    per_file = (
        listings.join(per_fetch, "fetch_id")
        .groupBy("file_id", *ent.ENTITY)
        .agg(F.sum(F.col("n") * F.col("times")).cast("bigint").alias("mentions"))
    )
    w = Window.partitionBy("file_id").orderBy(*ent.report_order("mentions", *ent.ENTITY))
    return per_file.select("file_id", F.row_number().over(w).alias("rank_no"), *ent.ENTITY, "mentions").filter(
        F.col("rank_no") <= k
    )


def pipeline_issues(files: DataFrame, resolved: DataFrame, stats: DataFrame) -> DataFrame:
    """``no_valid_subscriptions`` per list without a valid element, ``no_valid_posts`` per list
    whose feeds gave no valid post."""
    names = files.select("file_id", F.col("file_name").alias("subject"))
    no_subs = names.join(resolved.select("file_id").distinct(), "file_id", "left_anti").select(
        F.lit("no_valid_subscriptions").alias("reason"), "file_id", "subject"
    )
    no_posts = (
        stats.filter(F.col("posts_success") - F.col("posts_filtered") == 0)
        .join(names, "file_id")
        .select(F.lit("no_valid_posts").alias("reason"), "file_id", "subject")
    )
    return no_subs.unionByName(no_posts).select(
        F.lit("pipeline").alias("stage"),
        "reason",
        F.col("file_id").alias("source_id"),
        "subject",
        F.lit(None).cast("int").alias("pos"),
    )


def run_feed_entity_report(
    spark: SparkSession, tables_dir: str, out_dir: str, dir_name: str = dic.DEFAULT_DIR, k: int = 10
) -> DataFrame:
    """Run the per-list job and write stats, issues and ranking under ``out_dir``.

    Each chosen response is parsed once into ``out_dir``/responses, which holds its posts and
    counters, and every later step reads that table.
    """
    t = FeedInputs(spark, tables_dir, dir_name)
    run = new_run_id()
    resolved, chosen_log = resolved_fetches(t.subscription_files, t.log)
    resolved = write_table(resolved, f"{out_dir}/subscriptions", run)
    responses = write_table(po.parsed_responses(chosen_log), f"{out_dir}/responses", run)
    stats = write_table(processing_stats_by_file(resolved, responses), f"{out_dir}/processing_stats_by_file", run)
    scanned = subs.subscriptions_scan(t.subscription_files)
    issues = (
        subs.subscription_issues(t.subscription_files, scanned)
        .unionByName(iss.response_issues(responses))
        .unionByName(iss.never_fetched(resolved))
        .unionByName(pipeline_issues(t.subscription_files, resolved, stats))
        .unionByName(dic.dictionary_load_issues(t.lines, t.kinds, dir_name))
    )
    write_table(issues.select(*iss.ISSUE_COLUMNS), f"{out_dir}/issues", run)
    ranking = ranking_by_file(resolved, po.response_posts(responses), t.dictionary, k, t.dictionary_small)
    return write_table(ranking, f"{out_dir}/ranking", run)


# ---- daily reports ---------------------------------------------------------------------------

DAILY_REPORT = "run_date date, rank_no int, entity_type string, entity_name string, mentions long, previous_rank int"


def _fetch_days(log: DataFrame) -> list[date]:
    return [row.day for row in log.select(st.utc_date(F.col("fetched_at")).alias("day")).distinct().collect()]


def daily_report(t: FeedInputs, k: int = 10) -> DataFrame:
    """The first ``k`` ranks of each day's report, ties cut."""
    if k <= 0:
        raise ValueError(f"k must be a positive integer, got {k}")
    ranking = dr.daily_ranking(t.subscription_files, t.log, t.dictionary, t.dictionary_small)
    return ranking.filter(F.col("rank_no") <= k)


def run_daily_report(
    spark: SparkSession, tables_dir: str, out_dir: str, days: list[date] | None = None, dir_name: str = dic.DEFAULT_DIR, k: int = 10
) -> DataFrame:
    """Write the reports of ``days`` (default: every day with a fetch) and return them.

    Only these days' parts of the table ``out_dir``/daily_report are replaced.
    """
    t = FeedInputs(spark, tables_dir, dir_name)
    days = _fetch_days(t.log) if days is None else days
    table = PartTable(f"{out_dir}/daily_report", DAILY_REPORT, "run_date")
    return table.replace(daily_report(t, k).filter(F.col("run_date").isin(days)), days)


# ---- daily post summaries --------------------------------------------------------------------


def run_daily_summaries(spark: SparkSession, tables_dir: str, out_dir: str, days: list[date] | None = None) -> PartTable:
    """Write the post summaries of ``days`` (default: every day with a fetch), and return their table.

    Days that are not named keep their summary, so late fetches only renew that of their own day.
    """
    t = FeedInputs(spark, tables_dir)
    days = _fetch_days(t.log) if days is None else days
    table = PartTable(f"{out_dir}/post_summaries", pf.SUMMARY, "day")
    table.replace(pf.daily_summaries(t.valid_rows.filter(st.utc_date(F.col("fetched_at")).isin(days))), days)
    return table


# ---- requested runs --------------------------------------------------------------------------


def run_reports(spark: SparkSession, tables_dir: str, runs: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Do all ``runs`` (list_name, dir_name): write their issues, statistics and rankings; return the issues."""
    t = FeedInputs(spark, tables_dir)
    run = new_run_id()
    done = ReportRuns(
        runs, t.subscription_files, t.log, t.lines, t.kinds, lambda df, name: write_table(df, f"{out_dir}/{name}", run)
    )
    write_table(done.statistics(), f"{out_dir}/run_statistics", run)
    write_table(done.ranking(k), f"{out_dir}/run_rankings", run)
    return write_table(done.issues(), f"{out_dir}/run_issues", run)


# ---- the job on live feeds -------------------------------------------------------------------


def run_pipeline(
    spark: SparkSession,
    subscription_lists: DataFrame,
    lines: DataFrame,
    kinds: DataFrame,
    out_dir: str,
    dir_name: str = dic.DEFAULT_DIR,
    k: int = 10,
    allow_file: bool = False,
    timeout: float = 10.0,
) -> DataFrame:
    """Validate the lists, fetch every subscribed URL once, then report per list.

    Writes under ``out_dir``: ``fetches`` (one row per subscription with its response),
    ``processing_stats_by_file``, ``issues`` and ``ranking`` (the top ``k`` entities
    per list), and returns the ranking. A feed listed twice is fetched and counted
    twice, as each listing is its own subscription. The responses are staged once,
    and parsed once, so nothing is fetched again.
    """
    from feedlens.sources.fetch import feeds_fetch, stage_fetches

    run = new_run_id()
    validated = _validated(subscription_lists)
    keyed = validated.withColumn("fetch_id", F.monotonically_increasing_id())
    fetched = stage_fetches(feeds_fetch(keyed, allow_file=allow_file, timeout=timeout), f"{out_dir}/fetches", run)
    now = F.current_timestamp()
    log = fetched.select(
        "fetch_id",
        F.col("url").alias("feed_url"),
        now.alias("fetched_at"),
        now.alias("received_at"),
        F.lit(None).cast("int").alias("http_status"),
        "error",
        "body",
    )
    resolved = fetched.select("file_id", "sub_pos", "feed_name", "url", "fetch_id")
    responses = write_table(po.parsed_responses(log), f"{out_dir}/responses", run)
    stats = write_table(processing_stats_by_file(resolved, responses), f"{out_dir}/processing_stats_by_file", run)
    dictionary = dic.dictionary_union(lines, kinds, dir_name)
    scanned = subs.subscriptions_scan(subscription_lists)
    issues = (
        subs.subscription_issues(subscription_lists, scanned)
        .unionByName(iss.response_issues(responses))
        .unionByName(pipeline_issues(subscription_lists, resolved, stats))
        .unionByName(dic.dictionary_load_issues(lines, kinds, dir_name))
    )
    write_table(issues.select(*iss.ISSUE_COLUMNS), f"{out_dir}/issues", run)
    return write_table(ranking_by_file(resolved, po.response_posts(responses), dictionary, k), f"{out_dir}/ranking", run)
